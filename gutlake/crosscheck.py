"""Reference implementations of the jobs in plain DuckDB SQL.

Each package stores these queries in its ``sql`` folder. They define the expected results without
optimising for scale, so they serve as a specification and as an independent check on a small copy
of the warehouse. They expect the ten raw tables under their original names.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
DEFINITIONS_PATH = PACKAGE_DIR / "plans" / "sql" / "_definitions.sql"


def load_statement(name: str, root: Path = PACKAGE_DIR) -> str:
    """Load the named SQL statement and prepend the shared CTE definitions."""
    (path,) = root.glob(f"*/sql/{name}.sql")
    return f"{DEFINITIONS_PATH.read_text()},\nresult AS (\n{path.read_text()})\nSELECT * FROM result"
