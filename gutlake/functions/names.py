"""Helpers for column, table and folder names derived from data values."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    substring,
    when,
)

# The characters that a catalog accepts in a table name.
TABLE_NAME_PATTERN = "[A-Za-z0-9_]+"


def is_table_name(value: object) -> bool:
    return (
        isinstance(value, str) and re.fullmatch(TABLE_NAME_PATTERN, value) is not None
    )


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def split_table_name(table: str) -> list[str]:
    """Split a qualified name into unquoted parts: the database, if present, then the table."""
    parts = re.findall(r"`((?:[^`]|``)*)`|([^.`]+)", table)
    return [unquoted or escaped.replace("``", "`") for escaped, unquoted in parts]


def to_sql_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, for statements that can't be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def deduplicate_column_names(
    requested: list[str], existing: Iterable[str]
) -> list[str]:
    """Make the ``requested`` names unique and distinct from ``existing``, ignoring case.

    The first occurrence of a name is unchanged and later ones are suffixed with ``_2``, ``_3``
    and so on, so two labels never map to the same column.
    """
    used = {name.casefold() for name in existing} | {""}
    reserved = {name.casefold() for name in requested}
    names = []
    for name in requested:
        candidate, suffix = name, 1
        while candidate.casefold() in used or (
            suffix > 1 and candidate.casefold() in reserved
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.casefold())
        names.append(candidate)
    return names


def folder_name(project_id: str) -> Column:
    """Return a unique, filesystem-safe folder name for each project.

    Safe IDs are used as is. Any other ID (e.g. empty, too long or containing slashes) becomes
    ``id-`` followed by the sanitized ID, a dot and a hash of the full ID.
    """
    sanitized = substring(regexp_replace(project_id, "[^A-Za-z0-9_-]", ""), 1, 40)
    digest = substring(sha2(project_id, 256), 1, 32)
    is_safe = col(project_id).rlike(r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,99}\z")
    return when(is_safe, col(project_id)).otherwise(
        concat(lit("id-"), sanitized, lit("."), digest)
    )
