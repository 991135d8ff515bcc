"""Build array literals in one call, avoiding the per-element JVM round trip of ``lit``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_sql_string_list(texts: Iterable[str]) -> str:
    """Format strings as a comma-separated SQL list, hex-encoded so they never need escaping."""
    return ", ".join(f"CAST(X'{text.encode().hex()}' AS string)" for text in texts)


def text_array(texts: Iterable[str]) -> Column:
    return expr(f"CAST(array({to_sql_string_list(texts)}) AS array<string>)")


def double_array(numbers: Iterable[float]) -> Column:
    elements = ", ".join(f"'{float(number)!r}'" for number in numbers)
    return expr(f"CAST(array({elements}) AS array<double>)")
