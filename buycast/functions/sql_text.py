"""Helpers for rendering Spark SQL identifiers and literals.

Each Column API call makes several round trips to the JVM, so expressions with one term per
feature or category level are built as SQL strings and parsed once.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Render a value as an exact SQL literal. Strings are hex-encoded to avoid escaping."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return (
        f"bigint('{value}')"
        if isinstance(value, int)
        else f"double('{float(value)!r}')"
    )


def array_sql(values: Iterable[str | float]) -> str:
    """Render values as a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def string_array_literal(values: Iterable[str]) -> Column:
    """Return a constant ``array<string>`` column. ``values`` may be empty."""
    return expr(f"cast({array_sql(values)} AS array<string>)")
