"""Helpers for aliasing and combining SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert each expression to a column aliased to its keyword, for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def sum_or_zero(value: str) -> str:
    """Sum an expression, returning 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def sum_columns_or_zero(*columns: str) -> list[Column]:
    """Sum each column, preserving its name. The sum is 0 if there are no non-null values."""
    return aliased_columns(**{column: sum_or_zero(column) for column in columns})


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name. The sum is null if there are no non-null values."""
    return aliased_columns(**{column: f"sum({column})" for column in columns})


def text(value: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def record(fields: Mapping[str, object]) -> str:
    """Build a named struct from the given expressions."""
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {sql}" for name, sql in fields.items())
        + ")"
    )


def array(items: Iterable[object]) -> str:
    """Build an array from the given expressions."""
    return "array(" + ", ".join(map(str, items)) + ")"


def double(value: float) -> str:
    """Build a SQL double literal with no loss of precision."""
    return f"{float(value)!r}D"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. An empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. An empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )
