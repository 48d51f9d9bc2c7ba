"""Helpers for unions, projections and unpivoting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.functions.columns import array, record


def project(rows: DataFrame, /, *columns: str, **expressions: object) -> DataFrame:
    """Select ``columns`` followed by the named SQL expressions."""
    return rows.selectExpr(
        *columns, *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def with_expressions(rows: DataFrame, /, **expressions: object) -> DataFrame:
    """Append the named SQL expressions as new columns."""
    return project(rows, "*", **expressions)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    A union followed by an aggregation combines tables like a full outer join, but needs only one
    shuffle, partially aggregates hot keys before it, and avoids fan-out on duplicate keys.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def explode_records(
    rows: DataFrame, id_cols: Sequence[str], records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Explode each row into one row per record. All records must map the same names to SQL expressions."""
    return rows.selectExpr(*id_cols, f"inline({array(map(record, records))})")


def summarise(rows: DataFrame, records: Iterable[Mapping[str, object]]) -> DataFrame:
    """Compute global aggregates in a single pass and return one row per record, even if the input is empty."""
    return project(rows, records=array(map(record, records))).selectExpr(
        "inline(records)"
    )
