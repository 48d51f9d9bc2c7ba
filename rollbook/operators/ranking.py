"""Ranks and running totals.

``sort_terms`` is a list of SQL sort expressions, such as ``["pupils DESC", "pseudocode"]``. The sort key should
be unique within a group; otherwise the order of tied rows is non-deterministic.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.columns import aliased_columns
from rollbook.operators.reshape import with_expressions, project
from rollbook.sources.workspace import stage

_SORT_TERM = re.compile(
    r"(?P<value>.+?)(?P<descending> DESC)?(?: NULLS (?P<nulls>FIRST|LAST))?", re.DOTALL
)
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over(
    group_cols: Sequence[str], sort_terms: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL window clause. A single task sorts each group, so use it only when group size is bounded."""
    partition_by = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    order_by = f"ORDER BY {', '.join(sort_terms)}" if sort_terms else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def top_n_per_group(
    df: DataFrame, n: int, sort_terms: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so this is safe for groups of any size.
    """
    return with_expressions(
        df, rank=f"row_number() {over(group_cols, sort_terms)}"
    ).filter(f"rank <= {n:d}")


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_terms: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Safe for groups of any size."""
    return top_n_per_group(df, 1, sort_terms, group_cols).drop("rank")


def min_row_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the first row for each non-null key, ordered by ``columns`` ascending with nulls last."""
    non_null = df.filter(f"{key} IS NOT NULL").select(key, *columns)
    return first_row_per_group(
        non_null, [key], [f"{column} NULLS LAST" for column in columns]
    )


def top_percent_per_group(
    df: DataFrame,
    percent: int,
    sort_terms: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``percent`` of each group's rows, rounded up, with a 1-based ``rank``.

    Intended for aggregates of bounded size, such as one row per district.
    """
    ranked = with_expressions(
        df,
        rank=f"row_number() {over(group_cols, sort_terms)}",
        _size=f"count(*) {over(group_cols)}",
    )
    return ranked.filter(f"(rank - 1) * 100L < _size * {percent:d}").drop("_size")


def with_running_total(
    df: DataFrame,
    value: str,
    sort_terms: Sequence[str],
    group_cols: Sequence[str] = (),
    slices: str | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows in the group, and ``group_total``.

    Safe for groups of any size. Rows are partitioned into ordered slices that are summed independently, and
    only the slice totals go through a window over the whole group.

    By default, slices are range partitions of roughly equal size, found by sampling. To save a shuffle and a
    write, pass as ``slices`` an expression that is non-decreasing in the sort order and distributes rows evenly.
    """
    if slices:
        sliced = with_expressions(df, _slice=slices)
    else:
        # Stage to keep the slices stable: recomputing would sample different partition boundaries.
        partitioned = df.repartitionByRange(
            *group_cols, *map(_parse_sort_term, sort_terms)
        )
        sliced = stage(with_expressions(partitioned, _slice="spark_partition_id()"))
    # A struct join key also matches null groups, and lets the join and the window share a shuffle.
    slice_key = f"struct({', '.join([*group_cols, '_slice'])})"
    offsets = project(
        sliced.groupBy(*group_cols, "_slice").agg(
            *aliased_columns(_total=f"sum({value})")
        ),
        _piece=slice_key,
        _offset=f"coalesce(sum(_total) {over(group_cols, ['_slice'], PRECEDING_ROWS_FRAME)}, 0)",
        group_total=f"sum(_total) {over(group_cols)}",
    )
    prefix_sum = f"_offset + coalesce(sum({value}) {over(['_piece'], sort_terms, PRECEDING_ROWS_FRAME)}, 0)"
    return project(
        with_expressions(sliced, _piece=slice_key).join(offsets, "_piece"),
        *df.columns,
        "group_total",
        before=prefix_sum,
    )


def with_row_number(
    df: DataFrame, sort_terms: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group. Safe for groups of any size."""
    return project(
        with_running_total(df, "1", sort_terms, group_cols),
        *df.columns,
        position="before + 1",
    )


def _parse_sort_term(term: str) -> Column:
    """Parse a SQL sort term into a Column. ``F.expr`` alone would treat ``DESC`` as an alias."""
    parts = _SORT_TERM.fullmatch(term)
    column = expr(parts["value"])
    if parts["descending"]:
        return column.desc_nulls_first() if parts["nulls"] == "FIRST" else column.desc()
    return column.asc_nulls_last() if parts["nulls"] == "LAST" else column
