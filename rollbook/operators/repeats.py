"""Duplicate counting for high-cardinality tables, with bounded memory per task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.codes import is_in
from rollbook.functions.columns import aliased_columns
from rollbook.operators.joins import collect_hot_keys
from rollbook.operators.reshape import project, union_by_name

ROWS_PER_TASK = 500_000
_BUCKETS = 1 << 14


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row of a narrow table with its occurrence count as ``size``. Nulls compare equal.

    A plain ``groupBy`` would hold nearly all rows of an input split in memory, and then of a shuffle partition. To
    avoid this, rows are first repartitioned in proportion to the row count. Only the few hot hash buckets are
    grouped directly, so that partial aggregation combines a hot row's duplicates before they reach a single task.
    """
    count_agg = aliased_columns(size="count(*)")
    total_rows = rows.count()
    row_hash = f"xxhash64({', '.join(rows.columns)})"
    bucket = f"pmod({row_hash}, {_BUCKETS})"
    bucket_sizes = project(rows, bucket=bucket).groupBy("bucket").agg(*count_agg)
    is_hot = is_in(
        bucket,
        [
            row.bucket
            for row in collect_hot_keys(
                bucket_sizes.filter(f"size > {2 * total_rows // _BUCKETS}")
            )
        ],
    )
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = rows.filter(f"NOT ({is_hot})").repartition(
        num_partitions, expr(row_hash)
    )
    # Spark drops constant columns from grouping keys. Grouping by the hash too avoids a second shuffle even then.
    group_cols = [*aliased_columns(_draw=row_hash), *rows.columns]
    return union_by_name(
        df.groupBy(*group_cols).agg(*count_agg).drop("_draw")
        for df in (repartitioned, rows.filter(is_hot))
    )
