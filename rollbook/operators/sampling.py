"""Deterministic sampling and bootstrap resampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.columns import aliased_columns
from rollbook.functions.draws import seeded_hash, poisson_count
from rollbook.functions.ratios import ceil_div
from rollbook.operators.joins import null_safe_join
from rollbook.operators.ranking import PRECEDING_ROWS_FRAME, over
from rollbook.operators.reshape import with_expressions, project


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in_n: int, seed: int
) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of each stratum, rounded up, adding ``draw_no`` and ``stratum_size``.

    ``key`` must be unique within a stratum. The rows with the lowest seeded key hashes are selected. Hashes are
    uniform, so equal-width buckets split even the largest stratum evenly. Bucket counts show which buckets
    contain sampled rows, and only those are sorted. The number of buckets does not affect the result.
    """
    num_buckets = max(4, one_in_n * df.sparkSession.sparkContext.defaultParallelism)
    hashed = with_expressions(
        with_expressions(df, _lot=seeded_hash(seed, key)),
        _band=f"_lot DIV {2**64 // num_buckets}L",
    )
    bucket_key = [*strata, "_band"]
    offsets = project(
        hashed.groupBy(*bucket_key).agg(*aliased_columns(_size="count(*)")),
        *bucket_key,
        _offset=f"coalesce(sum(_size) {over(strata, ['_band'], PRECEDING_ROWS_FRAME)}, 0)",
        stratum_size=f"sum(_size) {over(strata)}",
    )
    sample_size = ceil_div("stratum_size", one_in_n)
    candidates = null_safe_join(
        hashed, offsets.filter(f"_offset < {sample_size}"), bucket_key
    )
    rank = f"_offset + row_number() {over(bucket_key, ['_lot', key])}"
    return project(candidates, *df.columns, "stratum_size", draw_no=rank).filter(
        f"draw_no <= {sample_size}"
    )


def bootstrap_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    sum_cols: Sequence[str],
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute each group's ``size`` and sums for every ``resample``. Resample 0 is the original data.

    Uses the Poisson bootstrap: a row's weight in each resample is derived from a hash of its key. All
    resamples are therefore computed in one pass, and only their sums are shuffled.
    """
    replicated = with_expressions(
        df, resample=f"explode(sequence(0, {num_resamples:d}))"
    )
    hashed = with_expressions(replicated, _lot=seeded_hash(seed, key, "resample"))
    weighted = with_expressions(
        hashed, _times=f"if(resample = 0, 1, {poisson_count('_lot')})"
    )
    measures = {
        "size": "sum(_times)",
        **{column: f"sum({column} * _times)" for column in sum_cols},
    }
    return weighted.groupBy(*group_cols, "resample").agg(*aliased_columns(**measures))
