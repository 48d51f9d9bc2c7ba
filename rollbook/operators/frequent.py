"""Frequent key (heavy hitter) detection."""

from pyspark.sql import DataFrame

from rollbook.functions.codes import is_in
from rollbook.functions.columns import aliased_columns
from rollbook.operators.ranking import over
from rollbook.operators.reshape import with_expressions, project


def find_frequent_keys(df: DataFrame, key: str, one_in_n: int) -> DataFrame:
    """Return the integer keys that account for at least ``1 / one_in_n`` of the rows with a non-null key.

    Each key comes with exact ``key_rows`` and ``table_rows`` counts. The first pass uses a fixed number of
    counters per task and has no false negatives (Karp, Shenker and Papadimitriou, 2003). The second pass
    counts those candidates. Neither pass shuffles the long tail of rare keys.
    """
    keys = df.select(key).filter(f"{key} IS NOT NULL")
    candidates = keys.freqItems([key], support=0.5 / one_in_n).first()[0]
    key_counts = (
        project(keys, **{key: f"if({is_in(key, candidates)}, {key}, NULL)"})
        .groupBy(key)
        .agg(*aliased_columns(key_rows="count(*)"))
    )
    counts_with_total = with_expressions(
        key_counts, table_rows=f"sum(key_rows) {over([])}"
    )
    return counts_with_total.filter(
        f"{key} IS NOT NULL AND key_rows * {one_in_n:d} >= table_rows"
    )
