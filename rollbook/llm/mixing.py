"""Mix sources to target weights with word-level precision, without splitting documents.

Each source's target is met by full epochs plus a remainder. Documents are counted by exact length, a bounded knapsack
determines how many of each length fill the remainder, and seeded sampling selects the documents.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.rows import (
    apply_decisions,
    hash_range_bucket,
    coalesce_empty,
    row_key,
)
from rollbook.llm.subset_sum import sample_to_budget
from rollbook.operators.joins import null_safe_join
from rollbook.operators.ranking import PRECEDING_ROWS_FRAME, with_row_number, over
from rollbook.sources.workspace import stage

MAX_EPOCHS = 3

# Takes a DataFrame with one row per ``source`` and adds a non-negative ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each weight by source name."""
    weight = coalesce(
        *(
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ),
        lit(default),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    weight = lit([float(value) for value in weights])[
        (col("position") - 1) % len(weights)
    ]
    return (
        lambda sources: with_row_number(sources, ["source NULLS LAST"])
        .withColumn("weight", weight)
        .drop("position")
    )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(coalesce_empty("text"), lit(r"[^\x20\x09-\x0D]+"))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``row_key`` for each row of ``docs``.

    A budget of ``share`` times the total size is split across sources by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources. Sizes are word counts
    unless ``size`` provides another measure, such as a column of token counts.

    A null source is treated as its own source, and a null or negative size as 0. A document of size 0 gets one copy per
    full epoch of its source. Rows with null ids and duplicate rows are treated as regular documents. Columns other than
    ``doc_id``, ``text`` and ``source`` only break ties in sampling. Empty input produces an empty plan. The plan is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    doc_sizes = stage(
        docs.select(
            col("source").cast("string"),
            size.alias("size"),
            row_key(docs).alias("row_key"),
        )
        .withColumn(
            "draw", xxhash64(lit(seed), coalesce("row_key.doc_id", "row_key.content"))
        )
        .withColumn("slice", expr(hash_range_bucket(docs)))
    )
    buckets = stage(doc_sizes.groupBy("source", "size", "slice").count())
    length_counts = buckets.groupBy("source", "size").agg(F.sum("count").alias("count"))
    sources = stage(
        weighting(
            stage(
                buckets.groupBy("source").agg(expr("sum(size * count) AS source_size"))
            )
        )
    )
    quotas = _compute_quotas(
        null_safe_join(
            length_counts, _with_source_targets(sources, share, max_epochs), ["source"]
        ),
        seed,
    )

    # A single (source, size) key may hold a third of the rows, so fill its quota bucket by bucket to avoid skew.
    preceding_window = over(["source", "size"], ["slice"], PRECEDING_ROWS_FRAME)
    buckets = buckets.selectExpr(
        "*", f"coalesce(sum(count) {preceding_window}, 0) AS before"
    )
    bucket_key = struct("source", "size", "slice").alias("part")
    bucket_quotas = null_safe_join(buckets, quotas, ["source", "size"]).select(
        bucket_key, "source_size", "target", "passes", expr("extra - before AS extra")
    )
    is_sampled = f"row_number() {over(['part'], ['draw', 'row_key'])} <= extra"
    return (
        doc_sizes.select(bucket_key, "size", "draw", "row_key")
        .join(bucket_quotas, "part")
        .selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            f"passes + int({is_sampled}) AS copies",
            "row_key",
        )
    )


def mix(docs: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Return the mixed dataset: each row, unchanged, repeated as often as ``plan_mix`` specifies for these options."""
    sampled_keys = plan_mix(docs, weighting, **options).select(
        explode(array_repeat("row_key", col("copies")))
    )
    return apply_decisions(docs, sampled_keys.toDF("row_key"))


def _with_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit weight until no new source is capped."""
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_epochs
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        totals = sources.agg(
            count_if(is_capped).alias("capped"),
            (
                F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("open_words"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
            F.min(weight).alias("least_weight"),
        ).first()
        if (totals.least_weight or 0) < 0:
            raise ValueError("Weights must not be negative")
        if totals.capped == prev_capped_count or not totals.open_weight:
            return sources.select(
                "source",
                "source_size",
                least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = max(words_per_weight, totals.open_words / totals.open_weight)
        prev_capped_count = totals.capped


def _compute_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Compute the full epochs (``passes``) and additional documents to sample (``extra``) per source and size.

    Each task receives the distinct lengths of one source, of which there are at most sqrt(2 * total words).
    """

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source = table.slice(0, 1).to_pylist()[0]
        sizes = table["size"].to_numpy()
        counts = table["count"].to_numpy()
        epochs, budget = divmod(round(source["target"]), source["source_size"] or 1)
        extra = np.zeros_like(counts)
        non_empty = sizes > 0
        extra[non_empty] = sample_to_budget(
            sizes[non_empty],
            counts[non_empty],
            budget,
            np.random.default_rng(source["seed"]),
        )
        quotas = table.drop_columns(["count", "seed"]).append_column(
            "extra", pa.array(extra)
        )
        return quotas.append_column(
            "passes", pa.array(np.full(len(table), epochs, np.int32))
        )

    seeded = length_counts.withColumn(
        "seed", shiftrightunsigned(xxhash64(lit(seed), "source"), 1)
    )
    schema = "source string, size long, source_size long, target double, extra long, passes int"
    return seeded.groupBy("source").applyInArrow(compute_source_quotas, schema)
