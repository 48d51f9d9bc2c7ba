"""Exact deduplication using a 128-bit hash, verified by byte comparison. Runs entirely in the JVM."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    lag,
    lit,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from rollbook.llm.rows import (
    apply_decisions,
    column,
    coalesce_empty,
    row_key,
    get_shuffle_partitions,
)
from rollbook.operators.joins import bloom_prefilter
from rollbook.sources.workspace import stage

_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def content_hash(text: Column) -> Column:
    """Return the text's 16-byte MD5 digest. Collisions add comparisons but never cause a document to be dropped."""
    return unhex(md5(text))


def mark_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    hash_fn: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return every row with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Rows are grouped by byte-identical text, with null treated as empty. Exactly one row per group is ``kept``: the one
    with the smallest or largest ``doc_id``, according to ``keep``. A null ID is chosen only if all IDs in the group are
    null. Fully duplicated rows count towards ``group_size``. Empty input gives an empty result, and existing columns
    with the three output names are overwritten.

    Only texts with a duplicate hash are compared. To avoid skew, texts are compared within salt buckets first and then
    across buckets using one representative each, so no single task processes a whole large group.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ("text", *_DEDUP_COLUMNS)
    ]
    hashed_df = docs.select(
        "doc_id",
        struct(*map(column, passthrough_columns)).alias("carried"),
        coalesce_empty("text").cast("binary").alias("bytes"),
        hash_fn(coalesce_empty("text")).alias("hash"),
        pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(docs))).alias("salt"),
    )
    metadata_df = stage(hashed_df.drop("bytes"))
    # Downstream tables are smaller than the corpus, so cap their file count at max(input splits, cluster cores).
    num_partitions = max(
        len(metadata_df.inputFiles()), docs.sparkSession.sparkContext.defaultParallelism
    )
    bucket_counts_df = metadata_df.groupBy("hash", "salt").count()
    hash_counts_df = bucket_counts_df.withColumn(
        "count", F.sum("count").over(Window.partitionBy("hash"))
    )
    duplicate_hashes_df = stage(
        hash_counts_df.filter("count > 1").drop("count").coalesce(num_partitions)
    )
    unique_df = metadata_df.join(
        duplicate_hashes_df, ["hash", "salt"], "left_anti"
    ).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    candidates_df = bloom_prefilter(hashed_df, duplicate_hashes_df, ["hash"]).join(
        duplicate_hashes_df, ["hash", "salt"], "left_semi"
    )
    resolved_df = _resolve_hash_collisions(candidates_df, keep, num_partitions)
    unique_df, resolved_df = (
        df.select("carried.*", *_DEDUP_COLUMNS).coalesce(num_partitions)
        for df in (unique_df, resolved_df)
    )
    return unique_df.union(resolved_df)


def drop_copies(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Deduplicate by text, returning the rows that ``mark_duplicates`` keeps with all their original columns."""
    marked_df = mark_duplicates(
        docs.select("doc_id", "text", row_key(docs).alias("row_key")), keep
    )
    return apply_decisions(docs, marked_df.filter("kept").select("row_key"))


def _resolve_hash_collisions(
    candidates_df: DataFrame, keep: str, num_partitions: int
) -> DataFrame:
    """Mark duplicates among rows that share a hash. ``variant`` numbers the distinct texts per hash and salt."""
    agg_fn, sort_fn = (
        (F.min, asc_nulls_last) if keep == "smallest" else (F.max, desc_nulls_last)
    )
    bucket_window = Window.partitionBy("hash", "salt").orderBy(
        "bytes", sort_fn("doc_id")
    )
    members_df = stage(
        candidates_df.withColumn(
            "leads", ~col("bytes").eqNullSafe(lag("bytes").over(bucket_window))
        )
        .withColumn(
            "variant",
            count_if("leads").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("bytes", when(col("leads"), col("bytes")))
        .coalesce(num_partitions)
    )
    text_window = Window.partitionBy("hash", "bytes")
    groups_df = members_df.filter("leads").select(
        "hash",
        "salt",
        "variant",
        agg_fn("doc_id").over(text_window).alias("keep_id"),
        F.min(struct("salt", "variant")).over(text_window).alias("group"),
    )
    group_sizes_df = (
        members_df.groupBy("hash", "salt", "variant")
        .count()
        .join(groups_df, ["hash", "salt", "variant"])
    )
    group_sizes_df = group_sizes_df.withColumn(
        "group_size", F.sum("count").over(Window.partitionBy("hash", "group"))
    )
    marked_df = members_df.join(group_sizes_df, ["hash", "salt", "variant"])
    return marked_df.withColumn(
        "kept", col("leads") & col("doc_id").eqNullSafe(col("keep_id"))
    )
