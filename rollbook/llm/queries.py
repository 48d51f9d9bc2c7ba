"""Queries that apply each operator to a full table in a data directory and return a compact result per row.

A data directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet. Where a query can be
expressed in DuckDB SQL, the equivalent SQL is defined next to it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from rollbook.llm.decontamination import find_contamination
from rollbook.llm.exact_dedup import content_hash, mark_duplicates
from rollbook.llm.html_text import extract_main_text
from rollbook.llm.language import identify_languages, train_dictionaries
from rollbook.llm.mixing import cyclic_weights, plan_mix
from rollbook.llm.quality import fit_quality_model, score_quality
from rollbook.llm.rows import coalesce_empty
from rollbook.llm.sharding import assign_shards
from rollbook.llm.simhash import cluster_near_duplicates
from rollbook.llm.text_statistics import with_statistics
from rollbook.llm.token_shards import write_token_shards
from rollbook.llm.warc import GAP, read_archives, write_archives
from rollbook.queries.outputs import resolve_output_folder
from rollbook.sources import files
from rollbook.sources.workspace import stage, materialize_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 40
# Held-out test folds, as (fold index, number of folds).
LANGUAGE_TEST_FOLD = (2, 4)
QUALITY_TEST_FOLD = (0, 5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_language_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Train language dictionaries on the labels of three quarters of the documents, holding out the rest."""
    return train_dictionaries(docs.filter(~in_fold(*LANGUAGE_TEST_FOLD)))


def shard_entry_columns() -> dict[str, Column]:
    """Return a sharded document's metadata columns: its ``size``, including a 16-byte frame, and its text's CRC-32."""
    text = coalesce_empty("text")
    return {"size": octet_length(text).cast("long") + 16, "text_crc32": crc32(text)}


def with_shard_invariant(sharded: DataFrame) -> DataFrame:
    """Record the sharding invariant in ``law``. Shards are balanced by row count, so adding one needs a full reshard."""
    return sharded.withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM worded WHERE side = 'item' AND len(words) > 0
), passages AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words) WHERE side = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id WHERE side = 'document'
"""


def compute_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarise the matching items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def tokenize_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to shards, then read back each document's location, length and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    shard_dir = files.child(resolve_output_folder(spark, out_dir, "tokens"), "tokens")
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"), shard_dir, tokenizer_path, END_ID
    )
    return shards.documents(ids_crc32="crc32(ids)")


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its margin, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_dictionaries(docs))
    return predictions.select(
        "doc_id",
        in_fold(*LANGUAGE_TEST_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original FROM pages)
"""


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return the record metadata.

    The materialised ``index`` table stores the location of every record and of any quarantined gap.
    """
    archive_dir = files.child(
        resolve_output_folder(spark, out_dir, "archives"), "archives"
    )
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = materialize_table(
        read_archives(spark, files.escape_glob(archive_dir)).drop("payload"),
        archive_dir,
        "index",
    )
    records = index.filter(col("record_type") != GAP)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts where possible."""
    docs = read_table(spark, data_dir, "documents").withColumns(shard_entry_columns())
    entries = stage(
        docs.select(
            "doc_id",
            *shard_entry_columns(),
            content_hash(coalesce_empty("text")).alias("hash"),
        )
    )
    sharded = with_shard_invariant(assign_shards(entries, array("hash"), SHARDS))
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels of four fifths of them."""
    doc_stats = stage(
        with_statistics(read_table(spark, data_dir, "documents")).select(
            "doc_id", "statistics"
        )
    )
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_TEST_FOLD))
    model = fit_quality_model(
        doc_stats.join(labels.selectExpr("doc_id", "quality AS label"), "doc_id")
    )
    scored = score_quality(doc_stats, model)
    return scored.select(
        "doc_id", in_fold(*QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    flagged = mark_duplicates(
        docs.select(
            "doc_id", "text", sha2(coalesce_empty("text"), 256).alias("text_sha256")
        ),
        "largest",
    )
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
