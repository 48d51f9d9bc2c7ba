"""Five-stage pipeline that turns raw documents into a sharded training mixture.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from rollbook.llm import queries
from rollbook.llm.decontamination import remove_contaminated
from rollbook.llm.exact_dedup import content_hash
from rollbook.llm.language import filter_identified
from rollbook.llm.mixing import cyclic_weights, mix
from rollbook.llm.rows import coalesce_empty
from rollbook.llm.sharding import assign_shards
from rollbook.llm.simhash import drop_near_copies
from rollbook.queries.outputs import resolve_output_folder
from rollbook.sources.workspace import materialize_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose compression-based language ID is ambiguous."""
    return filter_identified(docs, queries.train_language_dictionaries(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest document id in each cluster of SimHash fingerprints."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in ``sf_dir``."""
    return remove_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their original id."""
    return mix(docs, cyclic_weights(queries.SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add shard, slot, size and checksum columns, keyed by content hash to co-locate identical texts."""
    sharded = assign_shards(
        docs, array(content_hash(coalesce_empty("text"))), queries.SHARDS
    )
    return queries.with_shard_invariant(
        sharded.withColumns(queries.shard_entry_columns())
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as a Parquet table named after it."""
    folder = resolve_output_folder(spark, out_dir, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = materialize_table(transform(spark, docs, sf_dir), folder, stage_name)
    return docs
