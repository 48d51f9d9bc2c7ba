"""Store a tokenized corpus as wavelet-matrix shards that support both document retrieval and token queries.

The corpus is one token stream: documents in ascending ``doc_id`` order, each followed by an end id. Folder layout:

- ``shards/``: one zstd-compressed Parquet file per shard. Its single row holds the shard's ``planes`` with their rank
  directories, its ``doc_ids``, and the ``offsets`` of the document boundaries.
- ``manifest/``: the start position of each shard in the stream. It is written last, so it also serves as the
  completion marker.
"""

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.batches import iter_batch_slices, from_byte_buffer, to_byte_buffer
from rollbook.llm.rows import coalesce_empty
from rollbook.llm.tokenizing import Encoder
from rollbook.llm.wavelet import BitPlane, WaveletMatrix
from rollbook.operators.ranking import with_running_total
from rollbook.sources import files

# Bytes of text per shard. A task needs about 20 times as much memory.
SHARD_BYTES = 6 << 20

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "serial": pa.int32(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int64()),
        "planes": pa.list_(pa.binary()),
    }
)
_MANIFEST_SCHEMA = "part int, serial int, first_token long"
_SHARD_KEY = ["part", "serial"]


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> "TokenShards":
    """Tokenize each full text and write the shards and manifest. The folder must not already contain them.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Null or empty text encodes to just the end id, and
    a text larger than ``shard_bytes`` gets its own shard. Null document ids sort first. Rows with duplicate ids are
    all written, ordered by a hash of their text. Other columns are ignored. Empty input produces a folder with
    no shards.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit in 32 unsigned bits")
    spark = docs_df.sparkSession
    # Python workers reuse broadcast values across tasks, which also preserves the encoder's piece cache.
    encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(to_byte_buffer(batch["text"])[1], shard_bytes)
        )
        for serial, rows in enumerate(chunks):
            shard = {
                "part": TaskContext.get().partitionId(),
                "serial": serial,
                **_build_shard(rows, encoder.value, end_id),
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts_df = docs_df.select(
        col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA)).write.option(
        "maxRecordsPerFile", 1
    ).parquet(files.child(folder, "shards"), compression="zstd")
    reader = TokenShards(spark, folder)
    offsets_df = with_running_total(
        reader.shards().select(*_SHARD_KEY, "n_tokens"),
        "n_tokens",
        _SHARD_KEY,
        slices="part",
    )
    offsets_df.selectExpr(*_SHARD_KEY, "before AS first_token").write.parquet(
        files.child(folder, "manifest")
    )
    return reader


class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are zero-based offsets in the global token stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def shards(self) -> DataFrame:
        """Read the stored shards, one row per shard."""
        return self._spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            files.child(self._folder, "shards")
        )

    def documents(self, **summaries: str) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32).

        ``summaries`` maps column names to SQL expressions over ``ids``. If given, they replace it to avoid shuffling it.
        """

        def decode_documents(shard: _Shard) -> list:
            id_bytes = shard.matrix.decode().astype("<u4").view(np.uint8)
            documents = from_byte_buffer(id_bytes, 4 * shard.offsets).cast(pa.binary())
            return [
                shard.doc_ids,
                shard.offsets[:-1],
                np.diff(shard.offsets),
                documents,
            ]

        docs_df = _map_shards(
            self.shards(),
            decode_documents,
            doc_id="long",
            start="long",
            n_tokens="long",
            ids="binary",
        )
        output_cols = [
            F.expr(expr).alias(name)
            for name, expr in (summaries or {"ids": "ids"}).items()
        ]
        return self._in_stream(
            docs_df.select(*_SHARD_KEY, "doc_id", "start", "n_tokens", *output_cols),
            "start",
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` using only rank queries."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> list:
            return [unique_ids, shard.matrix.count(unique_ids)]

        counts_df = _map_shards(self.shards(), count_tokens, token_id="long", n="long")
        return counts_df.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Find the ``position``, ``doc_id`` and ``doc_offset`` of every occurrence of a token using rank and select."""

        def find_occurrences(shard: _Shard) -> list:
            positions = shard.matrix.positions(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            return [
                positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.offsets[doc_indices],
            ]

        matches_df = _map_shards(
            self.shards(),
            find_occurrences,
            position="long",
            doc_id="long",
            doc_offset="long",
        )
        return self._in_stream(matches_df, "position")

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Look up the ``token_id`` at each distinct, in-range ``position`` using only rank queries."""
        positions_col = lit(sorted(set(positions))).cast("array<long>")
        in_shard = F.filter(
            positions_col,
            lambda pos: (pos - col("first_token")).between(0, col("n_tokens") - 1),
        )
        requests_df = (
            self._manifest()
            .join(self.shards().select(*_SHARD_KEY, "n_tokens"), _SHARD_KEY)
            .select(
                *_SHARD_KEY,
                transform(in_shard, lambda pos: pos - col("first_token")).alias(
                    "asked"
                ),
            )
            .where("size(asked) > 0")
        )
        # Collects at most one row per position. Predicate pushdown then skips the Parquet files of other partitions.
        positions_by_shard = {
            (row.part, row.serial): np.array(row.asked) for row in requests_df.collect()
        }

        def look_up_tokens(shard: _Shard) -> list:
            local_positions = positions_by_shard.get(shard.key, np.empty(0, np.int64))
            return [local_positions, shard.matrix.access(local_positions)]

        shards_df = self.shards().where(
            col("part").isin([part for part, _ in positions_by_shard])
        )
        return self._in_stream(
            _map_shards(shards_df, look_up_tokens, position="long", token_id="long"),
            "position",
        )

    def _manifest(self) -> DataFrame:
        return self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            files.child(self._folder, "manifest")
        )

    def _in_stream(self, df: DataFrame, column: str) -> DataFrame:
        """Convert a column of shard-local positions to global stream positions."""
        joined_df = df.join(self._manifest(), _SHARD_KEY)
        return joined_df.withColumn(column, col(column) + col("first_token")).drop(
            *_SHARD_KEY, "first_token"
        )


class _Shard:
    def __init__(self, row: pa.StructScalar):
        self.key = tuple(row[name].as_py() for name in _SHARD_KEY)
        self.doc_ids = row["doc_ids"].values
        self.offsets = row["offsets"].values.to_numpy()
        self.matrix = WaveletMatrix(
            [BitPlane(data, row["n_tokens"].as_py()) for data in row["planes"].as_py()]
        )


def _build_shard(batch: pa.RecordBatch, encoder: Encoder, end_id: int) -> dict:
    ids, offsets = encoder.encode(batch["text"])
    # Release Arrow's pooled scratch memory, which NumPy could not otherwise use to build the bit planes.
    pa.default_memory_pool().release_unused()
    ids = np.insert(
        ids.astype(np.min_scalar_type(ids.max(initial=end_id))), offsets[1:], end_id
    )
    return {
        "n_tokens": len(ids),
        "doc_ids": batch["doc_id"].to_pylist(),
        "offsets": offsets + np.arange(len(offsets)),
        "planes": [plane.data for plane in WaveletMatrix.build(ids).planes],
    }


def _map_shards(
    shards_df: DataFrame, func: Callable[[_Shard], list], **columns: str
) -> DataFrame:
    """Apply ``func`` to each shard and return the shard key followed by its output columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            _Shard(row) for batch in batches for row in batch.to_struct_array()
        ):
            value_arrays = func(shard)
            key_arrays = [
                np.full(len(value_arrays[0]), key_value, np.int32)
                for key_value in shard.key
            ]
            yield pa.record_batch(
                [*key_arrays, *value_arrays], names=[*_SHARD_KEY, *columns]
            )

    column_types = {**dict.fromkeys(_SHARD_KEY, "int"), **columns}
    return shards_df.mapInArrow(
        map_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )
