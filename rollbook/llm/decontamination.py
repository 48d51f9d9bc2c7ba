"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every suffix of
every benchmark item. This finds the longest exact matches and all their occurrences without shuffling the documents.

Texts are tokenized into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased. Token IDs come
from the benchmark vocabulary rather than a hash, so every match is exact.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    arrow_udf,
    col,
    collect_set,
    exists,
    expr,
    flatten,
    greatest,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.batches import (
    iter_batch_slices,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
)
from rollbook.llm.rows import apply_decisions, coalesce_empty, row_key
from rollbook.llm.suffix_array import SEPARATOR, SuffixArray
from rollbook.operators.ranking import with_running_total
from rollbook.sources.workspace import stage

# Document bytes per suffix array and benchmark bytes per broadcast. A task needs about 25 times their sum in
# memory. Neither setting affects the result.
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

# Translation table that lowercases word bytes and maps delimiters to 0.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()
_MATCH_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64())])
_CONTAMINATION_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("matches", pa.list_(_MATCH_TYPE)),
    ]
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items``, a table of ``item_id`` and ``text``.

    A match is at least ``window`` consecutive words of an item, or the whole of a shorter item. The following columns
    are added, overwriting any of the same name:

    - ``n_words`` and ``n_hit``: the document's word count and the number of words covered by a match;
    - ``matches``: the ``start`` (zero-based word offset) and ``length`` of each match not nested in another;
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings.

    Null and empty texts have no words, so they never match on either side. An item with a null ID is matched but not
    listed. Each row of ``docs`` is evaluated independently, regardless of its ID. An empty benchmark gives no matches.
    A benchmark larger than ``block_bytes`` is split into blocks, each requiring one scan of the documents.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = _split_benchmark(items, block_bytes)
    if len(blocks) == 1:
        return docs.withColumns(
            _build_report_columns(
                _contamination_column(_broadcast(blocks[0]), window, shard_bytes)
            )
        )

    join_key = row_key(docs).alias("row_key")
    block_results_df = _search_blocks(
        blocks,
        lambda block: docs.select(
            join_key, _contamination_column(block, window, shard_bytes)
        ),
    )
    block_results_df = block_results_df.toDF("row_key", "found")
    merged_df = block_results_df.groupBy("row_key").agg(
        struct(
            F.max("found.n_words").alias("n_words"),
            *(
                flatten(collect_set(f"found.{name}")).alias(name)
                for name in ("item_ids", "matches")
            ),
        ).alias("found")
    )
    contamination = col("found").withField(
        "matches", _drop_nested_matches(col("found.matches"))
    )
    reports_df = (
        merged_df.withColumn("found", contamination)
        .withColumns(_build_report_columns(col("found")))
        .drop("found")
    )
    return apply_decisions(docs, docs.select(join_key).join(reports_df, "row_key"))


def remove_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, and return the rest unchanged."""
    annotated_df = find_contamination(
        docs.select("doc_id", "text", struct("*").alias("document")), items, window
    )
    return annotated_df.where("n_hit = 0").select("document.*")


def find_longest_matches(
    docs: DataFrame,
    items: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the longest exact match in any document, and its location, for each suffix of each item.

    The columns are ``item_id`` (as a string), ``item_start``, ``length``, ``doc_id`` and ``doc_start``. Lengths and
    zero-based offsets are measured in words. Suffixes whose first word appears in no document are omitted. If a match
    occurs more than once, an arbitrary occurrence is returned.
    """
    texts_df = docs.select(
        col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )

    def search_block(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            benchmark = _Benchmark(block.value)
            for batch in batches:
                for shard in iter_batch_slices(
                    to_byte_buffer(batch["text"])[1], shard_bytes
                ):
                    yield _find_longest_in_shard(batch[shard], benchmark)

        return texts_df.mapInArrow(
            search_partition,
            "item_id string, item_start long, length long, doc_id long, doc_start long",
        )

    matches_df = _search_blocks(
        _split_benchmark(items, block_bytes),
        lambda block: _select_longest_matches(search_block(block)),
    )
    return _select_longest_matches(matches_df)


class _TokenizedTexts:
    """Texts encoded as one token ID sequence. A separator ends each text and replaces each out-of-vocabulary word."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None = None):
        data, offsets = to_byte_buffer(texts)
        data = np.insert(
            np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8), offsets, 0
        )
        in_word = data != 0
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        words = from_byte_buffer(
            data[in_word],
            lengths_to_offsets(word_boundaries[1::2] - word_boundaries[::2]),
        )
        first_word_indices = np.searchsorted(
            word_boundaries[::2], offsets + np.arange(len(offsets))
        )

        self.vocabulary = words.unique() if vocabulary is None else vocabulary
        token_ids = (
            pc.index_in(words, self.vocabulary).fill_null(SEPARATOR - 1).to_numpy() + 1
        )
        self.sequence = np.insert(token_ids, first_word_indices[1:], SEPARATOR)
        self.counts = np.diff(first_word_indices)
        self.offsets = lengths_to_offsets(self.counts + 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each sequence position to a text index and an offset within that text."""
        text_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return text_indices, positions - self.offsets[text_indices]


class _Benchmark(_TokenizedTexts):
    def __init__(self, items: pa.Table):
        super().__init__(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()

    def least_lengths(self, window: int) -> np.ndarray:
        """Return the minimum match length, in words, for each suffix."""
        min_lengths = np.full(len(self.sequence), window)
        min_lengths[self.offsets[:-1]] = np.minimum(window, self.counts)
        return min_lengths


def _split_benchmark(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks, each of which may exceed ``block_bytes`` by less than one item."""
    items = items.select(
        col("item_id").cast("string"), coalesce_empty("text").alias("text")
    )
    size_expr = "octet_length(text) + coalesce(octet_length(item_id), 0) + 8L"
    if (items.selectExpr(f"sum({size_expr})").first()[0] or 0) <= block_bytes:
        return [items]
    blocks_df = with_running_total(items, size_expr, ["item_id", "xxhash64(text)"])
    blocks_df = stage(
        blocks_df.selectExpr("item_id", "text", f"before DIV {block_bytes:d} AS block")
    )
    return [
        blocks_df.where(col("block") == row.block)
        for row in blocks_df.select("block").distinct().collect()
    ]


def _broadcast(block: DataFrame) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(block.toArrow())


def _search_blocks(
    blocks: list[DataFrame], search_fn: Callable[[Broadcast], DataFrame]
) -> DataFrame:
    """Run ``search_fn`` on each broadcast block and union the results. Executors hold one block at a time."""
    results = []
    for block in blocks:
        broadcast = _broadcast(block)
        results.append(stage(search_fn(broadcast)))
        broadcast.destroy()
    return reduce(DataFrame.union, results)


def _contamination_column(block: Broadcast, window: int, shard_bytes: int) -> Column:
    @arrow_udf(from_arrow_type(_CONTAMINATION_TYPE))
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = _Benchmark(block.value)
        min_lengths = benchmark.least_lengths(window)
        for texts in batches:
            shards = iter_batch_slices(to_byte_buffer(texts)[1], shard_bytes)
            yield pa.array(
                [
                    row
                    for shard in shards
                    for row in _search_shard(texts[shard], benchmark, min_lengths)
                ],
                _CONTAMINATION_TYPE,
            )

    return search_shards(coalesce_empty("text"))


def _search_shard(
    texts: pa.Array, benchmark: _Benchmark, min_lengths: np.ndarray
) -> list[tuple]:
    shard = _TokenizedTexts(texts, benchmark.vocabulary)
    suffix_array = SuffixArray(shard.sequence)
    match_lengths = np.zeros(len(suffix_array.starts), np.int64)
    item_ids_by_range = defaultdict(set)
    for length, suffixes, low, high, narrows in suffix_array.search(benchmark.sequence):
        at_min_length = min_lengths[suffixes] == length
        item_ids = benchmark.item_ids.take(
            benchmark.locate(suffixes[at_min_length])[0]
        ).to_pylist()
        for ranks, item_id in zip(
            zip(low[at_min_length].tolist(), high[at_min_length].tolist()), item_ids
        ):
            item_ids_by_range[ranks].add(item_id)
        # Identical n-grams share a suffix array range, so each range is processed once even if many items repeat it.
        at_match_end = narrows & (min_lengths[suffixes] <= length)
        for range_start, range_stop in set(
            zip(low[at_match_end].tolist(), high[at_match_end].tolist())
        ):
            match_lengths[range_start:range_stop] = length

    item_ids_by_doc = defaultdict(set)
    matches_by_doc = defaultdict(list)
    for (range_start, range_stop), item_ids in item_ids_by_range.items():
        for doc_index in set(
            shard.locate(suffix_array.starts[range_start:range_stop])[0].tolist()
        ):
            item_ids_by_doc[doc_index] |= item_ids - {None}

    ranks = np.flatnonzero(match_lengths)
    ranks = ranks[np.argsort(suffix_array.starts[ranks])]
    running_max_end = np.maximum.accumulate(
        suffix_array.starts[ranks] + match_lengths[ranks]
    )
    ranks = ranks[np.diff(running_max_end, prepend=0) > 0]
    for doc_index, start, length in np.column_stack(
        [*shard.locate(suffix_array.starts[ranks]), match_lengths[ranks]]
    ).tolist():
        matches_by_doc[doc_index].append((start, length))
    return [
        (word_count, list(item_ids_by_doc[doc_index]), matches_by_doc[doc_index])
        for doc_index, word_count in enumerate(shard.counts.tolist())
    ]


def _build_report_columns(contamination: Column) -> dict[str, Column]:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        stop = match.start + match["length"]
        return struct(
            (acc.hit + stop - greatest(acc.stop, match.start)).alias("hit"),
            stop.alias("stop"),
        )

    initial_value = expr("named_struct('hit', 0L, 'stop', 0L)")
    return {
        "n_words": contamination["n_words"],
        "n_hit": aggregate(
            contamination["matches"], initial_value, accumulate_coverage
        )["hit"],
        "matches": contamination["matches"],
        "item_ids": array_sort(array_distinct(contamination["item_ids"])),
    }


def _drop_nested_matches(matches: Column) -> Column:
    """Drop matches contained in another match, then deduplicate and sort the rest."""

    def contains(outer: Column, inner: Column) -> Column:
        covers_end = outer.start + outer["length"] >= inner.start + inner["length"]
        return (outer != inner) & (outer.start <= inner.start) & covers_end

    maximal_matches = F.filter(
        matches, lambda match: ~exists(matches, lambda other: contains(other, match))
    )
    return array_sort(array_distinct(maximal_matches))


def _find_longest_in_shard(
    docs: pa.RecordBatch, benchmark: _Benchmark
) -> pa.RecordBatch:
    shard = _TokenizedTexts(docs["text"], benchmark.vocabulary)
    suffix_array = SuffixArray(shard.sequence)
    lengths, positions = np.zeros((2, len(benchmark.sequence)), np.int64)
    for matches in suffix_array.search(benchmark.sequence):
        lengths[matches.suffixes], positions[matches.suffixes] = (
            matches.length,
            suffix_array.starts[matches.low],
        )
    suffixes = np.flatnonzero(lengths)
    (item_indices, item_starts), (doc_indices, doc_starts) = benchmark.locate(
        suffixes
    ), shard.locate(positions[suffixes])
    return pa.record_batch(
        [
            benchmark.item_ids.take(item_indices),
            item_starts,
            lengths[suffixes],
            docs["doc_id"].take(doc_indices),
            doc_starts,
        ],
        names=["item_id", "item_start", "length", "doc_id", "doc_start"],
    )


def _select_longest_matches(matches_df: DataFrame) -> DataFrame:
    longest_match = F.max(struct("length", "doc_id", "doc_start")).alias("best")
    return (
        matches_df.groupBy("item_id", "item_start")
        .agg(longest_match)
        .select("item_id", "item_start", "best.*")
    )
