"""Near-duplicate detection using SimHash fingerprints, joined on a grid of per-segment bit counts.

Each fingerprint is split into 32 two-bit segments, whose bit counts form a 32-dimensional point. Flipping a bit moves
the point by one unit, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. Points at most d apart differ on at most d axes. So, with the axes divided into b bands, they share
a unit cell in at least one of the grids spanned by b - d bands. Points within a cell are range-joined by Manhattan
distance, and the candidate pairs are verified against the fingerprints. There are no false negatives.

Wider segments would give fewer axes, but their counts concentrate around the mean and occupy only a few cells.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, coalesce, col, count, lit
from xxhash import xxh64_intdigest

from rollbook.llm.rows import apply_decisions, coalesce_empty, row_key
from rollbook.operators.components import connected_components
from rollbook.operators.joins import collect_hot_keys, lookup_join, spread_lookup
from rollbook.operators.ranking import first_row_per_group
from rollbook.sources.workspace import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Cells with more points are split into blocks of this size, and each pair of blocks is joined in its own task.
TILE_POINTS = 2048

_SEGMENTS = 32
# The probability that a segment has the same bit count in two unrelated fingerprints, and the target points per cell.
_SAME_COUNT = 3 / 8
_TARGET_CELL_POINTS = 256
_SHINGLE_BATCH_SIZE = 1 << 16
# A segment's count of 0, 1 or 2 is unary-encoded as 00, 01 or 11, so that a point fits in one long and the
# Manhattan distance between two points is the popcount of their XOR.
_LOW_BITS = f"{int('01' * _SEGMENTS, 2)}L"
_POINT = (
    f"((fingerprint | shiftrightunsigned(fingerprint, 1)) & {_LOW_BITS})"
    f" | shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & {_LOW_BITS}, 1)"
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row of ``docs``.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null texts and texts with no words get fingerprint 0, which is matched like
    any other. Duplicate rows are preserved. Null ids are ignored when choosing ``component_id``, so it is null if all
    ids in the component are null. Other columns are not read, and empty input produces an empty result.
    """
    fingerprints = stage(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id")
    )
    components = stage(_with_components(distinct, max_distance))
    min_ids = components.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    component_ids = spread_lookup(
        components.drop("least_id"), min_ids, "component", spread_by="fingerprint"
    )
    clustered = spread_lookup(
        fingerprints,
        stage(component_ids.drop("component")),
        "fingerprint",
        spread_by="doc_id",
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per cluster as defined by ``cluster_near_duplicates``.

    Rows are deduplicated by fingerprint first, so cluster ids never need to be joined back to the other rows.
    """
    order_by = ["doc_id NULLS LAST", "row_key"]
    keyed = docs.select("doc_id", "text", row_key(docs).alias("row_key"))
    distinct = first_row_per_group(
        with_fingerprints(keyed, shingle_words).drop("text"), ["fingerprint"], order_by
    )
    representatives = first_row_per_group(
        _with_components(distinct, max_distance), ["component"], order_by
    )
    return apply_decisions(docs, representatives.select("row_key"))


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each document's full text."""

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = (compute_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return docs.withColumn(
        "fingerprint", compute_fingerprints(coalesce_empty("text").cast("binary"))
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in the XXH64 of more than half of the text's shingles, duplicates included.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > shingle_count), "little")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return edges (``one``, ``other``) that span the near-duplicate components of distinct ``fingerprint`` values.

    Each task reduces its verified pairs to a spanning forest, so a large cluster never emits all of its pairs.
    """
    grids = ", ".join(
        f"point & {mask}L" for mask in grid_masks(fingerprints.count(), max_distance)
    )
    cells = (
        fingerprints.selectExpr("fingerprint", f"{_POINT} AS point")
        .selectExpr("fingerprint", f"posexplode(array({grids})) AS (grid, place)")
        .selectExpr("fingerprint", "xxhash64(grid, place) AS cell")
    )
    tiles = (
        _split_skewed_cells(cells, tile_points)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_tile(batches):
            yield pa.record_batch(
                list(_range_join(*columns, max_distance)), names=["one", "other"]
            )

    return tiles.selectExpr("tile", f"{_POINT} AS point", "fingerprint").mapInArrow(
        join_tiles, "one long, other long"
    )


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return a signed bitmask of each grid's axes. Larger inputs use more, finer grids but find the same matches."""
    if not 0 <= max_distance <= 8:
        raise ValueError(
            "max_distance must be from 0 to 8; beyond that, unrelated texts start to link"
        )
    num_bands = max_distance + 2
    while num_bands < 2 * max_distance + 2 and (
        num_points * _SAME_COUNT ** (_SEGMENTS * (1 - max_distance / num_bands))
        > _TARGET_CELL_POINTS
    ):
        num_bands += 1
    band_masks = [
        sum(0b11 << 2 * segment for segment in range(band, _SEGMENTS, num_bands))
        for band in range(num_bands)
    ]
    masks = np.fromiter(
        map(sum, combinations(band_masks, num_bands - max_distance)),
        np.uint64,
        math.comb(num_bands, max_distance),
    )
    return masks.view(np.int64).tolist()


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component``, the component's smallest fingerprint, to a DataFrame with one row per ``fingerprint``."""
    fingerprints = stage(fingerprints)
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    joined = fingerprints.join(components, "fingerprint", "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _split_skewed_cells(cells: DataFrame, tile_points: int) -> DataFrame:
    """Assign each point a ``tile``: its cell or, for a skewed cell, every pair of blocks that includes its own."""
    skewed_cells = stage(
        cells.groupBy("cell")
        .agg(count("*").alias("size"))
        .filter(col("size") > tile_points)
    )
    with_sizes = lookup_join(
        cells,
        skewed_cells,
        ["cell"],
        "left",
        hot=[row.cell for row in collect_hot_keys(skewed_cells)],
    )
    with_block_counts = with_sizes.withColumn(
        "parts", ceil(coalesce("size", lit(1)) / tile_points)
    )
    block_pairs = with_block_counts.selectExpr(
        "fingerprint",
        "cell",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0, parts - 1)) AS partner",
    )
    return block_pairs.selectExpr(
        "xxhash64(cell, least(own, partner), greatest(own, partner)) AS tile",
        "fingerprint",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield column arrays, rebatched so that no tile is split. Input must be sorted by its first column, the tile."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack([pending, [values.to_numpy() for values in batch.columns]])
        complete, pending = np.hsplit(
            columns, np.searchsorted(columns[0], columns[0, -1:])
        )
        yield complete
    yield pending


def _range_join(
    tiles: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return matched fingerprints and their union-find roots. Vectorised across tiles, one row offset at a time."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    points = points.view(np.uint64)
    fingerprints = fingerprints.view(np.uint64)
    roots = np.arange(len(distinct))
    remaining_in_tile = (
        np.searchsorted(tiles, tiles, side="right") - np.arange(len(tiles)) - 1
    )
    left = np.flatnonzero(remaining_in_tile)
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        candidates = left.compress(
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        )
        verified = candidates.compress(
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        )
        roots = _union_trees(roots, nodes[verified], nodes[verified + offset])
        left = left.compress(remaining_in_tile[left] > offset)
    has_parent = roots != np.arange(len(roots))
    return distinct[has_parent], distinct[roots[has_parent]]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each pair of nodes. Paths are fully compressed on both input and output."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
