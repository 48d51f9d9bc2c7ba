"""Tests for SimHash fingerprints and near-duplicate clustering against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from rollbook.llm import queries
from rollbook.llm.simhash import (
    drop_near_copies,
    compute_simhash,
    grid_masks,
    cluster_near_duplicates,
    find_spanning_edges,
)
from rollbook.operators import joins
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a B\x0bc",
        "É É\u00a0é x\x1fy z",
        "a b c d e",
        make_random_text(1, 70_000),
    ],
    ids=len,
)
def test_simhash_matches_reference(text):
    assert compute_simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("points", [10, 10**8, 10**12])
def test_any_four_segments_are_excluded_by_at_least_one_grid_mask(points):
    masks = np.array(grid_masks(points, 4)).view(np.uint64)
    for segments in combinations(range(32), 4):
        assert not (masks & sum(3 << 2 * segment for segment in segments)).all()


@pytest.mark.parametrize(("limit", "tile_points"), [(4, 2048), (4, 40), (2, 2048)])
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, configured, monkeypatch, limit, tile_points
):
    monkeypatch.setattr(joins, "HOT_ROWS", 100)
    rng = random.Random(limit)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    values = centres + [
        flip_random_bits(centre, num_bits)
        for centre in centres
        for num_bits in (limit, limit + 1)
    ]
    # Swapping bits within a segment preserves its popcount, so only the exact Hamming distance check distinguishes these.
    values += [int("01" * 32, 2), int("10" * 3 + "01" * 29, 2)]
    values += [flip_random_bits(centres[2], rng.randint(1, 6)) for _ in range(400)]
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()

    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges = find_spanning_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
            limit,
            tile_points,
        ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints,
        find_near_duplicate_pairs(dict(zip(fingerprints, fingerprints)), limit),
    )


def test_handles_edge_case_documents(spark):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    assert_same_rows(
        cluster_near_duplicates(docs).drop("fingerprint").collect(),
        zip(
            (row[0] for row in make_edge_case_documents()),
            [1, 1, 1, 2, None, 3, 3, 3, 3, 6, -(2**63)],
        ),
    )
    deduplicated_df = drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [row[:4] for row in deduplicated_df.collect()],
        [make_edge_case_documents()[index] for index in (0, 3, 4, 6, 9, 10)],
    )
    assert cluster_near_duplicates(create_df(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(
        queries.find_near_duplicates(spark, sample_dir).collect(), expected
    )


def test_sample_deduplication_keeps_min_doc_id_per_component(
    spark, sample_dir, written_plans
):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    deduplicated_rows = drop_near_copies(
        queries.read_table(spark, sample_dir, "documents")
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        set(
            reference_connected_components(
                fingerprints, find_near_duplicate_pairs(fingerprints)
            ).values()
        )
    )
    # Identical fingerprints are deduplicated map-side before the shuffle, so heavy duplication does not cause skew.
    assert re.search(
        r"Exchange hashpartitioning\(fingerprint.*\n.*WindowGroupLimit .* 1, Partial",
        written_plans[0],
    )
