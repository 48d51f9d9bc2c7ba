"""Tests that sharding co-locates linked documents while keeping shards balanced."""

import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, split, when

from rollbook.llm import queries
from rollbook.llm.sharding import assign_shards, compute_move_quotas
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda order: tuple(order[:2])),
        st.integers(1, 30),
    ),
    st.lists(st.integers(0, 20), min_size=4, max_size=4),
)
def test_move_quotas_fill_spare_capacity_without_exceeding_it(
    requested_moves, spare_capacity
):
    quotas = compute_move_quotas(requested_moves, spare_capacity)
    assert all(0 <= quotas[flow] <= count for flow, count in requested_moves.items())
    for shard, free_slots in enumerate(spare_capacity):
        inbound = [flow for flow in requested_moves if flow[1] == shard]
        swaps = sum(
            min(requested_moves[flow], requested_moves.get(flow[::-1], 0))
            for flow in inbound
        )
        assert sum(quotas[flow] for flow in inbound) == min(
            sum(requested_moves[flow] for flow in inbound), swaps + free_slots
        )


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(400)
        for _ in range(4)
    ]
    keys_by_node = defaultdict(list)
    for edge_id, edge in enumerate(edges):
        for node in edge:
            keys_by_node[node].append(str(edge_id))
    docs = create_df(
        spark, [(node, " ".join(keys)) for node, keys in keys_by_node.items()]
    )

    def count_cut_edges(rounds):
        rows = collect_by_key(
            assign_shards(docs, split("text", " "), 4, rounds), "doc_id"
        )
        assert_balanced_and_contiguous(rows.values(), 4)
        return sum(rows[src]["shard"] != rows[dst]["shard"] for src, dst in edges)

    assert count_cut_edges(8) < 0.5 * count_cut_edges(0)


def test_hot_key_spans_few_shards_and_assignment_is_deterministic(spark, configured):
    docs = create_df(
        spark,
        [
            (doc_id, "hot" if doc_id % 3 == 0 else str(doc_id % 700))
            for doc_id in range(903)
        ],
    )
    rows = assign_shards(docs, array("text"), 10).collect()
    assert_balanced_and_contiguous(rows, 10)
    hot_key_counts = Counter(row.shard for row in rows if row.text == "hot")
    assert sum(count for _, count in hot_key_counts.most_common(5)) == 301
    with configured({"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            assign_shards(docs.repartition(2), array("text"), 10).collect(), rows
        )


def test_handles_edge_case_documents(spark):
    link_keys = when(col("doc_id") != 4, array("text"))
    rows = assign_shards(
        with_conflicting_columns(create_df(spark, make_edge_case_documents())),
        link_keys,
        40,
    ).collect()
    assert_balanced_and_contiguous(rows, 40)
    assert_same_rows([row[:4] for row in rows], make_edge_case_documents())
    assert assign_shards(create_df(spark, []), link_keys, 3).collect() == []


def test_duplicate_sample_texts_share_a_shard(spark, sample_dir):
    results = collect_by_key(queries.shard_documents(spark, sample_dir), "doc_id")
    assert_balanced_and_contiguous(results.values(), 40)
    shards_by_text = defaultdict(list)
    for doc in read_sample_rows(sample_dir, "documents"):
        row = results[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert (row["law"], row["grown_shard"]) == ("rows", None)
        shards_by_text[text_bytes].append(row["shard"])
    assert max(map(len, shards_by_text.values())) > 1
    assert all(
        len(set(shards)) == 1 for shards in shards_by_text.values() if len(shards) <= 10
    )
