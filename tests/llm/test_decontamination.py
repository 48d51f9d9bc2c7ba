"""Tests for suffix-array search against a brute-force reference implementation."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from rollbook.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    ITEM_SCHEMA,
    create_df,
    make_edge_case_documents,
    make_random_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def common_prefix_length(left, right):
    return next(
        (index for index, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )


def find_matches_brute_force(text, items, window):
    doc_words = words(text)
    spans = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        for start in range(len(doc_words)):
            for item_start in range(len(item_words)):
                if (
                    length := common_prefix_length(
                        doc_words[start:], item_words[item_start:]
                    )
                ) >= min(window, len(item_words)):
                    spans.add((start, length))
                    item_ids.add(item_id)
    maximal_spans = [
        (a, n)
        for a, n in spans
        if not any(b <= a and b + m >= a + n for b, m in spans - {(a, n)})
    ]
    matched_positions = {
        position for start, length in spans for position in range(start, start + length)
    }
    return (
        len(doc_words),
        len(matched_positions),
        sorted(maximal_spans),
        sorted(map(str, item_ids - {None})),
    )


def make_repetitive_text(rng, max_words):
    """Generate text from a small vocabulary to produce many overlapping and repeated matches."""
    return "".join(
        rng.choice(["a", "A", "b", "é", "É"]) + rng.choice(" _,\n")
        for _ in range(rng.randint(0, max_words))
    )


@pytest.fixture(scope="module")
def babbling():
    rng = random.Random(5)
    docs = [(doc_id, make_repetitive_text(rng, 40)) for doc_id in range(50)] + [
        (50, "a " * 60),
        (51, None),
        (52, "other words"),
    ]
    items = [(item_id, make_repetitive_text(rng, 12)) for item_id in range(14)] + [
        (3, "a " * 20),
        (None, "other"),
        (20, None),
    ]
    return docs, items


@given(st.lists(st.integers(0, 3), max_size=80))
def test_suffixes_are_sorted_up_to_separator(tokens):
    sequence = [*tokens, 0]
    starts = SuffixArray(np.array(sequence)).starts.tolist()
    suffixes = [sequence[start : sequence.index(0, start)] for start in starts]
    assert suffixes == sorted(suffixes) and sorted(starts) == [
        index for index, token in enumerate(tokens) if token
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 150}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(
    spark, babbling, sizes
):
    docs, items = babbling
    results = find_contamination(
        create_df(spark, docs + docs[:1]),
        create_df(spark, items, ITEM_SCHEMA),
        window=4,
        **sizes,
    ).collect()
    assert sorted(
        (row.doc_id, row.n_words, row.n_hit, row.matches, row.item_ids)
        for row in results
    ) == sorted(
        (doc_id, *find_matches_brute_force(text, items, 4))
        for doc_id, text in docs + docs[:1]
    )


def test_finds_longest_match_and_valid_offset_for_each_suffix(spark, babbling):
    docs, items = babbling[0], babbling[1][:14]
    words_by_doc = {doc_id: words(text) for doc_id, text in docs}
    suffixes = {
        (str(item_id), item_start): words(text)[item_start:]
        for item_id, text in items
        for item_start in range(len(words(text)))
    }
    results = find_longest_matches(
        create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA), shard_bytes=300
    ).collect()
    assert len(results) == len(suffixes)
    for row in results:
        suffix = suffixes[row.item_id, row.item_start]
        max_length = max(
            common_prefix_length(doc_words[start:], suffix)
            for doc_words in words_by_doc.values()
            for start in range(len(doc_words))
        )
        assert (
            row.length
            == max_length
            == common_prefix_length(words_by_doc[row.doc_id][row.doc_start :], suffix)
        )


def test_match_requires_ten_consecutive_words_in_one_document(spark):
    item_words = make_random_text(7, 30).split()
    texts = [
        " ".join(item_words[5:15]).upper(),
        " ".join(item_words[5:14]),
        " ".join(item_words[14:20]),
        ", ".join(item_words),
    ]
    docs = create_df(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    clean_docs = remove_contaminated(
        docs, create_df(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert [row.doc_id for row in clean_docs.collect()] == [1, 2]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    items = create_df(
        spark,
        [
            (1, make_random_text(1, 12)),
            (2, make_random_text(4, 150_000)[-200:]),
            (3, ""),
        ],
        ITEM_SCHEMA,
    )
    clean_docs = remove_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        [row[:4] for row in clean_docs.collect()], make_edge_case_documents()[3:-1]
    )
    assert {
        row.n_hit
        for row in find_contamination(docs, create_df(spark, [], ITEM_SCHEMA)).collect()
    } == {0}
    assert find_contamination(create_df(spark, []), items).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_reference_sql(sample_dir, queries.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.compute_benchmark_overlap(spark, sample_dir), expected)
