"""Tests for budget sampling and source mixing against brute-force results and hand-computed targets."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.mixing import cyclic_weights, mix, weights_by_source, plan_mix
from rollbook.llm.subset_sum import sample_to_budget
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=4),
    st.integers(0, 300),
)
def test_budget_error_matches_brute_force_minimum(counts_by_length, budget):
    lengths, counts = (
        np.array(list(values), np.int64)
        for values in (counts_by_length, counts_by_length.values())
    )
    sampled_counts = sample_to_budget(lengths, counts, budget, np.random.default_rng(0))
    min_error = min(
        abs(np.dot(choice, lengths) - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(sampled_counts @ lengths - budget) == min_error
        and (0 <= sampled_counts).all()
        and (sampled_counts <= counts).all()
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 5001)
    counts = 10**10 // lengths
    budget = int(counts @ lengths) // 3
    sampled_counts = sample_to_budget(lengths, counts, budget, np.random.default_rng(0))
    assert sampled_counts @ lengths == budget and np.allclose(
        sampled_counts / counts, 1 / 3, atol=1e-3
    )


def test_redistributes_budget_until_no_target_exceeds_its_cap(spark, like_a_cluster):
    # "b" is initially allocated 3/7 of the 1,000 words but is capped at 30. This raises "a" from 286 to 485, capped at 300.
    # That in turn raises the null source to 335, also capped at 300, and "Z" gets the remainder.
    sizes = {"Z": [10] * 79, "a": [10] * 10, "b": [10], None: [5] * 20}
    rows = [(source, size) for source in sizes for size in sizes[source]]
    docs = create_df(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(rows)
        ],
    )
    plan = plan_mix(docs, cyclic_weights([1, 2, 3])).collect()
    targets = {rows[row.doc_id][0]: (row.source_size, row.target) for row in plan}
    assert targets == {
        "Z": (790, 370),
        "a": (100, 300),
        "b": (10, 30),
        None: (100, 300),
    }
    assert Counter((rows[row.doc_id][0], row.copies) for row in plan) == {
        ("Z", 0): 42,
        ("Z", 1): 37,
        ("a", 3): 10,
        ("b", 3): 1,
        (None, 3): 20,
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark, configured):
    docs = create_df(
        spark, [(doc_id, "w " * (1 + doc_id % 3), None, "s") for doc_id in range(300)]
    )

    def sample_doc_ids(df, seed):
        return sorted(
            row.doc_id
            for row in mix(
                df, weights_by_source({"s": 1}), share=0.25, seed=seed
            ).collect()
        )

    baseline_ids = sample_doc_ids(docs, 1)
    with configured({"spark.sql.shuffle.partitions": "3"}):
        assert (
            sample_doc_ids(docs.repartition(5), 1)
            == baseline_ids
            != sample_doc_ids(docs, 2)
        )
    assert sum(1 + doc_id % 3 for doc_id in baseline_ids) == 150


def test_handles_edge_case_documents(spark):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    mixed_df = mix(docs, weights_by_source({"a": 1, None: 1}), share=10)
    assert mixed_df.columns == docs.columns
    weighted_rows = [row for row in make_edge_case_documents() if row[3] in ("a", None)]
    assert Counter(row[:4] for row in mixed_df.collect()) == Counter(3 * weighted_rows)
    assert plan_mix(create_df(spark, []), cyclic_weights([1])).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, weights_by_source({"a": -1}))


def test_each_sample_source_meets_its_target(spark, sample_dir):
    results = collect_by_key(queries.compute_source_mix(spark, sample_dir), "doc_id")
    rows_by_source = defaultdict(list)
    for doc in read_sample_rows(sample_dir, "documents"):
        row = results[doc["doc_id"]]
        assert (
            row["size"] == len(doc["text"].encode().split())
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        rows_by_source[doc["source"]].append(row)
    normalized_targets = set()
    for position, (_, rows) in enumerate(sorted(rows_by_source.items())):
        ((size, target),) = {(row["source_size"], row["target"]) for row in rows}
        assert size == sum(row["size"] for row in rows)
        assert sum(row["taken"] for row in rows) == pytest.approx(target, rel=0.002)
        if target < 3 * size:
            normalized_targets.add(round(target / (1 + position % 3), 6))
    assert len(normalized_targets) == 1
    assert sum(rows[0]["target"] for rows in rows_by_source.values()) == pytest.approx(
        sum(r["size"] for r in results.values())
    )
