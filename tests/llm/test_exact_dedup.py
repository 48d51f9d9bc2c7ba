"""Tests for exact deduplication, including hash collisions."""

import pytest
from pyspark.sql.functions import length

from rollbook.llm import queries
from rollbook.llm.exact_dedup import content_hash, drop_copies, mark_duplicates
from rollbook.sources.workspace import stage
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table


@pytest.mark.parametrize(
    ("keep", "best", "digest"),
    [("smallest", min, length), ("largest", max, content_hash)],
)
def test_groups_by_exact_bytes_regardless_of_hash(
    spark, like_a_cluster, keep, best, digest
):
    texts = ["hot"] * 200 + [
        "Hot",
        "hot ",
        "cat",
        "dog",
        "cat",
        "café",
        "cafe\u0301",
        "",
        None,
        "a sole text",
    ]
    groups = [
        [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        for text in texts
    ]
    marked_docs = mark_duplicates(
        create_df(spark, enumerate(texts)), keep, digest
    ).drop("lang", "source")
    expected = [
        (doc_id, best(group), len(group), doc_id == best(group))
        for doc_id, group in enumerate(groups)
    ]
    assert_same_rows(marked_docs.collect(), expected)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    assert_same_rows(
        mark_duplicates(docs)
        .filter("hash = 'mine'")
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect(),
        [
            (1, 1, 3, True),
            (1, 1, 3, False),
            (2, 1, 3, False),
            (None, 3, 3, False),
            (3, 3, 3, True),
            (4, 3, 3, False),
        ]
        + [(doc_id, doc_id, 1, True) for doc_id in (2, None, 5, 6, -(2**63))],
    )
    deduplicated_docs = drop_copies(docs)
    assert deduplicated_docs.columns == docs.columns
    assert_same_rows(
        [row[:4] for row in deduplicated_docs.collect()],
        [make_edge_case_documents()[index] for index in (0, 3, 4, 6, 8, 9, 10)],
    )
    assert mark_duplicates(create_df(spark, [])).collect() == []


def test_small_corpus_writes_few_files_with_many_shuffle_partitions(
    spark, like_a_cluster, configured
):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(3000, numPartitions=2).selectExpr(
        "id AS doc_id", "string(id % 2000) AS text"
    )
    with configured({"spark.sql.shuffle.partitions": str(4 * cores)}):
        marked_docs = mark_duplicates(docs)
        assert len(marked_docs.inputFiles()) <= 2 + 2 * cores
        staged_docs = stage(marked_docs)
    assert len(staged_docs.inputFiles()) <= 2 * cores
    expected = [
        (doc_id, doc_id % 2000, 1 + (doc_id % 2000 < 1000), doc_id < 2000)
        for doc_id in range(3000)
    ]
    assert_same_rows(staged_docs.collect(), expected)


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_table(
        queries.find_exact_duplicates(spark, sample_dir),
        run_reference_sql(sample_dir, queries.EXACT_DUPLICATES_SQL),
    )
