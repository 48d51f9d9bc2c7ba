"""Tests for joining per-row decisions back to the documents."""

import re

import pytest
from pyspark.sql.functions import array

from rollbook.llm.exact_dedup import drop_copies
from rollbook.llm.mixing import cyclic_weights, mix
from rollbook.llm.rows import apply_decisions, row_key
from rollbook.llm.sharding import assign_shards
from rollbook.llm.simhash import drop_near_copies
from rollbook.sources.workspace import stage
from tests.llm.corpus import create_df, make_edge_case_documents
from tests.support import assert_same_rows

OPERATORS = {
    "exact copies": drop_copies,
    "near copies": drop_near_copies,
    "mixing": lambda docs: mix(docs, cyclic_weights([1, 2])),
    "sharding": lambda docs: assign_shards(docs, array("text"), 2, rounds=0),
}


def test_returns_each_row_once_per_matching_decision(spark):
    docs = create_df(spark, make_edge_case_documents())
    keys = (
        docs.filter("doc_id = 1 OR doc_id IS NULL")
        .select(row_key(docs).alias("row_key"))
        .distinct()
    )
    decisions = stage(keys.selectExpr("row_key", "explode(array(7, 8)) AS mark"))
    expected = [
        (*make_edge_case_documents()[index], mark)
        for index in (0, 4, 5)
        for mark in (7, 8)
    ]
    assert_same_rows(apply_decisions(docs, decisions).collect(), expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_texts_are_shuffled_once(spark, like_a_cluster, capsys, name):
    docs = stage(create_df(spark, [(1, "a b", "en", "web"), (2, "c", "en", "books")]))
    OPERATORS[name](docs).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("document#" in columns or "text#" in columns for columns in exchange_inputs)
        == 1
    )
