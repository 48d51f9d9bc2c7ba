"""Tests for language identification on synthetic sentences and held-out sample documents."""

import zlib

import pytest

from rollbook.llm import queries
from rollbook.llm.language import (
    identify_languages,
    filter_identified,
    train_dictionaries,
)
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key

ENGLISH = "the children walked through the village and they thought about their teacher who was waiting at the school"
GERMAN = "die kinder gingen durch das dorf und sie dachten an ihre lehrerin die schon vor der schule wartete"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (1, ENGLISH, "en"),
        (2, ENGLISH, "en"),
        (3, GERMAN, "de"),
        (4, "123", "xx"),
        (5, "abc", None),
    ]
    return train_dictionaries(create_df(spark, [*rows, (6, "abc", "und")]))


def test_dictionaries_are_deduplicated_and_ordered_by_language_frequency(dictionaries):
    assert list(dictionaries.items()) == [
        ("en", f" {ENGLISH} ".encode()),
        ("de", f" {GERMAN} ".encode()),
    ]


def test_predicts_by_smallest_compressed_size_and_rejects_low_margins(
    spark, dictionaries
):
    texts = [
        "THEIR TEACHER WALKED!",
        "Die Lehrerin wartete.",
        "qqq",
        "12 ½ _ ²",
        None,
        "7 " * 50_000 + GERMAN,
    ]
    predictions = (
        identify_languages(create_df(spark, enumerate(texts)), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected, row.score > 0) for row in predictions] == [
        ("en", False, True),
        ("de", False, True),
        ("en", True, False),
        ("und", True, False),
        ("und", True, False),
        ("de", False, True),
    ]


def test_handles_edge_case_documents(spark):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    trained_dictionaries = train_dictionaries(docs)
    assert set(trained_dictionaries) == {"en", "fr", "de"}
    identified_df = filter_identified(docs, trained_dictionaries, min_margin=0)
    assert identified_df.columns == docs.columns
    assert_same_rows(
        [row[:4] for row in identified_df.collect()],
        [row for row in make_edge_case_documents() if (row[1] or "").strip()],
    )
    assert {
        row.score for row in identify_languages(docs, {"en": b" a "}).collect()
    } == {0, 1}

    empty_dictionaries = train_dictionaries(create_df(spark, []))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_dictionaries).collect()
    } == {"und"}
    assert (
        identify_languages(create_df(spark, []), trained_dictionaries).collect() == []
    )


def test_training_excludes_held_out_documents(spark):
    rows = [
        (doc_id, ENGLISH, "held" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "en")
        for doc_id in range(20)
    ]
    assert "held" in {row[2] for row in rows} and list(
        queries.train_language_dictionaries(create_df(spark, rows))
    ) == ["en"]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions = collect_by_key(
        queries.predict_document_languages(spark, sample_dir), "doc_id"
    )
    docs = read_sample_rows(sample_dir, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert len(predictions) == len(docs) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in docs
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert sum(correct) >= 0.98 * len(correct)
    assert sum(row["rejected"] for row in predictions.values()) <= 0.01 * len(docs)
