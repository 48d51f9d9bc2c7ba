"""Tests for the quality model: components against reference computations, and end-to-end held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.quality import fit_quality_model, fit_isotonic_knots, score_quality
from rollbook.llm.text_statistics import STATISTICS, compute_statistics, with_statistics
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def ring(spark):
    """Return non-linearly separable points with their true P(label = 1), and a model trained on the first 3,000."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5000, 2))
    probabilities = np.where((points**2).sum(axis=1) < 1.4, 0.9, 0.1)
    table = pa.table(
        {
            "statistics": list(points),
            "label": (rng.random(5000) < probabilities).astype(int),
            "chance": probabilities,
        }
    )
    return table, fit_quality_model(spark.createDataFrame(table[:3000]).repartition(5))


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            STATISTICS,
            compute_statistics("The cat sat.\nThe cat sat.\n\n$5"),
            strict=True,
        )
    )
    assert stats["log_words"] == pytest.approx(math.log(7))
    assert [stats[f"{name}_share"] for name in ("upper_case", "digit", "symbol")] == [
        2 / 29,
        1 / 29,
        1 / 29,
    ]
    assert [
        7 * stats[f"{name}_word_share"] for name in ("stop", "plain", "distinct", "top")
    ] == [2, 4, 4, 2]
    assert (stats["repeated_trigram_share"], stats["repeated_line_share"]) == (
        1 / 5,
        1 / 3,
    )
    assert compute_statistics("") == [0] * len(STATISTICS)


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(any),
        min_size=1,
        max_size=12,
    )
)
def test_calibration_matches_isotonic_regression(label_counts):
    def positive_rate(first, last):
        positives, negatives = map(sum, zip(*label_counts[first : last + 1]))
        return positives / (positives + negatives)

    bins = range(len(label_counts))
    knots = fit_isotonic_knots(
        [
            (i, i, num_pos + num_neg, num_pos)
            for i, (num_pos, num_neg) in enumerate(label_counts)
        ]
    )
    expected = [
        max(
            min(positive_rate(first, last) for last in bins[i:])
            for first in bins[: i + 1]
        )
        for i in bins
    ]
    assert np.interp(bins, *knots) == pytest.approx(expected)


def test_distributed_fit_matches_ridge_regression_on_gaussian_kernel_features(ring):
    table, model = ring
    design = model.features(table["statistics"].combine_chunks()[:3000])
    expected_weights = np.linalg.solve(
        design.T @ design + 0.1 * np.eye(design.shape[1]),
        design.T @ table["label"][:3000],
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    points = np.array(table["statistics"][:100].to_pylist()) / model.features.spread
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 4)
    assert np.abs(design[:100, :-1] @ design[:100, :-1].T - kernel).mean() < 0.05


def test_scores_approximate_true_probabilities(spark, ring):
    table, model = ring
    scored = score_quality(spark.createDataFrame(table[3000:]), model).toPandas()
    assert (scored.score - scored.chance).abs().mean() < 0.06
    assert (scored.predicted == (scored.score >= 0.3)).all()


@pytest.mark.parametrize(
    ("label", "scores"), [("NULL", {0.5}), ("1", {1}), ("if(doc_id = 6, 0, NULL)", {0})]
)
def test_handles_edge_case_documents_with_missing_or_single_class_labels(
    spark, label, scores
):
    stats_df = with_statistics(
        with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    )
    model = fit_quality_model(stats_df.selectExpr("*", f"{label} AS label"))
    actual_scores = [row.score for row in score_quality(stats_df, model).collect()]
    assert (
        len(actual_scores) == len(make_edge_case_documents())
        and set(actual_scores) == scores
    )
    assert score_quality(with_statistics(create_df(spark, [])), model).collect() == []


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions = collect_by_key(
        queries.score_document_quality(spark, sample_dir), "doc_id"
    )
    assert len(predictions) == len(read_sample_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        correct = [
            predictions[row["doc_id"]]["predicted"] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert correct and sum(correct) >= 0.9 * len(correct)
