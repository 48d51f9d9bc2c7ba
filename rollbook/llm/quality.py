"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for Large-Scale Kernel
Machines", 2007). Each partition accumulates its normal equations, and one small system is solved for the weights.
Isotonic regression then maps scores to probabilities. It is fitted on leave-one-out scores, which have a closed form
for ridge regression, so no holdout set is needed. All labelled rows are used, and the amount of data collected to the
driver does not grow with the row count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, greatest, least, lit

from rollbook.sources.workspace import stage

THRESHOLD = 0.3

# Clip each statistic to this many standard deviations from its mean, so that outliers stay close to similar texts.
_MAX_DEVIATIONS = 4.0
# Bin width and range of raw scores for calibration. Out-of-range scores fall into the first or last bin.
_SCORE_STEP, _SCORE_RANGE = 0.001, (-1.0, 2.0)
_ROWS_PER_PARTIAL_SUM = 250_000
_BATCH_ROWS = 2048


class FourierFeatures(NamedTuple):
    """A feature map whose inner products approximate a Gaussian kernel on the standardised statistics."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per array of statistics. The last feature is a constant 1 for the intercept."""
        values = (
            statistics.flatten().to_numpy().reshape(len(statistics), len(self.centre))
        )
        angles = (
            np.clip(
                (values - self.centre) / self.spread, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
            )
            @ self.frequencies
        )
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )
        return np.hstack([features, np.ones((len(values), 1))])


class QualityModel(NamedTuple):
    """The feature map, ridge weights, and knots of the isotonic curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray


def fit_quality_model(
    examples: DataFrame,
    num_frequencies: int = 192,
    ridge_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel | None:
    """Fit a model on rows with ``statistics`` (from ``with_statistics``) and a ``label`` of 0 or 1.

    Rows with a null label are ignored, and duplicate rows each count. Returns None if there are no labels. If only one
    class is present, the model always predicts it. The kernel bandwidth is the square root of the number of statistics.
    """
    train_df = stage(
        examples.select("statistics", col("label").cast("double")).dropna()
    )
    if not (row_count := train_df.count()):
        return None
    mean, std = train_df.agg(
        Summarizer.metrics("mean", "std").summary(array_to_vector("statistics"))
    ).first()[0]
    frequencies = np.random.default_rng(seed).normal(
        0, len(mean) ** -0.5, (len(mean), num_frequencies)
    )
    features = FourierFeatures(
        mean.toArray(), np.maximum(std.toArray(), 1e-6), frequencies
    )

    train_df = train_df.coalesce(
        max(
            train_df.sparkSession.sparkContext.defaultParallelism,
            row_count // _ROWS_PER_PARTIAL_SUM,
        )
    )
    gram, moment = _normal_equations(train_df, features)
    inverse = np.linalg.inv(gram + ridge_penalty * np.eye(len(gram)))
    weights = inverse @ moment
    return QualityModel(
        features,
        weights,
        *fit_isotonic_knots(_leave_one_out_bins(train_df, features, weights, inverse)),
    )


def score_quality(
    df: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Only ``statistics`` is read, so null and empty texts get the same score. Duplicate rows are preserved. Without a
    model, every score is 0.5. Existing ``score`` and ``predicted`` columns are overwritten.
    """

    @arrow_udf("double")
    def predict_proba(statistics: pa.Array) -> pa.Array:
        raw_scores = np.concatenate(
            [model.features(chunk) @ model.weights for chunk in _pieces(statistics)]
        )
        return pa.array(np.interp(raw_scores, model.raw_scores, model.probabilities))

    scored = df.withColumn("score", predict_proba("statistics") if model else lit(0.5))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_isotonic_knots(bins: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to sorted bins of (min score, max score, row count, positives) and return its knots.

    Uses the pool adjacent violators algorithm. The curve is constant within a pool and linear between pools.
    """
    pools = []
    for low, high, count, positives in bins:
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            low, _, prev_count, prev_positives = pools.pop()
            count = count + prev_count
            positives = positives + prev_positives
        pools.append((low, high, count, positives))
    pools = np.array(pools, float)
    return pools[:, :2].ravel(), np.repeat(pools[:, 3] / pools[:, 2], 2).clip(0, 1)


def _normal_equations(
    df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y. Each partition emits partial sums, which are then aggregated by matrix row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for chunk in (
            batch_slice for batch in batches for batch_slice in _pieces(batch)
        ):
            design = features(chunk["statistics"])
            sums = sums + design.T @ np.column_stack(
                [design, chunk["label"].to_numpy()]
            )
        if np.ndim(sums):
            yield pa.record_batch({"line": np.arange(len(sums)), "sums": list(sums)})

    partial_sums = df.mapInArrow(sum_partition, "line long, sums array<double>")
    matrix_rows = dict(
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    augmented = np.array([matrix_rows[i].toArray() for i in range(len(matrix_rows))])
    return augmented[:, :-1], augmented[:, -1]


def _leave_one_out_bins(
    df: DataFrame, features: FourierFeatures, weights: np.ndarray, inverse: np.ndarray
) -> list[Row]:
    """Bin rows by leave-one-out score and return (min score, max score, row count, positives) per bin, sorted."""

    @arrow_udf("double")
    def predict_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        designs = map(features, _pieces(statistics))
        fitted, leverage = np.hstack(
            [
                (design @ weights, (design @ inverse * design).sum(axis=1))
                for design in designs
            ]
        )
        return pa.array((fitted - leverage * labels.to_numpy()) / (1 - leverage))

    scored = df.select(
        predict_leave_one_out("statistics", "label").alias("raw"), "label"
    )
    min_score, max_score = map(lit, _SCORE_RANGE)
    score_bin = floor(greatest(min_score, least("raw", max_score)) / _SCORE_STEP).alias(
        "step"
    )
    bins = scored.groupBy(score_bin).agg(
        F.min("raw"), F.max("raw"), F.count("*"), F.sum("label")
    )
    return sorted(bins.drop("step").collect())


def _pieces(data: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        data.slice(start, _BATCH_ROWS)
        for start in range(0, max(len(data), 1), _BATCH_ROWS)
    )
