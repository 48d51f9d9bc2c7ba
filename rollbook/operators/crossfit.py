"""Out-of-fold predictions using k-fold cross-fitting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from rollbook.functions.columns import array, double, aliased_columns, record
from rollbook.functions.draws import seeded_hash, uniform_int
from rollbook.operators.reshape import with_expressions, project
from rollbook.sources.workspace import stage

# Each categorical value, including null, gets a coefficient. Values are hashed modulo this bucket count to bound
# the model size; only values that differ by a multiple of it collide.
_BUCKETS = 1021
# The ridge penalty is fixed, so its effect shrinks as the data grows. The intercept is regularised towards the prior.
_PENALTY = 1.0
_INTERCEPT_PENALTY = 0.01
_TOLERANCE = 1e-5
_MAX_STEPS = 100
# Guards against overflow, which would give probabilities of exactly 0 and 1.
_MAX_LOG_ODDS = 30
# Coefficients are rounded so that predictions do not depend on task completion order.
_DECIMALS = 6

# One fold's coefficients by feature index: the intercept at 0, then numeric features, then categorical buckets.
_Coefficients = Mapping[int, float]


@dataclass(frozen=True)
class LinearModel:
    """Specification of a linear regression for ``label``, or a logistic regression if ``binary`` is set.

    ``numbers`` are numeric features: non-null SQL expressions of roughly unit scale. ``codes`` are categorical
    features: nullable integer expressions. Bin numeric features coarsely, because rows with identical features
    are aggregated, which bounds the size of the training table. ``prior`` is predicted when there is no
    training data.
    """

    label: str
    numbers: Sequence[str]
    codes: Sequence[str]
    prior: float
    binary: bool = False


def cross_fit(
    df: DataFrame, key: str, model: LinearModel, num_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Add an out-of-fold ``prediction`` to every row, including unlabelled rows.

    Rows are assigned to folds by hashing ``key``, and each fold is scored by a model fitted on the others. Any
    error measured on the result is therefore a held-out error. The input is read twice, so stage it first.
    """
    numeric = {
        f"_number_{index}": f"double({sql})" for index, sql in enumerate(model.numbers)
    }
    categorical = {
        f"_code_{index}": f"nvl(pmod({sql}, {_BUCKETS}), {_BUCKETS})"
        for index, sql in enumerate(model.codes)
    }
    prepared = with_expressions(
        df,
        _fold=uniform_int(num_folds, seeded_hash(seed, key)),
        _label=f"double({model.label})",
        **numeric,
        **categorical,
    )
    aggregated = stage(
        prepared.filter("_label IS NOT NULL")
        .groupBy("_fold", *numeric, *categorical)
        .agg(*aliased_columns(weight="count(*)", label="avg(_label)"))
    )
    terms = {str(feature): value for feature, value in enumerate(["1D", *numeric])}
    terms |= {
        f"{len(terms) + index * (_BUCKETS + 1)} + {column}": "1D"
        for index, column in enumerate(categorical)
    }
    train_df = with_expressions(
        aggregated, fold=f"explode(sequence(0, {num_folds - 1:d}))"
    ).filter("fold != _fold")
    fitted = _fit(train_df, terms, model, num_folds)
    rounded = [
        {feature: round(value, _DECIMALS) for feature, value in coefs.items()}
        for coefs in fitted
    ]
    return project(
        prepared,
        *df.columns,
        prediction=_prediction(rounded, "_fold", terms, model.binary),
    )


def _fit(
    train_df: DataFrame, terms: Mapping[str, str], model: LinearModel, num_folds: int
) -> list[_Coefficients]:
    """Fit all folds together using Newton's method, with one pass over the data per iteration.

    Linear regression is solved in one step. Logistic regression can overshoot, so steps that raise the loss are halved.
    """
    prior_intercept = (
        math.log(model.prior / (1 - model.prior)) if model.binary else model.prior
    )
    fitted = [{0: prior_intercept}] * num_folds
    losses = [math.inf] * num_folds
    steps = [{0: 0.0}] * num_folds
    for _ in range(_MAX_STEPS):
        candidates = list(map(_apply_step, fitted, steps))
        derivatives = _derivatives(train_df, candidates, terms, model.binary)
        for fold, candidate in enumerate(candidates):
            loss, step = _newton_step(
                [row for row in derivatives if row.fold == fold],
                candidate,
                prior_intercept,
            )
            if loss <= losses[fold] or math.isclose(loss, losses[fold]):
                fitted[fold], losses[fold], steps[fold] = candidate, loss, step
            else:
                steps[fold] = {
                    feature: delta / 2 for feature, delta in steps[fold].items()
                }
        if not model.binary or all(
            abs(delta) < _TOLERANCE for step in steps for delta in step.values()
        ):
            return list(map(_apply_step, fitted, steps))
    raise RuntimeError(
        f"The model of {model.label} has not converged in {_MAX_STEPS} steps"
    )


def _derivatives(
    train_df: DataFrame,
    coefs: Sequence[_Coefficients],
    terms: Mapping[str, str],
    binary: bool,
) -> list[Row]:
    """Collect each fold's loss, negative gradient and Hessian entries for co-occurring features ``i`` <= ``j``."""
    features = array(
        record({"feature": feature, "value": value}) for feature, value in terms.items()
    )
    scored = with_expressions(
        train_df, mean=_prediction(coefs, "fold", terms, binary), features=features
    )
    pairs = with_expressions(
        with_expressions(scored, one="explode(features)"), other="explode(features)"
    )
    aggs = aliased_columns(
        loss=(
            "-sum(weight * (label * ln(mean) + (1 - label) * ln(1 - mean)))"
            if binary
            else "0D"
        ),
        slope="sum(weight * (label - mean) * one.value)",
        curvature=f"sum(weight * {'mean * (1 - mean)' if binary else 1} * one.value * other.value)",
    )
    upper_triangle = pairs.filter("one.feature <= other.feature")
    return (
        upper_triangle.groupBy(
            "fold", *aliased_columns(i="one.feature", j="other.feature")
        )
        .agg(*aggs)
        .collect()
    )


def _newton_step(
    derivatives: Sequence[Row], current: _Coefficients, prior_intercept: float
) -> tuple[float, _Coefficients]:
    """Return one fold's penalised loss and the Newton step that minimises its quadratic approximation."""
    features = sorted({0, *(row.i for row in derivatives)})
    feature_index = {feature: index for index, feature in enumerate(features)}
    penalties = np.array([_INTERCEPT_PENALTY, *[_PENALTY] * len(features[1:])])
    offsets = np.array(
        [
            current[0] - prior_intercept,
            *(current.get(feature, 0) for feature in features[1:]),
        ]
    )
    hessian = np.diag(penalties)
    neg_gradient = -penalties * offsets
    for row in derivatives:
        i, j = feature_index[row.i], feature_index[row.j]
        hessian[i, j] = hessian[j, i] = hessian[i, j] + row.curvature
        neg_gradient[i] += row.slope if i == j else 0
    loss = (
        sum(row.loss for row in derivatives if row.j == 0) + penalties @ offsets**2 / 2
    )
    return loss, dict(zip(features, np.linalg.solve(hessian, neg_gradient).tolist()))


def _apply_step(current: _Coefficients, step: _Coefficients) -> _Coefficients:
    return {feature: current.get(feature, 0) + delta for feature, delta in step.items()}


def _prediction(
    fitted: Sequence[_Coefficients],
    fold_col: str,
    terms: Mapping[str, str],
    binary: bool,
) -> str:
    coef_maps = array(
        f"map({', '.join(f'{i}L, {double(value)}' for i, value in coefs.items())})"
        for coefs in fitted
    )
    linear = " + ".join(
        f"nvl({coef_maps}[{fold_col}][{feature}], 0D) * {value}"
        for feature, value in terms.items()
    )
    return (
        f"1 / (1 + exp(-least(greatest({linear}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"
        if binary
        else linear
    )
