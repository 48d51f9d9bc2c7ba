"""Least squares regression computed in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rollbook.functions.columns import array, sum_or_zero
from rollbook.operators.reshape import project

# Terms are collinear if their scaled Gram matrix has an eigenvalue below this. Rounding error is far smaller.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class RegressionResult:
    """Observation count and one coefficient per term. ``coefficients`` is None if there is no unique solution."""

    observations: int
    coefficients: list[float] | None


def fit_least_squares(
    df: DataFrame, terms: Sequence[str], outcome: str, copies: str = "1"
) -> RegressionResult:
    """Regress ``outcome`` on ``terms`` without regularisation, using ``copies`` as each row's frequency weight.

    Spark aggregates the pairwise products of the terms into one row, from which the normal equations are solved.
    MLlib is not used because it silently returns one of many solutions when terms are collinear.
    """
    variables = {
        f"v{index}": f"double({sql})" for index, sql in enumerate([*terms, outcome])
    }
    row_indices, col_indices = np.triu_indices(len(variables))
    products = array(
        sum_or_zero(f"weight * v{i} * v{j}") for i, j in zip(row_indices, col_indices)
    )
    summary = project(
        project(df, weight=copies, **variables),
        n=sum_or_zero("weight"),
        products=products,
    ).first()

    moments = np.zeros((len(variables), len(variables)))
    moments[row_indices, col_indices] = moments[col_indices, row_indices] = (
        summary.products
    )
    gram, rhs = moments[:-1, :-1], moments[:-1, -1]
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return RegressionResult(summary.n, None)
    scaled_gram = gram / np.outer(norms, norms)
    if np.linalg.eigvalsh(scaled_gram)[0] < _COLLINEARITY_TOLERANCE:
        return RegressionResult(summary.n, None)
    return RegressionResult(
        summary.n, (np.linalg.solve(scaled_gram, rhs / norms) / norms).tolist()
    )
