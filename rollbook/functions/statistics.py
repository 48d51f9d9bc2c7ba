"""Correlation and linear regression aggregates that return null when undefined.

A variable is treated as constant if its min equals its max. Variance is unreliable for this check,
since floating-point error from merging partial aggregates can leave it slightly above 0.
"""

from rollbook.functions.columns import all_of, sum_or_zero


def _complete_pairs(x: str, y: str) -> tuple[str, str]:
    """Cast both values to double, or set both to null if either is null or NaN."""
    is_complete = all_of(
        f"{value} IS NOT NULL AND NOT isnan({value})" for value in (x, y)
    )
    return (
        f"if({is_complete}, double({x}), NULL)",
        f"if({is_complete}, double({y}), NULL)",
    )


def _varies(value: str) -> str:
    return f"min({value}) < max({value})"


def linear_trend(x: str, y: str) -> dict[str, str]:
    """Return ``n``, Pearson's ``r``, and the ``slope`` and ``intercept`` of the least-squares fit of y on x.

    Incomplete pairs are excluded. If x is constant, only ``n`` is non-null. If y is constant, ``r``
    is null and the slope is 0.
    """
    x, y = _complete_pairs(x, y)
    covariance = f"covar_pop({x}, {y})"
    correlation = f"try_divide({covariance}, sqrt(var_pop({x}) * var_pop({y})))"
    slope = f"if({_varies(x)}, if({_varies(y)}, try_divide({covariance}, var_pop({x})), 0D), NULL)"
    return {
        "n": f"count({x})",
        "r": f"if({_varies(x)} AND {_varies(y)}, {correlation}, NULL)",
        "slope": slope,
        "intercept": f"avg({y}) - {slope} * avg({x})",
    }


def weighted_correlation(x: str, y: str, weight: str) -> dict[str, str]:
    """Return frequency-weighted ``n`` and Pearson's ``r``. Rows must have no missing values."""

    def mean(value: str) -> str:
        return f"try_divide(sum(double({weight}) * {value}), sum({weight}))"

    def covariance(left: str, right: str) -> str:
        return f"({mean(f'{left} * {right}')} - {mean(left)} * {mean(right)})"

    correlation = f"try_divide({covariance(x, y)}, sqrt(greatest({covariance(x, x)} * {covariance(y, y)}, 0)))"
    return {
        "n": sum_or_zero(weight),
        "r": f"if({_varies(x)} AND {_varies(y)}, {correlation}, NULL)",
    }
