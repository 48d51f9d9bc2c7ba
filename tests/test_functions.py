"""Test edge cases of the SQL expression builders."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.functions import ratios
from rollbook.functions.columns import text
from rollbook.functions.dates import utc_day, utc_month
from rollbook.functions.draws import seeded_hash, poisson_count
from rollbook.functions.pupils import pupils
from rollbook.functions.statistics import linear_trend, weighted_correlation
from rollbook.operators.reshape import project
from rollbook.sources.literals import create_literal_table
from rollbook.vocabulary import BOYS, GIRLS, PUPIL_COUNT_COLUMNS

DIVISION_CASES = [(1, 4), (6, 4), (-1, 4), (2, -4), (3, 0), (-3, 0), (0, 0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("formula", "expected"),
    [
        (ratios.ratio, [0.25, 1.5, -0.25, None, None, None, None]),
        (ratios.signed_ratio, [0.25, 1.5, -0.25, -0.5, None, None, None]),
        (ratios.ratio_zero_if_empty, [0.25, 1.5, -0.25, -0.5, None, None, 0]),
        (ratios.ratio_or_zero, [0.25, 1.5, -0.25, -0.5, 0, 0, 0]),
        (ratios.capped_percent, [25, 100, -25, None, None, None, None]),
        (ratios.saturating_percent, [25, 100, -25, -50, 100, None, None]),
    ],
)
def test_ratios_handle_division_edge_cases(spark, configured, ansi, formula, expected):
    with configured({"spark.sql.ansi.enabled": ansi}):
        df = create_literal_table(
            spark, {"part": "bigint", "whole": "bigint"}, DIVISION_CASES
        )
        assert [
            row.value for row in project(df, value=formula("part", "whole")).collect()
        ] == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.none() | st.integers(-(2**31), 2**31 - 1), min_size=26, max_size=26))
def test_gender_counts_sum_to_total_without_overflow(spark, counts):
    df = create_literal_table(
        spark, dict.fromkeys(PUPIL_COUNT_COLUMNS, "int"), [counts]
    )
    boys, girls, total = project(
        df, boys=pupils(BOYS), girls=pupils(GIRLS), everyone=pupils()
    ).first()
    assert boys == sum(
        count or 0
        for name, count in zip(PUPIL_COUNT_COLUMNS, counts)
        if name.endswith("_b")
    )
    assert boys + girls == total == sum(count or 0 for count in counts)


def test_text_escapes_quotes_and_backslashes(spark):
    assert (
        project(spark.range(1), value=text("it's a \\n \\")).first().value
        == "it's a \\n \\"
    )


def test_days_and_months_are_in_utc(spark):
    timestamps = [
        "2024-10-31T23:59:59.999999Z",
        "2024-11-01T00:00:00Z",
        "1969-12-31T23:00:00Z",
    ]
    df = create_literal_table(
        spark, {"moment": "timestamp"}, [[timestamp] for timestamp in timestamps]
    )
    assert [
        tuple(row)
        for row in project(
            df, day=utc_day("moment"), month=utc_month("moment")
        ).collect()
    ] == [
        (date(2024, 10, 31), date(2024, 10, 1)),
        (date(2024, 11, 1), date(2024, 11, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
    ]


def fit_trend(spark, points):
    df = create_literal_table(
        spark, {"x": "double", "y": "double"}, points
    ).repartition(5)
    return tuple(project(df, **linear_trend("x", "y")).first())


def test_trend_matches_pandas_with_missing_values(spark):
    points = [
        (1, 2),
        (2, 1),
        (4, 9),
        (5, 7.5),
        (None, 40),
        (30, None),
        (math.nan, 3),
        (3, math.nan),
    ]
    pandas_df = pd.DataFrame(points, columns=["x", "y"], dtype=float)
    coefficients = np.polyfit(*pandas_df.dropna().to_numpy().T, deg=1)
    assert fit_trend(spark, points) == pytest.approx(
        (4, pandas_df.x.corr(pandas_df.y), *coefficients)
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], (0, None, None, None)),
        ([(1, 2)], (1, None, None, None)),
        ([(0.1, y) for y in range(49)], (49, None, None, None)),
        ([(x, 0.1) for x in range(49)], (49, None, 0, pytest.approx(0.1))),
    ],
)
def test_trend_is_null_when_undefined(spark, points, expected):
    assert fit_trend(spark, points) == expected


def test_weighted_correlation_matches_replicated_rows(spark):
    points = [(1, 5, 3), (2, 3, 1), (7, 8, 2), (4, 4, 5)]
    df = create_literal_table(
        spark, {"x": "double", "y": "double", "copies": "bigint"}, points
    )
    replicated_points = [(x, y) for x, y, weight in points for _ in range(weight)]
    assert tuple(
        project(df, **weighted_correlation("x", "y", "copies")).first()
    ) == pytest.approx(fit_trend(spark, replicated_points)[:2])


def test_poisson_counts_have_unit_mean_and_variance(spark):
    counts = project(
        project(spark.range(200_000), drawn=seeded_hash(3, "id")),
        times=poisson_count("drawn"),
    )
    assert tuple(
        counts.selectExpr("avg(times)", "var_pop(times)").first()
    ) == pytest.approx((1, 1), abs=0.02)
