"""Factors associated with pupil retention after grade 8: toilets, female teachers and management."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.columns import aliased_columns, text
from rollbook.functions.ratios import (
    capped_percent,
    to_percent,
    ratio,
    ratio_zero_if_empty,
)
from rollbook.functions.statistics import linear_trend, weighted_correlation
from rollbook.operators.regression import fit_least_squares
from rollbook.operators.reshape import with_expressions, project, summarise
from rollbook.plans.code_book import with_label
from rollbook.plans.places import roll_up
from rollbook.plans.schools import (
    GIRLS_COHORT,
    GIRLS_RATE,
    build_weighted_schools,
    weighted_sums,
)
from rollbook.plans.transitions import compute_district_girls_rates
from rollbook.sources.census import Census
from rollbook.sources.literals import create_literal_table
from rollbook.vocabulary import (
    AREA,
    DISTRICT_KEY,
    DISTRICT_AREA_KEY,
    GIRLS_8_9,
    STATE_KEY,
)

REGRESSION_TERMS = {
    "intercept": "1",
    "girls_toilet": "has_girls_toilet",
    "other_infra": "infra_score - has_girls_toilet",
    "female_tch_pct": to_percent(ratio("female_tch", "total_tch")),
    "log_ptr": f"ln({ratio('total_enr_23', 'total_tch')})",
    "rural": f"{AREA} = 'Rural'",
    "has_grade_9": "enr_c9_girls_23 > 0",
}

# Segment fact columns used by ``compute_district_factors``.
FACTOR_COUNTS = (
    "school_count",
    "schools_with_girls_toilet",
    "total_tch_23",
    "total_female_tch_23",
)


def compute_district_factors(
    segments_df: DataFrame, cohorts_df: DataFrame, min_girls: int = 50
) -> DataFrame:
    """Compute toilet coverage, female teacher share and the girls' grade 8-to-9 rate for each named district.

    Districts with ``min_girls`` or fewer grade 8 girls are excluded because their rates are mostly noise.
    Both fact tables are aggregated to district level before the join to avoid double counting.
    """
    girls_rates_df = compute_district_girls_rates(cohorts_df).filter(
        f"{GIRLS_8_9.earlier} > {min_girls:d}"
    )
    return project(
        roll_up(segments_df, DISTRICT_KEY, *FACTOR_COUNTS).join(
            girls_rates_df, list(DISTRICT_KEY)
        ),
        *DISTRICT_KEY,
        *FACTOR_COUNTS,
        GIRLS_8_9.earlier,
        GIRLS_8_9.later,
        pct_schools_girls_toilet=to_percent(
            ratio("schools_with_girls_toilet", "school_count")
        ),
        girls_transition_rate="girls_transition_rate",
        female_tch_pct=to_percent(
            ratio_zero_if_empty("total_female_tch_23", "total_tch_23")
        ),
    )


def compute_factor_trends(districts_df: DataFrame) -> DataFrame:
    """Compute the correlation and trend line of the girls' rate against each factor from ``compute_district_factors``."""
    factor_cols = ("pct_schools_girls_toilet", "female_tch_pct")
    return summarise(
        districts_df,
        (
            {"driver": text(x), **linear_trend(x, "girls_transition_rate")}
            for x in factor_cols
        ),
    )


def compute_school_correlations(census: Census) -> DataFrame:
    """Compute school-level correlations of the girls' rate with the numbers of girls' toilets and female teachers."""
    resource_cols = ("girls_toilet_func", "female_tch")
    return summarise(
        _get_schools_with_girls(census, resource_cols),
        (
            {
                "resource": text(x),
                **weighted_correlation(f"double({x})", "girls_rate", "schools"),
            }
            for x in resource_cols
        ),
    )


def compute_retention_by_management(
    census: Census, code_book_df: DataFrame
) -> DataFrame:
    """Compute the pooled, capped grade 8-to-9 rate by management type and library and smart TV availability."""
    amenity_cols = ("has_library", "has_smart_tv")
    count_cols = ("c8_enr_23", "c9_enr_24")
    schools_df = build_weighted_schools(
        census, by=["managment", *amenity_cols], counts=count_cols
    )
    labelled_df = with_expressions(
        with_label(schools_df, code_book_df, "managment", "label"),
        management="coalesce(label, 'Unknown')",
    )
    totals_df = labelled_df.groupBy("management", *amenity_cols).agg(
        *weighted_sums(*count_cols)
    )
    return with_expressions(
        totals_df, retention_rate=capped_percent("c9_enr_24", "c8_enr_23")
    )


def compare_girls_toilet_peers(census: Census) -> DataFrame:
    """Compare the girls' rate in schools without a girls' toilet with that of their peers, per state.

    Peers have a girls' toilet and share the school's district, area and category. All schools in a
    stratum have the same peers, so stratum-level aggregates suffice and no pairwise join is needed.
    """
    stratum_cols = (*DISTRICT_AREA_KEY, "school_category")
    schools_df = _get_schools_with_girls(
        census, stratum_cols, summed=["has_girls_toilet"]
    )
    strata_df = schools_df.groupBy(*stratum_cols).agg(
        *aliased_columns(
            lacking="sum(schools - has_girls_toilet)",
            own_rates="sum((schools - has_girls_toilet) * girls_rate)",
            peer_rate=ratio(
                "sum(has_girls_toilet * girls_rate)", "sum(has_girls_toilet)"
            ),
        )
    )
    states_df = (
        strata_df.filter("lacking > 0 AND peer_rate IS NOT NULL")
        .groupBy(*STATE_KEY)
        .agg(
            *aliased_columns(
                schools="sum(lacking)",
                rate_without="sum(own_rates) / sum(lacking)",
                rate_of_peers="sum(lacking * peer_rate) / sum(lacking)",
            )
        )
    )
    return with_expressions(states_df, gap_points="rate_of_peers - rate_without")


def fit_retention_regression(census: Census) -> DataFrame:
    """Fit school-level girls' rates on ``REGRESSION_TERMS`` by least squares. Coefficients are null if the fit is not unique."""
    feature_cols = (AREA, "has_girls_toilet", "infra_score", "total_tch", "female_tch")
    schools_df = _get_schools_with_girls(
        census, feature_cols, counts=["total_enr_23", "enr_c9_girls_23"]
    )
    training_df = schools_df.filter("total_enr_23 > 0 AND total_tch > 0")
    fit = fit_least_squares(
        training_df, list(REGRESSION_TERMS.values()), "girls_rate", copies="schools"
    )
    coefficients = fit.coefficients or [None] * len(REGRESSION_TERMS)
    return create_literal_table(
        schools_df.sparkSession,
        {"term": "string", "coefficient": "double", "n": "bigint"},
        (
            (term, coefficient, fit.observations)
            for term, coefficient in zip(REGRESSION_TERMS, coefficients)
        ),
    )


def _get_schools_with_girls(
    census: Census,
    group_cols: Sequence[str],
    summed: Sequence[str] = (),
    counts: Sequence[str] = (),
) -> DataFrame:
    """Return the weighted schools that have grade 8 girls, with their capped ``girls_rate``."""
    schools_df = build_weighted_schools(
        census, group_cols, summed, [*GIRLS_COHORT, *counts]
    )
    return with_expressions(
        schools_df.filter("enr_c8_girls_23 > 0"), girls_rate=GIRLS_RATE
    )
