"""Tests on a synthetic six-school census with hand-calculated expected results.

School 1 is the typical case, 2 is mostly nulls, 3 closes, 4 has no facility row, 5 has null codes, and 6 opens.
"""

import pytest

from rollbook.plans import (
    dashboard,
    facts,
    infrastructure,
    retention,
    schools,
    transitions,
)
from rollbook.plans.cleaning import clean_teachers
from rollbook.sources.census import Census, CensusYear
from rollbook.sources.workspace import stage
from tests.support import assert_same_rows, write_census


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_enrolment_row(school_code, item_group, item_id, **counts):
    return {
        "pseudocode": school_code,
        "item_group": item_group,
        "item_id": item_id,
        **counts,
    }


PROFILES = table(
    "pseudocode state district rural_urban school_category school_type managment",
    (1, "Alpha", "North", 1, 1, 3, 1),
    (2, "Alpha", "North", 1, 1, 3, 1),
    (3, "Alpha", "North", 2, 1, 3, 1),
    (4, "Alpha", "North", 1, 1, 3, 1),
    (5, "Beta", "North", None, None, 3, 1),
    (6, "Beta", "South", 1, 1, 3, 2),
)
TABLES = {
    "profile_23": [row for row in PROFILES if row["pseudocode"] != 6],
    "profile_24": [row for row in PROFILES if row["pseudocode"] != 3],
    "facility_23": table(
        "pseudocode electricity_availability library_availability playground_available internet"
        " total_girls_func_toilet total_boys_func_toilet smart_class_tv_tot comp_ict_lab_yn",
        (1, 1, 1, 1, 1, 2, 2, 1, 1),
        (2, 3, 2, 1, None, None, 1, 4, 2),
        (3, 2, 2, 2, 2, 0, 0, 0, 2),
        (5, 1, 1, 2, 2, 1, 0, None, 2),
    ),
    "teacher_23": table(
        "pseudocode total_tch female male",
        (1, 4, 3, 1),
        (2, None, None, 2),
        (3, 0, 0, 0),
        (4, 2, 1, 1),
        (5, 5, 2, 3),
    ),
    "enroll_23": [
        make_enrolment_row(1, 1, 1, c8_b=20, c8_g=40),
        make_enrolment_row(1, 1, 5, c8_g=999),
        make_enrolment_row(1, 3, 1, c8_g=999),
        make_enrolment_row(2, 1, 1, cpp_b=30, c8_g=10),
        make_enrolment_row(3, 1, 2, c8_g=25),
        make_enrolment_row(4, 1, 1, c8_g=50),
        make_enrolment_row(5, 1, 3, c8_g=0, c10_b=10),
    ],
    "enroll_24": [
        make_enrolment_row(1, 1, 1, c9_b=30, c9_g=30),
        make_enrolment_row(2, 1, 1, c9_g=5),
        make_enrolment_row(4, 1, 1, c9_g=45),
        make_enrolment_row(5, 1, 3, c9_g=7, c11_b=8),
        make_enrolment_row(6, 1, 4, c9_g=12),
    ],
}
PLACE_KEY = ("state", "district", "rural_urban_label")


@pytest.fixture(scope="module")
def census(spark, tmp_path_factory):
    return Census.open(spark, write_census(tmp_path_factory.mktemp("six"), **TABLES))


@pytest.fixture(scope="module")
def segments(census):
    return stage(facts.segment_fact(census))


@pytest.fixture(scope="module")
def cohorts(census):
    return stage(facts.cohort_fact(census))


def test_infra_score_counts_seven_amenities_and_excludes_smart_tvs(census):
    scores = (
        schools.school_master(census)
        .select("pseudocode", "infra_score", "has_smart_tv")
        .collect()
    )
    assert_same_rows(scores, [(1, 7, 1), (2, 2, 1), (3, 0, 0), (5, 3, 0)])


def test_segment_fact(segments):
    base_year_columns = (
        "school_count",
        "total_enr_23",
        "total_tch_23",
        "avg_infra_score_23",
    )
    assert_same_rows(
        segments.select(
            *PLACE_KEY,
            *base_year_columns,
            "school_count_24",
            "total_enr_24",
            "enr_growth_pct"
        ).collect(),
        [
            ("Alpha", "North", "Rural", 2, 100, 4, 4.5, 3, 110, 10.0),
            ("Alpha", "North", "Urban", 1, 25, 0, 0.0, 0, 0, None),
            ("Beta", "North", "Unknown", 1, 10, 5, 3.0, 0, 0, None),
            ("Beta", "North", "Unknown", 0, 0, 0, None, 1, 15, None),
            ("Beta", "South", "Rural", 0, 0, 0, None, 1, 12, None),
        ],
    )


def test_cohort_fact_caps_rates_and_reports_100_for_unmatched_cohort(cohorts):
    rate_columns = (
        "transition_rate_8_9_girls",
        "transition_rate_8_9_boys",
        "transition_rate_10_11_boys",
    )
    assert_same_rows(
        cohorts.select(
            "social_category", "enr_c8_girls_23", "enr_c9_girls_24", *rate_columns
        ).collect(),
        [
            ("General", 100, 80, 80.0, 100.0, None),
            ("SC", 25, None, 100.0, None, None),
            ("ST", 0, 7, None, None, 80.0),
        ],
    )


def test_corrected_cohort_fact_reports_0_for_unmatched_cohort_and_includes_new_school(
    census,
):
    corrected_df = facts.build_corrected_cohort_fact(census)
    actual_df = corrected_df.select(
        "social_category", "enr_c9_girls_24", "transition_rate_8_9_girls"
    )
    assert_same_rows(
        actual_df.collect(),
        [("General", 80, 80.0), ("SC", 0, 0.0), ("ST", 7, None), ("OBC", 12, None)],
    )


def test_female_teacher_count_is_derived_only_when_column_is_missing(census, caplog):
    assert (
        clean_teachers(census.base.teacher).filter("pseudocode = 2").first().female_tch
        == 0
    )
    assert not caplog.messages
    year = census.base
    frames = {
        "profile": year.profile,
        "facility": year.facility,
        "enroll": year.enrolment,
    }
    census_without_female = Census(
        CensusYear.from_frames(2023, teacher=year.teacher.drop("female"), **frames),
        census.next,
    )
    states_df = facts.segment_fact(census_without_female, ["state"]).select(
        "state", "total_female_tch_23"
    )
    assert_same_rows(states_df.collect(), [("Alpha", 3 - 2 + 0), ("Beta", 2)])
    assert "no female column" in caplog.text


def test_state_rate_is_100_when_cohort_grows_from_zero(cohorts):
    states_df = transitions.state_rates(cohorts).select(
        "state", "tr_8_9_girls", "tr_8_9_boys"
    )
    assert_same_rows(
        states_df.collect(), [("Alpha", 64.0, 100.0), ("Beta", 100.0, None)]
    )


def test_infra_ranking_averages_segments_and_measure_weights_by_school_count(segments):
    lowest_df = infrastructure.get_lowest_scoring_districts(segments).select(
        "rank", "state", "district", "avg_infra_score_23"
    )
    assert_same_rows(
        lowest_df.collect(),
        [
            (1, "Alpha", "North", 2.25),
            (2, "Beta", "North", 3.0),
            (3, "Beta", "South", None),
        ],
    )
    weighted_df = dashboard.slice_measures(
        segments, dashboard.SEGMENT_MEASURES, ["state", "district"]
    )
    assert_same_rows(
        weighted_df.select("state", "district", "weighted_infra_score").collect(),
        [("Alpha", "North", 3.0), ("Beta", "North", 3.0), ("Beta", "South", 0.0)],
    )


def test_segment_without_teachers_has_null_ptr_and_zero_ptr_measure(segments):
    assert (
        dashboard.compute_segment_ptr(segments)
        .filter("rural_urban_label = 'Urban'")
        .first()
        .ptr_calculated
        is None
    )
    urban_df = dashboard.slice_measures(
        segments, dashboard.SEGMENT_MEASURES, filters={"rural_urban_label": "Urban"}
    )
    assert_same_rows(
        urban_df.select("ptr", "enrolment_growth").collect(), [(0.0, -100.0)]
    )


def test_aggregate_measures_accepts_null_filters_and_rejects_unknown_columns(segments):
    null_category_df = dashboard.slice_measures(
        segments, dashboard.SEGMENT_MEASURES, ["state"], {"school_category": [None]}
    )
    assert_same_rows(
        null_category_df.select("state", "school_count").collect(), [("Beta", 1)]
    )
    for selection in (
        {"by": ["social_category"]},
        {"filters": {"social_category": ["SC"]}},
    ):
        with pytest.raises(ValueError, match="social_category"):
            dashboard.slice_measures(segments, dashboard.SEGMENT_MEASURES, **selection)


def test_national_summary(segments):
    assert_same_rows(
        dashboard.compute_national_summary(segments).collect(), [(4, 135, 137, 9, 15.0)]
    )


def test_factor_trends_are_null_for_single_district(segments, cohorts):
    trends_df = retention.compute_factor_trends(
        retention.compute_district_factors(segments, cohorts)
    )
    assert_same_rows(
        trends_df.select("n", "r", "slope", "intercept").collect(),
        [(1, None, None, None)] * 2,
    )
    assert retention.compute_district_factors(
        segments, cohorts, min_girls=125
    ).isEmpty()
