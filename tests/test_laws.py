"""Test invariants across related results, using a census with data quality issues."""

import numpy as np
import pytest

from rollbook.functions.amenities import SCORE_DEFINITIONS
from rollbook.plans import dashboard, enrolment, facts, infrastructure, schools
from rollbook.sources.census import Census
from rollbook.sources.workspace import stage
from rollbook.vocabulary import DISTRICT_KEY, STATE_KEY
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def census(spark, messy_dir):
    return Census.open(spark, messy_dir)


@pytest.fixture(scope="module")
def segments(census):
    return stage(facts.segment_fact(census))


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_every_dashboard_grouping_set_counts_all_schools(census, segments):
    measures_df = to_pandas(
        dashboard.aggregate_measures_by_level(
            segments, dashboard.SEGMENT_MEASURES, dashboard.SEGMENT_FILTERS
        )
    )
    school_counts = measures_df.groupby(
        ["place_level", *dashboard.SEGMENT_FILTERS]
    ).school_count.sum()
    assert list(school_counts) == [schools.school_master(census).count()] * 24


def test_weighted_infra_score_equals_school_level_mean(census, segments):
    expected_means = (
        to_pandas(schools.school_master(census)).groupby("state").infra_score.mean()
    )
    state_measures = to_pandas(
        dashboard.slice_measures(segments, dashboard.SEGMENT_MEASURES, STATE_KEY)
    ).set_index("state")
    assert np.allclose(
        state_measures.weighted_infra_score[expected_means.index], expected_means
    )


def test_measures_match_across_fact_table_grains(census, segments):
    coarse_df, fine_df = (
        dashboard.slice_measures(fact_df, dashboard.SEGMENT_MEASURES, DISTRICT_KEY)
        for fact_df in (facts.segment_fact(census, DISTRICT_KEY), segments)
    )
    assert_same_table(coarse_df, fine_df)


@pytest.mark.parametrize("by", [(), STATE_KEY, DISTRICT_KEY])
def test_drill_across_does_not_double_count(census, segments, by):
    cohorts = facts.cohort_fact(census)
    joined_df = to_pandas(dashboard.drill_across(segments, cohorts, by))
    assert joined_df.total_enr_23.sum() == to_pandas(segments).total_enr_23.sum()
    assert joined_df.enr_c9_girls_24.sum() == to_pandas(cohorts).enr_c9_girls_24.sum()


def test_segment_fact_matches_score_bands_for_alternative_score_definition(census):
    bands = to_pandas(infrastructure.score_bands(census)).query(
        "definition == 'without_library'"
    )
    fact_df = facts.segment_fact(
        census, STATE_KEY, score=SCORE_DEFINITIONS["without_library"]
    )
    national_measures = dashboard.slice_measures(
        fact_df, dashboard.SEGMENT_MEASURES
    ).first()
    assert national_measures.weighted_infra_score == pytest.approx(
        np.average(bands.infra_score, weights=bands.schools)
    )


def test_item_group_filters_disadvantaged_share_numerator_only(census):
    join_keys = ["census_year", *DISTRICT_KEY, "pupil_group"]
    joined_df = to_pandas(
        enrolment.compute_disadvantaged_shares(census, item_group=3)
    ).merge(to_pandas(enrolment.compute_disadvantaged_shares(census)), on=join_keys)
    assert (
        set(joined_df.pupil_group) == {"BPL"}
        and joined_df.pupils_x.sum() < joined_df.pupils_y.sum()
    )
    assert (joined_df.all_pupils_x == joined_df.all_pupils_y).all()
