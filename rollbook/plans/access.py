"""Secondary school access and estimated grade 8 to grade 9 pupil flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.codes import has_location_names
from rollbook.functions.columns import aliased_columns, text, sum_columns_or_zero
from rollbook.functions.ratios import capped_percent, ratio, ratio_or_zero
from rollbook.operators.joins import null_safe_join
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    explode_records,
)
from rollbook.plans.places import get_primary_places, get_distinct_school_places
from rollbook.plans.schools import school_pupils
from rollbook.sources.census import Census
from rollbook.sources.workspace import stage
from rollbook.vocabulary import BLOCK_KEY, DISTRICT_KEY, GENDERS, SCHOOL_CODE


def compute_secondary_gaps(census: Census) -> DataFrame:
    """For each named block with grade 8 pupils, count those who must change school and the schools teaching grade 9."""
    cohorts = school_pupils(census, "c8_enr_23", "c9_enr_24").fillna(0)
    schools = cohorts.join(
        get_distinct_school_places(census.base.profile, BLOCK_KEY).filter(
            has_location_names(BLOCK_KEY)
        ),
        SCHOOL_CODE,
    )
    blocks = schools.groupBy(*BLOCK_KEY).agg(
        *sum_columns_or_zero("c8_enr_23", "c9_enr_24"),
        *aliased_columns(
            secondary_schools="count_if(c9_enr_24 > 0)",
            pupils_must_move="sum(if(c9_enr_24 > 0, 0, c8_enr_23))",
        ),
    )
    return with_expressions(
        blocks.filter("c8_enr_23 > 0"),
        movers_per_secondary=ratio("pupils_must_move", "secondary_schools"),
        transition_rate=capped_percent("c9_enr_24", "c8_enr_23"),
    )


def estimate_pupil_flows(census: Census) -> DataFrame:
    """Estimate grade 8 outflows and grade 9 inflows for each school and gender.

    The census does not track pupils, so this assumes the shortest moves that explain the head counts:

    1. Pupils count as ``stayed`` up to the school's own grade 9 enrolment. Any grade 8 surplus counts as
       leavers, and any grade 9 surplus as newcomers.
    2. Leavers are matched to newcomers within the block: ``moved_in_block``, ``joined_from_block``.
    3. The rest are matched within the district: ``moved_in_district``, ``joined_from_district``.
    4. Unmatched leavers count as ``dropped_out``, which includes leaving the district. Unmatched newcomers
       count as ``joined_from_elsewhere``.

    Matches in a block or district are allocated to its schools pro rata. The expected flow between two schools
    is therefore the source's moved count times the destination's joined count, divided by the total matched,
    so school pairs need not be materialised. Each school has the same location in both years, and no matching
    is done in unnamed locations. Leavers from a school without a named district are therefore ``undetermined``.
    Negative totals for a grade and gender are clamped to 0.
    """
    counts = school_pupils(
        census, "enr_c8_boys_23", "enr_c8_girls_23", "enr_c9_boys_24", "enr_c9_girls_24"
    )
    gender_records = (
        {
            "gender": text(gender),
            "c8_enr_23": f"greatest(enr_c8_{gender.lower()}_23, 0)",
            "c9_enr_24": f"greatest(enr_c9_{gender.lower()}_24, 0)",
        }
        for gender in GENDERS
    )
    cohorts = explode_records(
        counts.join(get_primary_places(census, BLOCK_KEY), SCHOOL_CODE, "left"),
        [SCHOOL_CODE, *BLOCK_KEY],
        gender_records,
    )
    schools = with_expressions(
        stage(cohorts.filter("c8_enr_23 > 0 OR c9_enr_24 > 0")),
        leavers="greatest(c8_enr_23 - c9_enr_24, 0)",
        newcomers="greatest(c9_enr_24 - c8_enr_23, 0)",
    )
    with_district = schools.filter(has_location_names(DISTRICT_KEY))
    without_district = schools.filter(f"NOT {has_location_names(DISTRICT_KEY)}")
    blocks = _match_flows_at_level(with_district, BLOCK_KEY, "block")
    districts = _match_flows_at_level(blocks, DISTRICT_KEY, "district")
    match_rates = null_safe_join(
        blocks, districts.drop("leavers", "newcomers"), [*DISTRICT_KEY, "gender"]
    )
    matched = null_safe_join(
        with_district,
        stage(match_rates.drop("leavers", "newcomers")),
        [*BLOCK_KEY, "gender"],
    )
    return project(
        union_by_name(
            [matched, without_district.withColumnRenamed("leavers", "undetermined")]
        ).fillna(0),
        *cohorts.columns,
        stayed="least(c8_enr_23, c9_enr_24)",
        moved_in_block="leavers * block_placed",
        moved_in_district="leavers * (1 - block_placed) * district_placed",
        dropped_out="leavers * (1 - block_placed) * (1 - district_placed)",
        undetermined="undetermined",
        joined_from_block="newcomers * block_filled",
        joined_from_district="newcomers * (1 - block_filled) * district_filled",
        joined_from_elsewhere="newcomers * (1 - block_filled) * (1 - district_filled)",
    )


def _match_flows_at_level(
    flows: DataFrame, location_cols: Sequence[str], level: str
) -> DataFrame:
    """Match leavers to newcomers by location and gender, returning the match rate and unmatched count for each."""
    totals = flows.groupBy(*location_cols, "gender").agg(
        *aliased_columns(going="sum(leavers)", coming="sum(newcomers)")
    )
    matched = f"if({has_location_names(location_cols)}, least(going, coming), 0)"
    return project(
        totals,
        *location_cols,
        "gender",
        leavers=f"going - {matched}",
        newcomers=f"coming - {matched}",
        **{
            f"{level}_placed": ratio_or_zero(matched, "going"),
            f"{level}_filled": ratio_or_zero(matched, "coming"),
        },
    )
