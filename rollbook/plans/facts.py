"""The segment and cohort fact tables used by the report and the dashboard.

Both hold additive counts, so any ratio can be recomputed at a coarser grain. The analyses take these
tables as arguments and accept either freshly computed tables or ones loaded from exports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.amenities import STANDARD_SCORE
from rollbook.functions.columns import any_of, aliased_columns, sum_columns, text
from rollbook.functions.ratios import capped_percent, growth_percent
from rollbook.operators.joins import preaggregated_join
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    explode_records,
)
from rollbook.plans.cleaning import HAS_SCHOOL_ID, clean_profiles
from rollbook.plans.places import get_primary_places, sum_by_place
from rollbook.plans.schools import (
    get_cleaned_tables,
    category_count_column,
    school_pupils,
)
from rollbook.sources.census import Census
from rollbook.sources.exports import SEGMENT_EXPORT
from rollbook.sources.workspace import stage
from rollbook.vocabulary import (
    COHORT_CELL_KEY,
    COHORT_COUNT_COLUMNS,
    SCHOOL_CODE,
    SEGMENT_KEY,
    SOCIAL_CATEGORIES,
    STAGE_TRANSITIONS,
)

_MEASURES = tuple(name for name in SEGMENT_EXPORT.columns if name not in SEGMENT_KEY)
# Maps each resource total in the segment fact to the school master column it sums.
_RESOURCE_TOTALS = {
    "total_tch_23": "total_tch",
    "total_female_tch_23": "female_tch",
    "total_classrooms": "total_class_rooms",
    "total_classrooms_good": "classrooms_good",
    "schools_with_electricity": "has_electricity",
    "schools_with_library": "has_library",
    "schools_with_playground": "has_playground",
    "schools_with_internet": "has_internet",
    "schools_with_comp_lab": "has_comp_lab",
    "schools_with_smart_tv": "has_smart_tv",
    "total_girls_toilet_func": "girls_toilet_func",
    "total_boys_toilet_func": "boys_toilet_func",
    "schools_with_girls_toilet": "has_girls_toilet",
    "infra_points": "infra_score",
}
# Measures that default to 0 for a year in which the segment does not exist. The others stay null.
_ZERO_FILL_COLUMNS = (
    "school_count",
    "total_enr_23",
    "total_boys_23",
    "total_girls_23",
    "total_tch_23",
    "total_enr_24",
    "total_boys_24",
    "total_girls_24",
    "school_count_24",
)


def segment_fact(
    census: Census,
    by: Sequence[str] = SEGMENT_KEY,
    score: Sequence[str] = STANDARD_SCORE,
) -> DataFrame:
    """Aggregate schools, pupils, teachers, facilities and enrolment growth per segment, or at a coarser ``by`` grain.

    The base year covers the rows of the school master. The next year covers the profile rows that have
    enrolment, so a school without a facility or teacher row shows up as growth. Each year uses its own
    profile, and a segment with a null in its key has a separate row for each year. ``score`` lists the
    amenities that make up the infrastructure score.
    """
    return (
        _aggregate_segment_totals(census, by, score=score)
        .filter("has_schools")
        .selectExpr(*by, *_MEASURES)
    )


def aggregate_cohort_counts(
    census: Census,
    by: Sequence[str] = COHORT_CELL_KEY,
    counts: Sequence[str] = COHORT_COUNT_COLUMNS,
) -> DataFrame:
    """Aggregate both years' head counts per cohort cell, or at a coarser ``by`` grain.

    School locations for both years come from the base-year profile, so schools that open later are excluded.
    A year's counts are null if the group has no enrolment row in that year.
    """
    place_key, count_columns = _get_category_pivot_columns(by, counts)
    place_totals = sum_by_place(
        school_pupils(census, *count_columns), census.base.profile, place_key
    )
    return (
        _unpivot_cohort_counts(place_totals, by, counts)
        if "social_category" in by
        else place_totals
    )


def build_facts(
    census: Census,
    by: Sequence[str] = SEGMENT_KEY,
    cohort_by: Sequence[str] = COHORT_CELL_KEY,
    measures: Sequence[str] = _MEASURES,
    counts: Sequence[str] = COHORT_COUNT_COLUMNS,
    base_only: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Compute selected ``segment_fact`` measures and the ``aggregate_cohort_counts`` result in one scan of each table.

    ``by`` must include the location columns of ``cohort_by``. With ``base_only``, only base-year segments are returned
    and the next year's profile is not read.
    """
    place_key, count_columns = _get_category_pivot_columns(cohort_by, counts)
    segment_totals = stage(
        _aggregate_segment_totals(census, by, count_columns, base_only).selectExpr(
            *by, "has_schools", *measures, *count_columns
        )
    )
    cohorts = _unpivot_cohort_counts(
        segment_totals.groupBy(*place_key).agg(*sum_columns(*count_columns)),
        cohort_by,
        counts,
    )
    return segment_totals.filter("has_schools").selectExpr(*by, *measures), cohorts


def _aggregate_segment_totals(
    census: Census,
    by: Sequence[str],
    cohort_columns: Sequence[str] = (),
    base_only: bool = False,
    score: Sequence[str] = STANDARD_SCORE,
) -> DataFrame:
    """Aggregate segment measures and cohort counts. Tables are pre-aggregated by school; duplicates become weights."""
    years = [census.base] if base_only else census
    profiles = union_by_name(
        with_expressions(clean_profiles(year.profile), in_base=year is census.base)
        for year in years
    )
    school_segments = (
        profiles.filter(HAS_SCHOOL_ID)
        .groupBy(SCHOOL_CODE, "in_base", *by)
        .agg(*aliased_columns(copies="count(*)"))
    )
    _, *resource_tables = get_cleaned_tables(census.base, {"infra_score": score})
    resources = preaggregated_join(
        resource_tables, SCHOOL_CODE, (), list(_RESOURCE_TOTALS.values()), count="pairs"
    )
    count_columns = (
        f"{prefix}_{year.suffix}"
        for year in census
        for prefix in ("rows", "total_boys", "total_girls")
    )
    schools = with_expressions(
        school_pupils(census, *count_columns, *cohort_columns)
        .join(school_segments, SCHOOL_CODE)
        .join(resources, SCHOOL_CODE, "left"),
        weight_23="if(in_base AND rows_23 > 0, copies, NULL)",
        weight_24="if(NOT in_base AND rows_24 > 0, copies, NULL)",
    )
    agg_exprs = aliased_columns(
        school_count="sum(weight_23 * pairs)",
        school_count_24="sum(weight_24)",
        **{
            name: f"sum({name} * weight_23 * pairs)"
            for name in ("total_boys_23", "total_girls_23")
        },
        **{
            name: f"sum({name} * weight_24)"
            for name in ("total_boys_24", "total_girls_24")
        },
        **{
            name: f"sum({column} * weight_23)"
            for name, column in _RESOURCE_TOTALS.items()
        },
        **{name: f"sum({name} * if(in_base, copies, NULL))" for name in cohort_columns},
    )
    base_null_key_flag = aliased_columns(
        apart=f"in_base AND {any_of(f'{column} IS NULL' for column in by)}"
    )
    segments = with_expressions(
        schools.groupBy(*by, *base_null_key_flag).agg(*agg_exprs),
        total_enr_23="total_boys_23 + total_girls_23",
        total_enr_24="total_boys_24 + total_girls_24",
        avg_infra_score_23="infra_points / school_count",
        has_schools="coalesce(school_count, school_count_24) IS NOT NULL",
    )
    measures = {
        name: f"coalesce({name}, 0)" if name in _ZERO_FILL_COLUMNS else name
        for name in _MEASURES
    }
    measures["enr_growth_pct"] = growth_percent("total_enr_23", "total_enr_24")
    return project(segments, *by, "has_schools", *cohort_columns, **measures)


def _get_category_pivot_columns(
    by: Sequence[str], counts: Sequence[str]
) -> tuple[Sequence[str], Sequence[str]]:
    """Return grouping and count columns with social categories pivoted, so each school is one row, shuffled once."""
    if "social_category" not in by:
        return by, counts
    pivot_columns = [
        category_count_column(category, column)
        for category in SOCIAL_CATEGORIES.values()
        for column in counts
    ]
    return [column for column in by if column != "social_category"], pivot_columns


def _unpivot_cohort_counts(
    place_totals: DataFrame, by: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Unpivot the columns from ``_get_category_pivot_columns``, keeping groups with enrolment in either year."""
    if "social_category" in by:
        category_records = (
            {
                "social_category": text(category),
                **{
                    column: category_count_column(category, column) for column in counts
                },
            }
            for category in SOCIAL_CATEGORIES.values()
        )
        place_totals = explode_records(
            place_totals, _get_category_pivot_columns(by, counts)[0], category_records
        )
    return place_totals.filter(f"coalesce({', '.join(counts)}) IS NOT NULL").selectExpr(
        *by, *counts
    )


def with_cohort_rates(cohort_counts: DataFrame) -> DataFrame:
    """Add the four capped transition rates to the cohort head counts."""
    rate_exprs = {
        f"transition_rate_{transition.label}": capped_percent(
            transition.later, transition.earlier
        )
        for transition in STAGE_TRANSITIONS
    }
    return with_expressions(cohort_counts, **rate_exprs)


def cohort_fact(census: Census) -> DataFrame:
    """Compute grade 8-to-9 and 10-to-11 counts and rates by district, social category, area and gender.

    A cell with no next-year rows gets a rate of 100. ``build_corrected_cohort_fact`` fixes this known issue.
    """
    return with_cohort_rates(aggregate_cohort_counts(census))


def build_corrected_cohort_fact(census: Census) -> DataFrame:
    """Build the cohort fact table with three corrections.

    A cohort with no next-year rows gets a rate of 0, schools that open in the next year are included, and a
    school with multiple profile rows is counted once.
    """
    place_key, count_columns = _get_category_pivot_columns(
        COHORT_CELL_KEY, COHORT_COUNT_COLUMNS
    )
    schools = school_pupils(census, *count_columns).join(
        get_primary_places(census, place_key), SCHOOL_CODE
    )
    cohort_counts = _unpivot_cohort_counts(
        schools.groupBy(*place_key).agg(*sum_columns(*count_columns)),
        COHORT_CELL_KEY,
        COHORT_COUNT_COLUMNS,
    )
    return with_cohort_rates(cohort_counts.fillna(0))
