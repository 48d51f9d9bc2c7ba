"""Dashboard measures at any aggregation level and under any filter.

Ratios are computed from fact table sums, never by averaging stored ratios, so they are correct for
every selection. They are not capped, and they are 0 when the denominator is 0.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from rollbook.functions.columns import aliased_columns, sum_or_zero, sum_columns_or_zero
from rollbook.functions.ratios import (
    to_percent,
    ratio_or_zero,
    ratio_zero_if_empty,
    signed_ratio,
)
from rollbook.operators.reshape import project, union_by_name
from rollbook.vocabulary import (
    AREA,
    DISTRICT_KEY,
    DISTRICT_AREA_KEY,
    GIRLS_8_9,
    GIRLS_10_11,
    SEGMENT_KEY,
    STATE_KEY,
    head_count_columns,
)


def _share(numerator: str, denominator: str) -> str:
    return ratio_or_zero(sum_or_zero(numerator), sum_or_zero(denominator))


# Scores are integers, so rounding recovers a segment's exact total score from its mean.
INFRA_POINTS = "rint(avg_infra_score_23 * school_count)"

SEGMENT_MEASURES = {
    "school_count": sum_or_zero("school_count"),
    "ptr": _share("total_enr_23", "total_tch_23"),
    "pct_schools_electricity": to_percent(
        _share("schools_with_electricity", "school_count")
    ),
    "pct_schools_girls_toilet": to_percent(
        _share("schools_with_girls_toilet", "school_count")
    ),
    "enrolment_growth": to_percent(
        _share("total_enr_24 - total_enr_23", "total_enr_23")
    ),
    "weighted_infra_score": _share(INFRA_POINTS, "school_count"),
}
COHORT_MEASURES = {
    GIRLS_8_9.earlier: sum_or_zero(GIRLS_8_9.earlier),
    GIRLS_10_11.earlier: sum_or_zero(GIRLS_10_11.earlier),
    "girls_transition_8_9": to_percent(_share(GIRLS_8_9.later, GIRLS_8_9.earlier)),
    "girls_transition_10_11": to_percent(
        _share(GIRLS_10_11.later, GIRLS_10_11.earlier)
    ),
}
# The columns summed by the cohort measures, and the segment fact columns used by ``drill_across``.
GIRLS_COUNTS = head_count_columns([GIRLS_8_9, GIRLS_10_11])
LINKED_RESOURCES = (
    "school_count",
    "total_enr_23",
    "total_tch_23",
    "schools_with_girls_toilet",
)

# Dashboard filters for each fact table. Each key is a flag marking the rows grouped by the mapped column.
SEGMENT_FILTERS = {
    "by_area": AREA,
    "by_category": "school_category",
    "by_management": "managment",
}
COHORT_FILTERS = {"by_area": AREA, "by_social": "social_category"}


def slice_measures(
    fact_df: DataFrame,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    filters: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Aggregate the measures per ``by``, over rows where each ``filters`` column holds one of its listed values.

    None in a list matches nulls. Raises ValueError if a column is missing from the fact table.
    """
    filters = filters or {}
    if missing_columns := [
        column for column in (*by, *filters) if column not in fact_df.columns
    ]:
        raise ValueError(f"The fact table has no column {', '.join(missing_columns)}")
    return (
        _apply_filters(fact_df, filters).groupBy(*by).agg(*aliased_columns(**measures))
    )


def slice_facts(
    segments: DataFrame,
    cohorts: DataFrame,
    by: Sequence[str] = (),
    filters: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Aggregate the measures of both fact tables for every ``by`` group with a matching row in either.

    A filter applies only to a table that has its column. A table missing a ``by`` column is grouped under null for it.
    Raises ValueError if a column is missing from both tables.
    """
    filters, available_columns = filters or {}, {*segments.columns, *cohorts.columns}
    if missing_columns := [
        column for column in (*by, *filters) if column not in available_columns
    ]:
        raise ValueError(
            f"Neither fact table has a column {', '.join(missing_columns)}"
        )
    count_columns = ("school_count", GIRLS_8_9.earlier)
    measures = {
        **dict.fromkeys(count_columns),
        **SEGMENT_MEASURES,
        **COHORT_MEASURES,
        "_rows": "count(*)",
    }
    aggregated_df = (
        union_by_name(
            _apply_filters(fact_df, filters) for fact_df in (segments, cohorts)
        )
        .groupBy(*by)
        .agg(*aliased_columns(**measures))
    )
    return aggregated_df.filter("_rows > 0").drop("_rows", GIRLS_10_11.earlier)


def _apply_filters(fact_df: DataFrame, filters: Mapping[str, Collection]) -> DataFrame:
    for column in filters.keys() & fact_df.columns:
        allowed_values = (
            [filters[column]]
            if isinstance(filters[column], str)
            else list(filters[column])
        )
        condition = fact_df[column].isin(allowed_values)
        fact_df = fact_df.filter(
            condition | fact_df[column].isNull()
            if None in allowed_values
            else condition
        )
    return fact_df


def aggregate_measures_by_level(
    fact_df: DataFrame, measures: Mapping[str, str], filters: Mapping[str, str]
) -> DataFrame:
    """Aggregate the measures at nation, state and district level, for every subset of the filter columns.

    ``place_level`` and the filter flags distinguish a rolled-up column from one whose value is null.
    """
    filter_columns = list(filters.values())
    subsets = [
        subset
        for size in range(len(filter_columns) + 1)
        for subset in combinations(filter_columns, size)
    ]
    grouping_sets = [
        [*place_key, *subset]
        for place_key in ((), STATE_KEY, DISTRICT_KEY)
        for subset in subsets
    ]
    grouping_indicators = {
        "place_level": "CASE 1 WHEN grouping(state) THEN 'nation' WHEN grouping(district) THEN 'state'"
        " ELSE 'district' END",
        **{flag: f"grouping({column}) = 0" for flag, column in filters.items()},
    }
    aggregated_df = fact_df.groupingSets(
        grouping_sets, *DISTRICT_KEY, *filter_columns
    ).agg(*aliased_columns(**grouping_indicators, **measures))
    return aggregated_df.selectExpr(
        *grouping_indicators, *DISTRICT_KEY, *filter_columns, *measures
    )


def drill_across(
    segments: DataFrame, cohorts: DataFrame, by: Sequence[str] = DISTRICT_AREA_KEY
) -> DataFrame:
    """Combine resource measures and the girls' transition rate for every ``by`` group in either fact table.

    The shared columns are not a unique key of either table, so a join would fan out and inflate the counts.
    The tables are unioned and aggregated instead.
    """
    girls_columns = (GIRLS_8_9.earlier, GIRLS_8_9.later)
    combined_df = union_by_name(
        [
            segments.selectExpr(*by, *LINKED_RESOURCES),
            cohorts.selectExpr(*by, *girls_columns),
        ]
    )
    return combined_df.groupBy(*by).agg(
        *sum_columns_or_zero(*LINKED_RESOURCES, *girls_columns),
        *aliased_columns(
            ptr=SEGMENT_MEASURES["ptr"],
            pct_schools_girls_toilet=SEGMENT_MEASURES["pct_schools_girls_toilet"],
            girls_transition_8_9=COHORT_MEASURES["girls_transition_8_9"],
        ),
    )


def compute_national_summary(segments: DataFrame) -> DataFrame:
    """Return one row with the national school, pupil and teacher totals and the pupil-teacher ratio."""
    return project(
        segments,
        total_schools=sum_or_zero("school_count"),
        total_enr_23=sum_or_zero("total_enr_23"),
        total_enr_24=sum_or_zero("total_enr_24"),
        total_tch_23=sum_or_zero("total_tch_23"),
        national_ptr=signed_ratio(
            sum_or_zero("total_enr_23"), sum_or_zero("total_tch_23")
        ),
    )


def compute_segment_ptr(segments: DataFrame) -> DataFrame:
    """Compute each segment's pupil-teacher ratio: 0 if both counts are 0, null if it has pupils but no teachers."""
    ptr = ratio_zero_if_empty("total_enr_23", "total_tch_23")
    return project(
        segments, *SEGMENT_KEY, "total_enr_23", "total_tch_23", ptr_calculated=ptr
    )
