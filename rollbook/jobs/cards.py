"""Report card job for district officers: compares district indicators with state and national values."""

from pyspark.sql import DataFrame

from rollbook.functions.codes import has_location_names
from rollbook.functions.columns import text, sum_columns_or_zero
from rollbook.functions.ratios import ratio
from rollbook.operators.ranking import over
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    explode_records,
)
from rollbook.plans.dashboard import GIRLS_COUNTS, INFRA_POINTS
from rollbook.plans.facts import build_facts
from rollbook.plans.staffing import compute_ptr_compliance
from rollbook.sources.census import Census
from rollbook.sources.exports import write_csv
from rollbook.sources.workspace import stage
from rollbook.vocabulary import DISTRICT_KEY, GIRLS_8_9, GIRLS_10_11

CARDS = "district_report_cards"

# Each entry is (numerator, denominator, scale), evaluated as sum(numerator) / sum(denominator) * scale.
_INDICATORS = {
    "ptr": ("total_enr_23", "total_tch_23", 1),
    "pct_schools_electricity": ("schools_with_electricity", "school_count", 100),
    "pct_schools_girls_toilet": ("schools_with_girls_toilet", "school_count", 100),
    "enrolment_growth": ("total_enr_24 - total_enr_23", "total_enr_23", 100),
    "weighted_infra_score": (f"bigint({INFRA_POINTS})", "school_count", 1),
    "girls_transition_8_9": (GIRLS_8_9.later, GIRLS_8_9.earlier, 100),
    "girls_transition_10_11": (GIRLS_10_11.later, GIRLS_10_11.earlier, 100),
    "pct_violating": ("schools_violating", "schools - schools_without_teachers", 100),
}
_RANK_ORDER = (
    "round(value, 6) * if(indicator IN ('ptr', 'pct_violating'), 1, -1) NULLS LAST"
)
# Filesystem-safe slug. The hash suffix distinguishes names that differ only in case or punctuation.
_STATE_FOLDER = "left(regexp_replace(lower(state), '[^a-z0-9]+', '-'), 40) || '-' || left(sha2(state, 256), 12)"


def publish_report_cards(
    census: Census, code_book: DataFrame, folder: str
) -> DataFrame:
    """Write the report cards as CSV partitioned by state, overwriting all existing cards, and return them."""
    segments, cohorts = build_facts(
        census, DISTRICT_KEY, DISTRICT_KEY, counts=GIRLS_COUNTS
    )
    cards = stage(
        build_report_cards(segments, cohorts, compute_ptr_compliance(census, code_book))
    )
    output_df = with_expressions(cards, state_folder=_STATE_FOLDER).repartition(
        "state_folder"
    )
    write_csv(
        output_df.sortWithinPartitions("state_folder", "district", "indicator"),
        folder,
        CARDS,
        ["state_folder"],
    )
    return cards


def build_report_cards(
    segments: DataFrame, cohorts: DataFrame, ptr_compliance: DataFrame
) -> DataFrame:
    """Build one row per named district and indicator from both fact tables and ``compute_ptr_compliance`` output.

    Values are uncapped, and null unless the denominator is positive. Unnamed locations get no card but count towards
    state and national values. Ranks are computed per state; ties share a rank and null values are unranked.
    """
    indicators = (
        {
            "indicator": text(name),
            "part": numerator,
            "whole": denominator,
            "scale": scale,
        }
        for name, (numerator, denominator, scale) in _INDICATORS.items()
    )
    unpivoted = explode_records(
        union_by_name([segments, cohorts, ptr_compliance]), DISTRICT_KEY, indicators
    )
    districts = unpivoted.groupBy(*DISTRICT_KEY, "indicator", "scale").agg(
        *sum_columns_or_zero("part", "whole")
    )

    def roll_up(*location_columns: str) -> str:
        window = over([*location_columns, "indicator"])
        return f"{ratio(f'sum(part) {window}', f'sum(whole) {window}')} * scale"

    exprs = {
        "value": f"{ratio('part', 'whole')} * scale",
        "state_value": roll_up("state"),
        "national_value": roll_up(),
    }
    cards = project(districts, *DISTRICT_KEY, "indicator", **exprs).filter(
        has_location_names(DISTRICT_KEY)
    )
    return with_expressions(
        cards,
        state_rank=f"if(value IS NULL, NULL, rank() {over(['state', 'indicator'], [_RANK_ORDER])})",
    )
