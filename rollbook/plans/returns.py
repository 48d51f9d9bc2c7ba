"""Apply late, corrected and withdrawn enrolment returns and compute the resulting revisions.

A return restates all counts for one enrolment key. The latest filed return per key takes precedence, with
ties broken by the highest ``return_id``, so arrival order and duplicate deliveries do not affect the result.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from rollbook.functions.columns import (
    array,
    aliased_columns,
    record,
    sum_columns,
    sum_columns_or_zero,
)
from rollbook.functions.dates import day, utc_month
from rollbook.functions.pupils import pupils
from rollbook.operators.joins import lookup_join
from rollbook.operators.ranking import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    first_row_per_group,
    over,
)
from rollbook.operators.reshape import with_expressions, project, union_by_name
from rollbook.plans.cleaning import filter_social_category_rows, with_social_category
from rollbook.plans.facts import aggregate_cohort_counts, with_cohort_rates
from rollbook.plans.places import sum_by_place, sum_by_weighted_place
from rollbook.plans.schools import get_year_count_exprs
from rollbook.sources.census import Census, CensusYear
from rollbook.sources.exports import COHORT_EXPORT
from rollbook.sources.tables import ENROLMENT, RETURNS
from rollbook.vocabulary import (
    COHORT_CELL_KEY,
    COHORT_COUNT_COLUMNS,
    ENROLMENT_KEY,
    SCHOOL_CODE,
    STAGE_TRANSITIONS,
)

PRECEDENCE_COLUMNS = ("filed_at", "return_id")
RECEIPT_MONTH = utc_month("received_at")
SOCIAL_KEY = (SCHOOL_CODE, "item_id")
_NULL_PRECEDENCE = {
    name: f"CAST(NULL AS {RETURNS.columns[name]})" for name in PRECEDENCE_COLUMNS
}

# Restated enrolment records each row's source return and keeps withdrawn keys as tombstones, so
# a late-arriving older return cannot overwrite a key or restore a withdrawn one.
RESTATED_COLUMNS = {
    **ENROLMENT.columns,
    **{name: RETURNS.columns[name] for name in (*PRECEDENCE_COLUMNS, "withdrawn")},
}

# The incremental cohort fact also counts each cell's next-year rows, to distinguish a sum of 0 from no rows.
CELL_COLUMNS = {**COHORT_EXPORT.columns, "rows_24": "bigint"}
_CELL_COUNTS = (*COHORT_COUNT_COLUMNS, "rows_24")


def filing_struct(value_exprs: Mapping[str, str]) -> str:
    """Build a struct of the precedence columns and the given values, so that ``max`` selects a key's latest return."""
    return record({**{column: column for column in PRECEDENCE_COLUMNS}, **value_exprs})


def to_restated_schema(enrolment_df: DataFrame) -> DataFrame:
    """Convert a yearly enrolment table to the ``RESTATED_COLUMNS`` schema, with no returns applied."""
    return project(
        enrolment_df, *ENROLMENT.columns, **_NULL_PRECEDENCE, withdrawn="false"
    )


def get_latest_returns(returns_df: DataFrame) -> DataFrame:
    """Select the latest return for each key, in the ``RESTATED_COLUMNS`` schema."""
    return first_row_per_group(
        returns_df.selectExpr(*RESTATED_COLUMNS),
        ENROLMENT_KEY,
        [f"{column} DESC" for column in PRECEDENCE_COLUMNS],
    )


def filter_superseding_returns(
    incoming_df: DataFrame, applied_df: DataFrame
) -> DataFrame:
    """Filter the latest returns in ``incoming_df`` to those that supersede every return already applied to their key."""
    latest_applied_df = applied_df.groupBy(*ENROLMENT_KEY).agg(
        *aliased_columns(standing=f"max({filing_struct({})})")
    )
    joined_df = incoming_df.join(latest_applied_df, list(ENROLMENT_KEY), "left")
    return joined_df.filter(f"standing IS NULL OR {filing_struct({})} > standing").drop(
        "standing"
    )


def restate_enrolment(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert returns into restated enrolment, replacing all existing rows for each key in ``updates_df``."""
    return updates_df.unionByName(
        lookup_join(
            current_df,
            updates_df.selectExpr(*ENROLMENT_KEY),
            ENROLMENT_KEY,
            "left_anti",
        )
    )


def build_baseline_filings(
    enrolment_df: DataFrame, count_exprs: Mapping[str, str]
) -> DataFrame:
    """Sum a yearly table's social category rows per key into baseline filings that any return supersedes."""
    totals_df = (
        project(filter_social_category_rows(enrolment_df), *SOCIAL_KEY, **count_exprs)
        .groupBy(*SOCIAL_KEY)
        .agg(*sum_columns(*count_exprs))
    )
    return with_expressions(
        totals_df,
        **_NULL_PRECEDENCE,
        **{f"{name}_change": "0L" for name in count_exprs},
    )


def compute_monthly_revisions(
    current_df: DataFrame, returns_df: DataFrame, count_exprs: Mapping[str, str]
) -> DataFrame:
    """For each UTC receipt ``month``, find the returns that supersede both the current filing and all earlier months.

    Each row has the return's counts and their deltas. All months are computed in one pass. Returns are first
    deduplicated to one per key and month, so a window partition never has more rows than there are months,
    however often a school files.
    """
    filing_expr = filing_struct(
        {name: f"if(withdrawn, 0, {sql})" for name, sql in count_exprs.items()}
    )
    filings_df = project(
        filter_social_category_rows(returns_df),
        *SOCIAL_KEY,
        month=RECEIPT_MONTH,
        stated=filing_expr,
    )
    monthly_latest_df = filings_df.groupBy(*SOCIAL_KEY, "month").agg(
        *aliased_columns(best="max(stated)")
    )
    baseline_df = project(
        current_df,
        *SOCIAL_KEY,
        standing=filing_struct({name: name for name in count_exprs}),
    )
    previous_expr = f"max(best) {over(SOCIAL_KEY, ['month'], PRECEDING_ROWS_FRAME)}"
    history_df = with_expressions(
        monthly_latest_df.join(baseline_df, list(SOCIAL_KEY), "left"),
        replaced=f"greatest(standing, {previous_expr})",
    )
    delta_exprs = {
        f"{name}_change": f"best.{name} - coalesce(replaced.{name}, 0)"
        for name in count_exprs
    }
    return project(
        history_df.filter("replaced IS NULL OR best > replaced"),
        *SOCIAL_KEY,
        "month",
        "best.*",
        **delta_exprs,
    )


def get_monthly_batch_names(returns_df: DataFrame) -> dict[date, str]:
    """Map each UTC receipt month's first day, oldest first, to a batch name containing its row count and checksum."""
    fingerprint_aggs = aliased_columns(
        deliveries="count(*)",
        checksum="abs(sum(CAST(xxhash64(return_id) AS DECIMAL(28))))",
    )
    months_df = (
        project(returns_df, "return_id", month=RECEIPT_MONTH)
        .groupBy("month")
        .agg(*fingerprint_aggs)
    )
    return {
        month: f"{month:%Y-%m}_{row_count}_{checksum}"
        for month, row_count, checksum in sorted(months_df.collect())
    }


def compute_monthly_totals(year: CensusYear, returns_df: DataFrame) -> DataFrame:
    """Compute each state's enrolment as of the end of every UTC month with returns, and that month's ``revision``."""
    school_totals_df = (
        filter_social_category_rows(year.enrolment)
        .groupBy(SCHOOL_CODE)
        .agg(*aliased_columns(filed=f"sum({pupils()})"))
    )
    states_df = union_by_name(
        [
            year.profile.selectExpr("state").distinct(),
            sum_by_place(school_totals_df, year.profile, ["state"]),
        ]
    )
    months_expr = array(map(day, get_monthly_batch_names(returns_df)))
    state_months_df = with_expressions(
        states_df, month=f"explode(CAST({months_expr} AS ARRAY<DATE>))"
    )

    count_exprs = {"enrolled": pupils()}
    revisions_df = compute_monthly_revisions(
        build_baseline_filings(year.enrolment, count_exprs), returns_df, count_exprs
    )
    deltas_df = project(revisions_df, SCHOOL_CODE, "month", revision="enrolled_change")
    combined_df = union_by_name(
        [state_months_df, sum_by_place(deltas_df, year.profile, ["state", "month"])]
    )
    return project(
        combined_df.groupBy("state", "month").agg(
            *sum_columns_or_zero("filed", "revision")
        ),
        month_start="month",
        state="state",
        **{
            f"total_enr_{year.suffix}": f"filed + sum(revision) {over(['state'], ['month'], CUMULATIVE_FRAME)}"
        },
        revision="revision",
    )


def build_cohort_cells(census: Census) -> DataFrame:
    """Build the initial cohort fact in the ``CELL_COLUMNS`` schema, with no returns applied."""
    return with_cohort_rates(aggregate_cohort_counts(census, counts=_CELL_COUNTS))


def get_restatable_count_exprs(census: Census) -> dict[str, str]:
    """Map each cohort cell count that returns can change to its SQL expression over an enrolment row."""
    return get_year_count_exprs(census.next, _CELL_COUNTS)


def merge_cell_revisions(
    cells_df: DataFrame, revisions_df: DataFrame, places_df: DataFrame
) -> DataFrame:
    """Apply one month of ``compute_monthly_revisions`` output: upsert affected cells and delete those left without rows."""
    delta_exprs = {
        name: f"{name}_change" for name in _CELL_COUNTS if name in revisions_df.columns
    }
    school_deltas_df = with_social_category(
        project(revisions_df, *SOCIAL_KEY, **delta_exprs)
    )
    cell_deltas_df = sum_by_weighted_place(school_deltas_df, places_df, COHORT_CELL_KEY)
    totals_df = (
        union_by_name([cells_df, cell_deltas_df])
        .groupBy(*COHORT_CELL_KEY)
        .agg(*sum_columns(*_CELL_COUNTS))
    )
    base_year_cols = (transition.earlier for transition in STAGE_TRANSITIONS)
    next_year_exprs = {
        transition.later: f"if(rows_24 > 0, {transition.later}, NULL)"
        for transition in STAGE_TRANSITIONS
    }
    revised_df = project(
        totals_df, *COHORT_CELL_KEY, "rows_24", *base_year_cols, **next_year_exprs
    )
    return with_cohort_rates(
        revised_df.filter(f"coalesce({', '.join(COHORT_COUNT_COLUMNS)}) IS NOT NULL")
    )
