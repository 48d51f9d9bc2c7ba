"""Export job: transforms two census years into the three CSV tables used by the report and dashboard."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import text, sum_or_zero
from rollbook.operators.reshape import project, union_by_name
from rollbook.plans.facts import build_facts, with_cohort_rates
from rollbook.plans.quality import validate_export, validate_rate_bounds
from rollbook.session import map_concurrently, run_concurrently
from rollbook.sources.census import Census
from rollbook.sources.exports import (
    ANEMIA_EXPORT,
    COHORT_EXPORT,
    EXPORTS,
    SEGMENT_EXPORT,
    Export,
    resolve_export_path,
    read_csv,
    read_export,
    write_csv,
)
from rollbook.sources.literals import create_literal_table
from rollbook.sources.tables import STATE_ANEMIA, conform_to_schema
from rollbook.vocabulary import GIRLS_8_9

log = logging.getLogger(__name__)

# One control total per year, so consumers can verify that an export was fully loaded.
_CONTROL_TOTALS = {
    SEGMENT_EXPORT: (sum_or_zero("total_enr_23"), sum_or_zero("total_enr_24")),
    COHORT_EXPORT: (sum_or_zero(GIRLS_8_9.earlier), sum_or_zero(GIRLS_8_9.later)),
    ANEMIA_EXPORT: ("bigint(NULL)", "bigint(NULL)"),
}


def run_exports(
    spark: SparkSession,
    base_folder: str,
    next_folder: str,
    state_rates: DataFrame,
    out_folder: str,
) -> DataFrame:
    """Write and validate the three exports, and return their sizes and control totals.

    A missing table or column raises before anything is written. Data quality violations in the output are
    logged but do not fail the job, since a census always has some missing location names and negative counts.
    """
    write_exports(Census.open(spark, base_folder, next_folder), state_rates, out_folder)
    summary = compute_export_metrics(spark, out_folder)
    summary_rows, export_checks, rate_checks = run_concurrently(
        spark,
        summary.collect,
        lambda: validate_exports(spark, out_folder).collect(),
        validate_rate_bounds(read_export(spark, out_folder, COHORT_EXPORT)).collect,
    )
    for check in export_checks:
        if check.violations:
            log.warning(
                "Export %s has %d violation(s) of %s",
                check.export_name,
                check.violations,
                check.check_name,
            )
    for rate_check in rate_checks:
        if rate_check.violations:
            log.warning(
                "%d value(s) of %s lie outside 0 to 100",
                rate_check.violations,
                rate_check.rate_name,
            )
    for row in summary_rows:
        log.info("Export %s has %d rows", row.export_name, row.row_count)
    return create_literal_table(spark, dict(summary.dtypes), summary_rows)


def write_exports(census: Census, state_rates: DataFrame, folder: str) -> None:
    """Write both fact tables and the state rates as CSV, overwriting existing exports in the folder."""
    census.validate()
    rates = conform_to_schema(state_rates, STATE_ANEMIA).selectExpr(
        *ANEMIA_EXPORT.columns
    )
    segments, cohorts = build_facts(census)
    run_concurrently(
        rates.sparkSession,
        lambda: write_csv(segments, folder, SEGMENT_EXPORT.name),
        lambda: write_csv(with_cohort_rates(cohorts), folder, COHORT_EXPORT.name),
        lambda: write_csv(rates, folder, ANEMIA_EXPORT.name),
    )


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Run four data quality checks on each export's files and headers, and return the violation counts."""

    def run_checks(export: Export) -> DataFrame:
        return validate_export(
            export, read_csv(spark, resolve_export_path(spark, folder, export))
        )

    return union_by_name(map_concurrently(spark, run_checks, EXPORTS))


def compute_export_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, column count and yearly control totals of each written export."""

    def compute_metrics(export: Export) -> DataFrame:
        export_df = read_export(spark, folder, export)
        base_year_total, next_year_total = _CONTROL_TOTALS[export]
        return project(
            export_df,
            export_name=text(export.name),
            row_count="count(*)",
            column_count=len(export_df.columns),
            control_23=base_year_total,
            control_24=next_year_total,
        )

    return union_by_name(map(compute_metrics, EXPORTS))
