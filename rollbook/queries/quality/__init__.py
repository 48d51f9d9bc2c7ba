"""Data quality checks for the raw census tables and derived results."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.quarantine import run_quarantine
from rollbook.plans import health, quality
from rollbook.plans.facts import cohort_fact
from rollbook.plans.staffing import school_ptr
from rollbook.queries.outputs import resolve_output_folder
from rollbook.sources.census import Census, open_table, table_label
from rollbook.sources.tables import ENROLMENT, RETURNS, STATE_ANEMIA


def load_census_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eight yearly tables against their schemas and return the null count for each expected column."""
    return quality.compute_completeness(Census.open(spark, data_dir))


def quarantine_census_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each table's valid and quarantined rows and return row counts by validation result."""
    return run_quarantine(
        Census.open(spark, data_dir),
        resolve_output_folder(spark, out_dir, "validated_census"),
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each table and report whether their rows are identical or conflicting."""
    return quality.repeated_keys(Census.open(spark, data_dir))


def frequent_school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: school codes that account for at least 1% of the rows in an enrolment or returns table."""
    tables = {
        table_label(ENROLMENT, year.year): year.enrolment
        for year in Census.open(spark, data_dir)
    }
    return quality.find_hot_school_codes(
        {**tables, RETURNS.name: open_table(spark, data_dir, RETURNS)}
    )


def suspect_enrolment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: enrolment counts far above the rest of their row and the other year."""
    return quality.find_enrolment_outliers(Census.open(spark, data_dir))


def school_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools and pupils per combination of source tables and report which are included in the segment fact."""
    return quality.compute_table_coverage(Census.open(spark, data_dir))


def unmatched_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state names left unmatched when joining the census to the anemia rates."""
    return health.unmatched_states(
        Census.open(spark, data_dir).base.profile,
        open_table(spark, data_dir, STATE_ANEMIA),
    )


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map state, district and block name variants, which split a location's rows, to the most common spelling."""
    return quality.find_spelling_variants(Census.open(spark, data_dir))


def school_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible, weighted 5% sample of schools for on-site audits, stratified by district and area."""
    return quality.draw_audit_sample(
        Census.open(spark, data_dir).base.profile, seed=seed
    )


def check_rate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the cohort fact's rates lie outside 0 to 100, and how many sit at the cap and why."""
    return quality.validate_rate_bounds(cohort_fact(Census.open(spark, data_dir)))


def check_ptr_zero_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-teacher schools and their pupils per year, and check that their pupil-teacher ratios are null."""
    return quality.validate_zero_teacher_ratios(
        school_ptr(*Census.open(spark, data_dir))
    )
