"""Queries for enrolment counts, trends and projections."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import yearly
from rollbook.plans import enrolment
from rollbook.plans.schools import school_pupils
from rollbook.queries.outputs import resolve_output_folder
from rollbook.session import map_concurrently
from rollbook.sources.census import Census
from rollbook.vocabulary import COHORT_COUNT_COLUMNS


def school_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's total, boys' and girls' enrolment for both years, plus its transition cohort counts."""
    total_cols = (
        f"total_{group}_{year}"
        for year in ("23", "24")
        for group in ("enr", "boys", "girls")
    )
    return school_pupils(
        Census.open(spark, data_dir), *total_cols, *COHORT_COUNT_COLUMNS
    )


def enrolment_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrolment and year-over-year change by area, social category and gender."""
    return enrolment.compute_disparities(Census.open(spark, data_dir))


def gender_parity_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute girls per 100 boys by year, state and stage, from pre-primary to senior secondary."""
    return enrolment.compute_gender_parity(Census.open(spark, data_dir))


def disadvantaged_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and shares of pupils below the poverty line and from weaker sections, by district and year."""
    return enrolment.compute_disadvantaged_shares(Census.open(spark, data_dir))


def enrolment_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each district's enrolment change by continuing, opened, closed and relocated schools."""
    return enrolment.decompose_enrolment_change(Census.open(spark, data_dir))


def enrolment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project district enrolment by grade and gender over five years, assuming constant progression rates."""
    return enrolment.project_enrolment(Census.open(spark, data_dir))


def enrolment_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return both years' enrolment by school, social category, grade and gender, partitioned by year."""
    output_dir = resolve_output_folder(spark, out_dir, "enrolment_long")
    map_concurrently(
        spark,
        lambda year: yearly.load_long_enrolment(year, output_dir),
        Census.open(spark, data_dir),
    )
    return yearly.read_long_enrolment(spark, output_dir)


def approx_school_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct schools per pupil group from stored sketches, for each year and both years combined."""
    output_dir = resolve_output_folder(spark, out_dir, "school_sketches")
    map_concurrently(
        spark,
        lambda year: yearly.load_school_sketches(year, output_dir),
        Census.open(spark, data_dir),
    )
    return yearly.read_school_estimates(spark, output_dir)
