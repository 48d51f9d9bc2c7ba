"""Queries on next-year enrolment after applying late, corrected and withdrawn returns."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.pupils import pupils
from rollbook.jobs import corrections
from rollbook.operators.reshape import project
from rollbook.plans.returns import compute_monthly_totals
from rollbook.queries.outputs import resolve_output_folder
from rollbook.sources.census import Census, open_table
from rollbook.sources.tables import RETURNS
from rollbook.vocabulary import BOYS, ENROLMENT_KEY, GIRLS


def merge_enrolment_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the returns into the stored enrolment table and return the counts of boys and girls for each row."""
    enrolment = Census.open(spark, data_dir).next.enrolment
    returns = open_table(spark, data_dir, RETURNS)
    merged = corrections.merge_returns(
        enrolment, returns, resolve_output_folder(spark, out_dir, "merged_enrolment")
    )
    return project(
        merged,
        *ENROLMENT_KEY,
        "return_id",
        enr_boys=pupils(BOYS),
        enr_girls=pupils(GIRLS)
    )


def refresh_cohort_transitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the returns to the stored cohort fact table in monthly batches and return the updated table."""
    census = Census.open(spark, data_dir)
    returns = open_table(spark, data_dir, RETURNS)
    return corrections.refresh_cohorts(
        census, returns, resolve_output_folder(spark, out_dir, "cohort_fact")
    )


def enrolment_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's enrolment as of each month end, with the net change from that month's returns."""
    return compute_monthly_totals(
        Census.open(spark, data_dir).next, open_table(spark, data_dir, RETURNS)
    )
