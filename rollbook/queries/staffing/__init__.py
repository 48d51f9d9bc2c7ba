"""Queries on teacher counts, pupil-teacher ratios (PTR), allocation of new posts and teacher transfers."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import staffing
from rollbook.queries.outputs import write_output
from rollbook.sources.census import Census, open_table
from rollbook.sources.tables import CODE_BOOK
from rollbook.sources.workspace import stage


def teacher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both years' teacher rows under one schema, deriving female teacher counts where a table lacks them."""
    return staffing.teacher_counts(Census.open(spark, data_dir))


def school_ptr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's pupil count, teacher count and PTR for both years."""
    return staffing.school_ptr(*Census.open(spark, data_dir))


def school_ptr_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's PTR, its district's PTR, and its exact state and national ranks."""
    return staffing.rank_schools_by_ptr(Census.open(spark, data_dir))


def approx_ptr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six percentiles of school PTR per year, at state and national level."""
    return staffing.compute_ptr_quantiles(Census.open(spark, data_dir))


def ptr_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of schools exceeding their legal PTR limit, by district and limit."""
    return staffing.compute_ptr_compliance(
        Census.open(spark, data_dir), open_table(spark, data_dir, CODE_BOOK)
    )


def most_understaffed_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten schools with the highest PTR in each district."""
    return staffing.find_most_understaffed(Census.open(spark, data_dir))


def allocate_new_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each state's new posts greedily by highest PTR and return the schools that receive them."""
    return staffing.allocate_new_posts(Census.open(spark, data_dir))


def teacher_redeployment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the number of teachers each school gains or loses within its district, and write the transfers as CSV."""
    plan = _stage_redeployment(spark, data_dir)
    write_output(staffing.build_transfer_orders(plan), out_dir, "teacher_transfers")
    return plan.drop("before")


def teacher_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redeployment's transfer orders: source school, destination school and teacher count."""
    return staffing.build_transfer_orders(_stage_redeployment(spark, data_dir))


def _stage_redeployment(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        staffing.plan_redeployment(
            Census.open(spark, data_dir), open_table(spark, data_dir, CODE_BOOK)
        )
    )
