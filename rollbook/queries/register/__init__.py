"""Queries for school and district changes between census years."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.yearly import merge_into_register
from rollbook.plans import register
from rollbook.queries.outputs import resolve_output_folder
from rollbook.sources.census import Census


def school_profile_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge both years into the versioned school register, which tracks openings, closures and reclassifications."""
    census = Census.open(spark, data_dir)
    register_dir = resolve_output_folder(spark, out_dir, "school_register")
    merge_into_register(census.base, register_dir)
    return merge_into_register(census.next, register_dir)


def comparable_district_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts connected by reassigned schools, so each group covers the same area in both years."""
    return register.find_connected_districts(Census.open(spark, data_dir))
