"""Incremental jobs that load one census year at a time into multi-year tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.enrolment import (
    unpivot_enrolment,
    estimate_distinct_schools,
    build_school_sketches,
)
from rollbook.plans.register import REGISTER_COLUMNS, merge_year
from rollbook.sources.census import CensusYear
from rollbook.sources.stored import VersionedTable
from rollbook.sources.tables import to_ddl
from rollbook.sources.workspace import materialize_table
from rollbook.vocabulary import SCHOOL_CODE

_LONG_COLUMNS = {
    SCHOOL_CODE: "bigint",
    "social_category": "string",
    "grade": "int",
    "gender": "string",
    "pupils": "bigint",
}
_SKETCH_COLUMNS = {"item_group": "smallint", "item_id": "smallint", "sketch": "binary"}


def load_long_enrolment(census_year: CensusYear, path: str) -> None:
    """Write a year's enrolment in long format, overwriting only that year's partition."""
    materialize_table(
        unpivot_enrolment(census_year.enrolment),
        path,
        f"census_year={census_year.year}",
    )


def read_long_enrolment(spark: SparkSession, path: str) -> DataFrame:
    """Read all years of the long-format enrolment table. Filtering on ``census_year`` prunes partitions."""
    return _read_year_partitions(spark, path, _LONG_COLUMNS)


def load_school_sketches(census_year: CensusYear, path: str) -> None:
    """Write a year's distinct-school sketches per pupil group, overwriting only that year's partition."""
    materialize_table(
        build_school_sketches(census_year), path, f"census_year={census_year.year}"
    )


def read_school_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the number of distinct schools per pupil group and period from the stored sketches."""
    return estimate_distinct_schools(
        _read_year_partitions(spark, path, _SKETCH_COLUMNS)
    )


def merge_into_register(census_year: CensusYear, path: str) -> DataFrame:
    """Merge a year's profiles into the stored register of school versions, and return the register.

    Years must be merged in chronological order. Merging the same year again is a no-op. The register is bucketed by
    school, so a merge shuffles only the incoming profiles.
    """
    register = VersionedTable(
        census_year.profile.sparkSession, path, REGISTER_COLUMNS, bucket_by=SCHOOL_CODE
    )
    merged_years = register.versions()
    if census_year.year in merged_years:
        return register.read()
    if merged_years and census_year.year < merged_years[-1]:
        raise ValueError(
            f"The register is at {merged_years[-1]}, so {census_year.year} can no longer be merged into it"
        )
    return register.commit(
        merge_year(register.read(), census_year.profile, census_year.year),
        census_year.year,
    )


def _read_year_partitions(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    columns = {"census_year": "int", **columns}
    return spark.read.schema(to_ddl(columns)).parquet(path).selectExpr(*columns)
