"""Validation job: marks each census row as clean or quarantines it with a reason.

Each table is read once and written as a single partitioned table, so both outcomes are overwritten together::

    enroll_23/outcome=clean/verdict=clean/
    enroll_23/outcome=quarantine/verdict=negative_count/

Source rows are written unmodified, with all their columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import aliased_columns, text
from rollbook.operators.reshape import with_expressions, project, union_by_name
from rollbook.plans.quality import find_unknown_or_hot_codes, with_verdict
from rollbook.session import map_concurrently, run_concurrently
from rollbook.sources import files
from rollbook.sources.census import Census, CensusYear, table_label
from rollbook.sources.tables import YEARLY_TABLES, Table, read_table
from rollbook.sources.workspace import stage, materialize_table
from rollbook.vocabulary import BASE_YEAR, NEXT_YEAR

_PARTITION_COLUMNS = ("outcome", "verdict")


def run_quarantine(census: Census, folder: str) -> DataFrame:
    """Overwrite the clean and quarantined output of all eight tables, and return row counts per table and verdict."""
    census.validate()
    spark = census.base.profile.sparkSession
    flagged_codes = dict(
        zip(
            census,
            map_concurrently(
                spark, lambda year: stage(find_unknown_or_hot_codes(year)), census
            ),
        )
    )

    def validate_and_write(year: CensusYear, table: Table) -> DataFrame:
        label = table_label(table, year.year)
        validated_df = with_verdict(year.table(table), table, flagged_codes[year])
        output_df = with_expressions(
            validated_df, outcome="if(verdict = 'clean', 'clean', 'quarantine')"
        )
        return project(
            materialize_table(output_df, folder, label, _PARTITION_COLUMNS),
            "verdict",
            table_name=text(label),
        )

    results = run_concurrently(
        spark,
        *(
            partial(validate_and_write, year, table)
            for year in census
            for table in YEARLY_TABLES
        )
    )
    return (
        union_by_name(results)
        .groupBy("table_name", "verdict")
        .agg(*aliased_columns(row_count="count(*)"))
    )


def read_clean_census(spark: SparkSession, folder: str) -> Census:
    """Read the rows that passed validation as a drop-in replacement for the raw census in any plan or job."""

    def read_clean_rows(year: int, table: Table) -> DataFrame:
        return (
            _written(spark, folder, table, year)
            .filter("outcome = 'clean'")
            .drop(*_PARTITION_COLUMNS)
        )

    return Census(
        *(
            CensusYear(year, partial(read_clean_rows, year))
            for year in (BASE_YEAR, NEXT_YEAR)
        )
    )


def read_quarantined_rows(
    spark: SparkSession, folder: str, table: Table, year: int
) -> DataFrame:
    """Read a table's quarantined rows, including their ``verdict``."""
    return (
        _written(spark, folder, table, year)
        .filter("outcome = 'quarantine'")
        .drop("outcome")
    )


def _written(spark: SparkSession, folder: str, table: Table, year: int) -> DataFrame:
    label = table_label(table, year)
    return read_table(spark, files.child(folder, label), table, label)
