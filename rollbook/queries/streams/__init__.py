"""Streaming queries that process all files available in the data folder and then stop.

Rerunning with the same ``out_dir`` resumes a stream with the files added since the last run. A backlog is
committed in micro-batches of at most ``batch_bytes`` per table.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries.outputs import resolve_output_folder
from rollbook.sources.census import BATCH_BYTES, Census, open_stream, open_table
from rollbook.sources.tables import CODE_BOOK, ENROLMENT, FACILITY, RETURNS, TEACHER
from rollbook.streaming.collection import (
    CensusCoverage,
    DistrictTransitions,
    SegmentEnrolment,
)
from rollbook.streaming.returns import DailyReturns, LatestReturns, PtrBreaches
from rollbook.vocabulary import BASE_YEAR, NEXT_YEAR


def stream_segment_enrolment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update next-year school and pupil counts per segment as enrolment files arrive."""
    enrolment = open_stream(spark, data_dir, ENROLMENT, NEXT_YEAR, batch_bytes)
    folder = resolve_output_folder(spark, out_dir, "segment_enrolment")
    return SegmentEnrolment(
        enrolment, Census.open(spark, data_dir).next.profile, folder
    ).catch_up()


def stream_district_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update the girls' grade 8-to-9 transition rate per district as either year's enrolment files arrive."""
    streams = (
        open_stream(spark, data_dir, ENROLMENT, year, batch_bytes)
        for year in (BASE_YEAR, NEXT_YEAR)
    )
    folder = resolve_output_folder(spark, out_dir, "district_transitions")
    return DistrictTransitions(
        *streams, Census.open(spark, data_dir).base.profile, folder
    ).catch_up()


def stream_census_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count the schools in each district that have submitted facility, teacher and enrolment data so far."""
    streams = (
        open_stream(spark, data_dir, table, NEXT_YEAR, batch_bytes)
        for table in (FACILITY, TEACHER, ENROLMENT)
    )
    folder = resolve_output_folder(spark, out_dir, "census_coverage")
    return CensusCoverage(
        *streams, Census.open(spark, data_dir).next.profile, folder
    ).catch_up()


def stream_latest_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the currently valid return for each enrolment key, handling late and duplicate arrivals."""
    folder = resolve_output_folder(spark, out_dir, "latest_returns")
    return LatestReturns(
        open_stream(spark, data_dir, RETURNS, batch_bytes=batch_bytes), folder
    ).catch_up()


def stream_daily_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate returns and count filings, withdrawals and late filings per state and day."""
    returns = open_stream(spark, data_dir, RETURNS, batch_bytes=batch_bytes)
    folder = resolve_output_folder(spark, out_dir, "daily_returns")
    return DailyReturns(
        returns, Census.open(spark, data_dir).next.profile, folder
    ).catch_up()


def stream_ptr_breaches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track the schools that exceed their legal pupil-teacher ratio as returns update their pupil counts."""
    returns = open_stream(spark, data_dir, RETURNS, batch_bytes=batch_bytes)
    code_book = open_table(spark, data_dir, CODE_BOOK)
    folder = resolve_output_folder(spark, out_dir, "ptr_breaches")
    return PtrBreaches(
        returns, Census.open(spark, data_dir).next, code_book, folder
    ).catch_up()
