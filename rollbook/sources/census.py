"""Batch and streaming readers for the two census years and their related tables."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import files
from rollbook.sources.tables import (
    ENROLMENT,
    FACILITY,
    FACILITY_WITH_WATER,
    PROFILE,
    TEACHER,
    YEARLY_TABLES,
    Table,
    conform_to_schema,
    read_table,
    stream_table,
)
from rollbook.vocabulary import BASE_YEAR, NEXT_YEAR

# Streams process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
BATCH_BYTES = 32 << 30

# Table folder names for the layout with one folder per year.
_YEAR_FOLDER_NAMES = {
    PROFILE.name: "profile1_parquet",
    FACILITY.name: "facility_parquet",
    TEACHER.name: "teacher_parquet",
    ENROLMENT.name: "enroll1_parquet",
}


def table_label(table: Table, year: int | None = None) -> str:
    """Return the table name used in reports and error messages, such as ``enroll_23`` or ``code_book``."""
    return table.name if year is None else f"{table.name}_{year % 100:02d}"


def locate(
    spark: SparkSession, folder: str, table: Table, year: int | None = None
) -> str:
    """Resolve a table's path in ``folder``, trying names like ``enroll_23.parquet`` and then ``enroll1_parquet``."""
    candidates = [f"{table_label(table, year)}.parquet"]
    if year is not None:
        candidates.append(_YEAR_FOLDER_NAMES[table.name])
    for name in candidates:
        if files.exists(spark, path := files.child(folder, name)):
            return path
    raise FileNotFoundError(
        f"Table {table_label(table, year)} is missing: no {' or '.join(candidates)} in {folder}"
    )


def open_table(
    spark: SparkSession, folder: str, table: Table, year: int | None = None
) -> DataFrame:
    """Locate a table in ``folder`` and read it with its declared schema."""
    return read_table(
        spark, locate(spark, folder, table, year), table, table_label(table, year)
    )


def open_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    year: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a table's files from ``folder`` in micro-batches of up to ``batch_bytes``, but at least one file."""
    path = locate(spark, folder, table, year)
    return stream_table(
        spark, path, table, table_label(table, year), maxBytesPerTrigger=batch_bytes
    )


class CensusYear:
    """The four tables of one census year, each loaded and validated on first access."""

    def __init__(self, year: int, load_table: Callable[[Table], DataFrame]):
        self.year = year
        self.table = cache(load_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, year: int) -> "CensusYear":
        """Create a census year from the Parquet files or folders in ``folder``."""
        return cls(year, lambda table: open_table(spark, folder, table, year))

    @classmethod
    def from_frames(cls, year: int, **frames: DataFrame) -> "CensusYear":
        """Create a census year from DataFrames passed as ``profile``, ``facility``, ``teacher`` and ``enroll``."""
        return cls(
            year,
            lambda table: conform_to_schema(
                frames[table.name], table, table_label(table, year)
            ),
        )

    @property
    def suffix(self) -> str:
        """The two-digit year suffix for output columns, such as ``23``."""
        return f"{self.year % 100:02d}"

    @property
    def profile(self) -> DataFrame:
        """The profile table: each school's location and type."""
        return self.table(PROFILE)

    @property
    def facility(self) -> DataFrame:
        """The facility table: each school's rooms, toilets and amenities."""
        return self.table(FACILITY)

    @property
    def facility_with_water(self) -> DataFrame:
        """The facility table with its optional drinking water column, which only a few analyses need."""
        return self.table(FACILITY_WITH_WATER)

    @property
    def teacher(self) -> DataFrame:
        """The teacher table: teacher counts per school."""
        return self.table(TEACHER)

    @property
    def enrolment(self) -> DataFrame:
        """The enrolment table: pupil counts by grade and gender, per school and pupil group."""
        return self.table(ENROLMENT)


@dataclass(frozen=True)
class Census:
    """Two consecutive census years. Iteration yields the base year, then the next year."""

    base: CensusYear
    next: CensusYear

    @classmethod
    def open(
        cls, spark: SparkSession, base_folder: str, next_folder: str | None = None
    ) -> "Census":
        """Open the census from one folder per year, or from a single folder containing both years."""
        return cls(
            CensusYear.from_folder(spark, base_folder, BASE_YEAR),
            CensusYear.from_folder(spark, next_folder or base_folder, NEXT_YEAR),
        )

    def __iter__(self) -> Iterator[CensusYear]:
        return iter((self.base, self.next))

    def validate(self) -> None:
        """Raise if any of the eight tables is missing or invalid, even one that the job does not read."""
        self.all_tables()

    def all_tables(self) -> list[tuple[str, Table, DataFrame]]:
        """Return the label, table definition and DataFrame for each of the eight tables."""
        return [
            (table_label(table, year.year), table, year.table(table))
            for year in self
            for table in YEARLY_TABLES
        ]
