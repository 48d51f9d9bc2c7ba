"""CSV I/O for spreadsheets and dashboards, and the schema definitions of the three exports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import files
from rollbook.sources.tables import STATE_ANEMIA, to_ddl
from rollbook.vocabulary import (
    COHORT_CELL_KEY,
    COHORT_COUNT_COLUMNS,
    DISTRICT_AREA_KEY,
    SEGMENT_KEY,
    STAGE_TRANSITIONS,
    STATE_KEY,
)

# RFC 4180: quotes inside a field are doubled, and quoted fields may span lines. By default Spark
# would escape with a backslash, trim surrounding whitespace and write empty strings as "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_CSV_DIALECT, "emptyValue": "", "partitionOverwriteMode": "static"}
_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
}


@dataclass(frozen=True)
class Export:
    """The definition of an exported table: folder name, key columns, and column names mapped to SQL types."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str] = field(hash=False)


SEGMENT_EXPORT = Export(
    "district_policy_indicators",
    SEGMENT_KEY,
    {
        **dict.fromkeys(DISTRICT_AREA_KEY, "string"),
        "school_category": "smallint",
        "school_type": "smallint",
        "managment": "smallint",
        "school_count": "bigint",
        "total_enr_23": "bigint",
        "total_boys_23": "bigint",
        "total_girls_23": "bigint",
        "total_tch_23": "bigint",
        "total_female_tch_23": "bigint",
        "total_classrooms": "bigint",
        "total_classrooms_good": "bigint",
        "schools_with_electricity": "bigint",
        "schools_with_library": "bigint",
        "schools_with_playground": "bigint",
        "schools_with_internet": "bigint",
        "schools_with_comp_lab": "bigint",
        "schools_with_smart_tv": "bigint",
        "total_girls_toilet_func": "bigint",
        "total_boys_toilet_func": "bigint",
        "schools_with_girls_toilet": "bigint",
        "avg_infra_score_23": "double",
        "total_enr_24": "bigint",
        "total_boys_24": "bigint",
        "total_girls_24": "bigint",
        "school_count_24": "bigint",
        "enr_growth_pct": "double",
    },
)
COHORT_EXPORT = Export(
    "cohort_transitions_state_district",
    COHORT_CELL_KEY,
    {
        **dict.fromkeys(COHORT_CELL_KEY, "string"),
        **dict.fromkeys(COHORT_COUNT_COLUMNS, "bigint"),
        **{
            f"transition_rate_{transition.label}": "double"
            for transition in STAGE_TRANSITIONS
        },
    },
)
ANEMIA_EXPORT = Export("state_anemia_rates", STATE_KEY, STATE_ANEMIA.columns)
EXPORTS = (SEGMENT_EXPORT, COHORT_EXPORT, ANEMIA_EXPORT)


def write_csv(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] | None = None
) -> None:
    """Write a DataFrame to ``folder/name`` as CSV files with headers, overwriting any existing table.

    Nulls and empty strings are both written as empty fields. Nothing else in ``folder`` is modified.
    """
    df.write.save(
        files.child(folder, name), "csv", "overwrite", partition_by, **_WRITE_OPTIONS
    )


def read_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV with empty fields as null. Reading fails on a malformed record or an unexpected header.

    If ``columns`` is omitted, column names come from the header and all values are read as strings.
    """
    reader = spark.read.options(**_READ_OPTIONS).format("csv")
    return (reader.schema(to_ddl(columns)) if columns else reader).load(path)


def resolve_export_path(spark: SparkSession, folder: str, export: Export) -> str:
    """Return an export's path: the folder written by ``write_csv``, or a single ``.csv`` file of the same name."""
    for name in (export.name, f"{export.name}.csv"):
        if files.stat_first_data_file(spark, path := files.child(folder, name)):
            return path
    raise FileNotFoundError(f"Export {export.name} is missing from {folder}")


def read_export(spark: SparkSession, folder: str, export: Export) -> DataFrame:
    """Read an export with its declared schema."""
    return read_csv(spark, resolve_export_path(spark, folder, export), export.columns)
