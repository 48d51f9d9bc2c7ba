"""Input table schemas and Parquet readers that validate against them.

When a file is missing a column, Spark reads it as null, which the jobs would count as 0. To detect this, files are
validated with a schema that defaults each column to a sentinel value that never occurs in census data.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from rollbook.functions.columns import all_of, any_of, aliased_columns, text
from rollbook.sources import files
from rollbook.vocabulary import PUPIL_COUNT_COLUMNS, SCHOOL_CODE

# Source types that can be cast to each declared type. Exact matches and all-null columns are always accepted.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    **dict.fromkeys(_INTEGER_TYPES, _INTEGER_TYPES),
    "double": (*_INTEGER_TYPES, "float", "decimal"),
}
# Widened types for reading files with differing schemas together, and each type's missing-column sentinel.
_WIDEST_TYPES = {
    **dict.fromkeys(_INTEGER_TYPES, "bigint"),
    "float": "double",
    "timestamp_ntz": "timestamp",
}
_MISSING_COLUMN_SENTINELS = {
    "bigint": f"{-(2**63) + 1}L",
    "double": "-1E308D",
    "string": r"'\U0010FFFF'",
    "timestamp": "TIMESTAMP '9999-12-31 00:00:00.000001Z'",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """A table's expected columns and SQL types. At least one of the ``either`` columns must be present."""

    name: str
    columns: Mapping[str, str] = field(hash=False)
    either: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return to_ddl(self.columns)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


PROFILE = Table(
    "profile",
    {
        SCHOOL_CODE: "bigint",
        "state": "string",
        "district": "string",
        "block": "string",
        "rural_urban": "smallint",
        "school_category": "smallint",
        "school_type": "smallint",
        "managment": "smallint",
    },
)
FACILITY = Table(
    "facility",
    {
        SCHOOL_CODE: "bigint",
        "total_class_rooms": "int",
        "classrooms_in_good_condition": "int",
        "electricity_availability": "smallint",
        "library_availability": "smallint",
        "playground_available": "smallint",
        "internet": "smallint",
        "comp_ict_lab_yn": "smallint",
        "total_girls_func_toilet": "int",
        "total_boys_func_toilet": "int",
        "smart_class_tv_tot": "int",
    },
)
FACILITY_WITH_WATER = Table(
    FACILITY.name, {**FACILITY.columns, "drinking_water_available": "smallint"}
)
TEACHER = Table(
    "teacher",
    {SCHOOL_CODE: "bigint", "total_tch": "int", "male": "int", "female": "int"},
    either=("male", "female"),
)
ENROLMENT = Table(
    "enroll",
    {
        SCHOOL_CODE: "bigint",
        "item_group": "smallint",
        "item_id": "smallint",
        **dict.fromkeys(PUPIL_COUNT_COLUMNS, "int"),
    },
)
YEARLY_TABLES = (PROFILE, FACILITY, TEACHER, ENROLMENT)

RETURNS = Table(
    "enroll_returns",
    {
        "return_id": "bigint",
        "withdrawn": "boolean",
        "filed_at": "timestamp",
        "received_at": "timestamp",
        **ENROLMENT.columns,
    },
)
STATE_ANEMIA = Table(
    "state_anemia", {"state": "string", "child_anemia_rate_pct": "double"}
)
CODE_BOOK = Table(
    "code_book",
    {"code_set": "string", "code": "smallint", "label": "string", "ptr_limit": "int"},
)


def conform_to_schema(
    df: DataFrame, table: Table, label: str | None = None
) -> DataFrame:
    """Validate a DataFrame against the table's schema and cast its columns to the declared types.

    Extra columns are preserved, integers of any width are accepted, and timestamps without a time zone are treated
    as UTC. ``label`` identifies the table in error messages, including integer overflow errors at execution time.
    """
    label = label or table.name
    actual_types = dict(df.dtypes)
    optional_columns = (
        table.either if any(column in actual_types for column in table.either) else ()
    )
    missing = [
        column
        for column in table.columns
        if column not in actual_types and column not in optional_columns
    ]
    if missing:
        raise SchemaError(f"Table {label} lacks the column(s) {', '.join(missing)}")

    casts = {}
    for column, declared_type in table.columns.items():
        actual_type = actual_types.get(column, declared_type)
        if actual_type == declared_type:
            continue
        if (actual_type, declared_type) == ("timestamp_ntz", "timestamp"):
            casts[column] = expr(f"timestamp(concat(string({column}), 'Z'))")
        elif (
            actual_type in _INTEGER_TYPES
            and declared_type in _INTEGER_TYPES[: _INTEGER_TYPES.index(actual_type)]
        ):
            error = f"raise_error({text(f'Table {label} holds a {column} that is no {declared_type}: ')} || {column})"
            casts[column] = expr(
                f"if({column} IS NULL, NULL, coalesce(try_cast({column} AS {declared_type}), {error}))"
            )
        elif actual_type.split("(")[0] in (
            "void",
            *_COMPATIBLE_TYPES.get(declared_type, ()),
        ):
            casts[column] = expr(f"CAST({column} AS {declared_type})")
        else:
            raise SchemaError(
                f"Table {label} holds {column} as {actual_type}, where {declared_type} is expected"
            )
    return df.withColumns(casts) if casts else df


def read_table(
    spark: SparkSession, path: str, table: Table, label: str | None = None
) -> DataFrame:
    """Read a Parquet file or folder, validating each file against ``table``. Integer widths may differ across files."""
    label = label or table.name
    first_file = files.stat_first_data_file(spark, path)
    if first_file is None:
        raise FileNotFoundError(f"Table {label} has no files at {path}")
    schema = _resolve_read_schema(
        spark,
        path,
        table,
        label,
        first_file,
        *files.get_file_count_and_size(spark, path),
    )
    return conform_to_schema(spark.read.schema(schema).parquet(path), table, label)


def stream_table(
    spark: SparkSession, path: str, table: Table, label: str | None = None, **options
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream.

    Existing files are validated with ``read_table``. If a later file is missing a column that the stream uses,
    its micro-batch fails before anything is committed. ``options`` are passed to Spark's file source;
    use ``maxBytesPerTrigger`` to limit the batch size.
    """
    label = label or table.name
    if files.stat_first_data_file(spark, path):
        read_table(spark, path, table, label)
    if files.is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        folder, separator, name = files.escape_glob(path).rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    # By default, Spark skips late files whose modification time is more than a week older than the newest file's.
    reader = (
        spark.readStream.schema(_build_sentinel_schema(table.columns))
        .option("maxFileAge", "36500d")
        .options(**options)
    )
    missing_predicates = _build_missing_column_predicates(table.columns)

    def build_validation_expr(column: str) -> str:
        required_columns = table.either if column in table.either else (column,)
        error = text(
            f"A file of table {label} lacks the column(s) {', '.join(required_columns)}"
        )
        all_missing = all_of(missing_predicates[name] for name in required_columns)
        return f"CASE WHEN {all_missing} THEN raise_error({error}) WHEN {missing_predicates[column]} THEN NULL ELSE {column} END"

    return conform_to_schema(
        reader.parquet(path).select(
            *aliased_columns(
                **{name: build_validation_expr(name) for name in table.columns}
            )
        ),
        table,
        label,
    )


@lru_cache(maxsize=64)
def _resolve_read_schema(
    spark: SparkSession,
    path: str,
    table: Table,
    label: str,
    first_file: tuple,
    file_count: int,
    size: int,
) -> StructType:
    """Return a schema compatible with all files. This runs Spark jobs, so it is cached until the files change."""
    if file_count == 1:
        return spark.read.parquet(path).schema
    try:
        df = spark.read.parquet(path, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        widened_types = {
            f"`{name}`": _WIDEST_TYPES.get(dtype, dtype)
            for name, dtype in spark.read.parquet(path).dtypes
        }
        df = spark.read.schema(to_ddl(widened_types)).parquet(path)
    conform_to_schema(df, table, label)

    actual_types = {
        name: dtype
        for name, dtype in df.dtypes
        if name in table.columns and dtype != "void"
    }
    missing_predicates = _build_missing_column_predicates(actual_types)
    # This filter can be pushed down for any integer width, so complete files are skipped using only footer statistics.
    pushdown_filter = any_of(
        f"{name} < {-(2**31)}L" if dtype in _INTEGER_TYPES else missing_predicates[name]
        for name, dtype in actual_types.items()
    )
    invalid_df = (
        spark.read.schema(_build_sentinel_schema(actual_types))
        .parquet(path)
        .filter(pushdown_filter)
        .filter(any_of(missing_predicates.values()))
    )
    if invalid_row := invalid_df.select(
        "_metadata.file_name", *aliased_columns(**missing_predicates)
    ).first():
        missing = ", ".join(name for name in missing_predicates if invalid_row[name])
        raise SchemaError(
            f"Table {label} lacks the column(s) {missing} in {invalid_row.file_name}"
        )
    return df.schema


def _build_sentinel_schema(columns: Mapping[str, str]) -> StructType:
    """Build a schema with widened types and column defaults from ``_MISSING_COLUMN_SENTINELS``."""
    schema = StructType()
    for column in StructType.fromDDL(
        to_ddl(
            {name: _WIDEST_TYPES.get(dtype, dtype) for name, dtype in columns.items()}
        )
    ):
        default = _MISSING_COLUMN_SENTINELS.get(column.dataType.simpleString(), "NULL")
        schema.add(
            StructField(
                column.name, column.dataType, metadata={"EXISTS_DEFAULT": default}
            )
        )
    return schema


def _build_missing_column_predicates(columns: Mapping[str, str]) -> dict[str, str]:
    """Build predicates that detect columns missing from a row's file. Booleans have no sentinel, so null means missing."""
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS.get(_WIDEST_TYPES.get(dtype, dtype))
        for name, dtype in columns.items()
    }
    return {
        name: f"{name} = {sentinel}" if sentinel else f"{name} IS NULL"
        for name, sentinel in sentinels.items()
    }
