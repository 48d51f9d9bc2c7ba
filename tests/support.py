"""Test helpers for writing small input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rollbook.queries import sql
from rollbook.sources.tables import (
    CODE_BOOK,
    ENROLMENT,
    FACILITY,
    PROFILE,
    RETURNS,
    STATE_ANEMIA,
    TEACHER,
)

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

# Disable partition coalescing and automatic broadcast joins so small inputs behave like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Schemas of all tables in a complete data directory. Optional columns match the sample data.
TABLE_COLUMNS = {
    **dict.fromkeys(
        ("profile_23", "profile_24"), {**PROFILE.columns, "remarks": "string"}
    ),
    **dict.fromkeys(
        ("facility_23", "facility_24"),
        {**FACILITY.columns, "drinking_water_available": "smallint"},
    ),
    "teacher_23": TEACHER.columns,
    "teacher_24": {
        name: dtype for name, dtype in TEACHER.columns.items() if name != "female"
    },
    **dict.fromkeys(("enroll_23", "enroll_24"), ENROLMENT.columns),
    **{table.name: table.columns for table in (RETURNS, STATE_ANEMIA, CODE_BOOK)},
}


def sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_part(
    folder: Path, table_name: str, rows: Iterable[Mapping], part: str = "part-0"
) -> None:
    """Add a Parquet part file to a table in a data directory. Columns missing from a row are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_COLUMNS[table_name].items()
    )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / f".{part}")
    (table_dir / f".{part}").rename(table_dir / f"{part}.parquet")


def write_census(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a complete data directory and return its path. Omitted tables are written empty."""
    for table_name in TABLE_COLUMNS:
        write_part(folder, table_name, tables.get(table_name, ()))
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in the data directory registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLE_COLUMNS:
        path = Path(folder) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(folder).sql(sql.build_statement(name)).to_arrow_table()


def read_csv_output(folder: Path) -> pd.DataFrame:
    """Read CSV output with pandas, independently of Spark. Only empty fields are parsed as null."""
    part_dfs = [
        pd.read_csv(path, keep_default_na=False, na_values=[""])
        for path in sorted(folder.glob("*.csv"))
    ]
    return pd.concat(
        [df for df in part_dfs if len(df)] or part_dfs[:1], ignore_index=True
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def records(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def collect_by_key(rows: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Collect all rows as dictionaries indexed by key, asserting that the key is unique."""
    collected = records(rows)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[column] for column in key_cols)
        ): row
        for row in collected
    }
    assert len(rows_by_key) == len(collected), f"{key_cols} is not unique"
    return rows_by_key


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
