"""Small DataFrames built from Python values, such as the coefficients of a fitted model."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.tables import to_ddl


def create_literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame inlined in the query plan. Unlike ``createDataFrame``, this starts no Python workers."""
    records_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    sql_args = {"records": records_json, "schema": f"array<struct<{to_ddl(columns)}>>"}
    return spark.sql("SELECT inline(from_json(:records, :schema))", sql_args)
