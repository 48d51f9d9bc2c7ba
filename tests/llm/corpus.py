"""Small test corpora. All texts, pages and labels are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' output and intermediate columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "a.b `q` before bytes component_id copies count document draw fingerprint found hash keep_id kept keys matches "
    "n_hit node page part payload rejected repeat row_key salt Score shard size slot statistics target weight"
).split()


def table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with multiple partitions from tuples."""
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS``, plus a map column, which cannot be hashed or sorted."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS),
        expr("map('k', 1) AS tags"),
    )


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words. Different seeds produce texts with negligible overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in every column, empty and very long texts, and duplicate rows, IDs and texts."""
    return [
        (1, make_random_text(1, 40), "en", "a"),
        (1, make_random_text(1, 40), "en", "a"),
        (2, make_random_text(1, 40), None, "b"),
        (2, make_random_text(2, 30), "fr", None),
        (None, make_random_text(3, 25), "fr", "b"),
        (None, None, None, None),
        (3, None, "en", "a"),
        (4, "", "en", "a"),
        (5, " \t\n", "de", "b"),
        (6, "ÉTÉ İi ß 日本語 \U0001f600\u00a0x\x00y", "de", "é"),
        (-(2**63), make_random_text(4, 150_000), "en", "a"),
    ]


def read_sample_rows(folder: str, name: str) -> list[dict]:
    """Read all rows of the named table in a data folder."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def run_reference_sql(folder: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the text tables in a data folder."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(query).to_arrow_table()
