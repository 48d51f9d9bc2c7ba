"""Parquet tables bucketed by a join key, so that joins on that key do not shuffle them.

The bucket count equals the shuffle partition count, to match the other side of the join. Spark stores bucketing
metadata only in its catalog, so a folder is temporarily registered as an external table while it is written or opened.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import text
from rollbook.sources import files

# These settings make each task write a single bucket directly, instead of buffering its rows in an extra sort.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}
_WRITE_LOCK = threading.Lock()


def write_bucketed_table(df: DataFrame, path: str, key: str) -> None:
    """Write a DataFrame already partitioned by ``key`` as a bucketed table, overwriting any existing table."""
    spark = df.sparkSession
    n_buckets = _get_bucket_count(spark)
    with _temporary_table_name(spark) as name, _override_write_settings(spark):
        df.write.bucketBy(n_buckets, key).saveAsTable(
            name, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    files.touch(spark, _get_marker_path(path, key, n_buckets))


def is_bucketed(spark: SparkSession, path: str, key: str) -> bool:
    """Return whether the table is bucketed by ``key`` with one bucket per shuffle partition of the current session."""
    return files.exists(spark, _get_marker_path(path, key, _get_bucket_count(spark)))


def read_bucketed_table(
    spark: SparkSession, path: str, schema: str, key: str
) -> DataFrame:
    """Read a table that satisfies ``is_bucketed``, preserving its partitioning by ``key``."""
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) INTO {_get_bucket_count(spark)} BUCKETS"
            f" LOCATION {text(files.qualify_path(spark, path))}"
        )
        return spark.table(name)


def _get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_marker_path(path: str, key: str, n_buckets: int) -> str:
    return files.child(path, f"_BUCKETED_BY_{key}_INTO_{n_buckets}")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its data files intact."""
    name = f"rollbook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def _override_write_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_WRITE_SETTINGS``, holding a lock so that each writer restores the original values."""
    with _WRITE_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in _WRITE_SETTINGS}
        try:
            for key, value in _WRITE_SETTINGS.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
