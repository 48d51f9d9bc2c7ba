"""Helpers for resolving output directories and writing query results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.exports import write_exports
from rollbook.sources.census import Census, open_table
from rollbook.sources.exports import write_csv
from rollbook.sources.tables import STATE_ANEMIA
from rollbook.sources.workspace import generate_unique_path

log = logging.getLogger(__name__)


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, output_name: str
) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the cluster's shared directory."""
    output_dir = out_dir or generate_unique_path(spark, output_name)
    log.info("Writing %s to %s", output_name, output_dir)
    return output_dir


def write_output(df: DataFrame, out_dir: str | None, name: str) -> None:
    """Write ``df`` as the CSV table ``name`` in the resolved output directory, overwriting any existing table."""
    write_csv(df, resolve_output_folder(df.sparkSession, out_dir, name), name)


def ensure_exports(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    """Write the three exports for ``data_dir`` to the resolved output directory and return its path."""
    export_dir = resolve_output_folder(spark, out_dir, "exports")
    write_exports(
        Census.open(spark, data_dir),
        open_table(spark, data_dir, STATE_ANEMIA),
        export_dir,
    )
    return export_dir
