"""Working folders under ``spark.checkpoint.dir``, which every executor can reach and outlives them all."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import files
from rollbook.sources.buckets import write_bucketed_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. If none is configured, fall back to a temporary one in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return context.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return files.child(
        get_shared_folder(spark), "rollbook", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] | None = None,
    bucket_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder/name``, overwriting any existing table, and read it back."""
    if partition_by and bucket_by:
        raise ValueError("A table is stored in partitions or in buckets, not in both")
    path = files.child(folder, name)
    if bucket_by:
        write_bucketed_table(rows, path, bucket_by)
    else:
        rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a staging table that is kept until the application ends.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics: a staged table is broadcast if it is below ``spark.sql.autoBroadcastJoinThreshold``, and
    is otherwise joined with a plain shuffle, where adaptive query execution can split skewed partitions.
    """
    folder = generate_unique_path(rows.sparkSession, "stage")
    files.make_temporary_folder(rows.sparkSession, folder)
    return materialize_table(rows, folder, "rows")
