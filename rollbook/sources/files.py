"""File operations missing from the DataFrame API, implemented with the session's Hadoop file systems."""

import posixpath
import re

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join path components onto ``folder``."""
    return posixpath.join(str(folder), *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def stat_first_data_file(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """Return the path, size and modification time of a table's first data file, or None if there is none.

    Files and folders whose names start with ``_`` or ``.`` are skipped, as in Spark's readers.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    root = fs.makeQualified(hadoop_path).toString()
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        entry_path = status.getPath().toString()
        if entry_path != root and posixpath.basename(entry_path).startswith(("_", ".")):
            continue
        if status.isFile():
            return entry_path, status.getLen(), status.getModificationTime()
        if file_stat := stat_first_data_file(spark, entry_path):
            return file_stat
    return None


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes for ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the names of the immediate subfolders of ``parent`` that contain ``file_name``."""
    fs, pattern = _get_filesystem_and_path(
        spark, child(escape_glob(parent), "*", file_name)
    )
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    ]


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder written by the current run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", str(path))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
