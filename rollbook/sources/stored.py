"""Versioned Parquet tables that are updated incrementally and remain readable if a job is interrupted.

Each batch writes a ``version=N`` folder followed by a commit marker. Readers see only committed versions,
so the markers also record which batches have been applied. A table supports only one writer at a time.
A writer can prune the superseded versions that it wrote itself. Versions from earlier runs are never deleted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import files
from rollbook.sources.buckets import is_bucketed, read_bucketed_table
from rollbook.sources.literals import create_literal_table
from rollbook.sources.tables import to_ddl
from rollbook.sources.workspace import materialize_table

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PREFIX = "version="


class VersionedTable:
    """A table that stores each version as a full snapshot.

    If each version is built by joining with the previous one, set ``bucket_by`` to the join key to avoid shuffling it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.columns = columns
        self.bucket_by = bucket_by
        self._written = set()

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions in ascending order, optionally only those earlier than ``before``."""
        names = files.list_folders_containing(self.spark, self.folder, _COMMIT_MARKER)
        versions = sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )
        return [version for version in versions if before is None or version < before]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (earlier than ``before``, if given). Return an empty DataFrame if there is none."""
        latest = self.versions(before)[-1:]
        if (
            self.bucket_by
            and latest
            and is_bucketed(self.spark, self._path(latest[0]), self.bucket_by)
        ):
            return read_bucketed_table(
                self.spark, self._path(latest[0]), to_ddl(self.columns), self.bucket_by
            )
        return self.read_versions(latest).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions into one DataFrame with a ``version`` column."""
        columns = {**self.columns, "version": "bigint"}
        if not versions:
            return create_literal_table(self.spark, columns).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.folder)
        return reader.parquet(*map(self._path, versions))

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write and commit a version unless it is already committed, and return its stored rows."""
        marker_path = files.child(self._path(version), _COMMIT_MARKER)
        if files.exists(self.spark, marker_path):
            return self.read_versions([version]).drop("version")
        typed = df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )
        written = materialize_table(
            typed,
            self.folder,
            f"{_VERSION_PREFIX}{version:d}",
            bucket_by=self.bucket_by,
        )
        files.touch(self.spark, marker_path)
        self._written.add(version)
        return written

    def prune(self, oldest: int) -> None:
        """Delete the versions earlier than ``oldest`` that this instance wrote."""
        for version in sorted(version for version in self._written if version < oldest):
            files.remove_folder(self.spark, self._path(version))
            self._written.remove(version)

    def _path(self, version: int) -> str:
        return files.child(self.folder, f"{_VERSION_PREFIX}{version:d}")


class MergeOnReadTable:
    """A large table with a unique, non-null key, where each batch writes only a delta of changed rows.

    Deltas are merged with the latest snapshot at read time, and compacted into a new snapshot after every
    ``compact_after`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        compact_after: int = 16,
    ):
        self.columns = columns
        self.key = list(key)
        self.compact_after = compact_after
        self._full = VersionedTable(spark, files.child(folder, "full"), columns)
        self._changes = VersionedTable(
            spark, files.child(folder, "changes"), {**columns, "deleted": "boolean"}
        )

    def versions(self) -> list[int]:
        """Return the committed delta versions in ascending order."""
        return self._changes.versions()

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``.

        ``among`` contains a subset of the key columns; stored rows are filtered to those keys before the merge.
        """

        def read_filtered(table: VersionedTable, versions: Sequence[int]) -> DataFrame:
            df = table.read_versions(versions)
            return df if among is None else df.join(among, among.columns, "left_semi")

        snapshot, deltas = self._layers(before)
        if not deltas:
            return read_filtered(self._full, snapshot).selectExpr(*self.columns)
        changes = read_filtered(self._changes, deltas)
        if len(deltas) > 1:
            row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY version DESC)"
            changes = changes.selectExpr("*", f"{row_number_expr} AS _age").filter(
                "_age = 1"
            )
        upserts = changes.filter("NOT deleted").selectExpr(*self.columns)
        if not snapshot:
            return upserts
        return upserts.unionByName(
            read_filtered(self._full, snapshot)
            .drop("version")
            .join(changes, self.key, "left_anti")
        )

    def upsert(
        self, df: DataFrame, version: int, delete_if: str = "false"
    ) -> DataFrame:
        """Insert, update or delete rows by key, unless this version is already committed.

        Return the rows inserted or updated by the version, as stored.
        """
        written = self._changes.commit(
            df.selectExpr("*", f"{delete_if} AS deleted"), version
        )
        if len(self._layers(before=version + 1)[1]) >= self.compact_after:
            self._full.commit(self.read(before=version + 1), version)
        return written.filter("NOT deleted").drop("deleted")

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless it is already committed."""
        self._full.commit(df, 0)

    def upserted(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a committed version."""
        return (
            self._changes.read_versions([version])
            .filter("NOT deleted")
            .selectExpr(*self.columns)
        )

    def prune(self, oldest: int) -> None:
        """Delete snapshots and deltas written by this instance and not needed to read version ``oldest`` or later."""
        for snapshot_version in self._full.versions(before=oldest + 1)[-1:]:
            self._full.prune(snapshot_version)
            self._changes.prune(snapshot_version)

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version (as a list of at most one) and the delta versions committed after it."""
        snapshot = self._full.versions(before)[-1:]
        return snapshot, [
            version
            for version in self._changes.versions(before)
            if not snapshot or version > snapshot[0]
        ]
