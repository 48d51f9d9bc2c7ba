"""Base classes for streams that keep stored tables in sync with a checkpoint, applying each batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.columns import sum_columns_or_zero
from rollbook.operators.reshape import union_by_name
from rollbook.sources import files
from rollbook.sources.stored import MergeOnReadTable, VersionedTable

# Streaming state includes every return seen so far, which is too large for an on-heap state store.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Monitor(ABC):
    """A stream that maintains stored tables under ``folder``, alongside its checkpoint.

    Micro-batch N reads the table snapshots preceding version N + 1, then commits that version. Replaying a
    batch after a restart is therefore idempotent: it reads the same rows and skips completed commits.
    Each run prunes its own superseded versions, but retains the previous version for in-flight readers.
    """

    # Committed last in each batch, so its versions identify the fully applied batches.
    result: VersionedTable | MergeOnReadTable

    def __init__(self, events: DataFrame, folder: str):
        self.events = events
        self.folder = folder
        self.spark = events.sparkSession

    def prepare(self) -> None:
        """Snapshot the static tables and commit the initial result as version 0."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Commit a micro-batch of ``events`` to the tables, reading the entire batch exactly once."""

    def tables(self) -> list[VersionedTable | MergeOnReadTable]:
        """Return the tables to which every batch commits a version."""
        return [self.result]

    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.result.read()

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream. Keyword arguments configure the trigger, e.g. ``processingTime="5 minutes"``.

        Uses RocksDB unless the session configures another state store. The session config is left unchanged.
        """
        self.prepare()
        writer = self.events.writeStream.outputMode("update").foreachBatch(self._commit)
        writer = writer.option("checkpointLocation", self.path("checkpoint"))
        unset_keys = [
            key
            for key in _STATE_STORE_DEFAULTS
            if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.current()

    def path(self, name: str) -> str:
        """Return the path of ``name`` under this stream's folder."""
        return files.child(self.folder, name)

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot static lookup data when the stream first starts.

        This avoids recomputing it for each batch and ensures all batches see the same rows, even after a restart.
        """
        return VersionedTable(self.spark, self.path(name), dict(df.dtypes)).commit(
            df, 0
        )

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in self.result.versions():
            # Spark only updates its state store if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            self.apply(batch, version)
        for table in self.tables():
            table.prune(oldest=version - 1)


class TotalsMonitor(Monitor):
    """A stream that maintains a small table of running totals per ``key``."""

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        key: Mapping[str, str],
        counts: Sequence[str],
    ):
        super().__init__(events, folder)
        self.key = list(key)
        self.counts = counts
        self.result = VersionedTable(
            self.spark, self.path("totals"), {**key, **dict.fromkeys(counts, "bigint")}
        )

    def add(self, increments: DataFrame, version: int) -> None:
        """Add ``increments`` to the running totals and commit. Counts missing from ``increments`` are unchanged."""
        combined = union_by_name([self.result.read(before=version), increments])
        self.result.commit(
            combined.groupBy(*self.key).agg(*sum_columns_or_zero(*self.counts)), version
        )
