"""Test that streaming results match batch results regardless of arrival order or point of failure."""

import os

import pyarrow.parquet as pq
import pytest

from rollbook.queries import catalog
from rollbook.sources.tables import RETURNS, SchemaError, stream_table
from rollbook.streaming.monitor import Monitor
from rollbook.streaming.returns import LatestReturns
from tests.messy import generate_messy_census
from tests.support import assert_same_table, run_reference_sql, write_census, write_part

STREAMED_TABLES = {
    "stream_segment_enrolment": ["enroll_24"],
    "stream_district_transitions": ["enroll_23", "enroll_24"],
    "stream_census_coverage": ["facility_24", "teacher_24", "enroll_24"],
    "stream_latest_returns": ["enroll_returns"],
    "stream_daily_returns": ["enroll_returns"],
    "stream_ptr_breaches": ["enroll_returns"],
}
# These streams commit a school-level table before their result, so they can fail between the two commits.
TWO_COMMIT_STREAMS = ("stream_segment_enrolment", "stream_census_coverage")


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, stop_at_commit, name
):
    tables = generate_messy_census(seed=2)
    sources = STREAMED_TABLES[name]
    data_dir = write_census(
        tmp_path / "data",
        **{table: rows for table, rows in tables.items() if table not in sources},
    )

    def write_batch(batch_index, *table_names):
        for table in table_names:
            write_part(
                data_dir,
                table,
                tables[table][batch_index::3],
                part=f"wave-{batch_index}",
            )

    def run_stream():
        return catalog()[name](spark, data_dir, str(tmp_path / "tables"))

    write_batch(0, sources[-1])
    assert_same_table(run_stream(), run_reference_sql(data_dir, name))

    write_batch(1, *sources)
    with stop_at_commit(2 if name in TWO_COMMIT_STREAMS else 1):
        run_stream()

    original_commit = Monitor._commit

    def fail_before_checkpoint(self, batch_df, batch_id):
        original_commit(self, batch_df, batch_id)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(Monitor, "_commit", fail_before_checkpoint)
        run_stream()

    write_batch(2, *sources)
    write_batch(0, *sources[:-1])
    # A late-arriving file can still have an old modification time.
    os.utime(f"{data_dir}/{sources[0]}.parquet/wave-2.parquet", (1e9, 1e9))
    for _ in range(2):
        assert_same_table(run_stream(), run_reference_sql(data_dir, name))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_backlog_is_committed_in_micro_batches_and_old_versions_are_pruned(
    spark, tmp_path, name
):
    tables = generate_messy_census(seed=5)
    sources = STREAMED_TABLES[name]
    data_dir = write_census(tmp_path / "data", **tables)
    for table in sources:
        for part in range(3):
            write_part(data_dir, table, tables[table][part::3], part=f"part-{part}")
    assert_same_table(
        catalog()[name](spark, data_dir, str(tmp_path / "out"), batch_bytes=1),
        run_reference_sql(data_dir, name),
    )

    offsets = sorted((tmp_path / "out" / "checkpoint" / "offsets").glob("[0-9]"))
    assert len(offsets) == 3 and "RocksDBStateStoreProvider" in offsets[0].read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert {path.name for path in tmp_path.glob("out/totals/*")} <= {
        "version=2",
        "version=3",
    }


def test_missing_count_column_is_not_committed_as_zeros(spark, tmp_path):
    data_dir = write_census(tmp_path / "data", **generate_messy_census())
    part_path = f"{data_dir}/enroll_24.parquet/part-0.parquet"
    pq.write_table(
        pq.read_table(part_path).drop_columns("c9_g"),
        part_path.replace("part-0", "part-1"),
    )
    with pytest.raises(SchemaError, match="enroll_24 lacks .* c9_g"):
        catalog()["stream_district_transitions"](spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_running_stream_ingests_new_files(spark, tmp_path):
    filings = sorted(
        generate_messy_census(seed=3)["enroll_returns"],
        key=lambda row: row["filed_at"],
        reverse=True,
    )
    data_dir = write_census(tmp_path / "data")
    returns = stream_table(
        spark, f"{data_dir}/enroll_returns.parquet", RETURNS, maxFilesPerTrigger=1
    )
    monitor = LatestReturns(returns, str(tmp_path / "tables"))
    query = monitor.start(processingTime="100 milliseconds")
    try:
        for batch_index, rows in enumerate(
            (filings[:200], filings[200:], filings[::2])
        ):
            write_part(data_dir, "enroll_returns", rows, part=f"wave-{batch_index}")
            query.processAllAvailable()
            assert_same_table(
                monitor.current(), run_reference_sql(data_dir, "stream_latest_returns")
            )
    finally:
        query.stop()


def test_ptr_breach_stream_ingests_returns_when_no_school_has_a_limit(spark, tmp_path):
    filings = generate_messy_census(seed=4)["enroll_returns"]
    data_dir = write_census(tmp_path / "data")
    for batch_index in range(2):
        write_part(
            data_dir,
            "enroll_returns",
            filings[batch_index::2],
            part=f"wave-{batch_index}",
        )
        assert (
            catalog()["stream_ptr_breaches"](
                spark, data_dir, str(tmp_path / "tables")
            ).collect()
            == []
        )
