"""Test census table readers, CSV round trips, versioned tables and the shared staging directory."""

import csv
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.operators.reshape import project
from rollbook.plans import infrastructure
from rollbook.sources.census import Census, CensusYear, open_stream, open_table
from rollbook.sources.exports import ANEMIA_EXPORT, read_csv, read_export, write_csv
from rollbook.sources.literals import create_literal_table
from rollbook.sources.stored import MergeOnReadTable, VersionedTable
from rollbook.sources.tables import (
    TEACHER,
    YEARLY_TABLES,
    SchemaError,
    Table,
    read_table,
)
from rollbook.sources.workspace import get_shared_folder, stage
from tests.support import assert_same_rows, records

COUNTS_SCHEMA = {"key": "bigint", "value": "bigint"}


def write_teachers(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"pseudocode": [1], **columns}), path)


def test_accepts_any_integer_width_and_extra_columns(spark, tmp_path):
    columns = {
        "pseudocode": pa.array([1], pa.int8()),
        "total_tch": pa.array([5], pa.int64()),
    }
    write_teachers(
        tmp_path / "teacher_23.parquet",
        **columns,
        male=pa.array([2], pa.uint16()),
        note=["x"],
    )
    teachers = open_table(spark, str(tmp_path), TEACHER, 2023)
    assert teachers.dtypes == [
        ("pseudocode", "bigint"),
        ("total_tch", "int"),
        ("male", "int"),
        ("note", "string"),
    ]
    assert_same_rows(teachers.collect(), [(1, 5, 2, "x")])


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    timestamp = datetime(2024, 10, 31, 23, 59, 59, 999_999)
    pq.write_table(pa.table({"filed_at": [timestamp]}), tmp_path / "times.parquet")
    df = read_table(
        spark,
        str(tmp_path / "times.parquet"),
        Table("times", {"filed_at": "timestamp"}),
    )
    assert records(df) == [{"filed_at": timestamp.replace(tzinfo=timezone.utc)}]


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"female": [1]}, "teacher_23 lacks .* total_tch"),
        ({"total_tch": [1]}, "teacher_23 lacks .* male, female"),
        ({"total_tch": ["many"], "male": [1]}, "teacher_23 holds total_tch as string"),
    ],
)
def test_invalid_schema_raises_error_with_table_name(spark, tmp_path, columns, message):
    write_teachers(tmp_path / "teacher_23.parquet", **columns)
    with pytest.raises(SchemaError, match=message):
        open_table(spark, str(tmp_path), TEACHER, 2023)


@pytest.mark.parametrize(
    "file", ["teacher_23.parquet", "teacher_23.parquet/part-0.parquet"]
)
def test_overwritten_table_is_revalidated(spark, tmp_path, file):
    for column in ("male", "female"):
        write_teachers(tmp_path / file, total_tch=[3], **{column: [1]})
        assert open_table(spark, str(tmp_path), TEACHER, 2023).columns == [
            "pseudocode",
            "total_tch",
            column,
        ]


def test_supports_separate_directory_per_year(spark, tmp_path):
    for year, teacher_count in (("2023-24", 3), ("2024-25", 4)):
        write_teachers(
            tmp_path / year / "teacher_parquet" / "male=1" / "part-0.parquet",
            total_tch=[teacher_count],
        )
    census = Census.open(spark, str(tmp_path / "2023-24"), str(tmp_path / "2024-25"))
    assert [tuple(year.teacher.first()) for year in census] == [(1, 3, 1), (1, 4, 1)]
    with pytest.raises(FileNotFoundError, match="profile_23"):
        census.all_tables()


def drain_stream(stream, base_dir):
    writer = stream.writeStream.trigger(availableNow=True)
    writer.start(
        str(base_dir / "out"), checkpointLocation=str(base_dir / "checkpoint")
    ).awaitTermination()
    return stream.sparkSession.read.parquet(str(base_dir / "out"))


@pytest.fixture(params=["batch", "stream"])
def read_teachers(request, spark, tmp_path):
    """Return a function that reads the teacher table from `tmp_path` in batch or streaming mode."""
    if request.param == "batch":
        return lambda: open_table(spark, str(tmp_path), TEACHER, 2024)
    return lambda: drain_stream(
        open_stream(spark, str(tmp_path), TEACHER, 2024), tmp_path
    ).drop("female")


def test_reads_single_file(tmp_path, read_teachers):
    write_teachers(tmp_path / "teacher_24.parquet", total_tch=[3], male=[None])
    assert_same_rows(read_teachers().collect(), [(1, 3, None)])


def test_part_files_may_differ_in_integer_width(tmp_path, read_teachers):
    for part, dtype in enumerate((pa.int32(), pa.int64(), pa.int8())):
        counts = pa.array([-(2**31) if part == 0 else part], dtype)
        write_teachers(
            tmp_path / "teacher_24.parquet" / f"{part}.parquet",
            total_tch=counts,
            male=counts,
        )
    teachers = read_teachers()
    assert teachers.dtypes == [
        ("pseudocode", "bigint"),
        ("total_tch", "int"),
        ("male", "int"),
    ]
    assert_same_rows(
        teachers.collect(), [(1, -(2**31), -(2**31)), (1, 1, 1), (1, 2, 2)]
    )


@pytest.mark.parametrize("position", [0, 2])
@pytest.mark.parametrize(
    ("odd_part", "message"),
    [
        ({"male": [1]}, "teacher_24 lacks .* total_tch"),
        ({"total_tch": pa.array([1], pa.int32())}, "teacher_24 lacks .* male"),
        (
            {"total_tch": [2**40], "male": [1]},
            "teacher_24 holds a total_tch that is no int",
        ),
    ],
)
def test_invalid_part_file_raises_error_with_table_name(
    tmp_path, read_teachers, position, odd_part, message
):
    for part in range(3):
        columns = odd_part if part == position else {"total_tch": [3], "male": [1]}
        write_teachers(tmp_path / "teacher_24.parquet" / f"{part}.parquet", **columns)
    with pytest.raises(Exception, match=message):
        read_teachers().collect()


@pytest.mark.parametrize("lacking", ["name", "rate", "filed_at", "withdrawn"])
def test_missing_column_of_any_type_is_distinguished_from_null(
    spark, tmp_path, lacking
):
    table = Table(
        "mixed",
        {
            "name": "string",
            "rate": "double",
            "filed_at": "timestamp",
            "withdrawn": "boolean",
        },
    )
    values = {
        "name": ["a", None],
        "rate": [0.5, None],
        "filed_at": [datetime(2024, 10, 1), None],
    }
    arrow_table = pa.table({**values, "withdrawn": [True, False]})
    for part in range(2):
        pq.write_table(arrow_table, tmp_path / f"{part}.parquet")
    assert read_table(spark, str(tmp_path), table).count() == 4
    pq.write_table(arrow_table.drop_columns(lacking), tmp_path / "late.parquet")
    with pytest.raises(SchemaError, match=f"mixed lacks .* {lacking} in late.parquet"):
        read_table(spark, str(tmp_path), table)


def test_validates_files_added_after_stream_is_opened(spark, tmp_path):
    write_teachers(
        tmp_path / "teacher_24.parquet" / "0.parquet", total_tch=[3], male=[1]
    )
    stream = open_stream(spark, str(tmp_path), TEACHER, 2024)
    write_teachers(
        tmp_path / "teacher_24.parquet" / "1.parquet",
        total_tch=pa.array([4], pa.int16()),
        female=[2],
    )
    committed = [(1, 3, 1, None), (1, 4, None, 2)]
    assert_same_rows(drain_stream(stream, tmp_path).collect(), committed)
    write_teachers(tmp_path / "teacher_24.parquet" / "2.parquet", male=[1])
    with pytest.raises(Exception, match="teacher_24 lacks .* total_tch"):
        drain_stream(stream, tmp_path)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")).collect(), committed)


def test_drinking_water_column_is_required_only_where_used(spark, sample_dir):
    census = Census.open(spark, sample_dir)
    tables = {
        table.name: census.base.table(table).drop("drinking_water_available")
        for table in YEARLY_TABLES
    }
    census_without_water = Census(CensusYear.from_frames(2023, **tables), census.next)
    infrastructure.compute_area_amenity_gaps(census_without_water)
    for analysis in (infrastructure.score_bands, infrastructure.amenity_changes):
        with pytest.raises(
            SchemaError, match="facility_23 lacks .* drinking_water_available"
        ):
            analysis(census_without_water)


def test_edge_case_strings_round_trip_through_spark_and_python_csv_readers(
    spark, tmp_path
):
    names = ["NA", "null", " x ", "a,b", '"', 'say "hi"', "back\\", '\\"']
    names += ["a\nb", "a\r\nb", "a\rb", "#1", "ज़ि", "name"]
    rows = [
        (name, index, index / 3)
        for index, name in enumerate([*names, "long " * 20_000])
    ]
    schema = {"name": "string", "size": "bigint", "share": "double"}
    write_csv(
        create_literal_table(spark, schema, [("earlier", 1, 1.0)]),
        str(tmp_path),
        "places",
    )
    df = create_literal_table(spark, schema, [*rows, ("", 0, None), (None, None, 0.0)])
    write_csv(df.repartition(3), str(tmp_path), "places")

    spark_rows = read_csv(spark, str(tmp_path / "places"), schema).collect()
    assert_same_rows(spark_rows, [*rows, (None, 0, None), (None, None, 0.0)])
    parsed_names = []
    for part in (tmp_path / "places").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            parsed_names += [record["name"] for record in csv.DictReader(csv_file)]
    assert sorted(parsed_names) == sorted([row[0] for row in rows] + ["", ""])


# These files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        "child_anemia_rate_pct,state\n1,2\n",
        "state\nALPHA\n",
        "state,child_anemia_rate_pct\nALPHA,high\n",
        "state,child_anemia_rate_pct\nALPHA,1,2\n",
        "state,child_anemia_rate_pct\nALPHA\n",
    ],
)
def test_read_fails_on_invalid_header_or_malformed_record(spark, tmp_path, content):
    (tmp_path / "state_anemia_rates.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_export(spark, str(tmp_path), ANEMIA_EXPORT).collect()


def test_partially_written_export_is_treated_as_missing(spark, tmp_path):
    (tmp_path / ANEMIA_EXPORT.name / "_temporary").mkdir(parents=True)
    (tmp_path / ANEMIA_EXPORT.name / "_temporary" / "part-0.csv").write_text(
        "state,child_anemia_rate_pct\n"
    )
    with pytest.raises(FileNotFoundError, match=ANEMIA_EXPORT.name):
        read_export(spark, str(tmp_path), ANEMIA_EXPORT)


def test_version_is_visible_only_after_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA)
    assert table.read().collect() == []
    table.commit(create_literal_table(spark, COUNTS_SCHEMA, [(1, 10)]), 9)
    create_literal_table(spark, COUNTS_SCHEMA, [(1, 666)]).write.parquet(
        str(tmp_path / "counts" / "version=10")
    )
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            project(spark.range(1), key="id", value="raise_error('stopped')"), 11
        )
    assert table.versions() == [9]
    assert_same_rows(table.read().collect(), [(1, 10)])

    for value in (20, 30):
        assert_same_rows(
            table.commit(
                create_literal_table(spark, COUNTS_SCHEMA, [(1, value)]), 10
            ).collect(),
            [(1, 20)],
        )
    assert_same_rows(table.read().collect(), [(1, 20)])
    assert_same_rows(table.read(before=10).collect(), [(1, 10)])


def test_merge_on_read_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path
):
    table = MergeOnReadTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], compact_after=3
    )
    batches = [
        {1: 1, 2: 1, 3: 1},
        {2: None, 9: None},
        {3: 3},
        {1: None, 2: 4},
        {2: 5, 1: 5},
        {3: None},
        {4: 7},
    ]
    history = [{}]
    for version, changes in enumerate(batches):
        table.upsert(
            create_literal_table(spark, COUNTS_SCHEMA, changes.items()),
            version,
            delete_if="value IS NULL",
        )
        history.append(
            {
                key: value
                for key, value in {**history[-1], **changes}.items()
                if value is not None
            }
        )
    for version, expected in enumerate(history):
        assert_same_rows(table.read(before=version).collect(), expected.items())
    assert_same_rows(
        table.read(among=spark.range(2, 5).toDF("key")).collect(), [(2, 5), (4, 7)]
    )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=5",
        "version=6",
    }

    MergeOnReadTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"]).prune(oldest=6)
    assert table.versions() == list(range(7))
    table.prune(oldest=6)
    assert sorted(path.name for path in tmp_path.glob("*/*")) == [
        "version=5",
        "version=5",
        "version=6",
    ]
    assert_same_rows(table.read().collect(), history[-1].items())


def test_stage_writes_to_session_checkpoint_dir(spark):
    staged = stage(spark.range(3))
    assert staged.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in staged.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
