"""Test the persisted school register: shuffles per merge, and that bucketing does not affect results."""

import pytest

from rollbook.jobs.yearly import merge_into_register
from rollbook.plans.register import REGISTER_COLUMNS, merge_year
from rollbook.queries.register import school_profile_history
from rollbook.sources.census import Census, CensusYear
from rollbook.sources.stored import VersionedTable
from rollbook.sources.workspace import materialize_table
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_reference_sql,
    write_census,
)


@pytest.fixture
def census(spark, messy_dir):
    return Census.open(spark, messy_dir)


def make_profiles(*rows):
    return [dict(zip(("pseudocode", "state", "managment"), row)) for row in rows]


def test_merge_shuffles_only_the_new_year(census, tmp_path, written_plans):
    for year in (*census, CensusYear.from_frames(2025, profile=census.base.profile)):
        merge_into_register(year, str(tmp_path))
    assert [plan.count("Exchange") for plan in written_plans] == [1, 1, 1]


def test_history_handles_nulls_duplicates_and_empty_strings(spark, tmp_path):
    common_rows = [(None, "A", 1), (1, None, None), (2, "A", 1), (2, "A", 1)]
    data_dir = write_census(
        tmp_path,
        profile_23=make_profiles(
            *common_rows,
            (3, None, 1),
            (3, "a", 1),
            (3, "B", 2),
            (4, "", 1),
            (5, None, None)
        ),
        profile_24=make_profiles(
            *common_rows, (3, "B", None), (3, "B", 2), (4, None, 1), (-6, None, None)
        ),
    )
    result = school_profile_history(spark, data_dir)
    assert_same_rows(
        result.select(
            "pseudocode", "valid_from", "valid_to", "end_reason", "state", "managment"
        ).collect(),
        [
            (1, 2023, None, None, None, None),
            (2, 2023, None, None, "A", 1),
            (3, 2023, None, None, "B", 2),
            (4, 2023, 2024, "changed", "", 1),
            (4, 2024, None, None, None, 1),
            (5, 2023, 2024, "closed", None, None),
            (-6, 2024, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("table", ["profile_23", "profile_24"])
def test_either_year_may_be_empty(spark, tmp_path, table):
    data_dir = write_census(
        tmp_path, **{table: make_profiles(*((code, "A", 1) for code in range(20)))}
    )
    assert_same_table(
        school_profile_history(spark, data_dir),
        run_reference_sql(data_dir, "school_profile_history"),
    )


@pytest.mark.parametrize("partitions", ["3", "11"])
def test_bucket_count_matches_shuffle_partitions(
    census, messy_dir, tmp_path, configured, partitions
):
    merge_into_register(census.base, str(tmp_path))
    with configured({"spark.sql.shuffle.partitions": partitions}):
        register = merge_into_register(census.next, str(tmp_path))
    assert_same_table(register, run_reference_sql(messy_dir, "school_profile_history"))
    assert register.select("_metadata.file_name").distinct().count() == int(partitions)


def test_merge_supports_unbucketed_register(spark, census, messy_dir, tmp_path):
    unbucketed = VersionedTable(spark, str(tmp_path), REGISTER_COLUMNS)
    unbucketed.commit(merge_year(unbucketed.read(), census.base.profile, 2023), 2023)
    assert_same_table(
        merge_into_register(census.next, str(tmp_path)),
        run_reference_sql(messy_dir, "school_profile_history"),
    )


def test_register_path_supports_special_characters(spark, messy_dir, tmp_path):
    register = school_profile_history(
        spark, messy_dir, str(tmp_path / "the state's 100%25 régister")
    )
    assert_same_table(register, run_reference_sql(messy_dir, "school_profile_history"))


def test_spark_conf_and_catalog_are_unchanged_even_after_failure(
    spark, messy_dir, tmp_path, configured
):
    with configured({"spark.sql.maxConcurrentOutputFileWriters": "5"}):
        before = spark.conf.getAll, spark.catalog.listTables()
        school_profile_history(spark, messy_dir)
        with pytest.raises(Exception, match="stopped"):
            materialize_table(
                spark.range(1).filter("raise_error('stopped') IS NULL"),
                str(tmp_path),
                "rows",
                bucket_by="id",
            )
        assert (spark.conf.getAll, spark.catalog.listTables()) == before
