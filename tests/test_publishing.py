"""Test outputs built from the exports: selections, the star schema, district report cards and revised releases."""

from collections import defaultdict

import pytest

from rollbook.cli import main
from rollbook.jobs import dashboard, revisions
from rollbook.queries import publishing
from rollbook.queries.outputs import ensure_exports
from rollbook.sources.census import Census, open_table
from rollbook.sources.exports import COHORT_EXPORT, SEGMENT_EXPORT, read_export
from rollbook.sources.tables import RETURNS
from rollbook.vocabulary import DISTRICT_AREA_KEY, SEGMENT_KEY
from tests.messy import generate_messy_census
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_by_key,
    read_csv_output,
    records,
    run_reference_sql,
    write_census,
)

FACTS = (SEGMENT_EXPORT, COHORT_EXPORT)


@pytest.fixture(scope="module")
def release(spark, messy_dir, tmp_path_factory):
    return ensure_exports(spark, messy_dir, str(tmp_path_factory.mktemp("release")))


def get_expected_counts(data_dir):
    """Return the reference SQL counts for both fact tables, indexed by export, row key and column."""
    counts = defaultdict(int)
    for row in records(run_reference_sql(data_dir, "exported_rows")):
        (export,) = (export for export in FACTS if export.name == row["export_name"])
        for name in (
            name for name, dtype in export.columns.items() if dtype == "bigint"
        ):
            counts[
                export.name,
                *(row[column] for column in (*SEGMENT_KEY, "social_category")),
                name,
            ] += (
                row[name] or 0
            )
    return counts


def test_select_reads_only_exports(spark, release, tmp_path):
    result = dashboard.select(spark, release, ["social_category"], {"school_type": [3]})
    assert all(release in file for file in result.inputFiles())
    groups = collect_by_key(result, "social_category")
    assert {name for name, row in groups.items() if row["school_count"]} == {
        None
    } and len(groups) == 5

    assert (
        main(
            [
                "select",
                "--exports",
                release,
                "--by",
                "rural_urban_label",
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert len(read_csv_output(tmp_path / "selection")) == 3
    with pytest.raises(ValueError, match="block"):
        dashboard.select(spark, release, filters={"block": ["B1"]})
    with pytest.raises(FileNotFoundError, match=SEGMENT_EXPORT.name):
        dashboard.select(spark, str(tmp_path))


def test_place_ids_are_stable_when_places_are_added_or_removed(
    spark, release, tmp_path
):
    model_dir = str(tmp_path / "model")
    old_release = ensure_exports(
        spark,
        write_census(tmp_path / "data", **generate_messy_census(seed=9)),
        str(tmp_path / "other"),
    )
    before, after = (
        collect_by_key(
            dashboard.publish_star_schema(spark, path, model_dir), *DISTRICT_AREA_KEY
        )
        for path in (old_release, release)
    )
    assert before.keys() - after.keys() and after.keys() - before.keys()
    assert all(
        before[place]["place_id"] == after[place]["place_id"]
        for place in before.keys() & after.keys()
    )

    assert main(["model", "--exports", release, "--out", model_dir]) == 0
    places, *facts = (
        spark.read.parquet(f"{model_dir}/{name}")
        for name in ("places", *(fact.name for fact in FACTS))
    )
    for fact_df, export in zip(facts, FACTS):
        assert_same_table(fact_df.drop("place_id"), read_export(spark, release, export))
    for invalid_places, match_count in (
        (places.filter("state != 'Alpha'"), 0),
        (places.union(places), 2),
    ):
        with pytest.raises(ValueError, match=f"{match_count} places"):
            dashboard.summarise_locations(invalid_places, *facts)


def test_report_cards_are_partitioned_by_state_and_overwritten_on_rerun(
    spark, sample_dir, messy_dir, tmp_path
):
    publishing.district_report_cards(spark, sample_dir, str(tmp_path))
    cards = records(publishing.district_report_cards(spark, messy_dir, str(tmp_path)))
    partitions = [
        read_csv_output(path)
        for path in tmp_path.glob("district_report_cards/state_folder=*")
    ]
    assert all(partition.state.nunique() == 1 for partition in partitions)
    assert sorted(partition.state[0] for partition in partitions) == sorted(
        {card["state"] for card in cards}
    )
    assert sum(map(len, partitions)) == len(cards)


def test_revision_lists_all_counts_changed_by_returns(
    spark, messy_dir, release, tmp_path
):
    tables = {
        **generate_messy_census(),
        "enroll_24": records(run_reference_sql(messy_dir, "restated_enrolment")),
    }
    old = get_expected_counts(messy_dir)
    new = get_expected_counts(write_census(tmp_path / "restated", **tables))
    expected = [
        (
            *key,
            old.get(key),
            new.get(key),
            "added" if key not in old else "removed" if key not in new else "revised",
        )
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert {row[-1] for row in expected} == {"added", "removed", "revised"}
    assert_same_rows(
        publishing.export_revisions(spark, messy_dir, str(tmp_path)).collect(), expected
    )
    assert len(read_csv_output(tmp_path / "revised" / "revisions")) == len(expected)

    assert (
        main(
            [
                "compare",
                "--old",
                release,
                "--new",
                str(tmp_path / "first"),
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert read_csv_output(tmp_path / "revisions").empty
    with pytest.raises(ValueError, match="its own"):
        returns = open_table(spark, messy_dir, RETURNS)
        revisions.publish_revision(
            Census.open(spark, messy_dir), returns, None, release, release + "/"
        )
