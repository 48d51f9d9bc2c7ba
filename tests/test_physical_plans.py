"""Test physical plan properties that matter at scale."""

import re

import pytest

from rollbook.plans.facts import cohort_fact, segment_fact
from rollbook.queries import catalog
from rollbook.sources.census import Census
from tests.support import assert_same_rows, get_physical_plan, write_census


@pytest.fixture(autouse=True)
def full_plans(configured, like_a_cluster):
    with configured({"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    node_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if plan.nodeName() == "Exchange"
        else []
    )
    children = plan.children()
    return node_counts + [
        count
        for index in range(children.size())
        for count in get_shuffle_row_counts(children.apply(index))
    ]


def make_uniform_enrolment(num_schools):
    return [
        {"pseudocode": code, "item_group": 1, "item_id": 1, "c1_b": 12, "c1_g": 11}
        for code in range(num_schools)
    ]


def test_enrolment_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(catalog()["top_bottom_states"](spark, sample_dir))
    scans = {
        re.search(r"(\w+)\.parquet", line)[1]: line
        for line in plan.splitlines()
        if "FileScan" in line
    }
    for table, count_column in (("enroll_23", "c8_g"), ("enroll_24", "c9_g")):
        assert (
            "EqualTo(item_group,1)" in scans[table]
            and "In(item_id, [1,2,3,4])" in scans[table]
        )
        assert (
            f"struct<pseudocode:bigint,item_group:smallint,item_id:smallint,{count_column}:int>"
            in scans[table]
        )
    assert "struct<pseudocode:bigint,state:string>" in scans["profile_23"]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("teacher_counts", 0), ("school_ptr", 1), ("school_transition_rates", 1)],
)
def test_school_tables_need_at_most_one_shuffle(spark, sample_dir, name, shuffles):
    assert (
        get_physical_plan(catalog()[name](spark, sample_dir)).count("Exchange")
        == shuffles
    )


def test_top_schools_applies_partial_limit_before_district_shuffle(spark, sample_dir):
    plan = get_physical_plan(catalog()["most_understaffed_schools"](spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(state.*\n.*WindowGroupLimit .* 10, Partial", plan
    )


def test_fact_inputs_are_aggregated_before_first_shuffle(spark, sample_dir):
    nodes = re.findall(
        r"Exchange|Aggregate|FileScan",
        get_physical_plan(segment_fact(Census.open(spark, sample_dir))),
    )
    assert "FileScan" in nodes and ("Exchange", "FileScan") not in zip(nodes, nodes[1:])


@pytest.mark.parametrize(("fact", "shuffles"), [(cohort_fact, 4), (segment_fact, 6)])
def test_fact_tables_use_expected_number_of_shuffles(spark, sample_dir, fact, shuffles):
    assert (
        get_physical_plan(fact(Census.open(spark, sample_dir))).count("Exchange")
        == shuffles
    )


@pytest.mark.parametrize(
    "name", ["run_exports", "girls_retention_drivers", "drill_across"]
)
def test_fact_tables_share_one_scan_per_source_table(
    spark, sample_dir, written_plans, name
):
    written_plans.append(get_physical_plan(catalog()[name](spark, sample_dir)))
    scanned_tables = re.findall(
        r"FileScan .*/(\w+_2[34])\.parquet", "\n".join(written_plans)
    )
    assert sorted(scanned_tables) == [
        "enroll_23",
        "enroll_24",
        "facility_23",
        "profile_23",
        "profile_24",
        "teacher_23",
    ]


def test_only_outlier_keys_are_aggregated_in_comparison_year(spark, tmp_path):
    rows = make_uniform_enrolment(5000)
    data_dir = write_census(
        tmp_path, enroll_23=[{**rows[0], "c1_b": 120}, *rows[1:]], enroll_24=rows
    )
    result = catalog()["suspect_enrolment_counts"](spark, data_dir)
    assert_same_rows(result.collect(), [(2023, 0, 1, 1, 1, "Boys", 120, 11, 12)])
    assert (
        0
        < sum(get_shuffle_row_counts(result._jdf.queryExecution().executedPlan()))
        < 50
    )


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark, tmp_path):
    rows = make_uniform_enrolment(5000)
    data_dir = write_census(
        tmp_path, enroll_23=[*rows, rows[7], {**rows[7], "c1_b": 13}], enroll_24=rows
    )
    result = catalog()["source_key_audit"](spark, data_dir)
    assert_same_rows(result.collect(), [("enroll_23", 7, 1, 1, 3, 2)])
    assert (
        0
        < sum(get_shuffle_row_counts(result._jdf.queryExecution().executedPlan()))
        < 50
    )
