"""Test batch job outputs, idempotency and recovery from interrupted runs."""

import logging

import pytest

from rollbook.cli import main
from rollbook.functions.pupils import pupils
from rollbook.jobs import corrections, yearly
from rollbook.jobs.exports import validate_exports
from rollbook.jobs.quarantine import (
    read_clean_census,
    read_quarantined_rows,
    run_quarantine,
)
from rollbook.operators.reshape import project
from rollbook.plans.register import merge_year
from rollbook.plans.returns import RECEIPT_MONTH, get_monthly_batch_names
from rollbook.queries import catalog
from rollbook.sources.census import Census, CensusYear, open_table
from rollbook.sources.exports import EXPORTS, read_csv
from rollbook.sources.tables import RETURNS, YEARLY_TABLES
from rollbook.vocabulary import BOYS, ENROLMENT_KEY, GIRLS, PUPIL_COUNT_COLUMNS
from tests.support import (
    TABLE_COLUMNS,
    assert_same_rows,
    assert_same_table,
    read_csv_output,
    records,
    run_reference_sql,
    write_part,
)

SPARK_TYPES = {"int16": "smallint", "int32": "int", "int64": "bigint"}


@pytest.fixture
def census(spark, messy_dir):
    return Census.open(spark, messy_dir)


@pytest.fixture
def returns(spark, messy_dir):
    return open_table(spark, messy_dir, RETURNS)


def build_export_command(data_dir, output_dir, rates_path=None):
    rates_path = rates_path or f"{data_dir}/state_anemia.parquet"
    return [
        "export",
        f"--base-year={data_dir}",
        f"--next-year={data_dir}",
        f"--state-rates={rates_path}",
        f"--out={output_dir}",
    ]


def test_export_and_report_commands_overwrite_previous_output(
    spark, sample_dir, messy_dir, tmp_path, caplog
):
    exports_dir = tmp_path / "new" / "exports"
    report_dir = tmp_path / "report"
    (tmp_path / "rates.csv").write_text("state,child_anemia_rate_pct\nEARLIER,1.5\n")
    assert (
        main(build_export_command(sample_dir, exports_dir, tmp_path / "rates.csv")) == 0
    )
    (exports_dir / "notes.txt").write_text("not ours")
    caplog.clear()
    assert main(build_export_command(messy_dir, exports_dir)) == 0

    assert (exports_dir / "notes.txt").exists()
    for expected in records(run_reference_sql(messy_dir, "run_exports")):
        output_df = read_csv_output(exports_dir / expected["export_name"])
        assert output_df.shape == (expected["row_count"], expected["column_count"])
        assert (
            f"Export {expected['export_name']} has {expected['row_count']} rows"
            in caplog.messages
        )
    warnings = " ".join(
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.WARNING
    )
    assert "null_keys" in warnings and "outside 0 to 100" in warnings

    assert (
        main(["report", "--exports", str(exports_dir), "--out", str(report_dir)]) == 0
    )
    table_names = [path.name for path in report_dir.iterdir()]
    assert len(table_names) == 11
    for name in table_names:
        expected = run_reference_sql(
            messy_dir, "policy_report" if name == "headline_figures" else name
        )
        schema = {
            field.name: SPARK_TYPES.get(str(field.type), str(field.type))
            for field in expected.schema
        }
        assert_same_table(read_csv(spark, str(report_dir / name), schema), expected)


def test_commands_fail_before_writing_if_an_input_is_missing(spark, tmp_path, caplog):
    for table_name in set(TABLE_COLUMNS) - {"facility_24"}:
        write_part(tmp_path / "data", table_name, [])
    assert main(build_export_command(tmp_path / "data", tmp_path / "exports")) == 1
    assert (
        main(
            [
                "report",
                "--exports",
                str(tmp_path / "exports"),
                "--out",
                str(tmp_path / "report"),
            ]
        )
        == 1
    )
    assert (
        "facility_24 is missing" in caplog.text
        and "district_policy_indicators is missing" in caplog.text
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["data"]


def test_queries_can_be_listed_and_run_by_name(spark, messy_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    assert (
        main(
            [
                "run",
                "unmatched_states",
                "--data",
                messy_dir,
                "--out",
                str(tmp_path),
                "--format",
                "parquet",
            ]
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "unmatched_states")),
        run_reference_sql(messy_dir, "unmatched_states"),
    )
    assert (
        main(
            ["run", "unmatched_states", "--data", messy_dir, "--tables", str(tmp_path)]
        )
        == 1
    )
    assert (
        main(
            [
                "run",
                "slice_measures",
                "--data",
                messy_dir,
                "--options",
                '{"by": ["management"]}',
            ]
        )
        == 0
    )
    assert "|Government|" in capsys.readouterr().out


def test_validate_exports_reports_violations(spark, tmp_path):
    # These exports are synthetic and intentionally invalid.
    segments_path, cohorts_path, rates_path = (
        tmp_path / f"{export.name}.csv" for export in EXPORTS
    )
    segments_path.write_text(",".join(EXPORTS[0].columns) + "\n")
    cohorts_path.write_text("state,district,social_category\nAlpha,North,SC\n")
    rates_path.write_text("state,child_anemia_rate_pct\nNA,1\nNA,2\nna,3\n,4\n,5\n")
    assert_same_rows(
        validate_exports(spark, str(tmp_path)).filter("violations > 0").collect(),
        [
            (segments_path.stem, "no_rows", 1),
            (cohorts_path.stem, "missing_columns", 13),
            (cohorts_path.stem, "null_keys", 1),
            (rates_path.stem, "null_keys", 2),
            (rates_path.stem, "repeated_keys", 2),
        ],
    )


def test_quarantine_splits_every_table_losslessly(spark, sample_dir, census, tmp_path):
    run_quarantine(Census.open(spark, sample_dir), str(tmp_path))
    run_quarantine(census, str(tmp_path))
    for raw, clean in zip(census, read_clean_census(spark, str(tmp_path))):
        for table in YEARLY_TABLES:
            quarantined_df = read_quarantined_rows(
                spark, str(tmp_path), table, raw.year
            )
            assert (
                "clean" not in {row.verdict for row in quarantined_df.collect()}
                and not quarantined_df.isEmpty()
            )
            assert_same_table(
                clean.table(table).unionByName(quarantined_df.drop("verdict")),
                raw.table(table),
            )


def test_reloading_a_year_overwrites_only_its_partition(
    spark, census, messy_dir, tmp_path
):
    empty_year = CensusYear.from_frames(
        2023, enroll=census.base.enrolment.filter("false")
    )
    for year in (census.base, census.next, census.next, empty_year):
        yearly.load_long_enrolment(year, str(tmp_path))
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "census_year=2023",
        "census_year=2024",
    ]
    expected = [
        row.values()
        for row in records(run_reference_sql(messy_dir, "enrolment_long"))
        if row["census_year"] == 2024
    ]
    assert_same_rows(
        yearly.read_long_enrolment(spark, str(tmp_path)).collect(), expected
    )


def test_register_merge_is_idempotent_and_enforces_year_order(
    census, messy_dir, tmp_path, stop_at_commit
):
    register_dir = str(tmp_path)
    expected = run_reference_sql(messy_dir, "school_profile_history")
    yearly.merge_into_register(census.base, register_dir)
    with stop_at_commit(1):
        yearly.merge_into_register(census.next, register_dir)
    for year in (census.next, census.next, census.base):
        register_df = yearly.merge_into_register(year, register_dir)
        assert_same_table(register_df, expected)
    assert_same_table(merge_year(register_df, census.next.profile, 2024), expected)
    with pytest.raises(ValueError, match="2022"):
        yearly.merge_into_register(
            CensusYear.from_frames(2022, profile=census.base.profile), register_dir
        )

    reverted_df = yearly.merge_into_register(
        CensusYear.from_frames(2025, profile=census.base.profile), register_dir
    )
    scd_cols = ("valid_from", "valid_to", "end_reason")
    assert_same_table(
        reverted_df.filter("valid_to IS NULL").drop(*scd_cols),
        register_df.filter("valid_from = 2023").drop(*scd_cols),
    )


def test_merge_returns_is_idempotent_and_order_independent(
    spark, census, returns, messy_dir, tmp_path, stop_at_commit
):
    def merge(condition):
        return corrections.merge_returns(
            census.next.enrolment, returns.filter(condition), str(tmp_path)
        )

    recent_filter = "filed_at >= TIMESTAMP '2024-11-01 00:00:00Z' AND return_id % 3 > 0"
    initial_df = merge(recent_filter)
    with stop_at_commit(1):
        merge("true")
    assert_same_table(
        corrections.read_merged_enrolment(spark, str(tmp_path)), initial_df
    )

    for condition in (f"NOT ({recent_filter})", "true"):
        merged_df = merge(condition)
        totals_df = project(
            merged_df,
            *ENROLMENT_KEY,
            "return_id",
            enr_boys=pupils(BOYS),
            enr_girls=pupils(GIRLS),
        )
        assert_same_table(
            totals_df, run_reference_sql(messy_dir, "merge_enrolment_returns")
        )
    versions = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("version=*")
    )
    assert versions == ["amendments/changes/version=1", "merged/version=0"]
    columns = [*ENROLMENT_KEY, *PUPIL_COUNT_COLUMNS]
    assert_same_table(
        merged_df.select(columns),
        run_reference_sql(messy_dir, "restated_enrolment").select(columns),
    )


def test_cohort_refresh_backfills_gaps_and_recovers_from_interruptions(
    spark, census, returns, messy_dir, tmp_path, stop_at_commit
):
    def refresh(condition):
        return corrections.refresh_cohorts(
            census, returns.filter(condition), str(tmp_path)
        )

    def count_committed_versions():
        return len(list(tmp_path.glob("cells/*/_COMMITTED")))

    assert_same_table(
        refresh("false"), run_reference_sql(messy_dir, "cohort_transitions")
    )
    refresh("return_id % 7 > 0")
    # A monthly batch can fail before committing its filings, its cohort cells or its completion record.
    for commit in (1, 2, 4):
        with stop_at_commit(commit):
            refresh("true")

    expected = run_reference_sql(messy_dir, "refresh_cohort_transitions")
    assert_same_table(refresh("true"), expected)
    version_count = count_committed_versions()
    assert_same_table(refresh("true"), expected)
    assert count_committed_versions() == version_count
    assert_same_table(refresh("return_id % 7 = 0"), expected)


def test_cohort_refresh_accepts_out_of_order_months_without_rereading_census(
    census, returns, messy_dir, tmp_path
):
    corrections.refresh_cohorts(census, returns.filter("false"), str(tmp_path))
    unreadable_census = Census(
        CensusYear.from_frames(2023), CensusYear.from_frames(2024)
    )
    for month in reversed(get_monthly_batch_names(returns)):
        fact_df = corrections.refresh_cohorts(
            unreadable_census,
            returns.filter(f"{RECEIPT_MONTH} = '{month}'"),
            str(tmp_path),
        )
    assert_same_table(
        fact_df, run_reference_sql(messy_dir, "refresh_cohort_transitions")
    )
