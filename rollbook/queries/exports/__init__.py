"""Queries for the school master, the two fact tables, and the export and report jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import exports, report
from rollbook.plans import facts, schools
from rollbook.queries.outputs import write_output, ensure_exports, resolve_output_folder
from rollbook.sources import files
from rollbook.sources.census import Census, open_table
from rollbook.sources.exports import (
    COHORT_EXPORT,
    SEGMENT_EXPORT,
    read_export,
    write_csv,
)
from rollbook.sources.tables import STATE_ANEMIA
from rollbook.sources.workspace import stage


def school_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned base-year schools with location, facilities, infrastructure score, teachers and enrolment."""
    return schools.school_master(Census.open(spark, data_dir))


def district_policy_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the segment fact (schools, pupils, teachers, facilities and growth) and write it as CSV."""
    fact = stage(facts.segment_fact(Census.open(spark, data_dir)))
    write_output(fact, out_dir, SEGMENT_EXPORT.name)
    return fact


def cohort_transitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the cohort fact (grade 8-to-9 and 10-to-11 counts and rates) and write it as CSV."""
    fact = stage(facts.cohort_fact(Census.open(spark, data_dir)))
    write_output(fact, out_dir, COHORT_EXPORT.name)
    return fact


def cohort_transitions_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort fact with missing next-year cohorts set to 0, new schools included and profiles deduplicated."""
    return facts.build_corrected_cohort_fact(Census.open(spark, data_dir))


def reload_policy_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the segment fact as CSV and read it back with its declared schema, as a downstream consumer would."""
    export_dir = resolve_output_folder(spark, out_dir, "exports")
    write_csv(
        facts.segment_fact(Census.open(spark, data_dir)),
        export_dir,
        SEGMENT_EXPORT.name,
    )
    return read_export(spark, export_dir, SEGMENT_EXPORT)


def run_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the export job and return each export's size and control totals."""
    anemia_rates = open_table(spark, data_dir, STATE_ANEMIA)
    return exports.run_exports(
        spark,
        data_dir,
        data_dir,
        anemia_rates,
        resolve_output_folder(spark, out_dir, "exports"),
    )


def check_export_integrity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exports and check their row counts, columns, null keys and duplicate keys."""
    return exports.validate_exports(spark, ensure_exports(spark, data_dir, out_dir))


def policy_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exports, run the report job on them and return its summary metrics."""
    export_dir = ensure_exports(spark, data_dir, out_dir)
    return report.run_report(spark, export_dir, files.child(export_dir, "report"))
