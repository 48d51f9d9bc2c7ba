"""Report job: builds the policy tables and headline metrics from the three exports."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import text
from rollbook.operators.reshape import project, union_by_name, explode_records
from rollbook.plans import dashboard, health, infrastructure, retention, transitions
from rollbook.session import map_concurrently
from rollbook.sources import files
from rollbook.sources.exports import EXPORTS, read_csv, read_export, write_csv
from rollbook.sources.workspace import stage

HEADLINE_TABLE = "headline_figures"


def run_report(spark: SparkSession, export_folder: str, out_folder: str) -> DataFrame:
    """Write the output of ``build_report_tables`` as CSV and return the headline metrics, one ``value`` per ``metric``.

    A missing or malformed export raises before anything is written.
    """
    exports = [read_export(spark, export_folder, export) for export in EXPORTS]
    tables = build_report_tables(*map_concurrently(spark, stage, exports))
    map_concurrently(
        spark, lambda name: write_csv(tables[name], out_folder, name), tables
    )
    return read_csv(
        spark,
        files.child(out_folder, HEADLINE_TABLE),
        dict(tables[HEADLINE_TABLE].dtypes),
    )


def build_report_tables(
    segments: DataFrame, cohorts: DataFrame, anemia: DataFrame
) -> dict[str, DataFrame]:
    """Build the report tables, keyed by name, from both fact tables and the state anemia rates."""
    national_summary = dashboard.compute_national_summary(segments)
    state_rates = transitions.state_rates(cohorts)
    district_factors = retention.compute_district_factors(segments, cohorts)
    trends = retention.compute_factor_trends(district_factors)
    social_rates = transitions.compute_social_rates(cohorts)
    rates_with_anemia = health.join_state_rates_with_anemia(state_rates, anemia)
    anemia_trend = health.compute_anemia_trend(rates_with_anemia)

    national_metrics = ("total_schools", "total_enr_23", "total_enr_24", "national_ptr")
    headlines = [
        _unpivot_metrics(project(segments, rows="count(*)"), segment_rows="rows"),
        _unpivot_metrics(project(cohorts, rows="count(*)"), cohort_rows="rows"),
        _unpivot_metrics(project(anemia, rows="count(*)"), anemia_rows="rows"),
        _unpivot_metrics(national_summary, **{name: name for name in national_metrics}),
        project(
            trends,
            metric="if(driver = 'female_tch_pct', 'female_tch_corr', 'toilet_corr')",
            value="r",
        ),
        _unpivot_metrics(anemia_trend, anemia_corr="r"),
    ]
    return {
        HEADLINE_TABLE: union_by_name(headlines),
        "national_summary": national_summary,
        "state_transition_rates": state_rates,
        "top_bottom_states": transitions.get_top_and_bottom_states(state_rates),
        "girls_retention_drivers": district_factors,
        "retention_driver_trends": trends,
        "bottom_districts_infra": infrastructure.get_lowest_scoring_districts(segments),
        "social_transition_wide": social_rates,
        "social_transition_rates": transitions.unpivot_social_rates(social_rates),
        "anemia_vs_transition": rates_with_anemia,
        "anemia_transition_trend": anemia_trend,
    }


def _unpivot_metrics(df: DataFrame, **columns: str) -> DataFrame:
    """Unpivot the given columns of a single-row DataFrame into rows of ``metric`` and ``value``."""
    return explode_records(
        df,
        [],
        (
            {"metric": text(metric), "value": f"double({name})"}
            for metric, name in columns.items()
        ),
    )
