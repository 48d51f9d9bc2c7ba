"""Queries for school-level risk scores and estimates, each predicted by models trained on other schools."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import predictions
from rollbook.queries.outputs import write_output
from rollbook.sources.census import Census
from rollbook.sources.literals import create_literal_table

log = logging.getLogger(__name__)


def girls_transition_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the girls' 8-to-9 rate per school from base-year data and report the holdout error."""
    forecast = predictions.predict_transition_rates(Census.open(spark, data_dir))
    _report_metrics(predictions.forecast_quality(forecast), out_dir, "forecast_quality")
    return forecast


def school_closure_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each school's risk of being absent from the next census and report holdout ranking metrics."""
    risks = predictions.predict_closure_risk(Census.open(spark, data_dir))
    _report_metrics(predictions.closure_quality(risks), out_dir, "closure_quality")
    return risks


def impute_teacher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teacher counts per school, imputing unreported counts from similar schools."""
    return predictions.imputed_teachers(Census.open(spark, data_dir))


def _report_metrics(metrics: DataFrame, out_dir: str | None, name: str) -> None:
    """Log a model's single row of evaluation metrics and write it as CSV."""
    metrics_row = metrics.first()
    log.info("Held-out %s: %s", name, metrics_row.asDict())
    write_output(
        create_literal_table(metrics.sparkSession, dict(metrics.dtypes), [metrics_row]),
        out_dir,
        name,
    )
