"""Queries that publish dashboard selections, the dashboard star schema, district report cards and revised exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import text
from rollbook.jobs import cards, dashboard, revisions
from rollbook.operators.reshape import with_expressions, union_by_name
from rollbook.queries.outputs import ensure_exports, resolve_output_folder
from rollbook.sources import files
from rollbook.sources.census import Census, open_table
from rollbook.sources.tables import CODE_BOOK, RETURNS, STATE_ANEMIA
from rollbook.vocabulary import AREA, DISTRICT_KEY, STATE_KEY

DEFAULT_SELECTIONS = {
    "nation": {},
    "urban_primary": {
        "by": STATE_KEY,
        "filters": {AREA: ["Urban"], "school_category": [1, 2]},
    },
    "rural_sc_st": {
        "by": DISTRICT_KEY,
        "filters": {AREA: ["Rural"], "social_category": ["SC", "ST"]},
    },
}


def dashboard_selections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selections: Mapping[str, Mapping] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Write the exports and query them for each named selection, returning measures from both fact tables."""
    export_dir = ensure_exports(spark, data_dir, out_dir)
    results = union_by_name(
        with_expressions(
            dashboard.select(spark, export_dir, **options), selection=text(name)
        )
        for name, options in selections.items()
    )
    group_cols = (
        column for options in selections.values() for column in options.get("by", ())
    )
    return results.selectExpr(
        *dict.fromkeys(["selection", *group_cols, *results.columns])
    )


def publish_dashboard_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exports, publish them as a star schema and return fact row counts per location."""
    export_dir = ensure_exports(spark, data_dir, out_dir)
    return dashboard.publish_star_schema(
        spark, export_dir, files.child(export_dir, "model")
    )


def district_report_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each district's eight indicators with state and national values, and write them as CSV per state."""
    census = Census.open(spark, data_dir)
    code_book = open_table(spark, data_dir, CODE_BOOK)
    return cards.publish_report_cards(
        census, code_book, resolve_output_folder(spark, out_dir, "cards")
    )


def export_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the original exports and a revision with enrolment returns applied, and return the changed counts."""
    census = Census.open(spark, data_dir)
    releases_dir = resolve_output_folder(spark, out_dir, "releases")
    original_dir = ensure_exports(spark, data_dir, files.child(releases_dir, "first"))
    returns, anemia_rates = (
        open_table(spark, data_dir, table) for table in (RETURNS, STATE_ANEMIA)
    )
    return revisions.publish_revision(
        census,
        returns,
        anemia_rates,
        original_dir,
        files.child(releases_dir, "revised"),
    )
