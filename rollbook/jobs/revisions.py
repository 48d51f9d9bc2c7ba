"""Revision job: publish a new export release from corrected filings, along with a change log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import aliased_columns, text
from rollbook.jobs.exports import write_exports
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    explode_records,
)
from rollbook.plans.returns import (
    restate_enrolment,
    to_restated_schema,
    get_latest_returns,
)
from rollbook.sources import files
from rollbook.sources.census import Census, CensusYear
from rollbook.sources.exports import (
    COHORT_EXPORT,
    SEGMENT_EXPORT,
    Export,
    read_export,
    write_csv,
)
from rollbook.sources.tables import ENROLMENT
from rollbook.sources.workspace import stage
from rollbook.vocabulary import SEGMENT_KEY

REVISIONS_TABLE = "revisions"


def publish_revision(
    census: Census,
    returns: DataFrame,
    state_rates: DataFrame,
    old_path: str,
    new_path: str,
) -> DataFrame:
    """Write the exports using the next year's restated enrolment, then write and return the change log.

    Both are written to ``new_path``. The release in ``old_path`` is not modified.
    """
    spark = returns.sparkSession
    if files.qualify_path(spark, old_path) == files.qualify_path(spark, new_path):
        raise ValueError("A new release needs a folder of its own")
    restated_df = restate_enrolment(
        to_restated_schema(census.next.enrolment), stage(get_latest_returns(returns))
    ).filter("NOT withdrawn")
    restated_year = CensusYear(
        census.next.year,
        lambda table: restated_df if table is ENROLMENT else census.next.table(table),
    )
    write_exports(replace(census, next=restated_year), state_rates, new_path)
    changes_df = stage(compare_releases(spark, old_path, new_path))
    write_csv(changes_df, new_path, REVISIONS_TABLE)
    return changes_df


def compare_releases(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Return the counts that differ between two stored releases of the fact tables, by export, key and column.

    Counts are summed per key with nulls treated as 0, so a value is null only if the key is missing from that release.
    """
    releases = {"old": old_path, "new": new_path}

    def compare_export(export: Export) -> DataFrame:
        combined_df = union_by_name(
            with_expressions(read_export(spark, path, export), release=text(release))
            for release, path in releases.items()
        )
        count_columns = (
            name for name, data_type in export.columns.items() if data_type == "bigint"
        )
        unpivoted_df = explode_records(
            combined_df,
            [*export.key, "release"],
            ({"column_name": text(name), "value": name} for name in count_columns),
        )
        aggregations = {
            f"{release}_value": f"sum(coalesce(value, 0)) FILTER (WHERE release = {text(release)})"
            for release in releases
        }
        return with_expressions(
            unpivoted_df.groupBy(*export.key, "column_name").agg(
                *aliased_columns(**aggregations)
            ),
            export_name=text(export.name),
        )

    changes_df = union_by_name(
        map(compare_export, (SEGMENT_EXPORT, COHORT_EXPORT))
    ).filter("old_value IS DISTINCT FROM new_value")
    status_expr = "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'revised' END"
    key_columns = ("export_name", *SEGMENT_KEY, "social_category", "column_name")
    return project(
        changes_df, *key_columns, "old_value", "new_value", status=status_expr
    )
