"""Dashboard jobs. They read only the stored exports and fail if a required export is missing."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.columns import aliased_columns, sum_columns_or_zero
from rollbook.operators.ranking import first_row_per_group
from rollbook.operators.reshape import with_expressions, project, union_by_name
from rollbook.plans.dashboard import slice_facts
from rollbook.plans.health import with_anemia
from rollbook.session import map_concurrently
from rollbook.sources.exports import COHORT_EXPORT, EXPORTS, SEGMENT_EXPORT, read_export
from rollbook.sources.workspace import materialize_table
from rollbook.vocabulary import DISTRICT_AREA_KEY, GIRLS_8_9

# Surrogate key hashed from location names only, so it is stable across releases. 52 bits stay exact in spreadsheets.
_LOCATION_ID = f"bigint(conv(left(sha2(to_json(array({', '.join(DISTRICT_AREA_KEY)})), 256), 13), 16, 10))"


def select(
    spark: SparkSession,
    export_folder: str,
    by: Sequence[str] = (),
    filters: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Filter and aggregate the measures of both fact tables for a dashboard selection. See ``slice_facts``."""
    segments, cohorts = (
        read_export(spark, export_folder, export)
        for export in (SEGMENT_EXPORT, COHORT_EXPORT)
    )
    return slice_facts(segments, cohorts, by, filters)


def publish_star_schema(
    spark: SparkSession, export_folder: str, model_folder: str
) -> DataFrame:
    """Write the exports as a star schema, overwriting any existing one, and return its ``summarise_locations`` result.

    The ``places`` dimension has one row per state, district and area, with the state's anemia rate. Both fact tables
    are written in full, with ``place_id`` as a foreign key.
    """
    segments, cohorts, anemia = (
        read_export(spark, export_folder, export) for export in EXPORTS
    )
    keys = union_by_name(
        fact.selectExpr(*DISTRICT_AREA_KEY) for fact in (segments, cohorts)
    ).distinct()
    locations = first_row_per_group(
        with_anemia(keys, anemia, "left"), DISTRICT_AREA_KEY, ["survey_state"]
    ).drop("survey_state")
    tables = {
        "places": locations,
        SEGMENT_EXPORT.name: segments,
        COHORT_EXPORT.name: cohorts,
    }
    keyed = {
        name: with_expressions(df, place_id=_LOCATION_ID) for name, df in tables.items()
    }
    return summarise_locations(
        *map_concurrently(
            spark,
            lambda name: materialize_table(keyed[name], model_folder, name),
            keyed,
        )
    )


def summarise_locations(
    locations: DataFrame, segments: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Count fact rows and pupils per location. Raise ValueError unless every id maps to exactly one location."""
    count_columns = ("segment_rows", "total_enr_23", "cohort_rows", GIRLS_8_9.earlier)
    references = [
        project(locations, "place_id", places=1),
        project(segments, "place_id", "total_enr_23", segment_rows=1),
        project(cohorts, "place_id", GIRLS_8_9.earlier, cohort_rows=1),
    ]
    totals = (
        union_by_name(references)
        .groupBy("place_id")
        .agg(
            *aliased_columns(places="count(places)"),
            *sum_columns_or_zero(*count_columns),
        )
    )
    if violation := totals.filter("places != 1").first():
        raise ValueError(
            f"The place id {violation.place_id} stands for {violation.places} places"
        )
    return locations.join(totals, "place_id").selectExpr(
        *DISTRICT_AREA_KEY, "place_id", "child_anemia_rate_pct", *count_columns
    )
