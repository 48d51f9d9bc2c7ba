"""Track changes to schools and districts across census years."""

from pyspark.sql import DataFrame

from rollbook.functions.codes import has_location_names
from rollbook.functions.columns import aliased_columns
from rollbook.operators.components import connected_components
from rollbook.operators.ranking import min_row_per_key, over
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    explode_records,
)
from rollbook.plans.cleaning import HAS_SCHOOL_ID
from rollbook.sources.census import Census
from rollbook.sources.tables import PROFILE
from rollbook.vocabulary import DISTRICT_KEY, SCHOOL_CODE

TRACKED_COLUMNS = tuple(column for column in PROFILE.columns if column != SCHOOL_CODE)
REGISTER_COLUMNS = {
    SCHOOL_CODE: PROFILE.columns[SCHOOL_CODE],
    "valid_from": "int",
    "valid_to": "int",
    "end_reason": "string",
    **{column: PROFILE.columns[column] for column in TRACKED_COLUMNS},
}

_DISTRICT_NODE = f"struct({', '.join(DISTRICT_KEY)})"
_YEAR_PRESENCE_FLAGS = {"in_23": "bool_or(is_base)", "in_24": "bool_or(NOT is_base)"}


def merge_year(register_df: DataFrame, profile_df: DataFrame, year: int) -> DataFrame:
    """Merge a year's profiles into the school register (SCD Type 2). The merge is idempotent.

    A version starts when a school appears or a tracked value changes. The previous version ends as
    'changed', or as 'closed' if the school is no longer listed. A school's rows within one year are
    deduplicated by keeping the first when sorted by the tracked columns.
    """
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    current_df = project(
        register_df.filter("valid_to IS NULL"),
        SCHOOL_CODE,
        since="valid_from",
        old=tracked_struct,
    )
    incoming_df = project(
        min_row_per_key(profile_df, SCHOOL_CODE, TRACKED_COLUMNS),
        SCHOOL_CODE,
        new=tracked_struct,
    )
    version_exprs = [
        {
            "valid_from": "since",
            "valid_to": f"if(old <=> new, NULL, {year:d})",
            "end_reason": "CASE WHEN new IS NULL THEN 'closed' WHEN NOT old <=> new THEN 'changed' END",
            "traits": "old",
        },
        {
            "valid_from": year,
            "valid_to": "NULL",
            "end_reason": "NULL",
            "traits": "if(old <=> new, NULL, new)",
        },
    ]
    merged_df = explode_records(
        current_df.join(incoming_df, SCHOOL_CODE, "full"), [SCHOOL_CODE], version_exprs
    ).filter("traits IS NOT NULL")
    updated_df = merged_df.selectExpr(
        SCHOOL_CODE, "valid_from", "valid_to", "end_reason", "traits.*"
    )
    return updated_df.unionByName(register_df.filter("valid_to IS NOT NULL"))


def find_connected_districts(census: Census) -> DataFrame:
    """Group named districts that exchanged schools, directly or transitively, into connected components.

    Each component covers the same area in both years and is named after its first district in sort order.
    """
    profiles_df = union_by_name(
        project(
            year.profile.filter(has_location_names(DISTRICT_KEY)),
            SCHOOL_CODE,
            *DISTRICT_KEY,
            is_base=year is census.base,
        )
        for year in census
    )
    districts_df = with_expressions(
        profiles_df.groupBy(*DISTRICT_KEY).agg(
            *aliased_columns(**_YEAR_PRESENCE_FLAGS)
        ),
        node=_DISTRICT_NODE,
    )
    components_df = connected_components(_build_district_edges(profiles_df))
    membership_df = with_expressions(
        districts_df.join(components_df, "node", "left"),
        leader="coalesce(component, node)",
    )
    return project(
        membership_df,
        *DISTRICT_KEY,
        group_state="leader.state",
        group_district="leader.district",
        group_size=f"count(*) {over(['leader'])}",
        in_23="in_23",
        in_24="in_24",
    )


def _build_district_edges(profiles_df: DataFrame) -> DataFrame:
    """For each school present in both years, build edges from its other districts to its first in sort order.

    This yields the same components as linking each of its old districts to each of its new ones.
    """
    school_districts_df = (
        profiles_df.filter(HAS_SCHOOL_ID)
        .groupBy(SCHOOL_CODE, *DISTRICT_KEY)
        .agg(*aliased_columns(**_YEAR_PRESENCE_FLAGS))
    )
    nodes_df = with_expressions(school_districts_df, one=_DISTRICT_NODE)
    schools_df = nodes_df.groupBy(SCHOOL_CODE).agg(
        *aliased_columns(
            other="min(one)", moved="count(*) > 1 AND bool_or(in_23) AND bool_or(in_24)"
        )
    )
    return (
        nodes_df.join(schools_df.filter("moved"), SCHOOL_CODE)
        .filter("one != other")
        .selectExpr("one", "other")
    )
