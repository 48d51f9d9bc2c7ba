"""Map schools to locations and aggregate counts by location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.codes import has_location_names
from rollbook.functions.columns import aliased_columns, sum_columns_or_zero
from rollbook.operators.ranking import min_row_per_key
from rollbook.operators.reshape import with_expressions, union_by_name
from rollbook.plans.cleaning import HAS_SCHOOL_ID, clean_profiles
from rollbook.sources.census import Census
from rollbook.vocabulary import SCHOOL_CODE


def sum_by_place(
    counts_df: DataFrame, profile_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum school counts, weighted by each school's number of profile rows. Schools with no profile are dropped.

    ``group_cols`` may come from the cleaned profile or ``counts_df``. All other count columns are summed and
    stay null for groups with no values. ``counts_df`` must be pre-aggregated per school so that neither
    side of the join has a hot key.
    """
    place_cols = [column for column in group_cols if column not in counts_df.columns]
    return sum_by_weighted_place(
        counts_df, get_weighted_places(profile_df, place_cols), group_cols
    )


def get_weighted_places(profile_df: DataFrame, place_cols: Sequence[str]) -> DataFrame:
    """Return one row per school and location, with its profile row count as ``copies``."""
    return (
        clean_profiles(profile_df)
        .filter(HAS_SCHOOL_ID)
        .groupBy(SCHOOL_CODE, *place_cols)
        .agg(*aliased_columns(copies="count(*)"))
    )


def sum_by_weighted_place(
    counts_df: DataFrame, places_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate like ``sum_by_place``, reusing a precomputed ``get_weighted_places`` result."""
    sum_exprs = {
        column: f"sum({column} * copies)"
        for column in counts_df.columns
        if column not in (SCHOOL_CODE, *group_cols)
    }
    return (
        counts_df.join(places_df, SCHOOL_CODE)
        .groupBy(*group_cols)
        .agg(*aliased_columns(**sum_exprs))
    )


def get_distinct_school_places(
    profile_df: DataFrame, place_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct school and location pairs in the profile."""
    return get_weighted_places(profile_df, place_cols).drop("copies")


def get_primary_places(census: Census, place_cols: Sequence[str]) -> DataFrame:
    """Return each school's first location in sort order, from the base year or, for new schools, the next year."""
    profiles_df = union_by_name(
        with_expressions(clean_profiles(year.profile), _year=year.year)
        for year in census
    )
    return min_row_per_key(profiles_df, SCHOOL_CODE, ["_year", *place_cols]).drop(
        "_year"
    )


def roll_up(fact_df: DataFrame, place_cols: Sequence[str], *counts: str) -> DataFrame:
    """Sum a fact table's counts per named location, treating nulls as 0."""
    return (
        fact_df.filter(has_location_names(place_cols))
        .groupBy(*place_cols)
        .agg(*sum_columns_or_zero(*counts))
    )
