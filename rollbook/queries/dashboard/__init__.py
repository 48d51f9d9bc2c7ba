"""Queries for dashboard measures."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import dashboard, health
from rollbook.plans.code_book import with_label
from rollbook.plans.facts import build_facts, aggregate_cohort_counts, segment_fact
from rollbook.plans.schools import GIRLS_COHORT
from rollbook.sources.census import Census, open_table
from rollbook.sources.tables import CODE_BOOK, STATE_ANEMIA
from rollbook.vocabulary import AREA, DISTRICT_KEY, DISTRICT_AREA_KEY, STATE_KEY

RURAL_GOVERNMENT = {AREA: ("Rural",), "management": ("Government",)}


def national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national school, pupil and teacher totals and the pupil-teacher ratio."""
    return dashboard.compute_national_summary(
        segment_fact(Census.open(spark, data_dir), STATE_KEY)
    )


def segment_ptr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pupil-teacher ratio for each segment."""
    return dashboard.compute_segment_ptr(segment_fact(Census.open(spark, data_dir)))


def policy_measures_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate national, state and district school measures for all combinations of area, category and management."""
    fact = segment_fact(
        Census.open(spark, data_dir),
        [*DISTRICT_KEY, *dashboard.SEGMENT_FILTERS.values()],
    )
    return dashboard.aggregate_measures_by_level(
        fact, dashboard.SEGMENT_MEASURES, dashboard.SEGMENT_FILTERS
    )


def cohort_measures_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate national, state and district girls' transition measures by area and social category."""
    fact = aggregate_cohort_counts(
        Census.open(spark, data_dir), counts=dashboard.GIRLS_COUNTS
    )
    return dashboard.aggregate_measures_by_level(
        fact, dashboard.COHORT_MEASURES, dashboard.COHORT_FILTERS
    )


def slice_measures(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("state", "school_type"),
    filters: Mapping[str, Collection] = RURAL_GOVERNMENT,
) -> DataFrame:
    """Filter and aggregate school measures. Defaults to rural government schools by state and school type.

    Accepts the segment fact's columns plus ``management``, the code book label for ``managment``.
    """
    fact = segment_fact(Census.open(spark, data_dir))
    labelled = with_label(
        fact, open_table(spark, data_dir, CODE_BOOK), "managment", "management"
    )
    return dashboard.slice_measures(labelled, dashboard.SEGMENT_MEASURES, by, filters)


def drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine resource and girls' transition measures by district and area."""
    census = Census.open(spark, data_dir)
    facts = build_facts(
        census,
        DISTRICT_AREA_KEY,
        DISTRICT_AREA_KEY,
        dashboard.LINKED_RESOURCES,
        GIRLS_COHORT,
    )
    return dashboard.drill_across(*facts)


def enrich_with_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each segment with its state's child anemia rate."""
    fact = segment_fact(Census.open(spark, data_dir))
    return health.enrich_segments_with_anemia(
        fact, open_table(spark, data_dir, STATE_ANEMIA)
    )
