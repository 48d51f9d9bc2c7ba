"""Queries for disparities by social category, area and poverty level."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import equity
from rollbook.plans.facts import aggregate_cohort_counts
from rollbook.plans.transitions import SECONDARY_COUNTS
from rollbook.sources.census import Census
from rollbook.vocabulary import AREA


def area_social_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both transition rates by gender, area and social category, with each gap to the urban rate."""
    return equity.compute_area_social_rates(
        aggregate_cohort_counts(Census.open(spark, data_dir), [AREA, "social_category"])
    )


def sc_st_transition_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 8-to-9 rate deficit of SC and ST pupils relative to General and OBC, nationally and by state."""
    cohorts = aggregate_cohort_counts(
        Census.open(spark, data_dir), ["state", "social_category"], SECONDARY_COUNTS
    )
    return equity.compute_sc_st_deficits(cohorts)


def poverty_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize infrastructure, staffing and girls' transition rates by state and school poverty quintile."""
    return equity.summarize_poverty_bands(Census.open(spark, data_dir))


def social_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute school segregation indices for each social category by year and district."""
    return equity.compute_segregation_indices(Census.open(spark, data_dir))
