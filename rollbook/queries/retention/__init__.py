"""Queries for factors associated with pupil retention: toilets, female teachers, management and child health."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import health, retention
from rollbook.plans.facts import build_facts
from rollbook.plans.schools import GIRLS_COHORT
from rollbook.queries.transitions import state_transition_rates
from rollbook.sources.census import Census, open_table
from rollbook.sources.tables import CODE_BOOK, STATE_ANEMIA
from rollbook.vocabulary import DISTRICT_KEY


def girls_retention_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute toilet coverage, female staffing and the girls' 8-to-9 rate for districts with over 50 grade 8 girls."""
    facts = build_facts(
        Census.open(spark, data_dir),
        DISTRICT_KEY,
        DISTRICT_KEY,
        retention.FACTOR_COUNTS,
        GIRLS_COHORT,
    )
    return retention.compute_district_factors(*facts)


def retention_driver_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district-level correlations and trend lines of girls' rates against toilet coverage and female staffing."""
    return retention.compute_factor_trends(girls_retention_drivers(spark, data_dir))


def school_resource_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate school-level girls' transition rates with counts of girls' toilets and female teachers."""
    return retention.compute_school_correlations(Census.open(spark, data_dir))


def toilet_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare girls' rates per state between schools without a girls' toilet and similar nearby schools with one."""
    return retention.compare_girls_toilet_peers(Census.open(spark, data_dir))


def retention_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of school-level girls' transition rates on toilets, other amenities, teachers and area."""
    return retention.fit_retention_regression(Census.open(spark, data_dir))


def retention_by_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 8-to-9 rate for government and private schools, with and without a library and smart TV."""
    return retention.compute_retention_by_management(
        Census.open(spark, data_dir), open_table(spark, data_dir, CODE_BOOK)
    )


def anemia_vs_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each state's transition rates with its child anemia rate."""
    return health.join_state_rates_with_anemia(
        state_transition_rates(spark, data_dir),
        open_table(spark, data_dir, STATE_ANEMIA),
    )


def anemia_transition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state-level correlation and trend line of girls' transition rates against child anemia rates."""
    return health.compute_anemia_trend(anemia_vs_transition(spark, data_dir))
