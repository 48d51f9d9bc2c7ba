"""Queries for school infrastructure gaps and aid priorities."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import infrastructure
from rollbook.plans.facts import build_facts, segment_fact
from rollbook.plans.schools import GIRLS_COHORT
from rollbook.queries.outputs import write_output
from rollbook.sources.census import Census
from rollbook.vocabulary import DISTRICT_KEY


def district_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrolment, mean school infrastructure score and girls' 8-to-9 rate per base-year district."""
    measures = ("school_count", "total_enr_23", "avg_infra_score_23")
    facts = build_facts(
        Census.open(spark, data_dir),
        DISTRICT_KEY,
        DISTRICT_KEY,
        measures,
        GIRLS_COHORT,
        base_only=True,
    )
    return infrastructure.compute_district_metrics(*facts)


def district_infra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute school and pupil counts and the unweighted mean segment infrastructure score per district."""
    return infrastructure.compute_district_scores(
        segment_fact(Census.open(spark, data_dir))
    )


def bottom_districts_infra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five districts with the lowest mean segment infrastructure score."""
    return infrastructure.get_lowest_scoring_districts(
        segment_fact(Census.open(spark, data_dir))
    )


def priority_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom decile of districts by infrastructure score and the bottom decile by girls' transition rate."""
    return infrastructure.select_priority_districts(district_standing(spark, data_dir))


def infra_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate district infrastructure scores with enrolment and with girls' transition rates."""
    return infrastructure.compute_score_correlations(district_standing(spark, data_dir))


def rural_urban_facility_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare library, playground and computer lab coverage between rural and urban schools."""
    return infrastructure.compute_area_amenity_gaps(Census.open(spark, data_dir))


def district_water_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's share of schools with drinking water and the number of pupils without access."""
    return infrastructure.compute_water_coverage(Census.open(spark, data_dir))


def infra_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize school size, staffing and girls' transition rates by score, under three score definitions."""
    return infrastructure.score_bands(Census.open(spark, data_dir))


def lagging_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks with lower girls' toilet coverage than their district, ranked by most girls affected."""
    return infrastructure.lagging_blocks(Census.open(spark, data_dir))


def classroom_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each district's classrooms needing repair and new classrooms needed for at most 40 pupils per room."""
    return infrastructure.compute_classroom_needs(Census.open(spark, data_dir))


def facility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools per state that retained, gained, lost or still lack each amenity."""
    return infrastructure.amenity_changes(Census.open(spark, data_dir))


def school_facility_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign schools to six clusters by amenities, and write the cluster sizes and means as CSV."""
    clustered = infrastructure.cluster_schools_by_amenities(
        Census.open(spark, data_dir).base.facility
    )
    write_output(
        infrastructure.summarize_clusters(clustered),
        out_dir,
        "facility_cluster_profiles",
    )
    return clustered.drop("pattern")
