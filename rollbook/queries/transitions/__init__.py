"""Queries on grade-to-grade transition rates, from national level down to school level."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import access, schools, transitions
from rollbook.plans.facts import aggregate_cohort_counts
from rollbook.queries.outputs import write_output
from rollbook.sources.census import Census
from rollbook.sources.workspace import stage
from rollbook.vocabulary import DISTRICT_KEY, DISTRICT_AREA_KEY, STATE_KEY


def national_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national grade 8-to-9 and 10-to-11 transition rates for boys and girls."""
    return transitions.compute_national_rates(
        aggregate_cohort_counts(Census.open(spark, data_dir), by=())
    )


def state_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's grade 8-to-9 and 10-to-11 counts and transition rates for boys and girls."""
    return transitions.state_rates(
        aggregate_cohort_counts(Census.open(spark, data_dir), STATE_KEY)
    )


def top_bottom_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five states by girls' grade 8-to-9 transition rate."""
    return transitions.get_top_and_bottom_states(
        state_transition_rates(spark, data_dir)
    )


def district_transition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the girls' grade 8-to-9 rate of every district, including small ones, for a choropleth map."""
    return transitions.compute_district_girls_rates(
        aggregate_cohort_counts(Census.open(spark, data_dir), DISTRICT_KEY)
    )


def social_transition_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade 8-to-9 counts per social category in wide format, with one rate column per gender."""
    census = Census.open(spark, data_dir)
    return transitions.compute_social_rates(
        aggregate_cohort_counts(
            census, ["social_category"], transitions.SECONDARY_COUNTS
        )
    )


def social_transition_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the grade 8-to-9 rate per social category and gender, and write the wide-format table as CSV."""
    wide_rates = stage(social_transition_wide(spark, data_dir))
    write_output(wide_rates, out_dir, "social_transition_wide")
    return transitions.unpivot_social_rates(wide_rates)


def social_transition_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the girls' percentage-point deficit against the national grade 8-to-9 rate, by social category."""
    return transitions.compute_social_deficits(social_transition_wide(spark, data_dir))


def rural_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rural gender gap for the bottom decile of districts by girls' transition rate."""
    return transitions.compute_rural_gender_gaps(
        aggregate_cohort_counts(Census.open(spark, data_dir), DISTRICT_AREA_KEY)
    )


def grade_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's transition rates between consecutive grades, flagging the lowest for each gender."""
    return transitions.grade_progression(Census.open(spark, data_dir))


def grade_flow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's promotion, repetition and dropout rates for grades 1 to 11, net of repeaters."""
    return transitions.compute_grade_flows(Census.open(spark, data_dir))


def transition_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the girls' grade 8-to-9 rate per state with a 95% bootstrap confidence interval."""
    return transitions.bootstrap_rate_intervals(Census.open(spark, data_dir))


def school_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade 8-to-9 and 10-to-11 transition rates for each base-year school."""
    return schools.school_transition_rates(Census.open(spark, data_dir))


def secondary_access_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-block counts of grade 8 pupils whose school has no grade 9, and of schools that offer it."""
    return access.compute_secondary_gaps(Census.open(spark, data_dir))


def pupil_flow_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate intake and the number of grade 8 pupils who stay, transfer or drop out, by school and gender."""
    return access.estimate_pupil_flows(Census.open(spark, data_dir))
