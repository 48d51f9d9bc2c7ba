"""Joins between the census and state-level child anemia rates from a health survey.

The join key is the upper-cased state name, with no trimming or spelling normalization. The joins have no
broadcast hint; Spark broadcasts the rates automatically based on their size on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.columns import aliased_columns
from rollbook.functions.statistics import linear_trend
from rollbook.operators.reshape import project
from rollbook.vocabulary import SCHOOL_CODE, SEGMENT_KEY, STAGE_TRANSITIONS


def with_anemia(df: DataFrame, anemia: DataFrame, how: str) -> DataFrame:
    """Join on ``state``, adding ``child_anemia_rate_pct`` and the spelling there as ``survey_state``."""
    anemia_rates = project(anemia, "child_anemia_rate_pct", survey_state="state")
    return df.join(anemia_rates, expr("upper(state) = upper(survey_state)"), how)


def join_state_rates_with_anemia(
    state_rates: DataFrame, anemia: DataFrame
) -> DataFrame:
    """Join each state's transition rates to its anemia rate, dropping unmatched states."""
    rate_columns = (f"tr_{transition.label}" for transition in STAGE_TRANSITIONS)
    return with_anemia(state_rates, anemia, "inner").selectExpr(
        "state", "survey_state", *rate_columns, "child_anemia_rate_pct"
    )


def compute_anemia_trend(matched_states: DataFrame) -> DataFrame:
    """Return one row with the correlation and trend line of the girls' 8-to-9 rate against anemia, across states."""
    return project(
        matched_states, **linear_trend("child_anemia_rate_pct", "tr_8_9_girls")
    )


def enrich_segments_with_anemia(segments: DataFrame, anemia: DataFrame) -> DataFrame:
    """Return each segment's school and pupil counts with its state's anemia rate, null for unmatched states."""
    count_columns = ("school_count", "total_enr_23", "total_enr_24")
    return with_anemia(segments, anemia, "left").selectExpr(
        *SEGMENT_KEY, *count_columns, "child_anemia_rate_pct"
    )


def unmatched_states(profile: DataFrame, anemia: DataFrame) -> DataFrame:
    """Return the state names found only in the census or only in the survey, with their school counts."""
    school_counts = profile.groupBy("state").agg(
        *aliased_columns(schools=f"count(DISTINCT {SCHOOL_CODE})")
    )
    return project(
        with_anemia(school_counts, anemia, "full").filter(
            "schools IS NULL OR survey_state IS NULL"
        ),
        found_in="if(schools IS NULL, 'survey', 'census')",
        state="coalesce(state, survey_state)",
        schools="coalesce(schools, 0)",
    )
