"""Grade transition and dropout rates. ``cohorts`` is the cohort fact, or its counts at a sufficiently fine grain."""

from pyspark.sql import DataFrame

from rollbook.functions.codes import is_in, has_location_names
from rollbook.functions.columns import (
    aliased_columns,
    sum_columns,
    text,
    sum_columns_or_zero,
)
from rollbook.functions.ratios import (
    capped_percent,
    to_percent,
    ratio,
    saturating_percent,
    signed_ratio,
)
from rollbook.operators.ranking import over, top_n_per_group, top_percent_per_group
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    explode_records,
)
from rollbook.operators.sampling import bootstrap_sums
from rollbook.plans.facts import aggregate_cohort_counts
from rollbook.plans.places import (
    get_primary_places,
    get_distinct_school_places,
    roll_up,
)
from rollbook.plans.schools import GIRLS_COHORT, school_pupils
from rollbook.sources.census import Census
from rollbook.vocabulary import (
    ALL_TRANSITIONS,
    AREA,
    COHORT_COUNT_COLUMNS,
    DISTRICT_KEY,
    GIRLS_8_9,
    SECONDARY_TRANSITIONS,
    PUPIL_COUNT_COLUMNS,
    REPEATER_GROUP,
    SCHOOL_CODE,
    SOCIAL_CATEGORIES,
    STAGE_TRANSITIONS,
    STATE_KEY,
    Transition,
    count_column,
    head_count_columns,
)

DISTRICT_GIRLS_RATE = saturating_percent(GIRLS_8_9.later, GIRLS_8_9.earlier)

SECONDARY_COUNTS = head_count_columns(SECONDARY_TRANSITIONS)


def _uncapped_rate(transition: Transition) -> str:
    return to_percent(signed_ratio(transition.later, transition.earlier))


def compute_national_rates(cohorts: DataFrame) -> DataFrame:
    """Return one row of national pupil counts and uncapped rates, including unnamed locations."""
    rate_exprs = {
        f"tr_{transition.label}": _uncapped_rate(transition)
        for transition in STAGE_TRANSITIONS
    }
    return with_expressions(
        cohorts.agg(*sum_columns_or_zero(*COHORT_COUNT_COLUMNS)), **rate_exprs
    )


def state_rates(cohorts: DataFrame) -> DataFrame:
    """Compute pupil counts and rates per named state. Rates are capped at 100, including growth from zero."""
    rate_exprs = {
        f"tr_{transition.label}": saturating_percent(
            transition.later, transition.earlier
        )
        for transition in STAGE_TRANSITIONS
    }
    return with_expressions(
        roll_up(cohorts, STATE_KEY, *COHORT_COUNT_COLUMNS), **rate_exprs
    )


def compute_district_girls_rates(cohorts: DataFrame) -> DataFrame:
    """Compute girls' grade 8 and 9 counts and rates per named district for the map, capped as in ``state_rates``."""
    districts = roll_up(cohorts, DISTRICT_KEY, GIRLS_8_9.earlier, GIRLS_8_9.later)
    return with_expressions(districts, girls_transition_rate=DISTRICT_GIRLS_RATE)


def get_top_and_bottom_states(states: DataFrame, n: int = 5) -> DataFrame:
    """Return the top and bottom ``n`` rows of ``state_rates`` by girls' 8-to-9 rate, nulls last, ties broken by name."""
    ranking_records = [
        {"side": "'top'", "standing": "-tr_8_9_girls"},
        {"side": "'bottom'", "standing": "tr_8_9_girls"},
    ]
    ranked = top_n_per_group(
        explode_records(states, ["state", "tr_8_9_girls"], ranking_records),
        n,
        ["standing NULLS LAST", "state"],
        ["side"],
    )
    return ranked.selectExpr("side", "rank", "state", "tr_8_9_girls")


def compute_social_rates(cohorts: DataFrame) -> DataFrame:
    """Compute grade 8 and 9 counts and uncapped rates per social category, with columns for each gender."""
    category_counts = roll_up(cohorts, ["social_category"], *SECONDARY_COUNTS)
    return with_expressions(
        category_counts,
        **{
            f"tr_{transition.label}": _uncapped_rate(transition)
            for transition in SECONDARY_TRANSITIONS
        },
    )


def unpivot_social_rates(social_rates: DataFrame) -> DataFrame:
    """Unpivot ``compute_social_rates`` output to one row per category and gender for bar charts."""
    gender_records = (
        {
            "gender": text(transition.gender),
            "enr_c8_23": transition.earlier,
            "enr_c9_24": transition.later,
            "transition_rate": f"tr_{transition.label}",
        }
        for transition in SECONDARY_TRANSITIONS
    )
    return explode_records(social_rates, ["social_category"], gender_records)


def compute_social_deficits(social_rates: DataFrame) -> DataFrame:
    """Compute the percentage-point gap to the pooled girls' rate for each row of ``compute_social_rates``."""
    pooled_ratio = signed_ratio(
        f"sum({GIRLS_8_9.later}) {over([])}", f"sum({GIRLS_8_9.earlier}) {over([])}"
    )
    with_national_rate = project(
        social_rates,
        "social_category",
        "tr_8_9_girls",
        national_tr_8_9_girls=to_percent(pooled_ratio),
    )
    return with_expressions(
        with_national_rate, deficit_points="national_tr_8_9_girls - tr_8_9_girls"
    )


def compute_rural_gender_gaps(cohorts: DataFrame, bottom_pct: int = 10) -> DataFrame:
    """Compute the rural gender gap (boys minus girls) in the lowest ``bottom_pct`` percent of districts by rural girls' rate."""
    districts = roll_up(
        cohorts.filter(f"{AREA} = 'Rural'"), DISTRICT_KEY, *SECONDARY_COUNTS
    )
    rate_exprs = {
        f"tr_{transition.label}": capped_percent(transition.later, transition.earlier)
        for transition in SECONDARY_TRANSITIONS
    }
    district_rates = project(districts, *DISTRICT_KEY, **rate_exprs).filter(
        "tr_8_9_girls IS NOT NULL"
    )
    bottom_districts = top_percent_per_group(
        district_rates, bottom_pct, ["tr_8_9_girls", *DISTRICT_KEY]
    )
    return project(
        bottom_districts,
        "rank",
        *district_rates.columns,
        gap_points="tr_8_9_boys - tr_8_9_girls",
    )


def grade_progression(census: Census) -> DataFrame:
    """Compute uncapped grade-to-grade rates per named state and gender, flagging the lowest in each group."""
    states = aggregate_cohort_counts(
        census, STATE_KEY, head_count_columns(ALL_TRANSITIONS)
    ).filter(has_location_names(STATE_KEY))
    grade_records = (
        {
            "gender": text(transition.gender),
            "from_grade": transition.grade,
            "enr_23": f"coalesce({transition.earlier}, 0)",
            "enr_24": f"coalesce({transition.later}, 0)",
        }
        for transition in ALL_TRANSITIONS
    )
    grade_rates = with_expressions(
        explode_records(states, STATE_KEY, grade_records),
        progression_pct=to_percent(ratio("enr_24", "enr_23")),
    )
    rate_window = over(
        ["state", "gender"], ["progression_pct NULLS LAST", "from_grade"]
    )
    return with_expressions(
        grade_rates,
        is_bottleneck=f"progression_pct IS NOT NULL AND row_number() {rate_window} = 1",
    )


def compute_grade_flows(census: Census) -> DataFrame:
    """Compute promotion, repetition and dropout of base-year pupils by named state, gender and grade.

    A simple transition rate treats a grade's repeaters as dropouts and the next grade's repeaters as promoted.
    Both are adjusted here using next-year repeater counts. Each school is counted once in its primary state,
    including schools that open in the next year. If promoted and repeating pupils exceed base-year enrolment,
    the excess is ``net_inflow`` and dropout is zero. Pre-primary is excluded because most grade 1 pupils are
    new entrants.
    """
    transitions = [transition for transition in ALL_TRANSITIONS if transition.grade > 0]
    count_cols = head_count_columns(transitions)
    repeaters = (
        census.next.enrolment.filter(
            f"item_group = {REPEATER_GROUP} AND {is_in('item_id', SOCIAL_CATEGORIES)}"
        )
        .groupBy(SCHOOL_CODE)
        .agg(*sum_columns(*PUPIL_COUNT_COLUMNS))
    )
    counts_with_state = union_by_name(
        [school_pupils(census, *count_cols), repeaters]
    ).join(get_primary_places(census, STATE_KEY), SCHOOL_CODE)
    grade_records = (
        {
            "gender": text(transition.gender),
            "grade": transition.grade,
            "enr_23": transition.earlier,
            "promoted": f"{transition.later} - {count_column(transition.grade + 1, transition.gender)}",
            "repeated": count_column(transition.grade, transition.gender),
        }
        for transition in transitions
    )
    grade_counts = explode_records(
        roll_up(counts_with_state, STATE_KEY, *count_cols, *PUPIL_COUNT_COLUMNS),
        STATE_KEY,
        grade_records,
    )
    net_outflow = "(enr_23 - promoted - repeated)"
    return with_expressions(
        with_expressions(
            grade_counts,
            dropped_out=f"greatest({net_outflow}, 0)",
            net_inflow=f"greatest(-{net_outflow}, 0)",
        ),
        promotion_pct=to_percent(ratio("promoted", "enr_23")),
        repetition_pct=to_percent(ratio("repeated", "enr_23")),
        dropout_pct=to_percent(ratio("dropped_out", "enr_23")),
    )


def bootstrap_rate_intervals(
    census: Census, num_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Compute the uncapped girls' 8-to-9 rate per named state, with a 95% bootstrap confidence interval.

    Resamples schools, excluding those with no girls in either grade. Resamples with no grade 8 girls are skipped.
    """
    grade_8_col, grade_9_col = GIRLS_COHORT
    cohorts = (
        school_pupils(census, grade_8_col, grade_9_col)
        .fillna(0)
        .filter(f"{grade_8_col} != 0 OR {grade_9_col} != 0")
    )
    schools = cohorts.join(
        get_distinct_school_places(census.base.profile, STATE_KEY).filter(
            has_location_names(STATE_KEY)
        ),
        SCHOOL_CODE,
    )
    resample_sums = bootstrap_sums(
        schools, STATE_KEY, SCHOOL_CODE, GIRLS_COHORT, num_resamples, seed
    )
    rates = with_expressions(
        resample_sums, drawn_rate=to_percent(ratio(grade_9_col, grade_8_col))
    )
    intervals = rates.groupBy(*STATE_KEY).agg(
        *aliased_columns(
            schools="max(size) FILTER (WHERE resample = 0)",
            rate="max(drawn_rate) FILTER (WHERE resample = 0)",
            rate_low="percentile(drawn_rate, 0.025) FILTER (WHERE resample > 0)",
            rate_high="percentile(drawn_rate, 0.975) FILTER (WHERE resample > 0)",
        )
    )
    return intervals.filter("rate IS NOT NULL")
