"""Enrolment breakdowns, year-over-year changes and projections."""

from pyspark.sql import Column, DataFrame

from rollbook.functions.codes import is_in, has_location_names
from rollbook.functions.columns import (
    array,
    aliased_columns,
    sum_columns,
    text,
    sum_columns_or_zero,
)
from rollbook.functions.pupils import grade_and_gender, pupils
from rollbook.functions.ratios import growth_percent, to_percent, ratio
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    explode_records,
)
from rollbook.plans.cleaning import (
    HAS_SCHOOL_ID,
    IS_SOCIAL_ROW,
    filter_social_category_rows,
    with_social_category,
)
from rollbook.plans.facts import aggregate_cohort_counts
from rollbook.plans.places import sum_by_place
from rollbook.plans.schools import school_pupils
from rollbook.sources.census import Census, CensusYear
from rollbook.vocabulary import (
    ALL_TRANSITIONS,
    AREA,
    BOYS,
    DISADVANTAGED_GROUPS,
    DISTRICT_KEY,
    GENDERS,
    GIRLS,
    GRADES,
    PUPIL_COUNT_COLUMNS,
    SCHOOL_CODE,
    STAGES,
    STATE_KEY,
    head_count_columns,
)

# Each sketch has 2^14 registers, giving a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def unpivot_enrolment(enrolment: DataFrame) -> DataFrame:
    """Unpivot to one row per school, social category, grade and gender, keeping rows with non-zero ``pupils``."""
    wide_df = with_social_category(
        filter_social_category_rows(enrolment)
        .groupBy(SCHOOL_CODE, "item_id")
        .agg(*sum_columns(*PUPIL_COUNT_COLUMNS))
    )
    long_df = wide_df.selectExpr(
        SCHOOL_CODE,
        "social_category",
        f"posexplode({array(PUPIL_COUNT_COLUMNS)}) AS (cell, pupils)",
    )
    return project(
        long_df.filter("pupils != 0"),
        SCHOOL_CODE,
        "social_category",
        **grade_and_gender("cell"),
        pupils="pupils",
    )


def compute_disparities(census: Census) -> DataFrame:
    """Compute enrolment and its change by area, social category and gender, using each year's own profile."""
    by = (AREA, "social_category")

    def aggregate_year(year: CensusYear) -> DataFrame:
        count_columns = (f"total_{gender.lower()}_{year.suffix}" for gender in GENDERS)
        return sum_by_place(
            school_pupils(census, *count_columns, by_category=True), year.profile, by
        )

    gender_records = (
        {
            "gender": text(gender),
            "enr_23": f"total_{gender.lower()}_23",
            "enr_24": f"total_{gender.lower()}_24",
        }
        for gender in GENDERS
    )
    group_totals = (
        explode_records(union_by_name(map(aggregate_year, census)), by, gender_records)
        .groupBy(*by, "gender")
        .agg(*sum_columns_or_zero("enr_23", "enr_24"))
    )
    return with_expressions(
        group_totals,
        enr_change="enr_24 - enr_23",
        growth_pct=growth_percent("enr_23", "enr_24"),
    )


def compute_gender_parity(census: Census) -> DataFrame:
    """Compute girls per 100 boys by year, named state and stage of schooling, using each year's own profile."""
    count_exprs = {
        f"{stage}_{gender}": f"sum({pupils(gender, grades=grades)})"
        for stage, grades in STAGES.items()
        for gender in GENDERS
    }

    def aggregate_year(year: CensusYear) -> DataFrame:
        schools = (
            filter_social_category_rows(year.enrolment)
            .groupBy(SCHOOL_CODE)
            .agg(*aliased_columns(**count_exprs))
        )
        return with_expressions(
            sum_by_place(schools, year.profile, STATE_KEY), census_year=year.year
        )

    stage_records = (
        {"stage": text(stage), "boys": f"{stage}_{BOYS}", "girls": f"{stage}_{GIRLS}"}
        for stage in STAGES
    )
    state_totals = explode_records(
        union_by_name(map(aggregate_year, census)).filter(
            has_location_names(STATE_KEY)
        ),
        ["census_year", *STATE_KEY],
        stage_records,
    )
    return with_expressions(
        state_totals, girls_per_100_boys=to_percent(ratio("girls", "boys"))
    )


def compute_disadvantaged_shares(
    census: Census, item_group: int | None = None
) -> DataFrame:
    """Count below-poverty-line and weaker-section pupils per year and district, with their share of enrolment.

    Their rows are identified by ``item_id`` alone, unless ``item_group`` is given as an additional filter.
    """
    group_condition = "true" if item_group is None else f"item_group = {item_group:d}"
    count_exprs = {
        f"{gender}_{item_id}": f"sum(if(item_id = {item_id} AND {group_condition}, {gender}, NULL))"
        for item_id in DISADVANTAGED_GROUPS
        for gender in ("boys", "girls")
    }

    def aggregate_year(year: CensusYear) -> DataFrame:
        filtered_df = year.enrolment.filter(
            f"{IS_SOCIAL_ROW} OR {is_in('item_id', DISADVANTAGED_GROUPS)}"
        )
        pupil_counts = project(
            filtered_df,
            SCHOOL_CODE,
            "item_group",
            "item_id",
            boys=pupils(BOYS),
            girls=pupils(GIRLS),
        )
        schools = pupil_counts.groupBy(SCHOOL_CODE).agg(
            *aliased_columns(
                all_pupils=f"sum(if({IS_SOCIAL_ROW}, boys + girls, 0))", **count_exprs
            )
        )
        return with_expressions(
            sum_by_place(schools, year.profile, DISTRICT_KEY), census_year=year.year
        )

    group_records = (
        {
            "pupil_group": text(name),
            "boys": f"boys_{item_id}",
            "girls": f"girls_{item_id}",
            "pupils": f"boys_{item_id} + girls_{item_id}",
            "all_pupils": "all_pupils",
        }
        for item_id, name in DISADVANTAGED_GROUPS.items()
    )
    group_totals = explode_records(
        union_by_name(map(aggregate_year, census)),
        ["census_year", *DISTRICT_KEY],
        group_records,
    ).filter("pupils IS NOT NULL")
    return with_expressions(
        group_totals, share_pct=to_percent(ratio("pupils", "all_pupils"))
    )


def decompose_enrolment_change(census: Census) -> DataFrame:
    """Break down each district's enrolment change by school status: stayed, opened, closed, moved in or moved out."""
    profiles = union_by_name(
        project(
            year.profile.filter(HAS_SCHOOL_ID),
            SCHOOL_CODE,
            *DISTRICT_KEY,
            listed_in=year.year,
        )
        for year in census
    )
    enrolment_dfs = [
        project(
            filter_social_category_rows(year.enrolment),
            SCHOOL_CODE,
            **{f"enr_{year.suffix}": pupils()},
        )
        for year in census
    ]

    def build_presence_flags(prefix: str) -> list[Column]:
        return aliased_columns(
            **{
                f"{prefix}_{year.suffix}": f"bool_or(listed_in <=> {year.year})"
                for year in census
            }
        )

    school_districts = profiles.groupBy(SCHOOL_CODE, *DISTRICT_KEY).agg(
        *build_presence_flags("here")
    )
    schools = (
        union_by_name([profiles, *enrolment_dfs])
        .groupBy(SCHOOL_CODE)
        .agg(*build_presence_flags("open"), *sum_columns_or_zero("enr_23", "enr_24"))
    )
    status_expr = """CASE WHEN here_23 AND here_24 THEN 'stayed'
                     WHEN here_23 THEN if(open_24, 'moved_out', 'closed')
                     ELSE if(open_23, 'moved_in', 'opened') END"""
    status_totals = (
        with_expressions(
            school_districts.join(schools, SCHOOL_CODE), status=status_expr
        )
        .groupBy(*DISTRICT_KEY, "status")
        .agg(
            *aliased_columns(
                schools="count(*)",
                enr_23="sum(if(here_23, enr_23, 0))",
                enr_24="sum(if(here_24, enr_24, 0))",
            )
        )
    )
    return with_expressions(status_totals, enr_change="enr_24 - enr_23")


def project_enrolment(census: Census, horizon_years: int = 5) -> DataFrame:
    """Forecast each named district's enrolment by gender for grades 1 to 12 over the next ``horizon_years``.

    Grade 1 intake is held at its latest value. Each cohort advances one grade per year and is scaled by the
    progression ratio observed between the two censuses, which is 0 if the lower grade had no pupils.
    """
    districts = aggregate_cohort_counts(
        census, DISTRICT_KEY, head_count_columns(ALL_TRANSITIONS)
    ).filter(has_location_names(DISTRICT_KEY))

    def build_progression_record(gender: str) -> dict[str, str]:
        """Build arrays whose element g is grade g's enrolment (``latest``) and the ratio into it (``ratios``)."""
        count_pairs = [
            (transition.earlier, f"coalesce({transition.later}, 0)")
            for transition in ALL_TRANSITIONS
            if transition.gender == gender
        ]
        return {
            "gender": text(gender),
            "latest": array(f"double({later})" for _, later in count_pairs),
            "ratios": array(
                f"coalesce({ratio(later, earlier)}, 0D)"
                for earlier, later in count_pairs
            ),
        }

    district_grades = with_expressions(
        explode_records(
            districts, DISTRICT_KEY, map(build_progression_record, GENDERS)
        ),
        grade=f"explode(sequence(1, {GRADES[-1]}))",
    )
    forecast_grid = with_expressions(
        with_expressions(
            district_grades, ahead=f"explode(sequence(1, {horizon_years:d}))"
        ),
        origin="greatest(grade - ahead, 1)",
    )
    progression_ratios = "slice(ratios, origin + 1, grade - origin)"
    return project(
        forecast_grid,
        *DISTRICT_KEY,
        "gender",
        "grade",
        census_year=f"{census.next.year} + ahead",
        pupils=f"aggregate({progression_ratios}, element_at(latest, origin), (cohort, step) -> cohort * step)",
    )


def build_school_sketches(year: CensusYear) -> DataFrame:
    """Build a HyperLogLog ``sketch`` per pupil group of the schools with any pupil of that group in the year."""
    has_keys = f"{HAS_SCHOOL_ID} AND item_group IS NOT NULL AND item_id IS NOT NULL"
    enrolled_df = year.enrolment.filter(
        f"{has_keys} AND greatest({', '.join(PUPIL_COUNT_COLUMNS)}) > 0"
    )
    return enrolled_df.groupBy("item_group", "item_id").agg(
        *aliased_columns(sketch=f"hll_sketch_agg({SCHOOL_CODE}, {_HLL_LG_CONFIG_K})")
    )


def estimate_distinct_schools(sketches: DataFrame) -> DataFrame:
    """Estimate distinct schools per pupil group from the sketches, for each ``census_year`` and both combined."""
    period_sketches = with_expressions(
        sketches, period="explode(array(string(census_year), 'both'))"
    )
    merged_sketches = period_sketches.groupBy("item_group", "item_id", "period").agg(
        *aliased_columns(sketch="hll_union_agg(sketch)")
    )
    # The estimate of a sketch that was never merged depends on input order. A union with itself forces
    # a register-based estimate, which is independent of input order and partitioning.
    return project(
        merged_sketches,
        "item_group",
        "item_id",
        "period",
        schools="hll_sketch_estimate(hll_union(sketch, sketch))",
    )
