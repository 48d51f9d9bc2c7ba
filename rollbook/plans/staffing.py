"""Pupils per teacher, school by school, and plans for evening them out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.codes import has_location_names
from rollbook.functions.columns import array, double, aliased_columns, sum_or_zero
from rollbook.functions.pupils import pupils
from rollbook.functions.ratios import ceil_div, to_percent, ratio
from rollbook.operators.apportion import apportion
from rollbook.operators.joins import (
    null_safe_join,
    overlap_join,
    salted_join,
    spread_lookup,
)
from rollbook.operators.ranking import with_running_total, top_n_per_group
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    explode_records,
)
from rollbook.plans.cleaning import (
    HAS_SCHOOL_ID,
    clean_teachers,
    lacks_female_column,
    filter_social_category_rows,
)
from rollbook.plans.code_book import with_ptr_limit
from rollbook.plans.places import get_distinct_school_places
from rollbook.plans.schools import sole_schools
from rollbook.session import map_concurrently
from rollbook.sources.census import Census, CensusYear
from rollbook.sources.workspace import stage
from rollbook.vocabulary import DISTRICT_KEY, SCHOOL_CODE, STATE_KEY


def teacher_counts(census: Census) -> DataFrame:
    """Both years' teacher rows in one form. ``derived`` marks female counts worked out from the male ones."""
    return union_by_name(
        project(
            clean_teachers(year.teacher),
            f"{year.year} AS census_year",
            "*",
            derived=lacks_female_column(year.teacher),
        )
        for year in census
    )


def school_ptr(*years: CensusYear) -> DataFrame:
    """Each school's ``total_enr``, ``total_tch`` and ``ptr`` in the given years, with the years' endings.

    Of several teacher rows the largest count is taken. A count is null if its table lacks the school, and
    the ratio is null unless the pupils are known and there are teachers.
    """
    tables, measures, columns = [], {}, {}
    for year in years:
        enrolled = f"total_enr_{year.suffix}"
        teachers = f"total_tch_{year.suffix}"
        tables.append(
            project(
                filter_social_category_rows(year.enrolment),
                SCHOOL_CODE,
                **{enrolled: pupils()},
            )
        )
        tables.append(
            project(
                year.teacher.filter(HAS_SCHOOL_ID),
                SCHOOL_CODE,
                **{teachers: "coalesce(total_tch, 0)"},
            )
        )
        measures.update({enrolled: f"sum({enrolled})", teachers: f"max({teachers})"})
        columns.update(
            {
                enrolled: enrolled,
                teachers: teachers,
                f"ptr_{year.suffix}": ratio(enrolled, teachers),
            }
        )
    return project(
        union_by_name(tables).groupBy(SCHOOL_CODE).agg(*aliased_columns(**measures)),
        SCHOOL_CODE,
        **columns,
    )


def compute_ptr_compliance(census: Census, code_book: DataFrame) -> DataFrame:
    """Per district and legal limit, the share of base-year schools with more pupils per teacher than allowed.

    Every profile row whose category has a limit is assessed, if its pupils and teachers are known. A
    school exactly at the limit complies. Schools without teachers are counted apart and not in the share.
    """
    group = (*DISTRICT_KEY, "ptr_limit")
    limited = (
        with_ptr_limit(census.base.profile, code_book)
        .groupBy(SCHOOL_CODE, *group)
        .agg(*aliased_columns(copies="count(*)"))
    )
    known = school_ptr(census.base).filter(
        "total_enr_23 IS NOT NULL AND total_tch_23 IS NOT NULL"
    )
    violates = "total_tch_23 > 0 AND total_enr_23 > bigint(ptr_limit) * total_tch_23"
    tallies = aliased_columns(
        schools="sum(copies)",
        schools_without_teachers="sum(if(total_tch_23 <= 0, copies, 0))",
        schools_violating=f"sum(if({violates}, copies, 0))",
    )
    share = to_percent(ratio("schools_violating", "schools - schools_without_teachers"))
    return with_expressions(
        known.join(limited, SCHOOL_CODE).groupBy(*group).agg(*tallies),
        pct_violating=share,
    )


def find_most_understaffed(census: Census, count: int = 10) -> DataFrame:
    """Each named district's schools with the most pupils per teacher, led by those that have no teacher."""
    competing = school_ptr(census.base).filter(
        "total_enr_23 > 0 AND total_tch_23 IS NOT NULL"
    )
    schools = competing.join(
        get_distinct_school_places(census.base.profile, DISTRICT_KEY).filter(
            has_location_names(DISTRICT_KEY)
        ),
        SCHOOL_CODE,
    )
    worst = top_n_per_group(
        schools,
        count,
        ["ptr_23 DESC NULLS FIRST", "total_enr_23 DESC", SCHOOL_CODE],
        DISTRICT_KEY,
    )
    return project(
        worst,
        *DISTRICT_KEY,
        "rank",
        SCHOOL_CODE,
        "total_enr_23",
        "total_tch_23",
        ptr="ptr_23",
    )


def compute_ptr_quantiles(
    census: Census,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Percentiles of the schools' ratios in each year, per state and for the nation.

    A ratio counts once per profile row of its school. The values come from mergeable sketches: each is a
    ratio that occurs, and its position is off by at most one in ``accuracy`` of the group's schools.
    """

    def placed_ratios(year: CensusYear) -> DataFrame:
        ratios = project(
            school_ptr(year),
            SCHOOL_CODE,
            census_year=year.year,
            value=f"ptr_{year.suffix}",
        )
        profiles = year.profile.selectExpr(SCHOOL_CODE, "state")
        return salted_join(
            [profiles], SCHOOL_CODE, unique=[ratios.filter("value IS NOT NULL")]
        )

    shares = array(double(percentile / 100) for percentile in percentiles)
    summaries = aliased_columns(
        place_level="if(grouping(state) = 1, 'nation', 'state')",
        schools="count(*)",
        quantiles=f"percentile_approx(value, {shares}, {accuracy:d})",
    )
    levels = [["census_year", "state"], ["census_year"]]
    years = map_concurrently(census.base.profile.sparkSession, placed_ratios, census)
    groups = (
        union_by_name(years)
        .groupingSets(levels, "census_year", "state")
        .agg(*summaries)
    )
    records = (
        {"percentile": percentile, "schools": "schools", "ptr": f"quantiles[{index}]"}
        for index, percentile in enumerate(percentiles)
    )
    return explode_records(groups, ["census_year", "place_level", "state"], records)


def rank_schools_by_ptr(census: Census) -> DataFrame:
    """Each staffed school's ratio beside its district's, and its exact rank in its state and the nation.

    Rank 1 has the fewest pupils per teacher, and equal ratios share a rank. Ranks are worked out on the
    distinct ratios, which are far fewer than the schools, and then looked up.
    """
    sole = sole_schools(census, [*DISTRICT_KEY, "total_tch"], ["total_enr_23"])
    schools = with_expressions(
        stage(sole.filter("total_enr_23 > 0 AND total_tch > 0")),
        ptr=ratio("total_enr_23", "total_tch"),
    )
    districts = schools.groupBy(*DISTRICT_KEY).agg(
        *aliased_columns(district_ptr=ratio("sum(total_enr_23)", "sum(total_tch)"))
    )

    def ladder(*group: str) -> DataFrame:
        ties = schools.groupBy(*group, "ptr").agg(*aliased_columns(tied="count(*)"))
        return with_running_total(
            ties, "tied", ["ptr"], group, slices="floor(100 * ln(ptr))"
        )

    in_state = project(ladder("state"), "state", "ptr", state_rank="before + 1")
    at_most = to_percent(ratio("before + tied", "group_total"))
    ranks = in_state.join(
        project(
            ladder(), "ptr", national_rank="before + 1", national_percentile=at_most
        ),
        "ptr",
    )
    placed = with_expressions(
        null_safe_join(schools, stage(districts), DISTRICT_KEY),
        rung="struct(state, ptr)",
    )
    ranked = spread_lookup(
        placed,
        with_expressions(ranks, rung="struct(state, ptr)").drop("state", "ptr"),
        "rung",
        SCHOOL_CODE,
    )
    return ranked.selectExpr(
        SCHOOL_CODE,
        *DISTRICT_KEY,
        "ptr",
        "district_ptr",
        "state_rank",
        "national_rank",
        "national_percentile",
    )


def allocate_new_posts(census: Census, teachers_per_post: int = 20) -> DataFrame:
    """Share out each named state's new posts, one per ``teachers_per_post`` teachers, rounded up.

    The result is that of giving each post in turn to the school with the most pupils per teacher at that
    moment. Schools without teachers come first; ties go to more pupils, then to the lower code.
    """
    schools = sole_schools(census, [*STATE_KEY, "total_tch"], ["total_enr_23"])
    eligible = schools.filter(
        f"total_enr_23 > 0 AND total_tch >= 0 AND {has_location_names(STATE_KEY)}"
    )
    claims = stage(
        project(
            eligible, SCHOOL_CODE, *STATE_KEY, people="total_enr_23", held="total_tch"
        )
    )
    budgets = claims.groupBy(*STATE_KEY).agg(
        *aliased_columns(budget=ceil_div("sum(held)", teachers_per_post))
    )
    return project(
        apportion(claims, budgets, "state", SCHOOL_CODE),
        SCHOOL_CODE,
        *STATE_KEY,
        total_enr_23="people",
        total_tch="int(held)",
        new_posts="won",
        ptr_after=ratio("people", "held + won"),
    )


def plan_redeployment(census: Census, code_book: DataFrame) -> DataFrame:
    """Move spare teachers to the schools of their district that are above the legal limit.

    ``shortfall`` is what a school lacks to meet its limit, negative for spare staff. Each named district
    moves as many teachers as it has both spare and missing. The schools with the most pupils per teacher
    are served first, and those with the fewest give first. ``teacher_change`` is what a school gains or
    gives up, and ``before`` is the number of the district's moves that come before its own.
    """
    schools = sole_schools(
        census, [*DISTRICT_KEY, "school_category", "total_tch"], ["total_enr_23"]
    )
    eligible = with_ptr_limit(schools, code_book).filter(
        f"total_enr_23 > 0 AND total_tch >= 0 AND ptr_limit > 0 AND {has_location_names(DISTRICT_KEY)}"
    )
    needs = project(
        eligible,
        SCHOOL_CODE,
        *DISTRICT_KEY,
        shortfall=f"{ceil_div('total_enr_23', 'nullif(ptr_limit, 0)')} - total_tch",
        staffing=ratio("total_tch", "total_enr_23"),
    )
    unbalanced = with_expressions(
        stage(needs.filter("shortfall != 0")), side="if(shortfall > 0, 1, -1)"
    )
    missing = sum_or_zero("greatest(shortfall, 0)")
    spare = sum_or_zero("greatest(-shortfall, 0)")
    districts = unbalanced.groupBy(*DISTRICT_KEY).agg(
        *aliased_columns(district_moves=f"least({missing}, {spare})")
    )
    queues = with_running_total(
        unbalanced,
        "abs(shortfall)",
        ["side * staffing", SCHOOL_CODE],
        [*DISTRICT_KEY, "side"],
    )
    return project(
        queues.join(stage(districts), list(DISTRICT_KEY)),
        SCHOOL_CODE,
        *DISTRICT_KEY,
        "shortfall",
        "district_moves",
        teacher_change="side * least(abs(shortfall), greatest(district_moves - before, 0))",
        before="before",
    )


def build_transfer_orders(plan: DataFrame) -> DataFrame:
    """A ``redeployment`` as orders: which school sends how many teachers to which.

    A district's moves are numbered, and every school has a run of these numbers. Each giver is paired with
    the receivers whose runs overlap its own, so there are fewer orders than schools.
    """
    runs = with_expressions(plan, start="before", stop="before + abs(teacher_change)")
    givers = project(
        runs.filter("teacher_change < 0"),
        *DISTRICT_KEY,
        "start",
        "stop",
        giving_school=SCHOOL_CODE,
    )
    receivers = project(
        runs.filter("teacher_change > 0"),
        *DISTRICT_KEY,
        "start",
        "stop",
        receiving_school=SCHOOL_CODE,
    )
    pairs = overlap_join(givers, receivers, DISTRICT_KEY)
    return project(
        pairs, *DISTRICT_KEY, "giving_school", "receiving_school", teachers="overlap"
    )
