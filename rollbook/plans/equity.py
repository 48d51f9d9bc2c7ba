"""Equity metrics by social category, area and school poverty level."""

from pyspark.sql import DataFrame

from rollbook.functions.codes import is_in, has_location_names
from rollbook.functions.columns import (
    array,
    aliased_columns,
    record,
    sum_columns,
    text,
    sum_or_zero,
    sum_columns_or_zero,
)
from rollbook.functions.pupils import pupils
from rollbook.functions.ratios import to_percent, ratio, signed_ratio
from rollbook.operators.ranking import over, with_running_total
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    explode_records,
)
from rollbook.plans.cleaning import HAS_SCHOOL_ID, filter_social_category_rows
from rollbook.plans.places import get_distinct_school_places
from rollbook.plans.schools import GIRLS_COHORT, GIRLS_RATE, sole_schools
from rollbook.plans.transitions import SECONDARY_COUNTS
from rollbook.sources.census import Census, CensusYear
from rollbook.sources.literals import create_literal_table
from rollbook.sources.workspace import stage
from rollbook.vocabulary import (
    AREA,
    COHORT_COUNT_COLUMNS,
    DISADVANTAGED_GROUPS,
    DISTRICT_KEY,
    SECONDARY_TRANSITIONS,
    SCHOOL_CODE,
    SOCIAL_CATEGORIES,
    STAGE_TRANSITIONS,
    STATE_KEY,
    Transition,
)


def compute_area_social_rates(cohorts: DataFrame) -> DataFrame:
    """Compute uncapped rates by area, social category, gender and transition, with the percentage-point gap to urban."""
    transition_records = (
        {
            "gender": text(transition.gender),
            "from_grade": transition.grade,
            "enr_23": transition.earlier,
            "enr_24": transition.later,
        }
        for transition in STAGE_TRANSITIONS
    )
    group_key = (AREA, "social_category")
    transition_counts = explode_records(
        cohorts.groupBy(*group_key).agg(*sum_columns_or_zero(*COHORT_COUNT_COLUMNS)),
        group_key,
        transition_records,
    )
    urban_rate = f"max(if({AREA} = 'Urban', transition_rate, NULL)) {over(['social_category', 'gender', 'from_grade'])}"
    rates = with_expressions(
        transition_counts, transition_rate=to_percent(signed_ratio("enr_24", "enr_23"))
    )
    return with_expressions(rates, gap_to_urban=f"{urban_rate} - transition_rate")


def compute_sc_st_deficits(cohorts: DataFrame) -> DataFrame:
    """Compute the percentage points by which uncapped SC and ST 8-to-9 rates trail the combined General and OBC rate.

    The nation and each named state get rows for boys, girls and all pupils. National totals include unnamed states.
    """

    def build_comparison_record(
        category: str, gender: str, *transitions: Transition
    ) -> str:
        def build_count_exprs(*categories: str) -> list[str]:
            condition = f"social_category IN ({', '.join(map(text, categories))})"
            columns_by_grade = zip(
                *((transition.later, transition.earlier) for transition in transitions)
            )
            return [
                " + ".join(
                    sum_or_zero(f"if({condition}, {column}, 0)")
                    for column in grade_columns
                )
                for grade_columns in columns_by_grade
            ]

        later, earlier = build_count_exprs(category)
        return record(
            {
                "social_category": text(category),
                "gender": text(gender),
                "enr_c8_23": earlier,
                "enr_c9_24": later,
                "transition_rate": to_percent(signed_ratio(later, earlier)),
                "general_obc_rate": to_percent(
                    signed_ratio(*build_count_exprs("General", "OBC"))
                ),
            }
        )

    level_records = [
        {"place_level": "'nation'", "state": "NULL"},
        {"place_level": "'state'", "state": "state"},
    ]
    counts_by_level = explode_records(
        cohorts, ["social_category", *SECONDARY_COUNTS], level_records
    )
    nation_placeholder = create_literal_table(
        cohorts.sparkSession, {"place_level": "string"}, [["nation"]]
    )
    place_counts = union_by_name([counts_by_level, nation_placeholder]).filter(
        f"place_level = 'nation' OR {has_location_names(STATE_KEY)}"
    )
    transitions_by_gender = {
        **{transition.gender: [transition] for transition in SECONDARY_TRANSITIONS},
        "All": SECONDARY_TRANSITIONS,
    }
    comparison_records = array(
        build_comparison_record(category, gender, *transitions)
        for category in ("SC", "ST")
        for gender, transitions in transitions_by_gender.items()
    )
    aggregated_df = place_counts.groupBy("place_level", "state").agg(
        *aliased_columns(rows=comparison_records)
    )
    exploded_df = aggregated_df.selectExpr("place_level", "state", "inline(rows)")
    return with_expressions(
        exploded_df, deficit_points="general_obc_rate - transition_rate"
    )


def summarize_poverty_bands(census: Census, num_bands: int = 5) -> DataFrame:
    """Summarize infrastructure, staffing and the girls' transition rate by poverty band in each named state.

    Single-row schools with pupils are ranked by BPL share and, separately, by EWS share, then split into ``num_bands``
    quantile bands starting at 1 (least poor). Ties share a band. Schools with no row for the group are in band 0.
    """
    disadvantaged_df = census.base.enrolment.filter(
        f"{HAS_SCHOOL_ID} AND {is_in('item_id', DISADVANTAGED_GROUPS)}"
    )
    disadvantaged_counts = _pivot_pupils_by_item(disadvantaged_df, DISADVANTAGED_GROUPS)
    measure_columns = ("infra_score", "total_tch", "total_enr_23", *GIRLS_COHORT)
    single_row_schools = sole_schools(
        census, ["state", "infra_score", "total_tch"], ["total_enr_23", *GIRLS_COHORT]
    )
    schools = single_row_schools.filter(
        f"total_enr_23 > 0 AND {has_location_names(STATE_KEY)}"
    ).join(disadvantaged_counts, SCHOOL_CODE, "left")
    share_records = (
        {"pupil_group": text(name), "share": f"{name} / total_enr_23"}
        for name in DISADVANTAGED_GROUPS.values()
    )

    group_key = ("state", "pupil_group")
    share_groups = explode_records(
        schools, ["state", *measure_columns], share_records
    ).groupBy(*group_key, "share")
    share_groups = stage(
        share_groups.agg(
            *aliased_columns(files="share IS NOT NULL", schools="count(*)"),
            *sum_columns(*measure_columns),
        )
    )
    ranked_df = with_running_total(
        share_groups,
        "schools",
        ["share"],
        [*group_key, "files"],
        slices="floor(1000 * asinh(share))",
    )
    banded_df = with_expressions(
        ranked_df, band=f"if(files, int(1 + {num_bands:d} * before DIV group_total), 0)"
    )
    return project(
        banded_df.groupBy(*group_key, "band").agg(
            *sum_columns("schools", *measure_columns)
        ),
        *group_key,
        "band",
        "schools",
        avg_infra_score=ratio("infra_score", "schools"),
        ptr=ratio("total_enr_23", "total_tch"),
        tr_8_9_girls=GIRLS_RATE,
    )


def compute_segregation_indices(census: Census) -> DataFrame:
    """Compute school segregation indices per year, named district and social category.

    ``dissimilarity`` is the share of a category's pupils who would have to change school to match the distribution of
    the others. ``isolation`` is the category's share in its average pupil's school. Negative school totals count as 0.
    """
    categories = SOCIAL_CATEGORIES.values()

    def count_pupils_by_category(year: CensusYear) -> DataFrame:
        category_counts = _pivot_pupils_by_item(
            filter_social_category_rows(year.enrolment), SOCIAL_CATEGORIES
        )
        schools = category_counts.join(
            get_distinct_school_places(year.profile, DISTRICT_KEY).filter(
                has_location_names(DISTRICT_KEY)
            ),
            SCHOOL_CODE,
        )
        non_negative_counts = {name: f"greatest({name}, 0)" for name in categories}
        return project(
            schools, *DISTRICT_KEY, census_year=year.year, **non_negative_counts
        )

    def build_index_record(category: str) -> str:
        share_gap = f"{ratio(category, f'all_{category}')} - {ratio(f'size - {category}', f'all_size - all_{category}')}"
        return record(
            {
                "social_category": text(category),
                "schools": "count(*)",
                "pupils": f"sum({category})",
                "dissimilarity": f"sum(abs({share_gap})) / 2",
                "isolation": f"sum({ratio(category, f'all_{category}')} * {ratio(category, 'size')})",
            }
        )

    group_key = ["census_year", *DISTRICT_KEY]
    schools = stage(
        with_expressions(
            union_by_name(map(count_pupils_by_category, census)),
            size=" + ".join(categories),
        ).filter("size > 0")
    )
    district_totals = schools.groupBy(*group_key).agg(
        *aliased_columns(
            **{f"all_{name}": f"sum({name})" for name in (*categories, "size")}
        )
    )
    district_indices = (
        schools.join(stage(district_totals), group_key)
        .groupBy(*group_key)
        .agg(*aliased_columns(rows=array(map(build_index_record, categories))))
    )
    return district_indices.selectExpr(*group_key, "inline(rows)")


def _pivot_pupils_by_item(
    enrolment: DataFrame, item_names: dict[int, str]
) -> DataFrame:
    """Pivot each school's pupil counts to one column per item, null if the school has no row for that item."""
    pupil_counts = project(enrolment, SCHOOL_CODE, "item_id", pupils=pupils())
    pivot_exprs = {
        name: f"sum(if(item_id = {item_id}, pupils, NULL))"
        for item_id, name in item_names.items()
    }
    return pupil_counts.groupBy(SCHOOL_CODE).agg(*aliased_columns(**pivot_exprs))
