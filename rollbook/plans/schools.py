"""School-level tables.

The school master inner-joins the base year's profile, facility and teacher rows with pupil counts. Schools
missing from any table are dropped, and a duplicate school code yields one row per combination of its rows.
It comes in three forms: all rows (``school_master``), identical rows collapsed into a weight
(``build_weighted_schools``, which analyses should aggregate), and only the codes with exactly one row
(``sole_schools``).
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from rollbook.functions.columns import aliased_columns, sum_columns
from rollbook.functions.pupils import pupils
from rollbook.functions.ratios import capped_percent
from rollbook.operators.joins import (
    preaggregated_join,
    join_all,
    salted_join,
    filter_unique_keys,
)
from rollbook.operators.reshape import with_expressions, project, union_by_name
from rollbook.plans.cleaning import (
    clean_facilities,
    clean_profiles,
    clean_teachers,
    filter_social_category_rows,
    with_social_category,
)
from rollbook.sources.census import Census, CensusYear
from rollbook.vocabulary import (
    GENDERS,
    GIRLS_8_9,
    GRADES,
    SCHOOL_CODE,
    SOCIAL_CATEGORIES,
)

# Counts available per school. Request one by appending a year suffix, e.g. enr_c8_girls_23.
HEAD_COUNTS = {
    "rows": "1L",
    "total_enr": pupils(),
    **{f"total_{gender.lower()}": pupils(gender) for gender in GENDERS},
    **{f"c{grade}_enr": pupils(grades=[grade]) for grade in GRADES},
    **{
        f"enr_c{grade}_{gender.lower()}": pupils(gender, grades=[grade])
        for grade in GRADES
        for gender in GENDERS
    },
}

GIRLS_COHORT = (GIRLS_8_9.earlier, GIRLS_8_9.later)
GIRLS_RATE = capped_percent(GIRLS_8_9.later, GIRLS_8_9.earlier)


def category_count_column(category: str, count_col: str) -> str:
    """Return the column name for a social category's head count. The column is null for schools with no rows in that category."""
    return f"{category.lower()}_{count_col}"


_COUNT_EXPRS = HEAD_COUNTS | {
    category_count_column(category, count): f"if(item_id = {item_id}, {sql}, NULL)"
    for item_id, category in SOCIAL_CATEGORIES.items()
    for count, sql in HEAD_COUNTS.items()
}


def get_year_count_exprs(year: CensusYear, counts: Iterable[str]) -> dict[str, str]:
    """Map each of ``counts`` that has the year's suffix to its SQL expression over an enrolment row."""
    suffix = f"_{year.suffix}"
    return {
        count: _COUNT_EXPRS[count.removesuffix(suffix)]
        for count in counts
        if count.endswith(suffix)
    }


def school_pupils(census: Census, *counts: str, by_category: bool = False) -> DataFrame:
    """Aggregate the requested head counts per school, or per school and ``social_category``.

    A count is null if its year has no rows. Only the requested years are read.
    """
    group_cols = (SCHOOL_CODE, "item_id") if by_category else (SCHOOL_CODE,)
    yearly_dfs = (
        project(filter_social_category_rows(year.enrolment), *group_cols, **exprs)
        for year in census
        if (exprs := get_year_count_exprs(year, counts))
    )
    totals_df = (
        union_by_name(yearly_dfs).groupBy(*group_cols).agg(*sum_columns(*counts))
    )
    return with_social_category(totals_df) if by_category else totals_df


def count_base_year_pupils(census: Census, *counts: str) -> DataFrame:
    """Aggregate the requested head counts for schools with base-year enrolment, filling missing next-year counts with 0."""
    presence_col = next(iter(get_year_count_exprs(census.base, counts)), "rows_23")
    schools_df = school_pupils(census, *dict.fromkeys([presence_col, *counts])).filter(
        f"{presence_col} IS NOT NULL"
    )
    return project(
        schools_df, SCHOOL_CODE, **{count: f"coalesce({count}, 0)" for count in counts}
    )


def school_master(census: Census) -> DataFrame:
    """Build the full school master with location, facility, score, teacher and pupil columns."""
    head_counts_df = count_base_year_pupils(census, "total_boys_23", "total_girls_23")
    schools_df = salted_join(
        get_cleaned_tables(census.base), SCHOOL_CODE, unique=[head_counts_df]
    )
    cast_df = schools_df.withColumns(
        {name: schools_df[name].cast("int") for name in ("total_tch", "female_tch")}
    )
    output_df = cast_df.drop("has_girls_toilet", "has_boys_toilet")
    return with_expressions(output_df, total_enr_23="total_boys_23 + total_girls_23")


def build_weighted_schools(
    census: Census,
    by: Sequence[str] = (),
    summed: Sequence[str] = (),
    counts: Sequence[str] = (),
    scores: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Build the school master grouped by school code and ``by``, with each group's row count as ``schools``.

    The ``summed`` columns are totals over those rows. The head ``counts`` are unweighted per-school values, so
    multiply them by ``schools`` when aggregating, as ``weighted_sums`` does.
    """
    weighted_df = preaggregated_join(
        get_cleaned_tables(census.base, scores),
        SCHOOL_CODE,
        by,
        summed,
        count="schools",
    )
    return weighted_df.join(count_base_year_pupils(census, *counts), SCHOOL_CODE)


def weighted_sums(*counts: str) -> list[Column]:
    """Return aggregates for ``build_weighted_schools`` output: total ``schools`` and each head count's weighted sum."""
    return aliased_columns(
        schools="sum(schools)", **{count: f"sum({count} * schools)" for count in counts}
    )


def sole_schools(
    census: Census, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Return the given columns and head counts for schools with exactly one row in the school master."""
    unique_key_dfs = [
        filter_unique_keys(
            df.selectExpr(
                SCHOOL_CODE, *(column for column in columns if column in df.columns)
            ),
            SCHOOL_CODE,
        )
        for df in get_cleaned_tables(census.base)
    ]
    return join_all(
        [*unique_key_dfs, count_base_year_pupils(census, *counts)], SCHOOL_CODE
    ).selectExpr(SCHOOL_CODE, *columns, *counts)


def school_transition_rates(census: Census) -> DataFrame:
    """Compute each base-year school's capped grade 8-to-9 and 10-to-11 rates for boys and girls combined."""
    return with_expressions(
        count_base_year_pupils(
            census, "c8_enr_23", "c9_enr_24", "c10_enr_23", "c11_enr_24"
        ),
        c8_transition_rate=capped_percent("c9_enr_24", "c8_enr_23"),
        c10_transition_rate=capped_percent("c11_enr_24", "c10_enr_23"),
    )


def get_cleaned_tables(
    year: CensusYear, scores: Mapping[str, Iterable[str]] | None = None
) -> list[DataFrame]:
    """Return a year's cleaned profile, facility and teacher tables."""
    needs_water_data = any(
        "drinking_water" in amenities for amenities in (scores or {}).values()
    )
    facility_df = year.facility_with_water if needs_water_data else year.facility
    return [
        clean_profiles(year.profile),
        clean_facilities(facility_df, scores),
        clean_teachers(year.teacher),
    ]
