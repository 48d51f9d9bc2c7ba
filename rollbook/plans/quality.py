"""Audits of the raw census, and checks on what the jobs produce. They report and change nothing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rollbook.functions.codes import has_location_names, loosely_spelled
from rollbook.functions.columns import any_of, array, aliased_columns, text, sum_or_zero
from rollbook.functions.pupils import grade_and_gender, pupils
from rollbook.functions.ratios import ceil_div
from rollbook.operators.frequent import find_frequent_keys
from rollbook.operators.joins import (
    HOT_ROWS,
    collect_hot_keys,
    lookup_join,
    bloom_prefilter,
)
from rollbook.operators.ranking import first_row_per_group
from rollbook.operators.repeats import count_row_occurrences
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    summarise,
)
from rollbook.operators.sampling import stratified_sample
from rollbook.plans.cleaning import HAS_SCHOOL_ID, IS_SOCIAL_ROW
from rollbook.plans.places import get_distinct_school_places, roll_up
from rollbook.session import map_concurrently
from rollbook.sources.census import Census, CensusYear
from rollbook.sources.exports import Export
from rollbook.sources.tables import (
    ENROLMENT,
    FACILITY,
    PROFILE,
    TEACHER,
    YEARLY_TABLES,
    Table,
)
from rollbook.sources.workspace import stage
from rollbook.vocabulary import (
    BASE_YEAR,
    BLOCK_KEY,
    DISTRICT_KEY,
    DISTRICT_AREA_KEY,
    ENROLMENT_KEY,
    NEXT_YEAR,
    PUPIL_COUNT_COLUMNS,
    SCHOOL_CODE,
    STAGE_TRANSITIONS,
    STATE_KEY,
    Transition,
)

# Each table's counts, which may not be negative, and its parts, which may not exceed their totals.
_COUNT_COLUMNS = {
    FACILITY: (
        "total_class_rooms",
        "classrooms_in_good_condition",
        "total_girls_func_toilet",
        "total_boys_func_toilet",
        "smart_class_tv_tot",
    ),
    TEACHER: ("total_tch", "male", "female"),
    ENROLMENT: PUPIL_COUNT_COLUMNS,
}
_PART_TO_TOTAL_COLUMNS = {
    FACILITY: {"classrooms_in_good_condition": "total_class_rooms"},
    TEACHER: {"male": "total_tch", "female": "total_tch"},
}


def _get_key_columns(table: Table) -> tuple[str, ...]:
    return ENROLMENT_KEY if table is ENROLMENT else (SCHOOL_CODE,)


def compute_completeness(census: Census) -> DataFrame:
    """For every expected column of the eight tables, whether it is there and how often it is null."""

    def measure(label: str, column: str, present: bool) -> dict[str, object]:
        return {
            "table_name": text(label),
            "column_name": text(column),
            "present": present,
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})" if present else "bigint(NULL)",
        }

    return union_by_name(
        summarise(
            rows,
            (
                measure(label, column, column in rows.columns)
                for column in table.columns
            ),
        )
        for label, table, rows in census.all_tables()
    )


def repeated_keys(census: Census) -> DataFrame:
    """The keys held by several rows of a table, and the number of different ``versions`` among those rows.

    Keys are counted by themselves first, and whole rows are shuffled and compared only if their key may be repeated.
    """
    tables = census.all_tables()
    keys = union_by_name(
        project(
            rows.filter(HAS_SCHOOL_ID), *_get_key_columns(table), table_name=text(label)
        )
        for label, table, rows in tables
    )
    repeated = stage(count_row_occurrences(keys).filter("size > 1"))

    def audit(label: str, table: Table, rows: DataFrame) -> DataFrame:
        suspects = bloom_prefilter(
            rows.filter(HAS_SCHOOL_ID),
            repeated.filter(f"table_name = {text(label)}"),
            _get_key_columns(table),
        )
        versions = suspects.groupBy(*(f"`{column}`" for column in rows.columns)).agg(
            *aliased_columns(_copies="count(*)")
        )
        tallies = versions.groupBy(*_get_key_columns(table)).agg(
            *aliased_columns(row_count="sum(_copies)", versions="count(*)")
        )
        return with_expressions(tallies.filter("row_count > 1"), table_name=text(label))

    audits = union_by_name(audit(*entry) for entry in tables)
    return audits.selectExpr("table_name", *ENROLMENT_KEY, "row_count", "versions")


def compute_table_coverage(census: Census) -> DataFrame:
    """Each year's schools and pupils by the tables that list them, and whether they reach the segment fact."""
    described = (PROFILE, FACILITY, TEACHER)
    flags = {
        f"in_{table.name}": f"bool_or(source <=> {index})"
        for index, table in enumerate(described)
    }
    flags["in_enrolment"] = "sum(enrolled) IS NOT NULL"

    def audit(year: CensusYear) -> DataFrame:
        listings = [
            project(year.table(table), SCHOOL_CODE, source=index)
            for index, table in enumerate(described)
        ]
        enrolled = project(
            year.enrolment,
            SCHOOL_CODE,
            enrolled=f"if({IS_SOCIAL_ROW}, {pupils()}, NULL)",
        )
        rows = union_by_name([*listings, enrolled]).filter(HAS_SCHOOL_ID)
        schools = rows.groupBy(SCHOOL_CODE).agg(
            *aliased_columns(**flags, enrolled="sum(enrolled)")
        )
        groups = schools.groupBy(*flags).agg(
            *aliased_columns(schools="count(*)", pupils=sum_or_zero("enrolled"))
        )
        needed = flags if year is census.base else ("in_profile", "in_enrolment")
        in_fact = f"{' AND '.join(needed)} AS in_policy_fact"
        return groups.selectExpr(
            f"{year.year} AS census_year", *flags, in_fact, "schools", "pupils"
        )

    return union_by_name(map(audit, census))


def find_hot_school_codes(
    tables: Mapping[str, DataFrame], one_in: int = 100
) -> DataFrame:
    """The school codes that hold at least one in ``one_in`` rows of one of the labelled tables."""

    def search(label: str) -> DataFrame:
        frequent = find_frequent_keys(tables[label], SCHOOL_CODE, one_in)
        return frequent.selectExpr(
            f"{text(label)} AS table_name",
            SCHOOL_CODE,
            "key_rows AS estimated_rows",
            "table_rows",
        )

    return union_by_name(
        map_concurrently(next(iter(tables.values())).sparkSession, search, tables)
    )


def find_enrolment_outliers(
    census: Census, at_least: int = 20, times: int = 5
) -> DataFrame:
    """The enrolment cells that seem to have been typed with a digit too many, of any item group.

    Such a cell has ``at_least`` pupils, and more than ``times`` as many as both the ``next_largest`` of its row and
    the largest of its key in the ``other_year``. Unless one of those is positive there is nothing to judge it by.
    Few cells stand out in their row, so the other year is cut down to their keys before it is grouped.
    """
    cells = array(f"coalesce({count}, 0)" for count in PUPIL_COUNT_COLUMNS)
    largest = f"greatest({', '.join(PUPIL_COUNT_COLUMNS)})"
    key = ["census_year", *ENROLMENT_KEY]

    def search(year: CensusYear) -> DataFrame:
        large = year.enrolment.filter(f"{largest} >= {at_least:d}")
        # Unlike a plain column, an exploded one is not built again wherever it is used.
        packed = project(large, *ENROLMENT_KEY, cells=f"explode(array({cells}))")
        sized = with_expressions(
            packed, census_year=year.year, sizes="sort_array(cells, false)"
        )
        lopsided = sized.filter(f"sizes[0] > {times:d}L * sizes[1]")
        located = with_expressions(lopsided, cell="array_position(cells, sizes[0]) - 1")
        found = {
            **grade_and_gender("cell"),
            "pupils": "sizes[0]",
            "next_largest": "sizes[1]",
        }
        return project(located, *key, **found)

    def counterparts(year: CensusYear, other: CensusYear) -> DataFrame:
        rows = bloom_prefilter(
            other.enrolment,
            outliers.filter(f"census_year = {year.year}"),
            ENROLMENT_KEY,
        )
        return project(rows, *ENROLMENT_KEY, census_year=year.year, largest=largest)

    outliers = stage(union_by_name(map(search, census)))
    others = union_by_name(
        [counterparts(census.base, census.next), counterparts(census.next, census.base)]
    )
    usual = others.groupBy(*key).agg(*aliased_columns(other_year="max(largest)"))
    compared = outliers.join(usual, key, "left")
    return compared.filter(
        f"{times:d}L * greatest(next_largest, other_year) BETWEEN 1 AND pupils - 1"
    )


def find_spelling_variants(census: Census) -> DataFrame:
    """The states, districts and blocks that differ from a commoner one only in case, spacing or punctuation.

    Every report shows such a variant as a place of its own. The ``usual_name`` is that of the spelling with
    the most profile rows over both years and all spellings of the places above it, and ties go by name.
    """
    listings = union_by_name(year.profile.selectExpr(*BLOCK_KEY) for year in census)
    blocks = stage(
        listings.groupBy(*BLOCK_KEY).agg(*aliased_columns(profile_rows="count(*)"))
    )

    def variants(place: tuple[str, ...]) -> DataFrame:
        level = place[-1]
        spellings = with_expressions(
            roll_up(blocks, place, "profile_rows"),
            loose=array(map(loosely_spelled, place)),
        )
        pooled = spellings.groupBy("loose", level).agg(
            *aliased_columns(profile_rows="sum(profile_rows)")
        )
        usual = project(
            first_row_per_group(pooled, ["loose"], ["profile_rows DESC", level]),
            "loose",
            usual_name=level,
        )
        return with_expressions(
            spellings.join(usual, "loose").filter(f"{level} != usual_name"),
            place_level=text(level),
        )

    levels = union_by_name(map(variants, (STATE_KEY, DISTRICT_KEY, BLOCK_KEY)))
    return levels.selectExpr("place_level", *BLOCK_KEY, "profile_rows", "usual_name")


def draw_audit_sample(profile: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """A repeatable sample of one in ``one_in`` schools of every district and area, rounded up.

    ``weight`` is the number of schools that a drawn one stands for.
    """
    return project(
        stratified_sample(
            get_distinct_school_places(profile, DISTRICT_AREA_KEY),
            DISTRICT_AREA_KEY,
            SCHOOL_CODE,
            one_in,
            seed,
        ),
        *DISTRICT_AREA_KEY,
        "draw_no",
        SCHOOL_CODE,
        stratum_schools="stratum_size",
        weight=f"stratum_size / {ceil_div('stratum_size', one_in)}",
    )


def find_unknown_or_hot_codes(year: CensusYear) -> DataFrame:
    """The year's school codes that are not ``listed`` in its profile, or are hot by their number of rows, ``size``."""
    codes = union_by_name(
        project(year.table(table), SCHOOL_CODE, listed=table is PROFILE)
        for table in YEARLY_TABLES
    )
    schools = (
        codes.filter(HAS_SCHOOL_ID)
        .groupBy(SCHOOL_CODE)
        .agg(*aliased_columns(listed="bool_or(listed)", size="count(*)"))
    )
    return schools.filter(f"NOT listed OR size >= {HOT_ROWS}")


def with_verdict(rows: DataFrame, table: Table, notable: DataFrame) -> DataFrame:
    """Every row with its ``verdict``: the first rule that it breaks, or 'clean'. Null counts break none.

    The rows are joined to the few unknown ``notable_codes`` and not to the many known ones, so that a wide
    table is not shuffled unless the unknown ones are too many to broadcast. Then null and hot codes are spread.
    """
    counts = [count for count in _COUNT_COLUMNS.get(table, ()) if count in rows.columns]
    parts = {
        part: whole
        for part, whole in _PART_TO_TOTAL_COLUMNS.get(table, {}).items()
        if part in rows.columns
    }
    rules = {
        "null_key": any_of(f"{column} IS NULL" for column in _get_key_columns(table)),
        "unknown_school": "_unknown",
        "no_place": (
            f"NOT {has_location_names(DISTRICT_KEY)}" if table is PROFILE else "false"
        ),
        "negative_count": f"least({', '.join(counts)}) < 0" if counts else "false",
        "part_exceeds_total": any_of(
            f"{part} > {whole}" for part, whole in parts.items()
        ),
    }
    cases = " ".join(
        f"WHEN {broken} THEN {text(verdict)}" for verdict, broken in rules.items()
    )
    unknown = project(notable.filter("NOT listed"), SCHOOL_CODE, _unknown="true")
    marked = lookup_join(
        rows,
        unknown,
        [SCHOOL_CODE],
        "left",
        hot=[row[SCHOOL_CODE] for row in collect_hot_keys(notable)],
    )
    return project(
        marked,
        *(f"`{column}`" for column in rows.columns),
        verdict=f"CASE {cases} ELSE 'clean' END",
    )


def validate_export(export: Export, written: DataFrame) -> DataFrame:
    """An export's violations: having no rows, missing columns, rows with a null key, and keys held twice.

    ``written`` has the columns that the files' header names. A missing key column counts as null.
    """
    key = {
        column: column if column in written.columns else "NULL" for column in export.key
    }
    keys = (
        project(written, **key).groupBy(*key).agg(*aliased_columns(copies="count(*)"))
    )
    checks = {
        "no_rows": "bigint(count(*) = 0)",
        "missing_columns": f"{sum(column not in written.columns for column in export.columns)}L",
        "null_keys": sum_or_zero(
            f"if({any_of(f'{column} IS NULL' for column in key)}, copies, 0)"
        ),
        "repeated_keys": "count_if(copies > 1)",
    }
    found = summarise(
        keys,
        ({"check_name": text(name), "violations": sql} for name, sql in checks.items()),
    )
    return found.selectExpr(f"{text(export.name)} AS export_name", "*")


def validate_rate_bounds(cohorts: DataFrame) -> DataFrame:
    """Per rate of the cohort fact: rows outside 0 to 100, and rows at 100 because a cohort grew or vanished."""

    def check(step: Transition) -> dict[str, str]:
        rate = f"transition_rate_{step.label}"
        return {
            "rate_name": text(rate),
            "checked": f"count({rate})",
            "undefined": f"count_if({rate} IS NULL)",
            "violations": f"count_if({rate} NOT BETWEEN 0 AND 100)",
            "capped": f"count_if({step.earlier} > 0 AND {step.later} > {step.earlier})",
            "vanished": f"count_if({step.earlier} > 0 AND {step.later} IS NULL)",
        }

    return summarise(cohorts, map(check, STAGE_TRANSITIONS))


def validate_zero_teacher_ratios(ratios: DataFrame) -> DataFrame:
    """Per year of ``school_ptr``: the schools without teachers, their pupils, and those wrongly given a ratio."""

    def check(year: int) -> dict[str, object]:
        enrolled, teachers, ptr = (
            f"{name}_{year % 100:02d}" for name in ("total_enr", "total_tch", "ptr")
        )
        return {
            "census_year": year,
            "schools_with_ptr": f"count_if({enrolled} IS NOT NULL AND {teachers} > 0)",
            "schools_without_teachers": f"count_if({teachers} <= 0)",
            "pupils_without_teachers": sum_or_zero(
                f"if({teachers} <= 0, {enrolled}, 0)"
            ),
            "violations": f"count_if({teachers} <= 0 AND {ptr} IS NOT NULL)",
        }

    return summarise(ratios, map(check, (BASE_YEAR, NEXT_YEAR)))
