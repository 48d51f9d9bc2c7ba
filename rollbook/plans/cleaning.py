"""Row-level cleaning of the four yearly tables. These transformations do not shuffle or deduplicate."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from rollbook.functions.amenities import (
    CORE_AMENITIES,
    STANDARD_SCORE,
    has,
    infra_score,
)
from rollbook.functions.codes import AREA_LABEL, SOCIAL_CATEGORY, is_in
from rollbook.operators.reshape import with_expressions, project
from rollbook.vocabulary import (
    AREA,
    BLOCK_KEY,
    SCHOOL_CODE,
    SOCIAL_CATEGORIES,
    SOCIAL_GROUP,
)

log = logging.getLogger(__name__)

HAS_SCHOOL_ID = f"{SCHOOL_CODE} IS NOT NULL"
IS_SOCIAL_ROW = (
    f"(item_group = {SOCIAL_GROUP} AND {is_in('item_id', SOCIAL_CATEGORIES)})"
)


def filter_social_category_rows(enrolment: DataFrame) -> DataFrame:
    """Keep the social-category enrolment rows that have a school code. Together they count each pupil once."""
    return enrolment.filter(f"{HAS_SCHOOL_ID} AND {IS_SOCIAL_ROW}")


def with_social_category(df: DataFrame) -> DataFrame:
    """Replace ``item_id`` with its ``social_category`` label. Apply this late, as the code is cheaper to group by."""
    return with_expressions(df, social_category=SOCIAL_CATEGORY).drop("item_id")


def clean_profiles(profile: DataFrame) -> DataFrame:
    """Select each row's location, area label (Rural, Urban or Unknown), and category, type and management codes."""
    area_expr = f"{AREA_LABEL} AS {AREA}"
    return profile.selectExpr(
        SCHOOL_CODE,
        *BLOCK_KEY,
        area_expr,
        "school_category",
        "school_type",
        "managment",
    )


def clean_facilities(
    facility: DataFrame, scores: Mapping[str, Iterable[str]] | None = None
) -> DataFrame:
    """Select each row's classroom and functional toilet counts, a 0/1 flag per amenity, and ``infra_score``.

    To replace the default score, pass ``scores`` as a mapping from column name to the amenities it counts.
    """
    scores = scores or {"infra_score": STANDARD_SCORE}
    return project(
        facility,
        SCHOOL_CODE,
        total_class_rooms="coalesce(total_class_rooms, 0)",
        classrooms_good="coalesce(classrooms_in_good_condition, 0)",
        girls_toilet_func="coalesce(total_girls_func_toilet, 0)",
        boys_toilet_func="coalesce(total_boys_func_toilet, 0)",
        **{f"has_{amenity}": has(amenity) for amenity in CORE_AMENITIES},
        **{name: infra_score(amenities) for name, amenities in scores.items()},
    )


def lacks_female_column(teacher: DataFrame) -> bool:
    """Return whether ``female`` is missing and must be derived from the total and male teacher counts."""
    return "female" not in teacher.columns


def clean_teachers(teacher: DataFrame) -> DataFrame:
    """Select each row's ``total_tch`` and ``female_tch``.

    If the ``female`` column is missing, ``female_tch`` is the total minus the male count, even if that is
    negative. If the column exists, its nulls are replaced with 0 rather than derived.
    """
    total_expr = "coalesce(total_tch, 0L)"
    female_expr = "coalesce(female, 0L)"
    if lacks_female_column(teacher):
        log.warning(
            "A teacher table has no female column; female teachers are taken as total_tch less male"
        )
        female_expr = f"{total_expr} - coalesce(male, 0L)"
    return project(teacher, SCHOOL_CODE, total_tch=total_expr, female_tch=female_expr)
