"""Pupil count expressions for enrolment rows."""

from collections.abc import Iterable

from rollbook.functions.columns import text
from rollbook.vocabulary import BOYS, GENDERS, GIRLS, GRADES, count_column


def pupils(*genders: str, grades: Iterable[int] = GRADES) -> str:
    """Sum a row's pupil counts for the given genders (both by default) and grades.

    Nulls are treated as 0. The sum is a bigint, so erroneously large counts cannot overflow it.
    """
    columns = [
        count_column(grade, gender) for grade in grades for gender in genders or GENDERS
    ]
    if len(columns) == 1:
        return f"coalesce({columns[0]}, 0L)"
    # Doubles represent any sum of 26 ints exactly and avoid the overflow check on each integer addition.
    return "bigint(" + " + ".join(f"coalesce({column}, 0D)" for column in columns) + ")"


def grade_and_gender(index: str) -> dict[str, str]:
    """Return the ``grade`` and ``gender`` expressions for a zero-based index into ``PUPIL_COUNT_COLUMNS``."""
    return {
        "grade": f"int({index} DIV 2)",
        "gender": f"if({index} % 2 = 0, {text(BOYS)}, {text(GIRLS)})",
    }
