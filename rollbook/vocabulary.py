"""Census column names, keys and codes shared by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

# Academic years are identified by their starting calendar year. Output columns use the suffix _23 or _24.
BASE_YEAR = 2023
NEXT_YEAR = 2024

SCHOOL_CODE = "pseudocode"
AREA = "rural_urban_label"

# District and block names are not unique, so each location key includes its parent levels.
STATE_KEY = ("state",)
DISTRICT_KEY = (*STATE_KEY, "district")
BLOCK_KEY = (*DISTRICT_KEY, "block")
DISTRICT_AREA_KEY = (*DISTRICT_KEY, AREA)

# The grains of the two fact tables and the enrolment table. "managment" is misspelled in the source data.
SEGMENT_KEY = (*DISTRICT_AREA_KEY, "school_category", "school_type", "managment")
COHORT_CELL_KEY = (*DISTRICT_KEY, "social_category", AREA)
ENROLMENT_KEY = (SCHOOL_CODE, "item_group", "item_id")

# Census codes: rural_urban values; item_group for social categories (each pupil counted once) and for repeaters;
# the item_id values both groups share; and item_id for pupils below the poverty line or from weaker sections.
AREAS = {1: "Rural", 2: "Urban"}
SOCIAL_GROUP = 1
REPEATER_GROUP = 5
SOCIAL_CATEGORIES = {1: "General", 2: "SC", 3: "ST", 4: "OBC"}
DISADVANTAGED_GROUPS = {13: "BPL", 32: "EWS"}

BOYS, GIRLS = GENDERS = ("Boys", "Girls")
GRADES = range(13)
STAGES = {
    "pre_primary": range(1),
    "primary": range(1, 6),
    "upper_primary": range(6, 9),
    "secondary": range(9, 11),
    "senior_secondary": range(11, 13),
}


def count_column(grade: int, gender: str) -> str:
    """Return the enrolment column name for a grade and gender, such as ``c8_g``. Grade 0 is pre-primary."""
    return f"c{grade or 'pp'}_{gender[0].lower()}"


PUPIL_COUNT_COLUMNS = tuple(
    count_column(grade, gender) for grade in GRADES for gender in GENDERS
)


@dataclass(frozen=True)
class Transition:
    """A transition from a grade in the base year to the following grade in the next year, for one gender."""

    grade: int
    gender: str

    @property
    def earlier(self) -> str:
        """The base-year head count column name, such as ``enr_c8_girls_23``."""
        return f"enr_c{self.grade}_{self.gender.lower()}_23"

    @property
    def later(self) -> str:
        """The next-year head count column name, such as ``enr_c9_girls_24``."""
        return f"enr_c{self.grade + 1}_{self.gender.lower()}_24"

    @property
    def label(self) -> str:
        """The suffix for this transition's rate columns, such as ``8_9_girls``."""
        return f"{self.grade}_{self.grade + 1}_{self.gender.lower()}"


GIRLS_8_9 = Transition(8, GIRLS)
GIRLS_10_11 = Transition(10, GIRLS)
SECONDARY_TRANSITIONS = (Transition(8, BOYS), GIRLS_8_9)
SENIOR_SECONDARY_TRANSITIONS = (Transition(10, BOYS), GIRLS_10_11)
STAGE_TRANSITIONS = (*SECONDARY_TRANSITIONS, *SENIOR_SECONDARY_TRANSITIONS)
ALL_TRANSITIONS = tuple(
    Transition(grade, gender) for grade in GRADES[:-1] for gender in GENDERS
)


def head_count_columns(transitions: Sequence[Transition]) -> tuple[str, ...]:
    """Return the transitions' base-year column names followed by their next-year column names."""
    return (
        *(transition.earlier for transition in transitions),
        *(transition.later for transition in transitions),
    )


# Head count columns of the cohort fact table, in output order.
COHORT_COUNT_COLUMNS = head_count_columns(SECONDARY_TRANSITIONS) + head_count_columns(
    SENIOR_SECONDARY_TRANSITIONS
)
