"""Streaming aggregations over incoming census files. School profiles are static.

Each micro-batch is pre-aggregated by school, so a skewed school is reduced to one row before it is joined
to the profile or the stored tables. The joins let Spark broadcast a small batch, in which case those
tables are scanned but not shuffled.
"""

from pyspark.sql import DataFrame

from rollbook.functions.codes import has_location_names
from rollbook.functions.columns import aliased_columns, sum_columns
from rollbook.functions.pupils import pupils
from rollbook.functions.ratios import to_percent, ratio
from rollbook.operators.reshape import with_expressions, project, union_by_name
from rollbook.plans.cleaning import HAS_SCHOOL_ID, filter_social_category_rows
from rollbook.plans.places import (
    get_distinct_school_places,
    sum_by_weighted_place,
    get_weighted_places,
)
from rollbook.plans.transitions import DISTRICT_GIRLS_RATE
from rollbook.sources.exports import SEGMENT_EXPORT
from rollbook.sources.stored import MergeOnReadTable, VersionedTable
from rollbook.streaming.monitor import TotalsMonitor
from rollbook.vocabulary import (
    BOYS,
    DISTRICT_KEY,
    GIRLS,
    GIRLS_8_9,
    SCHOOL_CODE,
    SEGMENT_KEY,
)

_DISTRICT_KEY_SCHEMA = dict.fromkeys(DISTRICT_KEY, "string")


class SegmentEnrolment(TotalsMonitor):
    """Maintain next-year school and pupil counts per segment, matching the segment fact table.

    Each school is counted once, in the first batch in which it appears. To support this, ``last_sent``
    stores every school seen so far, along with the increments from its latest batch.
    """

    def __init__(self, enrolment: DataFrame, profile: DataFrame, folder: str):
        events = project(
            filter_social_category_rows(enrolment),
            SCHOOL_CODE,
            total_boys_24=pupils(BOYS),
            total_girls_24=pupils(GIRLS),
        )
        key_schema = {column: SEGMENT_EXPORT.columns[column] for column in SEGMENT_KEY}
        super().__init__(
            events,
            folder,
            key_schema,
            ["school_count_24", "total_enr_24", "total_boys_24", "total_girls_24"],
        )
        self.profile = profile
        self.last_sent = MergeOnReadTable(
            self.spark, self.path("last_sent"), dict(events.dtypes), [SCHOOL_CODE]
        )

    def tables(self) -> list[VersionedTable | MergeOnReadTable]:
        return [self.last_sent, self.result]

    def prepare(self) -> None:
        self.places = self.pin("places", get_weighted_places(self.profile, SEGMENT_KEY))

    def apply(self, batch: DataFrame, version: int) -> None:
        batch_totals = self.last_sent.upsert(
            batch.groupBy(SCHOOL_CODE).agg(
                *sum_columns("total_boys_24", "total_girls_24")
            ),
            version,
        )
        batch_keys = batch_totals.selectExpr(SCHOOL_CODE)
        seen_schools = project(
            self.last_sent.read(before=version, among=batch_keys),
            SCHOOL_CODE,
            counted="true",
        )
        increments = with_expressions(
            batch_totals.join(seen_schools, SCHOOL_CODE, "left"),
            school_count_24="if(counted, 0, 1)",
            total_enr_24="total_boys_24 + total_girls_24",
        )
        places = self.places.join(batch_keys, SCHOOL_CODE, "left_semi")
        self.add(
            sum_by_weighted_place(increments.drop("counted"), places, SEGMENT_KEY),
            version,
        )


class DistrictTransitions(TotalsMonitor):
    """Maintain the girls' grade 8-to-9 transition rate per district. Enrolment data may arrive in any order.

    Each year contributes to a separate count, so the two streams are unioned and neither blocks the other.
    """

    def __init__(
        self,
        base_enrolment: DataFrame,
        next_enrolment: DataFrame,
        base_profile: DataFrame,
        folder: str,
    ):
        yearly_streams = [
            project(
                filter_social_category_rows(base_enrolment),
                SCHOOL_CODE,
                **{GIRLS_8_9.earlier: pupils(GIRLS, grades=[8])},
            ),
            project(
                filter_social_category_rows(next_enrolment),
                SCHOOL_CODE,
                **{GIRLS_8_9.later: pupils(GIRLS, grades=[9])},
            ),
        ]
        super().__init__(
            union_by_name(yearly_streams),
            folder,
            _DISTRICT_KEY_SCHEMA,
            [GIRLS_8_9.earlier, GIRLS_8_9.later],
        )
        self.profile = base_profile

    def prepare(self) -> None:
        self.places = self.pin(
            "places",
            get_weighted_places(self.profile, DISTRICT_KEY).filter(
                has_location_names(DISTRICT_KEY)
            ),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.add(
            sum_by_weighted_place(
                batch.groupBy(SCHOOL_CODE).agg(*sum_columns(*self.counts)),
                self.places,
                DISTRICT_KEY,
            ),
            version,
        )

    def current(self) -> DataFrame:
        return with_expressions(
            self.result.read(), girls_transition_rate=DISTRICT_GIRLS_RATE
        )


class CensusCoverage(TotalsMonitor):
    """Count the schools in each profile district that have submitted facility, teacher and enrolment data.

    The tables a school submits in each batch are stored as a bitmask. District counts change only when a
    bit is set for the first time.
    """

    _BITS = {"with_facility": 1, "with_teacher": 2, "with_enrolment": 4, "complete": 7}

    def __init__(
        self,
        facility: DataFrame,
        teacher: DataFrame,
        enrolment: DataFrame,
        profile: DataFrame,
        folder: str,
    ):
        sources = {
            "with_facility": facility,
            "with_teacher": teacher,
            "with_enrolment": filter_social_category_rows(enrolment),
        }
        events = union_by_name(
            project(df.filter(HAS_SCHOOL_ID), SCHOOL_CODE, bits=self._BITS[name])
            for name, df in sources.items()
        )
        super().__init__(events, folder, _DISTRICT_KEY_SCHEMA, ["schools", *self._BITS])
        self.profile = profile
        self.arrivals = MergeOnReadTable(
            self.spark,
            self.path("arrivals"),
            dict(events.dtypes),
            [SCHOOL_CODE, "bits"],
        )

    def tables(self) -> list[VersionedTable | MergeOnReadTable]:
        return [self.arrivals, self.result]

    def prepare(self) -> None:
        self.places = self.pin(
            "places", get_distinct_school_places(self.profile, DISTRICT_KEY)
        )
        self.add(project(self.places, *DISTRICT_KEY, schools="1L"), 0)

    def apply(self, batch: DataFrame, version: int) -> None:
        batch_masks = self.arrivals.upsert(
            batch.groupBy(SCHOOL_CODE).agg(*aliased_columns(bits="bit_or(bits)")),
            version,
        )
        batch_keys = batch_masks.selectExpr(SCHOOL_CODE)
        previous_masks = self.arrivals.read(before=version, among=batch_keys)
        merged_masks = (
            union_by_name(
                [
                    with_expressions(batch_masks, old_bits=0),
                    with_expressions(previous_masks, old_bits="bits"),
                ]
            )
            .groupBy(SCHOOL_CODE)
            .agg(*aliased_columns(sent="bit_or(bits)", sent_before="bit_or(old_bits)"))
        )
        increment_exprs = {
            name: f"bigint((sent & {mask}) = {mask} AND (sent_before & {mask}) != {mask})"
            for name, mask in self._BITS.items()
        }
        places = self.places.join(batch_keys, SCHOOL_CODE, "left_semi")
        self.add(
            project(
                merged_masks.join(places, SCHOOL_CODE), *DISTRICT_KEY, **increment_exprs
            ),
            version,
        )

    def current(self) -> DataFrame:
        return with_expressions(
            self.result.read(), pct_complete=to_percent(ratio("complete", "schools"))
        )
