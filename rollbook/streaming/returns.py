"""Streaming jobs for enrolment returns, handling late, out-of-order and duplicate records."""

from pyspark.sql import DataFrame

from rollbook.functions.columns import aliased_columns, sum_or_zero
from rollbook.functions.dates import MICROS_PER_DAY, utc_day
from rollbook.functions.pupils import pupils
from rollbook.functions.ratios import ratio
from rollbook.operators.reshape import with_expressions, project
from rollbook.plans.cleaning import filter_social_category_rows
from rollbook.plans.code_book import with_ptr_limit
from rollbook.plans.returns import filing_struct
from rollbook.sources.census import CensusYear
from rollbook.sources.stored import MergeOnReadTable
from rollbook.sources.tables import RETURNS
from rollbook.streaming.monitor import Monitor, TotalsMonitor
from rollbook.vocabulary import (
    BOYS,
    ENROLMENT_KEY,
    GIRLS,
    SCHOOL_CODE,
    SOCIAL_CATEGORIES,
)

_SALT_BUCKETS = 256
_BREACH_COLUMNS = {
    SCHOOL_CODE: "bigint",
    "pupils": "bigint",
    "total_tch": "int",
    "ptr_limit": "int",
    "ptr": "double",
    "new_breach": "boolean",
}


def deduplicate_returns(returns: DataFrame) -> DataFrame:
    """Deduplicate by ``return_id``, emitting each return in the first batch in which it appears.

    Streaming deduplication has no partial aggregation before the shuffle, so a heavily duplicated return would
    overload one task. To limit this skew, deduplicate on a salted key first.
    """
    salted = with_expressions(returns, _lane=f"spark_partition_id() % {_SALT_BUCKETS}")
    return (
        salted.dropDuplicates(["return_id", "_lane"])
        .drop("_lane")
        .dropDuplicates(["return_id"])
    )


class LatestReturns(Monitor):
    """Maintain the latest return and the number of distinct ``filings`` for each enrolment key.

    The state store tracks the returns seen and the latest one per key, and only updated keys are emitted.
    A withdrawn return keeps its row, with null pupil counts.
    """

    def __init__(self, returns: DataFrame, folder: str):
        count_exprs = {
            f"enr_{gender.lower()}": f"if(withdrawn, NULL, {pupils(gender)})"
            for gender in (BOYS, GIRLS)
        }
        filings = project(
            returns,
            *ENROLMENT_KEY,
            "return_id",
            stated=filing_struct({"withdrawn": "withdrawn", **count_exprs}),
        )
        grouped = deduplicate_returns(filings).groupBy(*ENROLMENT_KEY)
        super().__init__(
            grouped.agg(*aliased_columns(valid="max(stated)", filings="count(*)")),
            folder,
        )
        columns = {
            **{
                name: RETURNS.columns[name]
                for name in (*ENROLMENT_KEY, "return_id", "filed_at", "withdrawn")
            },
            **dict.fromkeys((*count_exprs, "filings"), "bigint"),
        }
        self.result = MergeOnReadTable(
            self.spark, self.path("latest"), columns, ENROLMENT_KEY
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.result.upsert(
            batch.selectExpr(*ENROLMENT_KEY, "valid.*", "filings"), version
        )


class DailyReturns(TotalsMonitor):
    """Count filings, withdrawals and filings received over 24 hours late, by UTC filing date and state.

    Each return is counted once. A school's state is the minimum across its profile rows, or null if it has none.
    """

    def __init__(self, returns: DataFrame, profile: DataFrame, folder: str):
        is_late = f"unix_micros(received_at) - unix_micros(filed_at) > {MICROS_PER_DAY}"
        filings = project(
            returns,
            "return_id",
            SCHOOL_CODE,
            "withdrawn",
            filing_day=utc_day("filed_at"),
            late=is_late,
        )
        key_schema = {"filing_day": "date", "state": "string"}
        super().__init__(
            deduplicate_returns(filings),
            folder,
            key_schema,
            ["filings", "withdrawals", "late_filings"],
        )
        self.profile = profile

    def prepare(self) -> None:
        self.states = self.pin(
            "states",
            self.profile.groupBy(SCHOOL_CODE).agg(*aliased_columns(state="min(state)")),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        aggregations = aliased_columns(
            filings="count(*)",
            withdrawals="count_if(withdrawn)",
            late_filings="count_if(late)",
        )
        school_counts = (
            batch.groupBy(SCHOOL_CODE, "filing_day").agg(*aggregations).persist()
        )
        try:
            # Materialize the cache so Spark knows its size and can broadcast a small batch instead of shuffling the lookup.
            school_counts.count()
            self.add(
                school_counts.join(
                    self.states.join(school_counts, SCHOOL_CODE, "left_semi"),
                    SCHOOL_CODE,
                    "left",
                ),
                version,
            )
        finally:
            school_counts.unpersist()


class PtrBreaches(Monitor):
    """Track schools whose pupil-teacher ratio (PTR) exceeds the legal limit after applying the returns so far.

    Each school uses the minimum limit across its profile rows and the maximum count across its teacher rows.
    ``new_breach`` flags schools whose baseline enrolment was within the limit. The state store holds one row per
    school with the latest return for each social category, so a batch does not need the school's other rows.
    """

    def __init__(
        self, returns: DataFrame, year: CensusYear, code_book: DataFrame, folder: str
    ):
        filings = with_expressions(
            filter_social_category_rows(returns),
            stated=filing_struct({"pupils": f"if(withdrawn, 0, {pupils()})"}),
        )
        latest_exprs = {
            f"valid_{item_id}": f"max(if(item_id = {item_id}, stated, NULL))"
            for item_id in SOCIAL_CATEGORIES
        }
        super().__init__(
            filings.groupBy(SCHOOL_CODE).agg(*aliased_columns(**latest_exprs)), folder
        )
        self.year = year
        self.code_book = code_book
        self.result = MergeOnReadTable(
            self.spark, self.path("breaches"), _BREACH_COLUMNS, [SCHOOL_CODE]
        )

    def prepare(self) -> None:
        profile_with_limits = with_ptr_limit(self.year.profile, self.code_book)
        limits = profile_with_limits.groupBy(SCHOOL_CODE).agg(
            *aliased_columns(ptr_limit="min(ptr_limit)")
        )
        teachers = (
            self.year.teacher.filter("total_tch > 0")
            .groupBy(SCHOOL_CODE)
            .agg(*aliased_columns(total_tch="max(total_tch)"))
        )
        baseline_exprs = {
            f"filed_{item_id}": sum_or_zero(f"if(item_id = {item_id}, pupils, 0)")
            for item_id in SOCIAL_CATEGORIES
        }
        baseline_enrolment = (
            with_expressions(
                filter_social_category_rows(self.year.enrolment), pupils=pupils()
            )
            .groupBy(SCHOOL_CODE)
            .agg(*aliased_columns(**baseline_exprs))
        )
        self.assessed = self.pin(
            "assessed",
            limits.join(teachers, SCHOOL_CODE)
            .join(baseline_enrolment, SCHOOL_CODE, "left")
            .fillna(0),
        )
        self.result.upsert(
            self._judge(self.assessed, " + ".join(baseline_exprs)).filter("breach"), 0
        )
        # An inner join lets Spark broadcast a small batch. If the static table is empty, however, Spark would
        # skip evaluating the batch, and its state would not be committed.
        self.how = "left" if self.assessed.isEmpty() else "inner"

    def apply(self, batch: DataFrame, version: int) -> None:
        restated_total_expr = " + ".join(
            f"coalesce(valid_{item_id}.pupils, filed_{item_id})"
            for item_id in SOCIAL_CATEGORIES
        )
        updates = self._judge(
            batch.join(self.assessed, SCHOOL_CODE, self.how), restated_total_expr
        )
        self.result.upsert(updates, version, delete_if="breach IS NOT TRUE")

    @staticmethod
    def _judge(schools: DataFrame, enrolment_expr: str) -> DataFrame:
        max_pupils_expr = "bigint(ptr_limit) * total_tch"
        baseline_total_expr = " + ".join(
            f"filed_{item_id}" for item_id in SOCIAL_CATEGORIES
        )
        return with_expressions(
            with_expressions(schools, pupils=enrolment_expr),
            ptr=ratio("pupils", "total_tch"),
            breach=f"pupils > {max_pupils_expr}",
            new_breach=f"{baseline_total_expr} <= {max_pupils_expr}",
        )
