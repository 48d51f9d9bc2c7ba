"""Incremental jobs that apply late, corrected and withdrawn census returns to stored tables.

Both jobs read the census only for the initial load. Returns may then arrive across any number of runs, out of order
or duplicated, and each run writes only the changes. An interrupted run leaves the last committed version readable.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import day
from rollbook.operators.reshape import union_by_name
from rollbook.plans import returns as plans
from rollbook.plans.cleaning import filter_social_category_rows
from rollbook.plans.places import get_weighted_places
from rollbook.session import run_concurrently
from rollbook.sources import files
from rollbook.sources.census import Census
from rollbook.sources.stored import MergeOnReadTable, VersionedTable
from rollbook.sources.tables import RETURNS
from rollbook.sources.workspace import stage
from rollbook.vocabulary import DISTRICT_AREA_KEY, ENROLMENT_KEY, SCHOOL_CODE

log = logging.getLogger(__name__)

_LOCATION_COLUMNS = {
    SCHOOL_CODE: "bigint",
    **dict.fromkeys(DISTRICT_AREA_KEY, "string"),
    "copies": "bigint",
}


def merge_returns(enrolment: DataFrame, returns: DataFrame, folder: str) -> DataFrame:
    """Upsert returns into the stored enrolment table, initialised from ``enrolment``, and return the merged rows.

    The first run writes the full table to ``merged``. Later runs upsert only the restated keys into ``amendments``.
    """
    merged, amendments = _get_enrolment_tables(enrolment.sparkSession, folder)
    latest = stage(plans.get_latest_returns(returns))
    if merged.versions():
        keys = latest.selectExpr(*ENROLMENT_KEY)
        restated = (
            merged.read()
            .filter("return_id IS NOT NULL")
            .join(keys, keys.columns, "left_semi")
        )
        updates = stage(
            plans.filter_superseding_returns(
                latest, union_by_name([restated, amendments.read(among=keys)])
            )
        )
        if not updates.isEmpty():
            amendments.upsert(updates, max(amendments.versions(), default=0) + 1)
    else:
        merged.commit(
            plans.restate_enrolment(plans.to_restated_schema(enrolment), latest), 0
        )
    return read_merged_enrolment(enrolment.sparkSession, folder)


def read_merged_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current enrolment rows. Restated rows include their return's ``return_id`` and ``filed_at``."""
    merged, amendments = _get_enrolment_tables(spark, folder)
    df = (
        plans.restate_enrolment(merged.read(), amendments.read())
        if amendments.versions()
        else merged.read()
    )
    return (
        df.filter("NOT withdrawn").selectExpr(*plans.RESTATED_COLUMNS).drop("withdrawn")
    )


def refresh_cohorts(census: Census, returns: DataFrame, folder: str) -> DataFrame:
    """Incrementally refresh the cohort fact table from returns, batched by UTC month of receipt.

    The folder holds the fact aggregates (``cells``), school locations (``places``) and each key's current return and
    counts (``filings``). Each batch upserts the changed filings with their deltas, applies the deltas to the cells,
    then writes a completion marker under ``applied``. Months already applied with the same rows are skipped.
    """
    spark = returns.sparkSession
    count_exprs = plans.get_restatable_count_exprs(census)
    schema = {
        name: RETURNS.columns[name]
        for name in (*plans.SOCIAL_KEY, *plans.PRECEDENCE_COLUMNS)
    }
    schema |= {
        f"{name}{suffix}": "bigint"
        for name in count_exprs
        for suffix in ("", "_change")
    }
    filings = MergeOnReadTable(
        spark, files.child(folder, "filings"), schema, plans.SOCIAL_KEY
    )
    locations = VersionedTable(spark, files.child(folder, "places"), _LOCATION_COLUMNS)
    cells = VersionedTable(spark, files.child(folder, "cells"), plans.CELL_COLUMNS)
    if not cells.versions():
        initial_cells, *_ = run_concurrently(
            spark,
            lambda: stage(plans.build_cohort_cells(census)),
            lambda: filings.load(
                plans.build_baseline_filings(census.next.enrolment, count_exprs)
            ),
            lambda: locations.commit(
                get_weighted_places(census.base.profile, DISTRICT_AREA_KEY), 0
            ),
        )
        cells.commit(initial_cells, 0)

    def apply_pending_deltas() -> int:
        """Apply the next filings version to the cells, if there is one, and return the version both tables are at."""
        version = cells.versions()[-1]
        if version + 1 in filings.versions():
            version += 1
            cells.commit(
                plans.merge_cell_revisions(
                    cells.read(), filings.upserted(version), locations.read()
                ),
                version,
            )
        return version

    version = apply_pending_deltas()
    markers = {
        month: files.child(folder, "applied", name)
        for month, name in plans.get_monthly_batch_names(returns).items()
    }
    if pending := [
        month for month, marker in markers.items() if not files.exists(spark, marker)
    ]:
        incoming = filter_social_category_rows(returns).filter(
            f"{plans.RECEIPT_MONTH} IN ({', '.join(map(day, pending))})"
        )
        current_filings = filings.read(
            among=stage(incoming.selectExpr(*plans.SOCIAL_KEY).distinct())
        )
        revisions = stage(
            plans.compute_monthly_revisions(current_filings, incoming, count_exprs)
        )
        for month in pending:
            filings.upsert(revisions.filter(f"month = {day(month)}"), version + 1)
            version = apply_pending_deltas()
            files.touch(spark, markers[month])
            log.info("Applied the returns received in %s", f"{month:%Y-%m}")
    return cells.read().drop("rows_24")


def _get_enrolment_tables(
    spark: SparkSession, folder: str
) -> tuple[VersionedTable, MergeOnReadTable]:
    return (
        VersionedTable(spark, files.child(folder, "merged"), plans.RESTATED_COLUMNS),
        MergeOnReadTable(
            spark,
            files.child(folder, "amendments"),
            plans.RESTATED_COLUMNS,
            ENROLMENT_KEY,
        ),
    )
