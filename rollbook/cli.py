"""Command-line interface. See ``python -m rollbook --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import dashboard
from rollbook.jobs.exports import run_exports
from rollbook.jobs.report import run_report
from rollbook.jobs.revisions import REVISIONS_TABLE, compare_releases
from rollbook.queries import catalog
from rollbook.session import build_session
from rollbook.sources.exports import read_csv, write_csv
from rollbook.sources.tables import STATE_ANEMIA, read_table
from rollbook.sources.workspace import materialize_table

log = logging.getLogger("rollbook")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in catalog().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.run(build_session(f"rollbook {arguments.command}"), arguments)
    except Exception:
        log.exception("The command %s failed", arguments.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="School census analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    export = subparsers.add_parser(
        "export", help="turn two census years into the three CSV exports"
    )
    export.add_argument(
        "--base-year", required=True, help="folder with the 2023-24 tables"
    )
    export.add_argument(
        "--next-year", required=True, help="folder with the 2024-25 tables"
    )
    export.add_argument(
        "--state-rates",
        required=True,
        help="child anemia rate per state, as Parquet or .csv",
    )
    export.add_argument("--out", required=True, help="folder for the exports")
    export.set_defaults(run=_run_export_command)

    report = subparsers.add_parser(
        "report", help="turn the exports into the policy tables and headline figures"
    )
    report.add_argument(
        "--exports", required=True, help="folder with the three exports"
    )
    report.add_argument("--out", required=True, help="folder for the report's tables")
    report.set_defaults(run=_run_report_command)

    select = subparsers.add_parser(
        "select", help="answer a dashboard selection from the exports"
    )
    select.add_argument("--exports", required=True, help="folder with the exports")
    select.add_argument("--by", nargs="*", default=[], help="columns to group by")
    select.add_argument(
        "--filters",
        type=json.loads,
        default={},
        help="the allowed values per column, as JSON",
    )
    select.add_argument(
        "--out",
        help="folder to write the answer into, in place of showing its first rows",
    )
    select.set_defaults(run=_run_select_command, name="selection", format="csv")

    model = subparsers.add_parser(
        "model", help="store the exports as the dashboard's star schema"
    )
    model.add_argument("--exports", required=True, help="folder with the three exports")
    model.add_argument("--out", required=True, help="folder for the model's tables")
    model.set_defaults(run=_run_model_command)

    compare = subparsers.add_parser(
        "compare",
        help="list the counts that differ between two releases of the exports",
    )
    compare.add_argument("--old", required=True, help="folder with the earlier release")
    compare.add_argument("--new", required=True, help="folder with the later release")
    compare.add_argument(
        "--out",
        help="folder to write the list into, in place of showing its first rows",
    )
    compare.set_defaults(run=_run_compare_command, name=REVISIONS_TABLE, format="csv")

    query = subparsers.add_parser(
        "run", help="run a query, maintenance job or stream by name"
    )
    query.add_argument(
        "name", choices=catalog(), metavar="name", help="see the command list"
    )
    query.add_argument("--data", required=True, help="folder with both years' tables")
    query.add_argument(
        "--tables",
        help="folder for the tables that it writes or maintains; reuse it to resume",
    )
    query.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="the query's further parameters, as JSON",
    )
    query.add_argument(
        "--out",
        help="folder to write the result into, in place of showing its first rows",
    )
    query.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="format of the result",
    )
    query.set_defaults(run=_run_query_command)

    subparsers.add_parser("list", help="list what can be run by name")
    return parser


def _run_export_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    rates = _read_state_rates(spark, arguments.state_rates)
    run_exports(
        spark, arguments.base_year, arguments.next_year, rates, arguments.out
    ).show(truncate=False)


def _read_state_rates(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return read_csv(spark, path, STATE_ANEMIA.columns)
    return read_table(spark, path, STATE_ANEMIA)


def _run_report_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_report(spark, arguments.exports, arguments.out).show(truncate=False)


def _run_select_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(
        dashboard.select(spark, arguments.exports, arguments.by, arguments.filters),
        arguments,
    )


def _run_model_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    dashboard.publish_star_schema(spark, arguments.exports, arguments.out).show(
        truncate=False
    )


def _run_compare_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(compare_releases(spark, arguments.old, arguments.new), arguments)


def _run_query_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = catalog()[arguments.name]
    if arguments.tables and "out_dir" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{arguments.name} keeps no tables; use --out to write its result"
        )
    output_kwargs = {"out_dir": arguments.tables} if arguments.tables else {}
    _output_result(
        query(spark, arguments.data, **output_kwargs, **arguments.options), arguments
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if not arguments.out:
        result.show(truncate=False)
    elif arguments.format == "csv":
        write_csv(result, arguments.out, arguments.name)
    else:
        materialize_table(result, arguments.out, arguments.name)
