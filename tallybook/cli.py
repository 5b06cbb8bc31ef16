"""Periodic balance reports over a transaction ledger."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from tallybook.functions.names import DEFAULT_PREFIX
from tallybook.functions.periods import MONTH
from tallybook.jobs.loads import IncrementalLoader
from tallybook.jobs.report_run import ReportOptions, run_landing_report, run_report
from tallybook.jobs.republish import republish_changed
from tallybook.jobs.verified_load import run_verified_report
from tallybook.jobs.withdrawals import WithdrawalManager
from tallybook.plans.catalog import discover_queries
from tallybook.session import get_job_session
from tallybook.sinks.tables import replace_table
from tallybook.sources.ledger import read_ledger

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallybook").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    report = commands.add_parser("report", help="write balance reports")
    report.set_defaults(action=_report)
    report.add_argument(
        "--input",
        required=True,
        help="a file, folder or pattern of CSV files, or a ledger table",
    )
    report.add_argument(
        "--output",
        required=True,
        help="the folder that gets one stamped folder per report",
    )
    report.add_argument("--mode", help="last, upto or all")
    report.add_argument("--freq", help="month or quarter")
    report.add_argument(
        "--range",
        help="like '2017Q1, 2017M01-2018M03, 2018M04..2018M06'; overrides mode and freq",
    )
    report.add_argument(
        "--prefix",
        "--report-gen-prefix",
        default=DEFAULT_PREFIX,
        help="the start of the folder names",
    )
    report.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to look back from (default: today)",
    )
    report.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time in the folder names (default: now)",
    )
    report.add_argument(
        "--resume",
        action="store_true",
        help="keep the reports that a run at --run-time finished",
    )
    source_group = report.add_mutually_exclusive_group()
    format_help = "csv, mixed-csv, uniform-csv, inferred-csv, table, parquet, ... (default: detect)"
    source_group.add_argument("--input-format", help=format_help)
    source_group.add_argument(
        "--marked-only",
        action="store_true",
        help="read only the CSV files that have a .done marker",
    )
    source_group.add_argument(
        "--verified-only",
        action="store_true",
        help="of those, only what their trailers prove whole",
    )

    republish = commands.add_parser(
        "republish", help="write new editions of just the reports that have changed"
    )
    republish.set_defaults(action=_run_republish)
    republish.add_argument(
        "--input",
        required=True,
        help="a file, folder or pattern of CSV files, or a ledger table",
    )
    republish.add_argument(
        "--output", required=True, help="the folder of all editions so far"
    )
    republish.add_argument("--freq", default=MONTH, help="month (default) or quarter")
    republish.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="the start of the folder names"
    )
    republish.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time in the names (default: now)",
    )
    republish.add_argument("--input-format", help="as for the command 'report'")

    load = commands.add_parser(
        "load", help="append newly marked deliveries to a ledger table"
    )
    load.set_defaults(action=_run_load)
    load.add_argument("--input", required=True, help="the landing folder")
    load.add_argument(
        "--output",
        required=True,
        help="the folder of the ledger table and its record of files",
    )

    withdraw = commands.add_parser(
        "withdraw", help="take deliveries back out of a loaded ledger table, for good"
    )
    withdraw.set_defaults(action=_run_withdraw)
    withdraw.add_argument(
        "--store", required=True, help="the --output of the command 'load'"
    )
    files_group = withdraw.add_mutually_exclusive_group(required=True)
    files_group.add_argument(
        "--files", nargs="+", help="the deliveries' paths within the landing folder"
    )
    files_group.add_argument(
        "--files-from", help="a Parquet table that has those paths as file_path"
    )

    query = commands.add_parser(
        "query", help="run a standard query on a folder of Parquet tables"
    )
    query.set_defaults(action=_run_query)
    query.add_argument("name", help="see the command 'list'")
    query.add_argument("--data", required=True, help="the folder of the tables")
    query.add_argument(
        "--output",
        required=True,
        help="the folder for the table 'result' and all else that is written",
    )
    query.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the reporting day, for queries that have one",
    )

    commands.add_parser("list", help="list the standard queries").set_defaults(
        action=_list_queries
    )
    return parser


def _report(args: argparse.Namespace) -> None:
    if args.resume and not args.run_time:
        raise ValueError("--resume needs the --run-time of the run that stopped")
    options = ReportOptions(
        args.mode,
        args.freq,
        args.range,
        args.prefix,
        args.as_of,
        args.run_time or datetime.now(),
    )
    log.info("run time %s", options.run_time.isoformat(timespec="milliseconds"))
    if args.marked_only:
        run_landing_report(
            get_job_session(), args.input, args.output, options, args.resume
        )
    elif args.verified_only:
        run_verified_report(
            get_job_session(), args.input, args.output, options, args.resume
        )
    else:
        run_report(
            get_job_session(),
            args.input,
            args.output,
            options,
            args.input_format,
            args.resume,
        )


def _run_republish(args: argparse.Namespace) -> None:
    run_time = args.run_time or datetime.now()
    log.info("run time %s", run_time.isoformat(timespec="milliseconds"))
    ledger = read_ledger(get_job_session(), args.input, args.input_format)
    republished = republish_changed(
        ledger, args.output, run_time, args.freq, args.prefix
    )
    log.info("%d reports have a new edition", republished.folders.count())


def _run_withdraw(args: argparse.Namespace) -> None:
    spark = get_job_session()
    WithdrawalManager(spark, args.store).withdraw(
        args.files or spark.read.parquet(args.files_from)
    )


def _run_load(args: argparse.Namespace) -> None:
    log.info(
        "finished load %d",
        IncrementalLoader(get_job_session(), args.input, args.output).load(),
    )


def _run_query(args: argparse.Namespace) -> None:
    query = discover_queries().get(args.name)
    if query is None:
        raise ValueError(f"there is no query {args.name!r}")
    parameters = inspect.signature(query).parameters
    if args.as_of and "as_of" not in parameters:
        raise ValueError(f"{args.name} does not depend on --as-of")
    cli_options = {"output_dir": args.output, "as_of": args.as_of}
    query_kwargs = {
        name: value
        for name, value in cli_options.items()
        if value and name in parameters
    }
    replace_table(
        query(get_job_session(), args.data, **query_kwargs), f"{args.output}/result"
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
