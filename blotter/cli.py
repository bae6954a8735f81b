"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from blotter.catalog import JOB_REGISTRY, Job
from blotter.operators.windows import SEVEN_DAYS_DAILY, SlidingWindows
from blotter.plans.reports.hour_and_school import write_hour_and_school_report
from blotter.plans.reports.hours import query_incidents
from blotter.plans.reports.window_rates import write_backfill
from blotter.session import get_cluster_session
from blotter.sinks.text import write_json_rows
from blotter.sources.codes import CodeFileError, read_code_file
from blotter.sources.export import parse_valid_lines
from blotter.sources.text import read_lines, read_line_stream
from blotter.sources.topic import read_capture_stream
from blotter.streaming.district_report import DistrictReport, PublishedReport
from blotter.streaming.export_counts import ExportCounts
from blotter.streaming.lateness import ALLOWED_LATENESS
from blotter.streaming.live_topic import consume_topic


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid for the job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Print an error and exit with status 2 if the arguments or the code file are invalid."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (UsageError, CodeFileError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Analytics over police incident records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    export_help = "CSV export: a file, a glob or a folder"
    interval_help = (
        'time between micro-batches, like "1 minute"; without it, catch up and stop'
    )

    batch = subparsers.add_parser(
        "hour-and-school", help="count a CSV export per hour of day and at schools"
    )
    batch.add_argument("export", help=export_help)
    batch.add_argument("output", help="new folder for the two reports")
    batch.set_defaults(command=_hour_and_school)

    watch = subparsers.add_parser(
        "watch-export", help="keep the hour and school counts current as CSV files land"
    )
    watch.add_argument("folder", help="folder in which export files land")
    watch.add_argument(
        "output", help="folder for the counts; give the same one again to resume"
    )
    watch.add_argument("--interval", help=interval_help)
    watch.set_defaults(command=_watch_export)

    stream = subparsers.add_parser(
        "district-report", help="keep the sliding district report on the message stream"
    )
    stream.add_argument("code_file", help="CSV file of offense codes")
    stream.add_argument(
        "output", help="folder for the report; give the same one again to resume"
    )
    source_group = stream.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--servers", help="Kafka bootstrap servers")
    source_group.add_argument(
        "--capture", help="folder in which Parquet files of captured messages land"
    )
    stream.add_argument(
        "--topic", default="crimes", help="Kafka topic (default: %(default)s)"
    )
    stream.add_argument(
        "--max-parallel-reads",
        type=int,
        help="most tasks that read the topic at a time",
    )
    stream.add_argument(
        "--messages-per-batch",
        type=int,
        help="most messages of the topic in one micro-batch",
    )
    stream.add_argument("--interval", help=interval_help)
    stream.add_argument(
        "--window-days",
        type=int,
        default=SEVEN_DAYS_DAILY.size.days,
        help="default: %(default)s",
    )
    stream.add_argument(
        "--slide-days",
        type=int,
        default=SEVEN_DAYS_DAILY.slide.days,
        help="default: %(default)s",
    )
    stream.add_argument(
        "--lateness-days",
        type=int,
        default=ALLOWED_LATENESS.days,
        help="default: %(default)s",
    )
    stream.add_argument(
        "--strict",
        action="store_true",
        help="stop at an invalid message instead of setting it apart",
    )
    stream.add_argument(
        "--current-only",
        action="store_true",
        help="keep each window's latest lines, not every change",
    )
    stream.set_defaults(command=_district_report)

    backfill = subparsers.add_parser(
        "backfill", help="write the district report from a CSV export"
    )
    backfill.add_argument("export", help=export_help)
    backfill.add_argument("code_file", help="CSV file of offense codes")
    backfill.add_argument("output", help="new folder for the report lines")
    backfill.set_defaults(command=_backfill)

    sql = subparsers.add_parser(
        "sql",
        help="run a SQL statement over a CSV export, which it sees as PCOLLECTION",
    )
    sql.add_argument("export", help=export_help)
    sql.add_argument("statement", help="a Spark SQL query")
    sql.add_argument(
        "output", help="new folder for the result, one JSON object per row"
    )
    sql.set_defaults(command=_sql)

    run = subparsers.add_parser("run", help="run any job on a dataset folder")
    run.add_argument(
        "job",
        choices=JOB_REGISTRY,
        metavar="job",
        help="a name from the command 'jobs'",
    )
    run.add_argument("data_dir", help="folder with the Parquet tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser(
        "jobs", help="list the jobs and their parameters"
    ).set_defaults(command=_list_jobs)
    return parser


def _create_session(job_name: str) -> SparkSession:
    return get_cluster_session(f"blotter {job_name}")


def _hour_and_school(arguments: argparse.Namespace) -> None:
    write_hour_and_school_report(
        _create_session("hour-and-school"), arguments.export, arguments.output
    )


def _watch_export(arguments: argparse.Namespace) -> None:
    spark = _create_session("watch-export")
    ExportCounts(spark, arguments.output).run(
        read_line_stream(spark, arguments.folder), arguments.interval
    )


def _district_report(arguments: argparse.Namespace) -> None:
    if arguments.capture and (
        arguments.max_parallel_reads or arguments.messages_per_batch
    ):
        raise UsageError(
            "--max-parallel-reads and --messages-per-batch go with --servers"
        )
    spark = _create_session("district-report")
    report = (PublishedReport if arguments.current_only else DistrictReport)(
        read_code_file(spark, arguments.code_file),
        arguments.output,
        SlidingWindows(
            timedelta(days=arguments.window_days), timedelta(days=arguments.slide_days)
        ),
        timedelta(days=arguments.lateness_days),
        arguments.strict,
    )
    if arguments.capture:
        report.run(read_capture_stream(spark, arguments.capture), arguments.interval)
    else:
        consume_topic(
            report,
            arguments.servers,
            arguments.topic,
            max_parallel_reads=arguments.max_parallel_reads,
            messages_per_batch=arguments.messages_per_batch,
            interval=arguments.interval,
        )


def _backfill(arguments: argparse.Namespace) -> None:
    write_backfill(
        _create_session("backfill"),
        arguments.export,
        arguments.code_file,
        arguments.output,
    )


def _sql(arguments: argparse.Namespace) -> None:
    incidents_df = parse_valid_lines(
        read_lines(_create_session("sql"), arguments.export)
    )
    write_json_rows(
        query_incidents(incidents_df, arguments.statement), arguments.output
    )


def _run(arguments: argparse.Namespace) -> None:
    job = JOB_REGISTRY[arguments.job]
    job_params = dict(
        _parse_assignment(job, assignment) for assignment in arguments.set
    )
    result_df = job(_create_session(arguments.job), arguments.data_dir, **job_params)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOB_REGISTRY.items():
        defaults = ", ".join(
            f"{parameter}={default!r:.40}"
            for parameter, default in _get_default_params(job).items()
        )
        print(f"{name}({defaults})\n    {inspect.getdoc(job).splitlines()[0]}")


def _get_default_params(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_assignment(job: Job, assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, converting the value to the type of the parameter's default."""
    name, _, raw_value = assignment.partition("=")
    defaults = _get_default_params(job)
    if name not in defaults:
        raise UsageError(f"{job.__name__} has no parameter {name!r}")
    parsers = {
        int: int,
        float: float,
        date: date.fromisoformat,
        tuple: lambda value: tuple(map(int, value.split(","))),
    }
    try:
        return name, parsers.get(type(defaults[name]), str)(raw_value)
    except ValueError as error:
        raise UsageError(f"{raw_value!r} is not a value for {name}") from error
