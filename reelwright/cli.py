"""Command-line interface for listing jobs, running a job and previewing input or output tables."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from logging.handlers import WatchedFileHandler

from pyspark.sql import DataFrame, SparkSession

from reelwright.catalog.profile import describe_schema, preview
from reelwright.jobs import Job, discover_jobs
from reelwright.session import build_session
from reelwright.sources.published import publish, read_stored
from reelwright.sources.upsert_table import UpsertTable

log = logging.getLogger(__name__)

_LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_argparse_kwargs(annotation: type) -> dict:
    """Map a type annotation to argparse settings for a boolean flag, multi-value option or single-value option."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type, *_ = typing.get_args(annotation) or [annotation]
    return {
        "type": value_type,
        "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
    }


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--log-file",
        help="also append the log to this file, which may be rotated meanwhile",
    )
    common.add_argument("--rows", type=int, default=10, help="how many rows to show")
    common.add_argument(
        "--columns", nargs="+", default=[], help="which columns to show"
    )

    parser = argparse.ArgumentParser(
        prog="reelwright", description="Fetch, clean and analyse a film catalogue."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every job")
    show_parser = commands.add_parser(
        "show",
        parents=[common],
        help="print the schema and first rows of a Parquet table",
    )
    show_parser.add_argument(
        "table", help="a Parquet file or folder, or the output folder of a job"
    )

    job_parsers = commands.add_parser("run", help="run a job").add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in jobs.items():
        job_parser = job_parsers.add_parser(
            name, parents=[common], description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="publish all the returned rows there, as Parquet",
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            job_parser.add_argument(
                flag,
                default=option.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(option.annotation),
            )
    return parser


def _configure_logging(log_file: str | None) -> None:
    logging.basicConfig(format=_LOG_FORMAT)
    package_logger = logging.getLogger(__package__)
    package_logger.setLevel(logging.INFO)
    if log_file:
        handler = WatchedFileHandler(log_file, encoding="utf-8")
        handler.setFormatter(logging.Formatter(_LOG_FORMAT))
        package_logger.addHandler(handler)


def _open_table(spark: SparkSession, location: str) -> DataFrame:
    table = UpsertTable.open(spark, location)
    return table.read() if table else read_stored(spark, location)


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    if "output" in args and not args.output:
        log.warning(
            "Without --output, the tables that this job writes are removed when it ends"
        )
    df = job(
        spark,
        args.data_dir,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )
    if not args.save:
        return df
    published = publish(df, args.save)
    log.info("%d rows saved to %s", published.count, published.location)
    return published.read()


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(f"{name:28}{_get_job_summary(job)}" for name, job in jobs.items())
        )
        return

    _configure_logging(args.log_file)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    if args.command == "show":
        df = _open_table(spark, args.table)
        print(describe_schema(df))
    else:
        df = _run_job(spark, jobs[args.job], args)
    preview(df, args.columns, args.rows).show(args.rows, truncate=40)
