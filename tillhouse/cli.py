"""Command-line interface: ``python -m tillhouse jobs | run | tables | sql``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import build_session
from tillhouse.sources.published import Publication
from tillhouse.sources.store import Snapshot
from tillhouse.streaming.runner import Pace

# Modules scanned for jobs. A job is a public function whose first parameter is `spark`.
JOB_MODULES = {
    "Loads": (
        "plans.ingest",
        "plans.build",
        "plans.refresh",
        "plans.channels",
        "plans.repairs",
    ),
    "Publishing": ("plans.publish", "plans.summary"),
    "Quality checks": ("quality.jobs",),
    "Reports": ("reports.jobs",),
    "Streams": (
        "streaming.ingest",
        "streaming.loads",
        "streaming.sales",
        "streaming.monitors",
    ),
    "Models": (
        "models.clusters",
        "models.customers",
        "models.margins",
        "models.forecast",
        "models.recommend",
    ),
}

Job = Callable[..., DataFrame]


def find_jobs(module_names: Sequence[str]) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    jobs = {}
    for module in (
        importlib.import_module(f"tillhouse.{name}") for name in module_names
    ):
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and _get_parameter_names(member)[:1] == ["spark"]
            ):
                jobs[name] = member
    return jobs


def all_jobs() -> dict[str, Job]:
    return find_jobs([module for modules in JOB_MODULES.values() for module in modules])


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if arguments.command == "jobs":
        _list_jobs()
    elif arguments.command == "run":
        job, options = _resolve_job_and_options(parser, arguments)
        _run(build_session(arguments.master), job, options, arguments)
    elif arguments.command == "tables":
        _list_tables(
            Snapshot(build_session(arguments.master), arguments.folder), arguments
        )
    else:
        _run_query(
            Snapshot(build_session(arguments.master), arguments.folder), arguments
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source", help="the folder with the input tables")
    run.add_argument(
        "--output", help="the folder that the job writes or its result is saved to"
    )
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", dest="options"
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '1 minute'"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    tables = subparsers.add_parser(
        "tables", help="print the current folders of each table"
    )
    tables.add_argument("folder")
    tables.add_argument(
        "--superseded", action="store_true", help="print the unused ones instead"
    )

    sql = subparsers.add_parser(
        "sql", help="query the current tables of a folder in Spark SQL"
    )
    sql.add_argument("folder")
    sql.add_argument("statement")
    sql.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    return parser


def _get_parameter_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def _get_output_parameter(job: Job) -> str | None:
    """Return the job's output parameter: the first ``*_dir`` after the source, or None."""
    return next(
        (name for name in _get_parameter_names(job)[2:] if name.endswith("_dir")), None
    )


def _list_jobs() -> None:
    for group, modules in JOB_MODULES.items():
        print(group)
        for name, job in find_jobs(modules).items():
            print(f"  {name:<33}{inspect.getdoc(job).splitlines()[0]}")


def _resolve_job_and_options(
    parser: argparse.ArgumentParser, arguments: argparse.Namespace
) -> tuple[Job, dict[str, Any]]:
    """Return the job and its keyword arguments, exiting on invalid input before Spark starts."""
    job = all_jobs().get(arguments.job)
    if job is None:
        parser.error(f"there is no job {arguments.job}; 'tillhouse jobs' lists them")
    options = {}
    for name, _, value in (option.partition("=") for option in arguments.options):
        try:
            options[name] = value if name.endswith("_dir") else json.loads(value)
        except ValueError:
            parser.error(f"--set {name} needs a number, true or false")
    if arguments.every:
        options["pace"] = Pace(interval=arguments.every)
    if unknown_options := sorted(set(options) - set(_get_parameter_names(job)[2:])):
        parser.error(f"{arguments.job} has no option {', '.join(unknown_options)}")
    return job, options


def _run(
    spark: SparkSession,
    job: Job,
    options: dict[str, Any],
    arguments: argparse.Namespace,
) -> None:
    if output_parameter := _get_output_parameter(job):
        result_df = job(
            spark, arguments.source, **{output_parameter: arguments.output, **options}
        )
    elif arguments.output:
        result_df = job(spark, arguments.source, **options)
        result_df = Publication(spark, arguments.output).replace(
            job.__name__, result_df
        )
    else:
        result_df = job(spark, arguments.source, **options)
    if arguments.show:
        result_df.show(arguments.show, truncate=40)


def _list_tables(snapshot: Snapshot, arguments: argparse.Namespace) -> None:
    if arguments.superseded:
        print(*snapshot.superseded_folders(), sep="\n")
        return
    for name in snapshot.names():
        print(name, *snapshot.folders(name), sep="\n  ")


def _run_query(snapshot: Snapshot, arguments: argparse.Namespace) -> None:
    for name in snapshot.names():
        snapshot.read(name).createOrReplaceTempView(name)
    snapshot.spark.sql(arguments.statement).show(arguments.show, truncate=40)
