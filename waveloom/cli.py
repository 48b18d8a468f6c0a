"""Assemble survey panels, or run a ready-made job on a study's data folder."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import SparkRuntimeException

from waveloom.errors import RequestError, WaveloomError
from waveloom.jobs.registry import discover_jobs
from waveloom.plans.assembly import assemble
from waveloom.session import build_session
from waveloom.settings import parse_spec
from waveloom.sinks.csv import write_csv
from waveloom.sources.dta import StataFormatError


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_assembly(arguments: argparse.Namespace) -> None:
    spec = parse_spec(arguments.settings.read_text(encoding="utf-8"))
    spark = build_session(arguments.master)
    result = assemble(
        spark,
        spec,
        arguments.output,
        arguments.work_folder,
        arguments.single_file,
        arguments.sort_by,
    )
    print(result.path)


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs().get(arguments.job)
    settings = dict(arguments.set)
    if job is None:
        raise RequestError(
            f"there is no job {arguments.job!r}; 'waveloom jobs' lists them"
        )
    parameters = inspect.signature(job).parameters
    valid_settings = list(parameters)[2:]
    if unknown_settings := sorted(set(settings) - set(valid_settings)):
        raise RequestError(
            f"{arguments.job} has no setting {unknown_settings[0]!r}; it has {valid_settings}"
        )
    for name, value in settings.items():
        if isinstance(parameters[name].default, tuple) and not isinstance(value, list):
            settings[name] = [value]
    result_df = job(build_session(arguments.master), arguments.data_dir, **settings)
    if arguments.save is None:
        result_df.show(truncate=40)
    elif arguments.save.endswith(".csv"):
        write_csv(result_df, arguments.save)
    else:
        result_df.write.parquet(arguments.save)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waveloom", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True)

    assemble_parser = subparsers.add_parser(
        "assemble", help="assemble a panel and export it as CSV"
    )
    assemble_parser.add_argument(
        "settings", type=Path, help="TOML file that names the sources and variables"
    )
    assemble_parser.add_argument(
        "output", help="path ending in .csv, or a folder for all_data.csv"
    )
    assemble_parser.add_argument(
        "--work-folder",
        help="keep finished sources here, so that a restart reuses them",
    )
    assemble_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one file instead of a folder of parts",
    )
    assemble_parser.add_argument(
        "--sort-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="order of the exported rows",
    )
    assemble_parser.set_defaults(command=_run_assembly)

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="text or JSON",
    )
    run_parser.add_argument(
        "--save",
        help="store the result as CSV (*.csv) or Parquet instead of showing its first rows",
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("waveloom").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        WaveloomError,
        StataFormatError,
        FileNotFoundError,
        SparkRuntimeException,
    ) as error:
        print(f"waveloom: {error}", file=sys.stderr)
        return 1
    return 0
