"""Command-line interface: one subcommand per warehouse job, plus ``report`` for all read-only queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trackledger import plans, streaming
from trackledger.functions.times import utc_now
from trackledger.plans import (
    backfill,
    extraction,
    loading,
    maintenance,
    merging,
    rechecks,
    recovery,
    rewriting,
    staging,
)
from trackledger.session import build_session
from trackledger.sources.exports import adopt, read_table, write_export
from trackledger.sources.filesystem import Folder
from trackledger.sources.landing import LandingFolder
from trackledger.sources.warehouse import Warehouse
from trackledger.streaming import files
from trackledger.tables import ALBUM_RECHECK_PAGES, TRACK_RECORDS

JOBS: dict[str, Callable[..., Any]] = {
    "create": merging.create_tables,
    "adopt": adopt,
    "export": write_export,
    "daily": extraction.run_daily,
    "extract": extraction.extract,
    "load": loading.load_files,
    "merge": merging.merge_staging,
    "catch-up": merging.load_and_merge,
    "resume": merging.resume,
    "stream": files.merge_new_files,
    "stream-to-staging": files.stage_new_files,
    "clear-staging": loading.clear_consumed,
    "upsert-latest": staging.upsert_latest,
    "assemble-lists": rechecks.assemble_track_lists,
    "follow-lists": rechecks.follow_track_lists,
    "release": recovery.release_quarantine,
    "backfill": backfill.backfill,
    "restate": rewriting.restate,
    "repair": rewriting.repair,
    "roll-back": rewriting.roll_back,
    "stop-tracking": rewriting.stop_tracking,
    "correct": maintenance.correct_untracked,
    "add-columns": maintenance.add_columns,
    "archive": maintenance.archive_versions,
    "unarchive": maintenance.unarchive_versions,
    "renumber": maintenance.renumber,
    "compact": maintenance.compact,
    "restore": Warehouse.restore,
    "obsolete": Warehouse.obsolete_folders,
}


class _Option(NamedTuple):
    """Help text and value parser for a job parameter exposed as a CLI option."""

    help: str
    read: Callable[[SparkSession, str], Any]


_OPTIONS = {
    "landing": _Option("the landing folder", LandingFolder),
    "responses": _Option(
        "an export with the service's responses", extraction.Responses.read
    ),
    "records": _Option(
        "an export with fetched records",
        lambda spark, path: read_table(spark, path, TRACK_RECORDS),
    ),
    "pages": _Option(
        "an export with album checks",
        lambda spark, path: read_table(spark, path, ALBUM_RECHECK_PAGES),
    ),
    "export": _Option("the export's folder", lambda _, text: text),
    "prefix": _Option("only files whose path starts with this", lambda _, text: text),
    "cutoff": _Option(
        "a UTC time in ISO format", lambda _, text: datetime.fromisoformat(text)
    ),
    "closed_before": _Option(
        "a UTC time in ISO format", lambda _, text: datetime.fromisoformat(text)
    ),
    "attributes": _Option(
        "names with commas between them", lambda _, text: text.split(",")
    ),
    "lenient": _Option(
        "attributes with commas between them", lambda _, text: text.split(",")
    ),
    "limits": _Option(
        "such as track_name:1024,album_name:512",
        lambda _, text: _parse_int_values(_parse_key_value_pairs(text.split(","), ":")),
    ),
    "columns": _Option(
        "such as disc_number:int,is_local:boolean",
        lambda _, text: _parse_key_value_pairs(text.split(","), ":"),
    ),
    "version": _Option("the number of an earlier state", lambda _, text: int(text)),
    "kept_states": _Option(
        "how many of the last states must stay readable", lambda _, text: int(text)
    ),
}


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return reports and dry runs by name: public functions whose first parameters are ``(spark, data_dir)``."""
    reports_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    reports_by_name[name] = function
    return reports_by_name


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "reports":
        for name, function in sorted(reports().items()):
            print(f"{name}: {_get_docstring_summary(function)}")
        return
    spark = build_session(arguments.master, _parse_key_value_pairs(arguments.conf, "="))
    handler = _run_report if arguments.command == "report" else _run_job
    handler(spark, arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackledger", description="Build and maintain the track dimension."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument("warehouse", help="the warehouse's folder")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                flag = f"--{parameter.name.replace('_', '-')}"
                is_required = parameter.default is parameter.empty
                job_parser.add_argument(
                    flag, required=is_required, help=_OPTIONS[parameter.name].help
                )
    subparsers.add_parser("reports", help="List the reports and rehearsals.")
    report_parser = subparsers.add_parser("report", help="Run a report or a rehearsal.")
    report_parser.add_argument("name", choices=sorted(reports()), metavar="NAME")
    report_parser.add_argument(
        "data_dir", help="an export or, for reports on its tables, a warehouse"
    )
    report_parser.add_argument(
        "parameters",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as moment=2024-05-01T12:00",
    )
    report_parser.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of showing its start",
    )
    return parser


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.command]
    warehouse = Warehouse(spark, arguments.warehouse)
    # Fail fast on a mistyped path, which would otherwise look like a run with no new data.
    if not warehouse.version() and job not in (merging.create_tables, adopt):
        raise SystemExit(
            f"{arguments.warehouse} is no warehouse; start one with create or adopt"
        )
    if (
        "landing" in arguments
        and job is not extraction.run_daily
        and not Folder(spark, arguments.landing).exists()
    ):
        raise SystemExit(f"there is no landing folder {arguments.landing}")
    raw_params = {
        name: text
        for name, text in vars(arguments).items()
        if name in _OPTIONS and text is not None
    }
    params = {
        name: _OPTIONS[name].read(spark, text) for name, text in raw_params.items()
    }
    if "run_time" in inspect.signature(job).parameters:
        params["run_time"] = utc_now()
    result = job(warehouse, **params)
    if isinstance(result, DataFrame):
        print(result.count())
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = reports()[arguments.name]
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(report).parameters.items())[2:]
    }
    raw_params = _parse_key_value_pairs(arguments.parameters, "=")
    if raw_params.keys() - defaults.keys():
        raise SystemExit(f"the parameters of {arguments.name} are {sorted(defaults)}")
    result_df = report(
        spark,
        arguments.data_dir,
        **{
            name: _cast_like_default(defaults[name], text)
            for name, text in raw_params.items()
        },
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _cast_like_default(default: Any, text: str) -> Any:
    """Parse ``text`` according to the type of ``default``."""
    if isinstance(default, datetime):
        return datetime.fromisoformat(text)
    return text.split(",") if isinstance(default, tuple) else type(default)(text)


def _parse_key_value_pairs(pairs: Sequence[str], separator: str) -> dict[str, str]:
    return {
        key: value for key, _, value in (pair.partition(separator) for pair in pairs)
    }


def _parse_int_values(mapping: dict[str, str]) -> dict[str, int]:
    return {key: int(value) for key, value in mapping.items()}


def _get_docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
