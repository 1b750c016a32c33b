"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from funnelscope.catalog import Job, jobs, format_job_catalog
from funnelscope.session import build_session, temporary_steps
from funnelscope.sources.database import Database

# These default to the current date, so scheduled runs don't use a job's hard-coded default date.
_RUN_DATE_PARAMS = ("anchor", "today")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"funnelscope {job_name}", dict(options.pop("conf")))
    with temporary_steps(spark):
        result = jobs()[job_name](spark, **options)
        if save_path:
            result.write.parquet(save_path)
            result = spark.read.schema(result.schema).parquet(save_path)
        if show_rows:
            result.show(show_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "funnelscope",
        description="Sales-funnel analytics on Spark.",
        epilog=format_job_catalog(),
        formatter_class=raw_formatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="see below"
    )
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, description=description, formatter_class=raw_formatter
        )
        subparser.add_argument("source", help="the warehouse folder")
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=spark_setting,
            action="append",
            default=[],
            help="override a Spark setting",
        )
    return parser


def day(text: str) -> date:
    """Parse an ISO date or the literal `today`."""
    return date.today() if text == "today" else date.fromisoformat(text)


def spark_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def database_file(path: str) -> Database:
    """Load `url` and `properties` from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.default is parameter.empty:
            arg_options = {"required": True}
        elif parameter.name in _RUN_DATE_PARAMS and parameter.default is not None:
            arg_options = {"default": date.today(), "help": "default: today"}
        else:
            arg_options = {
                "default": parameter.default,
                "help": f"default: {parameter.default}",
            }
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, **arg_options, **_get_argparse_options(type_hints[parameter.name])
        )


def _get_argparse_options(type_hint: Any) -> dict[str, Any]:
    origin = get_origin(type_hint)
    if origin is UnionType:
        return _get_argparse_options(get_args(type_hint)[0])
    if origin is Sequence:
        return {**_get_argparse_options(get_args(type_hint)[0]), "nargs": "+"}
    if origin is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    options_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": day, "metavar": "YYYY-MM-DD|today"},
        Database: {"type": database_file, "metavar": "JSON_FILE"},
    }
    return options_by_type.get(type_hint, {"type": type_hint})
