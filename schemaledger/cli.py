"""Command-line interface with one subcommand per named query and streaming job."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from types import NoneType, UnionType
from typing import get_args, get_origin

from schemaledger import plans
from schemaledger.session import build_session
from schemaledger.sources.fleet import InputError
from schemaledger.streaming import reports, trace

STREAM_JOBS = [
    trace.ChangeSetStream,
    trace.AuditFeedStream,
    trace.DropAlertStream,
    trace.SessionStream,
    trace.TransactionStream,
    reports.SourceStateStream,
    reports.RunLogStream,
    reports.FailureAlertStream,
]
_OPTION_HELP = {
    "data_dir": "the folder that holds the input",
    "out": "the folder for the job's tables",
    "since": "the checkpoint; only later events count",
    "now": "the clock, by default the current time",
    "initial": "ignore the checkpoint and capture every object",
    "db_ids": "only these databases",
    "moment": "the past time to reconstruct",
    "cut": "learn from what came before this time, and predict what follows",
    "poll_date": "redo only the poll at the start of this date",
    "newline": "the line break of generated text, by default %(default)r",
    "terms": "the texts to look for, in any case",
    "top": "objects per database, by default %(default)s",
    "page_events": "events per page, by default %(default)s",
    "clusters": "the number of groups, by default %(default)s",
    "min_drops": "drops in an hour that raise an alert, by default %(default)s",
    "rollover_dir": "the folder in which rollover files arrive",
    "name": "the pattern of the files' names, without extension, by default %(default)s",
    "names": "the sources, as spelled in the settings",
}


def get_named_queries() -> dict[str, Callable]:
    """Return the public functions of the `schemaledger.plans` subpackages, keyed by name."""
    subpackages = (
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand's options from its query or job signature."""
    parser = argparse.ArgumentParser(prog="schemaledger")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in get_named_queries().items():
        subparser = _add_subcommand(subparsers, name, function)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    for job in STREAM_JOBS:
        subparser = _add_subcommand(subparsers, f"stream_{job.name}", job)
        subparser.add_argument(
            "--inbox", required=True, help="the folder in which files arrive"
        )
        subparser.add_argument(
            "--interval", help='keep running, and look this often: "1 minute"'
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="by default all that are new"
        )
    return parser


def _add_subcommand(subparsers, name: str, target: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(target)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(target=target)
    for parameter in list(inspect.signature(target).parameters.values())[1:]:
        help_text = _OPTION_HELP.get(parameter.name)
        if parameter.default is parameter.empty:
            is_list = get_origin(parameter.annotation) is list
            subparser.add_argument(
                parameter.name, help=help_text, nargs="+" if is_list else None
            )
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, help=help_text, **_get_option_kwargs(parameter)
            )
    return subparser


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` keyword arguments for a parameter.

    `now` defaults to the current time. Other dates and times are required unless they default to None.
    """
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if parameter.name == "now":
        return {"type": datetime.fromisoformat, "default": datetime.now()}
    if param_type in (date, datetime):
        return {
            "type": param_type.fromisoformat,
            "required": parameter.default is not None,
        }
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is list:
        return {"nargs": "+", "type": get_args(param_type)[0]}
    return {"type": param_type, "default": parameter.default}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, and save its result or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    target = options.pop("target")
    save_path = options.pop("save", None)
    spark = build_session()
    try:
        if target in STREAM_JOBS:
            stream_options = {
                name: options.pop(name)
                for name in ("inbox", "interval", "files_per_batch")
            }
            job = target(spark, **options)
            job.start(**stream_options).awaitTermination()
            result = job.read()
        else:
            result = target(spark, **options)
    except InputError as error:
        raise SystemExit(f"schemaledger: {error}") from error
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
