"""Build the CLI from job and report function signatures, and dispatch the selected command."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from inspect import Parameter
from types import ModuleType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cabclock.cli import batch, streams
from cabclock.demand import queries as demand
from cabclock.errors import EmptyDatasetError, InvalidHourError, NotFoundError
from cabclock.estimates import queries as estimates
from cabclock.models import queries as models
from cabclock.operators import queries as operators
from cabclock.places import queries as places
from cabclock.plans import queries as plans
from cabclock.quality import queries as quality
from cabclock.results import queries as results
from cabclock.streaming import queries as streaming
from cabclock.streaming.runtime import StreamSettings

JOB_MODULES = (batch, streams)
REPORT_MODULES = (
    operators,
    results,
    plans,
    quality,
    demand,
    places,
    estimates,
    models,
    streaming,
)

EXIT_CODES = {
    AnalysisException: 1,
    InvalidHourError: 2,
    NotFoundError: 3,
    EmptyDatasetError: 4,
}

_STREAM_SETTINGS = inspect.signature(StreamSettings).parameters


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Cluster settings come from ``spark-submit``."""
    arguments = vars(build_parser().parse_args(argv))
    run = arguments.pop("run")
    output = arguments.pop("output", None)
    if "settings" in inspect.signature(run).parameters:
        settings = {name: arguments.pop(name) for name in _STREAM_SETTINGS}
        arguments["settings"] = StreamSettings(**settings)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabclock").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("cabclock").getOrCreate()
    try:
        _write_result(run(spark, **arguments), output)
    except tuple(EXIT_CODES) as error:
        print(f"cabclock: {error}", file=sys.stderr)
        return next(
            code for exc_type, code in EXIT_CODES.items() if isinstance(error, exc_type)
        )
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cabclock", description="Hour-of-day analytics for cab trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in public_functions(JOB_MODULES):
        _add_command(subparsers, job.__name__.replace("_", "-"), job)

    summary = "Run a report on a folder of Parquet tables."
    report_parser = subparsers.add_parser("report", help=summary, description=summary)
    report_subparsers = report_parser.add_subparsers(required=True, metavar="name")
    for report in public_functions(REPORT_MODULES):
        _add_command(report_subparsers, report.__name__, report)
    return parser


def public_functions(modules: Sequence[ModuleType]) -> Iterator[Callable]:
    for module in modules:
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                yield member


def _add_command(subparsers, name: str, function: Callable) -> None:
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(run=function)
    signature = inspect.signature(function)
    _session, *parameters = signature.parameters.values()
    _add_arguments(parser, parameters)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="a new Parquet folder; by default CSV is printed"
        )


def _add_arguments(
    parser: argparse.ArgumentParser, parameters: Iterable[Parameter]
) -> None:
    """Add required parameters as positional arguments and those with defaults as options."""
    for parameter in parameters:
        options = _argument_options(parameter.annotation)
        if parameter.annotation is StreamSettings:
            _add_arguments(parser, _STREAM_SETTINGS.values())
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            parser.add_argument(
                flag, default=default, help=f"default: {default}", **options
            )


def _argument_options(annotation) -> dict:
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _write_result(result: DataFrame | None, output: str | None) -> None:
    if output is not None:
        result.write.parquet(output)
    elif result is not None:
        # Fetch one partition at a time so that large results can be printed in full.
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())
