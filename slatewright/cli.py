"""Run any job from the command line: `python -m slatewright JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, time
from importlib import import_module

from pyspark.sql import DataFrame

from slatewright import plans, streaming
from slatewright.rules import Rules
from slatewright.season import Days
from slatewright.session import build_session
from slatewright.streaming.feeds import Feed


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job packages that take `spark` and `data_dir` first."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(job).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = job
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("slatewright")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--output", help="a new folder for the result; else a few rows print"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            parse, metavar = _infer_option_parser(param.default)
            flag = "--" + param.name.replace("_", "-")
            command.add_argument(
                flag, type=parse, metavar=metavar, default=param.default
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slatewright").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _infer_option_parser(default: object) -> tuple[Callable[[str], object], str]:
    """Infer an option's parser and metavar from the type of its default value."""
    if isinstance(default, Days):
        return _parse_days, "DAY|[FIRST]..[LAST]"
    if isinstance(default, date):
        return date.fromisoformat, "YYYY-MM-DD"
    if isinstance(default, time):
        return time.fromisoformat, "HH:MM"
    if isinstance(default, (Rules, Feed)):
        return lambda text: type(default)(**json.loads(text)), "JSON"
    return (
        (str, "TEXT")
        if default is None or isinstance(default, str)
        else (json.loads, "JSON")
    )


def _parse_days(text: str) -> Days:
    bounds = [
        date.fromisoformat(bound) if bound else None for bound in text.split("..")
    ]
    return Days(bounds[0], bounds[-1])
