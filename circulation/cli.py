"""Command-line interface: `python -m circulation JOB ROOT [--out FOLDER] [options]`.

Every `run_*` function is a job. Its parameters become CLI options and its docstring the help text.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args, get_origin

from circulation import models, plans, streaming
from circulation.session import build_session
from circulation.sources.outputs import get_first_attempt_time
from circulation.sources.scratch import scratch_scope
from circulation.streaming.feed import continuous_run


def moment(text: str) -> datetime | None:
    """Parse an ISO date or timestamp, returning None for `now`."""
    return None if text == "now" else datetime.fromisoformat(text)


_READERS = {date: date.fromisoformat, datetime: moment}
_SHARED_HELP = {
    "out": "the folder to publish tables in, and to resume from; default: a new one",
    "as_of": "the clock, as an ISO time; default: now, or when the job first ran into --out",
    "files_per_batch": "the most input files to take into one micro-batch; default: all",
}


def find_jobs() -> dict[str, Callable]:
    """Discover all lending library jobs and return them keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return collect_jobs(*modules)


def collect_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the jobs in `modules`, keyed by function name without the `run_` prefix."""
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("run_")
    }


def build_parser(jobs: dict[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="circulation", description="Run a job of the library."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or find_jobs()).items()):
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job, every=None)
        subparser.add_argument("root", help="the folder to read from")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )
        subparser.add_argument(
            "--report", help="write the whole report here instead of showing it"
        )
        if job.__module__.startswith(streaming.__name__):
            subparser.add_argument(
                "--every", type=float, help="run again after so many seconds"
            )
    return parser


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    options = {"type": _READERS.get(arg_type, arg_type)}
    if get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        return options | {"required": True}
    help_text = _SHARED_HELP.get(parameter.name, "default: %(default)s")
    default = None if parameter.name == "as_of" else parameter.default
    return options | {"default": default, "help": help_text}


def main(
    argv: list[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    parser = build_parser(jobs)
    arguments = vars(parser.parse_args(argv))
    job, report_path, interval = (
        arguments.pop(name) for name in ("job", "report", "every")
    )
    if interval is not None and (report_path or not arguments["out"]):
        parser.error(
            "--every needs --out, where the job resumes, and cannot take --report"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("circulation").setLevel(logging.INFO)
    spark = build_session()
    if "as_of" in arguments and arguments["as_of"] is None:
        name = job.__name__.removeprefix("run_")
        arguments["as_of"] = get_first_attempt_time(spark, arguments.get("out"), name)
    with continuous_run():
        while True:
            with scratch_scope():
                report_df = job(spark, **arguments)
                if report_path:
                    report_df.write.parquet(report_path)
                else:
                    report_df.show(50, truncate=40)
            if interval is None:
                return
            time.sleep(interval)
