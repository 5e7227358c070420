"""Command line: ``python -m cratehouse JOB SOURCE [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cratehouse import streaming
from cratehouse.plans import (
    analytics,
    intake,
    models,
    quality,
    reports,
    upkeep,
    warehouse,
)
from cratehouse.plans.upkeep.ids import IdRange
from cratehouse.session import build_session
from cratehouse.sources.codes import extract_codes
from cratehouse.sources.database import OrderDatabase, extract_tables
from cratehouse.streaming.runner import TriggerConfig

Jobs = Mapping[str, Callable[..., DataFrame]]

JOB_PACKAGES = (
    intake,
    warehouse,
    reports,
    upkeep,
    quality,
    analytics,
    models,
    streaming,
)
JOBS: Jobs = {
    "extract_tables": extract_tables,
    "extract_codes": extract_codes,
    **{
        name: getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    },
}


def optional_day(text: str) -> date | None:
    """Parse an ISO date, or return None for ``none``."""
    return None if text == "none" else date.fromisoformat(text)


def comma_list(text: str) -> list[str]:
    return text.split(",")


def named_ranges(text: str) -> dict[str, IdRange]:
    """Parse named id ranges such as ``one=7,some=1..200,rest=201..``."""
    ranges = {}
    for entry in comma_list(text):
        name, ids = entry.split("=")
        low, high = ids.split("..") if ".." in ids else (int(ids), int(ids))
        ranges[name] = IdRange(
            *(None if bound == "" else int(bound) for bound in (low, high))
        )
    return ranges


def database_file(path: str) -> OrderDatabase:
    """Load ``OrderDatabase`` settings from a JSON file, keeping passwords off the command line."""
    return OrderDatabase(**json.loads(Path(path).read_text(encoding="utf-8")))


_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: optional_day,
    Sequence[str]: comma_list,
    Mapping[str, IdRange]: named_ranges,
    OrderDatabase: database_file,
}


class _PacingAction(argparse.Action):
    def __call__(self, parser, namespace, value, option_string=None):
        namespace.pacing = replace(
            getattr(namespace, "pacing", TriggerConfig()), **{self.dest: value}
        )


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        parse = _PARSERS.get(parameter.annotation, str)
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation is TriggerConfig:
            subparser.add_argument("--files-per-batch", type=int, action=_PacingAction)
            subparser.add_argument("--poll-seconds", type=float, action=_PacingAction)
        elif parameter.default is not parameter.empty:
            subparser.add_argument(
                flag, type=parse, help=f"default: {parameter.default}"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(flag, type=parse, required=True)
        else:
            subparser.add_argument(parameter.name, type=parse)
    subparser.add_argument(
        "--save", help="new folder for the result as Parquet; else it is shown"
    )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cratehouse", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save", None)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)
