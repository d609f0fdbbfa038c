"""Run any job from the command line: ``python -m stayflow JOB --source DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from stayflow import maintenance
from stayflow.layers.performance import Revenue
from stayflow.plans.comparison import compare_targets
from stayflow.plans.refresh import RefreshError, UnfinishedRefreshError
from stayflow.reports import on_demand
from stayflow.session import build_session
from stayflow.sources.inputs import SourceError
from stayflow.sources.target import MissingTableError, Target

PACKAGES = (
    "plans",
    "reports",
    "pricing",
    "quality",
    "changes",
    "stays",
    "streaming",
    "sketches",
    "models",
)

# Annotation of a job's parameter -> how to read it from the command line.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "date": {"type": date.fromisoformat},
    "datetime | None": {"type": datetime.fromisoformat},
    "Revenue | None": {"choices": get_args(Revenue)},
}

log = logging.getLogger("stayflow")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``jobs`` module, by name."""
    modules = [import_module(f"stayflow.{package}.jobs") for package in PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def report(spark: SparkSession, name: str, target: Target) -> DataFrame:
    """Answer one report or widget from a target's gold tables, without any source."""
    return on_demand.answer(target, name)


def compare(spark: SparkSession, old: str, new: str) -> DataFrame:
    """List the records that differ between the stored tables of two targets."""
    return compare_targets(Target(spark, old), Target(spark, new))


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv`` and return the exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if chore := options.get("chore"):
        target = Target(
            build_session(options["master"]), options["target"], options["schema"]
        )
        for line in chore(target):
            print(line)
        return 0

    job = options.pop("job")
    output = options.pop("output")
    shown = options.pop("show")
    root = options.pop("target", None)
    schema = options.pop("schema", None)
    if schema and not root:
        parser.error("--schema needs --target")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    if root:
        options["target"] = Target(spark, root, schema)
    try:
        result = job(spark, **options)
    except (SourceError, MissingTableError, UnfinishedRefreshError) as error:
        log.error("%s", error)
        return 2
    except RefreshError as error:
        log.exception("%s; run the same command again to continue", error)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(shown, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stayflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for chore in (maintenance.compact, maintenance.superseded_folders):
        command = commands.add_parser(
            chore.__name__, help=chore.__doc__, description=chore.__doc__
        )
        command.set_defaults(chore=chore)
        command.add_argument(
            "--target", required=True, help="folder of the stored tables"
        )
        command.add_argument(
            "--schema", help="catalog schema in which they are registered"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )

    def add_job(job: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        add = command.add_argument
        add(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        add("--show", type=int, default=25, help="rows to show (default: %(default)s)")
        add("--master", help="Spark master, unless spark-submit sets it")
        return command

    add = add_job(report).add_argument
    add("name", choices=on_demand.CATALOGUE, metavar="NAME", help="one of %(choices)s")
    add("--target", required=True, help="folder of the stored tables")
    add = add_job(compare).add_argument
    add("--old", required=True, help="folder of the tables in use")
    add("--new", required=True, help="folder of the tables that would replace them")
    for job in discover_jobs().values():
        add = add_job(job).add_argument
        add(
            "--source",
            required=True,
            help="folder of the raw tables, or catalog:SCHEMA",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "target":
                add(
                    "--target",
                    help="folder of the stored tables (default: a temporary one)",
                )
                add(
                    "--schema",
                    help="also register the target's tables in this catalog schema",
                )
            elif kind := _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation):
                flag = "--" + parameter.name.replace("_", "-")
                add(
                    flag, default=parameter.default, help="default: %(default)s", **kind
                )
    return parser
