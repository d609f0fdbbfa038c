"""Rebuild the layer tables from the sources and resume interrupted runs.

Every run is logged in the target's ``_runs`` folder, and every table it writes is tagged with the
run id. A retry after a failure skips exactly the tables with that id, provided the sources and
settings are unchanged; a table is tagged only once it is completely written.

Each table also records its lineage: the source versions and settings it was built from. Later runs
reuse those settings unless overridden, and readers can check that two tables are consistent.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from stayflow.layers.performance import Revenue
from stayflow.plans.tables import (
    PERFORMANCE,
    PREDICTION,
    STAGES,
    TABLES,
    LayerTable,
    RunContext,
    resolve_dependencies,
)
from stayflow.pricing.rules import PricingRules
from stayflow.session import run_concurrently
from stayflow.sources.inputs import Sources
from stayflow.sources.target import Target

# Table properties.
RUN_ID = "refresh_id"
SOURCE_VERSION_PREFIX = "source_version."
REVENUE_MODE = "revenue_mode"
PRICING_RULES = "pricing_rules"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One entry of the run log. ``status`` is ``running``, ``failed`` or ``finished``.

    ``kept`` tables were built before an interruption; ``up_to_date`` inputs needed no rebuilding.
    """

    run_id: str
    as_of: str
    inputs: dict[str, str]
    status: str = "running"
    built: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    up_to_date: list[str] = field(default_factory=list)
    rule_counts: dict[str, int] = field(default_factory=dict)
    error: str | None = None


class RefreshError(RuntimeError):
    """Raised when a refresh fails before all its tables are written."""


class UnfinishedRefreshError(LookupError):
    """Raised when the target may contain a mix of stale and refreshed tables."""


def last_run(target: Target) -> Run | None:
    """Return the latest entry in the target's run log, if any."""
    record = target.folder("_runs").last_record()
    return Run(**record) if record else None


def refresh(
    sources: Sources,
    target: Target,
    table_names: Iterable[str] = tuple(TABLES),
    as_of: datetime | None = None,
    revenue: Revenue | None = None,
    rules: PricingRules | None = None,
) -> Run:
    """Overwrite the named tables from their stored inputs, rebuilding stale inputs first.

    ``revenue`` and ``rules`` default to what the target's gold tables were last built with, or
    initially to reported revenue and the standard rules. Passing ``as_of`` rebuilds all inputs with
    that timestamp. Nothing is written if a source or one of its columns is missing.
    """
    requested = set(table_names)
    required = resolve_dependencies(requested)
    source_names = sorted(required - TABLES.keys())
    signatures = dict(
        zip(
            source_names,
            run_concurrently(sources.spark, sources.signature, source_names),
            strict=True,
        )
    )
    revenue = revenue or _read_table_properties(target, PERFORMANCE.name).get(
        REVENUE_MODE, "reported"
    )
    last_rules_json = _read_table_properties(target, PREDICTION.name).get(
        PRICING_RULES, "{}"
    )
    rules = rules or PricingRules(**json.loads(last_rules_json))
    lineage = {
        name: _lineage_properties(name, signatures, revenue, rules)
        for name in required & TABLES.keys()
    }
    run = _start_or_resume_run(
        target, {**signatures, "settings": repr((revenue, rules))}, as_of
    )
    context = RunContext(datetime.fromisoformat(run.as_of), revenue, rules)

    def build_and_write(table: LayerTable) -> None:
        input_dfs = (
            (target if name in TABLES else sources).read(name) for name in table.inputs
        )
        df = table.build(context, *input_dfs)
        properties = {**table.properties, **lineage[table.name], RUN_ID: run.run_id}
        target.write(table.name, df, table.comment, properties)
        run.built.append(table.name)
        if table.name == "silver_bookings":
            run.rule_counts.update(context.rule_counts.get)
        log.info("stored %s in %s", table.name, target.root)

    for name in sorted(lineage.keys() - requested - set(run.kept)):
        if (
            as_of is None
            and lineage[name].items() <= _read_table_properties(target, name).items()
        ):
            target.register(name)
            run.up_to_date.append(name)
    pending = required.difference(run.kept, run.up_to_date)
    try:
        for stage in STAGES:
            run_concurrently(
                target.spark,
                build_and_write,
                (table for table in stage if table.name in pending),
            )
    except Exception as error:
        _record(target, replace(run, status="failed", error=repr(error)))
        missing = [name for name in TABLES if name in pending and name not in run.built]
        raise RefreshError(
            f"the refresh failed before storing {', '.join(missing)}"
        ) from error
    return _record(target, replace(run, status="finished"))


def build_temporary_target(sources: Sources) -> Target:
    """Create a temporary target and build all seven tables in it."""
    target = Target.temporary(sources.spark)
    refresh(sources, target)
    return target


def read_refreshed(target: Target, *table_names: str) -> list[DataFrame]:
    """Read stored tables for reporting, raising if the target is only partially refreshed."""
    dfs = [target.read(name) for name in table_names]
    run = last_run(target)
    if run and run.status != "finished":
        reason = (
            "is still running or was killed" if run.status == "running" else "failed"
        )
        raise UnfinishedRefreshError(
            f"the last refresh of {target.root} {reason}; finish it"
        )
    require_same_sources(
        target, {PERFORMANCE.name, PREDICTION.name}.intersection(table_names)
    )
    return dfs


def require_same_sources(target: Target, table_names: Iterable[str]) -> None:
    """Raise if two of the stored tables were built from different versions of the same source."""
    versions = {
        (key, version)
        for name in table_names
        for key, version in _read_table_properties(target, name).items()
        if key.startswith(SOURCE_VERSION_PREFIX)
    }
    if len(versions) > len(dict(versions)):
        raise UnfinishedRefreshError(
            f"the tables in {target.root} come from different sources; refresh them together"
        )


def _lineage_properties(
    table_name: str, signatures: dict[str, str], revenue: Revenue, rules: PricingRules
) -> dict[str, str]:
    """Return the properties that record a table's source versions and settings."""
    source_names = sorted(resolve_dependencies([table_name]) - TABLES.keys())
    lineage = {SOURCE_VERSION_PREFIX + name: signatures[name] for name in source_names}
    if table_name == PERFORMANCE.name:
        lineage[REVENUE_MODE] = revenue
    if table_name == PREDICTION.name:
        lineage[PRICING_RULES] = json.dumps(asdict(rules), default=str)
    return lineage


def _read_table_properties(target: Target, table_name: str) -> dict[str, str]:
    metadata = target.find(table_name)
    return metadata.properties if metadata else {}


def _start_or_resume_run(
    target: Target, inputs: dict[str, str], as_of: datetime | None
) -> Run:
    """Resume the last run if it is unfinished and had the same inputs; otherwise start a new one."""
    run_timestamp = (as_of or datetime.now(UTC)).astimezone(UTC).isoformat()
    previous_run = last_run(target)
    if (
        previous_run is None
        or previous_run.status == "finished"
        or previous_run.inputs != inputs
        or (as_of is not None and previous_run.as_of != run_timestamp)
    ):
        return _record(target, Run(uuid4().hex, run_timestamp, inputs))
    completed = [
        name
        for name in TABLES
        if _read_table_properties(target, name).get(RUN_ID) == previous_run.run_id
    ]
    for name in completed:
        target.register(name)
    resumed_run = replace(
        previous_run,
        status="running",
        built=[],
        kept=completed,
        up_to_date=[],
        error=None,
    )
    return _record(target, resumed_run)


def _record(target: Target, run: Run) -> Run:
    target.folder("_runs").append_record(asdict(run))
    log.info("refresh %s of %s: %s", run.run_id, target.root, run.status)
    return run
