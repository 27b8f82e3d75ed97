"""Run logging: record each run as running at the start, then with its final status and steps.

Both entries are appended, so logging a run never rewrites existing entries.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.layouts import NEW, OLD, Policy
from lanetrust.operators import lineage
from lanetrust.operators.lineage import MAX_NOTE_LENGTH, RUNNING
from lanetrust.operators.manifest import FAILED, SUCCESS
from lanetrust.session import create_literal_df, union_all
from lanetrust.sources.warehouse import Warehouse
from lanetrust.steps import STEPS_SCHEMA, StepLog
from lanetrust.tables import INGESTION_RUNS, MEASURED_RUNS, RUN_FILES

_RUN_SCHEMA = "run_id string, status string, started_at timestamp, ended_at timestamp, notes string"


@dataclass
class Run:
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    status: str = RUNNING
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    ended_at: datetime | None = None
    notes: str | None = None

    def end(self, status: str, notes: str | None = None) -> None:
        """Set the final status, end time and notes. No-op if the run has already ended."""
        if self.status == RUNNING:
            self.status, self.ended_at = status, datetime.now(UTC)
            self.notes = notes and notes[:MAX_NOTE_LENGTH]


@contextmanager
def _track_runs(
    runs: Collection[Run], steps: StepLog, write_log: Callable[[], None]
) -> Iterator[None]:
    write_log()
    try:
        with steps.recording():
            yield
    except BaseException as error:
        for run in runs:
            run.end(FAILED, f"{type(error).__name__}: {error}")
        raise
    finally:
        for run in runs:
            run.end(SUCCESS)
        write_log()


@contextmanager
def ingestion_run(warehouse: Warehouse, triggered_by: str, **payload) -> Iterator[Run]:
    """Track a source file ingestion run and log it to ``INGESTION_RUNS``."""
    run, steps = Run(), StepLog()

    def write_log() -> None:
        row = (
            *astuple(run),
            triggered_by,
            json.dumps(payload | {"steps": steps.entries()}),
        )
        schema = f"{_RUN_SCHEMA}, triggered_by string, payload string"
        warehouse.append(
            INGESTION_RUNS, create_literal_df(warehouse.spark, [row], schema)
        )

    with _track_runs([run], steps, write_log):
        yield run


@contextmanager
def month_runs(
    warehouse: Warehouse,
    months: Collection[str],
    policy: Policy,
    ingestion_run_ids: Mapping[str, str] | None = None,
    *,
    job: str,
) -> Iterator[dict[str, Run]]:
    """Track one run per month in ``MEASURED_RUNS``, linked to its triggering ingestion run."""
    runs = {month: Run() for month in months}
    steps = StepLog(list(runs))
    allows_old = policy.allows(OLD)
    allows_new = policy.allows(NEW)
    derived_columns = {
        "finished_at": F.col("ended_at"),
        "source_year": F.substring("month_key", 1, 4),
        "source_month": F.substring("month_key", 6, 2),
        "source_layout": F.when(allows_old & allows_new, "mixed")
        .when(allows_old, OLD)
        .when(allows_new, NEW),
    }

    def build_entry(month: str) -> tuple:
        payload = json.dumps({"job": job, "steps": steps.entries(month)})
        return (
            *astuple(runs[month]),
            month,
            (ingestion_run_ids or {}).get(month),
            payload,
        )

    def write_log() -> None:
        schema = (
            f"{_RUN_SCHEMA}, month_key string, ingestion_run_id string, payload string"
        )
        entries = create_literal_df(warehouse.spark, map(build_entry, runs), schema)
        # There is only one row per month, so coalesce to a single output file.
        warehouse.append(
            MEASURED_RUNS, entries.withColumns(derived_columns).coalesce(1)
        )

    with _track_runs(runs.values(), steps, write_log):
        yield runs


def step_report(warehouse: Warehouse) -> DataFrame:
    """Return the ``rows`` written and elapsed ``seconds`` for each ``step`` of every logged run.

    Steps are named after their output. They run concurrently, so their durations are not additive.
    Failed runs list only their completed steps, and ingestion runs have a null ``month_key``.
    """
    month_key = F.format_string("%04d_%02d", "source_year", "source_month")
    monthly_runs = warehouse.read(MEASURED_RUNS).withColumn("month_key", month_key)
    return (
        union_all([monthly_runs, warehouse.read(INGESTION_RUNS)])
        .withColumn("told", F.from_json("payload", f"job string, {STEPS_SCHEMA}"))
        .selectExpr(
            "started_at",
            "month_key",
            "run_id",
            "told.job",
            "status",
            "inline(told.steps)",
        )
    )


def close_open_runs(warehouse: Warehouse) -> DataFrame:
    """Close ingestion runs left running by a crash and return the log with a ``closed`` flag."""
    runs = lineage.close_open_runs(
        warehouse.read(INGESTION_RUNS), warehouse.read(RUN_FILES)
    )
    warehouse.append(INGESTION_RUNS, runs.filter("closed"))
    return warehouse.read(INGESTION_RUNS).join(
        runs.select("run_id", "closed"), "run_id"
    )
