"""Run the jobs from a shell or a scheduler.

The exit code is 0 if all went well, 1 if a file or month failed or a rule is broken, and 3 if the
guardrail stopped a month.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lanetrust import queries, tables
from lanetrust.layouts import NEW_DETECTORS, OLD_DETECTORS
from lanetrust.months import parse_month_selection
from lanetrust.operators import audit, guardrail
from lanetrust.operators.lineage import COMPLETED, PARTIAL
from lanetrust.operators.manifest import SUCCESS
from lanetrust.plans import (
    build,
    constraints,
    correct,
    guard,
    ingest,
    late_lines,
    master,
    preflight,
    publish,
    refresh,
    runs,
    score,
    stage,
    storing,
)
from lanetrust.plans.network import Network
from lanetrust.session import build_session, intermediates
from lanetrust.settings import Settings
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.warehouse import Warehouse
from lanetrust.streaming import corrections, files
from lanetrust.streaming.runner import Feed

OK, FAILURE, STOPPED = 0, 1, 3

_MAX_DISPLAY_ROWS = 1000


@dataclass
class _Call:
    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def settings(self) -> Settings:
        return (
            Settings.from_toml(self.args.settings) if self.args.settings else Settings()
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        initial = Dataset(self.spark, self.args.inputs) if self.args.inputs else None
        return Warehouse(self.spark, self.args.warehouse, initial, self.args.database)

    @property
    def months(self) -> list[str] | None:
        return parse_month_selection(self.args.months) if self.args.months else None


def _show_report(report: DataFrame, width: int = 80) -> None:
    report.orderBy(report.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=width)


def _ingestion_exit_code(ingestion: ingest.Ingestion) -> int:
    _show_report(ingestion.decisions.groupBy("month_key", "action").count())
    return OK if ingestion.run.status == SUCCESS else FAILURE


def _refresh_exit_code(outcome: refresh.Refresh) -> int:
    _show_report(outcome.report())
    print(outcome.status)
    if outcome.status != COMPLETED:
        return FAILURE
    return (
        STOPPED if any(run.status == PARTIAL for run in outcome.runs.values()) else OK
    )


def _register(call: _Call) -> int:
    """Fingerprint the source files into the manifest, without loading their rows."""
    return _ingestion_exit_code(
        ingest.register_files(call.args.landing, call.warehouse, call.months)
    )


def _ingest(call: _Call) -> int:
    """Land the raw rows of new and changed source files."""
    landing = call.args.landing
    return _ingestion_exit_code(
        ingest.ingest_files(landing, call.warehouse, call.months, call.settings)
    )


def _stage(call: _Call) -> int:
    """Load the source files that the layout policy wants into the staging tables."""
    loads = stage.stage_months(
        call.args.landing, call.warehouse, call.months, call.settings, call.args.dry_run
    )
    _show_report(stage.staging_report(call.warehouse, loads))
    return FAILURE if any(load.status == stage.REFUSED for load in loads) else OK


def _snapshots(call: _Call) -> int:
    """Load snapshots of the detector list into the master staging table."""
    run = master.stage_snapshots(call.args.snapshots, call.warehouse, call.settings)
    print(run.notes or run.status)
    return OK if run.status == SUCCESS else FAILURE


def _guard(call: _Call) -> int:
    """Check the staged months and repair the dimensions."""
    new, old = (
        call.warehouse.read(tables.STAGED[kind])
        for kind in (NEW_DETECTORS, OLD_DETECTORS)
    )
    verdicts = guard.guard_months(call.warehouse, new, old, call.months, call.settings)
    _show_report(verdicts)
    return (
        OK if verdicts.filter(verdicts.verdict == guardrail.SKIP).isEmpty() else STOPPED
    )


def _preflight(call: _Call) -> int:
    """Show what a build would meet and replace, without writing anything."""
    months = call.months or stage.staged_months(call.warehouse)
    _show_report(
        preflight.preflight_months(call.warehouse, months, call.settings), width=200
    )
    _show_report(
        preflight.describe_stored_columns(call.warehouse, settings=call.settings)
    )
    return OK


def _build(call: _Call) -> int:
    """Build the star schema from the staging tables, without the guardrail."""
    network = Network.from_warehouse(call.warehouse, call.settings)
    build.build_months(
        call.warehouse, network, call.months or stage.staged_months(call.warehouse)
    )
    _show_report(build.star_schema_report(call.warehouse, call.settings))
    return OK


def _correct(call: _Call) -> int:
    """Merge late reading lines into the stored facts, and derive their months' indicators anew."""
    late = Dataset(call.spark, call.args.lines)
    lines = {
        kind: late.read(table)
        for kind, table in tables.READINGS.items()
        if late.has(table)
    }
    if not lines:
        raise FileNotFoundError(f"there is no readings table in {late.folder}")
    _show_report(correct.correct_months(call.warehouse, lines, call.settings).report())
    return OK


def _follow(call: _Call) -> int:
    """Apply late reading lines as a stream, so that each hour keeps the best one so far."""
    feed = Feed(call.args.lines, interval=call.args.interval)
    if feed.interval:
        every = call.args.derive_every
        corrections.follow_late_lines(
            feed, call.warehouse, call.settings, every
        ).awaitTermination()
    else:
        corrections.catch_up(feed, call.warehouse, call.settings)
    corrected = late_lines.corrected_facts(call.warehouse, call.settings)
    _show_report(corrected.groupBy("month_key", "entity_type", "change").count())
    return OK


def _derive(call: _Call) -> int:
    """Derive the values and marts of the months whose facts a stream has left ahead of them."""
    print(*correct.derive_stale(call.warehouse, call.months, call.settings), sep="\n")
    return OK


def _undo(call: _Call) -> int:
    """Take back what the followed late lines did to some months."""
    print(
        *late_lines.undo_late_lines(call.warehouse, call.months, call.settings),
        sep="\n",
    )
    return OK


def _score(call: _Call) -> int:
    """Score the stored quality features for anomalies."""
    chosen = {
        name: getattr(call.args, name)
        for name in ("name", "threshold_mode", "min_rows")
    }
    overrides = {name: value for name, value in chosen.items() if value is not None}
    settings = replace(
        call.settings, anomaly=replace(call.settings.anomaly, **overrides)
    )
    features = call.warehouse.read(tables.QA_FEATURES)
    run_id = call.args.run_id
    _show_report(
        score.score_months(
            call.warehouse, features, None, call.months, run_id, settings
        )
    )
    return OK


def _refresh(call: _Call) -> int:
    """Stage, check, build, score and publish months."""
    landing = call.args.landing
    steps = call.args.steps
    return _refresh_exit_code(
        refresh.refresh_months(
            landing, call.warehouse, call.months, steps, call.settings
        )
    )


def _rebuild(call: _Call) -> int:
    """Build, score and publish staged months without the guardrail; an empty one is withdrawn."""
    network = Network.from_warehouse(call.warehouse, call.settings)
    months = call.months or stage.staged_months(call.warehouse)
    return _refresh_exit_code(refresh.rebuild_months(call.warehouse, network, months))


def _update(call: _Call) -> int:
    """The scheduled job: ingest months, by default the last one, and refresh those that changed."""
    update = refresh.refresh_changed(
        call.args.landing, call.warehouse, call.months, call.settings
    )
    _show_report(
        ingest.ingestion_report(call.warehouse, update.ingestion.run, update.months)
    )
    code = _refresh_exit_code(update.refresh)
    return code if update.ingestion.run.status == SUCCESS else FAILURE


def _watch(call: _Call) -> int:
    """Ingest files as a stream and refresh the months that they touch."""
    if not call.args.interval:
        return _refresh_exit_code(
            files.catch_up(call.args.landing, call.warehouse, call.settings)
        )
    feed = Feed(call.args.landing, interval=call.args.interval)
    recent = call.args.recent_months
    files.watch_landing(feed, call.warehouse, call.settings, recent).awaitTermination()
    return OK


def _publish(call: _Call) -> int:
    """Bring the reporting marts up to date with the star schema."""
    publish.publish_stored(call.warehouse, call.months, call.settings)
    _show_report(publish.mart_report(publish.register_views(call.warehouse)))
    return OK


def _audit(call: _Call) -> int:
    """Count the stored rows that break a key, foreign key or check."""
    counts = audit.violations(constraints.WAREHOUSE_RULES, call.warehouse.read)
    broken = counts.filter("violations > 0").collect()
    for table, rule, n_rows, violations in sorted(broken):
        print(f"{table}: {violations} of {n_rows} rows break {rule}")
    return FAILURE if broken else OK


def _recover(call: _Call) -> int:
    """Close the ingestion runs that a hard stop left running."""
    _show_report(
        runs.close_open_runs(call.warehouse).filter("closed").drop("payload", "closed")
    )
    return OK


def _steps(call: _Call) -> int:
    """Show the rows and seconds of the logged runs' steps, the latest first."""
    steps = runs.step_report(call.warehouse)
    chosen = steps.filter(steps.month_key.isin(call.months)) if call.months else steps
    chosen.orderBy(steps.started_at.desc(), "step").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return OK


def _compact(call: _Call) -> int:
    """Fold the manifests and the run logs into their current rows."""
    print(*storing.compact_logs(call.warehouse, max_writes=1), sep="\n")
    return OK


def _list(_: _Call) -> int:
    """List the ready-made queries."""
    for name, query in sorted(queries.discover_queries().items()):
        print(f"{name:32}{query.__doc__}")
    return OK


def _query(call: _Call) -> int:
    """Run a ready-made query on a folder of input tables."""
    rows = queries.discover_queries()[call.args.name](call.spark, call.args.inputs)
    if call.args.output:
        rows.write.parquet(call.args.output)
    else:
        rows.show(truncate=40)
    return OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanetrust", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[_Call], int], *folders: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for folder in folders:
            own.add_argument(folder, help=f"the {folder} folder")
        if "warehouse" in folders:
            own.add_argument(
                "--inputs", help="a folder with master data and first dimensions"
            )
            own.add_argument(
                "--database", help="for the marts' views; default: the folder's name"
            )
        if "warehouse" in folders and run not in (_audit, _recover, _compact):
            own.add_argument("--settings", help="a TOML file")
            if run in (_watch, _follow):
                own.add_argument(
                    "--interval", help="keep watching, such as '10 minutes'"
                )
            else:
                forms = "2024_03, 2024_01..2024_06 or 2024"
                own.add_argument(
                    "--months", nargs="+", required=run is _undo, help=forms
                )
        return own

    both = ("landing", "warehouse")
    command(_register, *both)
    command(_ingest, *both)
    command(_stage, *both).add_argument(
        "--dry-run", action="store_true", help="only show the plan"
    )
    command(_snapshots, "snapshots", "warehouse")
    command(_guard, "warehouse")
    command(_preflight, "warehouse")
    command(_build, "warehouse")
    command(_correct, "lines", "warehouse")
    command(_follow, "lines", "warehouse").add_argument(
        "--derive-every",
        type=int,
        default=1,
        help="with an interval: batches to one derivation",
    )
    command(_derive, "warehouse")
    command(_undo, "warehouse")
    scoring = command(_score, "warehouse")
    scoring.add_argument(
        "--run-id", help="score this run instead of each month's latest"
    )
    scoring.add_argument("--model-name", dest="name")
    scoring.add_argument("--threshold-mode", choices=["fixed", "quantile"])
    scoring.add_argument("--min-rows", type=int)
    command(_refresh, *both).add_argument(
        "--steps", nargs="+", choices=refresh.STEPS, default=refresh.STEPS
    )
    command(_rebuild, "warehouse")
    command(_update, *both)
    command(_watch, *both).add_argument(
        "--recent-months",
        type=int,
        help="with an interval: list older months only in turn",
    )
    command(_publish, "warehouse")
    command(_audit, "warehouse")
    command(_recover, "warehouse")
    command(_steps, "warehouse")
    command(_compact, "warehouse")
    command(_list)
    querying = command(_query)
    querying.add_argument(
        "name", choices=sorted(queries.discover_queries()), metavar="name"
    )
    querying.add_argument("inputs", help="the folder of input tables")
    querying.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lanetrust").setLevel(logging.INFO)
    with intermediates():
        return args.run(_Call(args))
