"""Incrementally update staging, daily indicators and month sizes from streamed new-layout lines.

Deduplicating to the best line per hour is order-independent and idempotent. The staging and daily
indicator streams therefore need no state beyond their stored tables, and replaying a batch after a
restart has no effect. Their tables are organized by day and detector range, and a batch rewrites
only the files that contain the affected detectors and days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanetrust import tables
from lanetrust.functions import calendar
from lanetrust.layouts import NEW_DETECTORS
from lanetrust.months import month_of
from lanetrust.operators import facts, indicators, marts, readings
from lanetrust.operators.guardrail import GuardrailThresholds
from lanetrust.plans import storing
from lanetrust.plans.network import Network
from lanetrust.session import run_concurrently, intermediates, materialize
from lanetrust.settings import Settings
from lanetrust.sources.warehouse import Warehouse
from lanetrust.streaming.runner import Feed, start
from lanetrust.tables import Table
from lanetrust.tasks import with_small_tasks

_READINGS_TABLE = tables.READINGS[NEW_DETECTORS]
_ONE_DAY = timedelta(1)
_BITMAP_WORDS_PER_MONTH = 12
"""Number of 64-bit words needed for one bit per hour of a month (up to 744 hours)."""


def _plan_upsert(
    warehouse: Warehouse, table: Table, lines: DataFrame
) -> storing.Rewrite:
    return storing.plan_rewrite(
        warehouse, table, lines, storing.collect_slices(table, lines)
    )


def _merge_lines(
    rewrite: storing.Rewrite, lines: DataFrame, settings: Settings
) -> None:
    options = {"keep_repeated_hour": settings.keep_repeated_hour, "zone": settings.zone}
    rewrite.replace_by(
        readings.deduplicate_lines(
            rewrite.rows.unionByName(lines), NEW_DETECTORS, **options
        )
    )


def upsert_staging(
    feed: Feed, warehouse: Warehouse, settings: Settings = Settings()
) -> StreamingQuery:
    """Upsert into the live lines table, keeping the best line per detector and local hour."""

    @intermediates()
    def merge_batch(batch: DataFrame, _: int) -> None:
        lines = materialize(with_small_tasks(batch))
        _merge_lines(_plan_upsert(warehouse, tables.LIVE_LINES, lines), lines, settings)

    valid_lines = feed.rows(warehouse.spark, _READINGS_TABLE).filter(
        readings.is_valid(NEW_DETECTORS)
    )
    return start(
        valid_lines.writeStream.foreachBatch(merge_batch), feed, warehouse, "staging"
    )


def _with_utc_day(lines: DataFrame, zone: str) -> DataFrame:
    """Keep lines with a valid device time, as facts require, and add the UTC timestamp and date."""
    timestamp = readings.reading_timestamp(NEW_DETECTORS, zone)
    valid_lines = lines.filter(facts.has_valid_device_time(zone)).withColumn(
        "ts_utc", timestamp
    )
    return valid_lines.withColumn("d_utc", calendar.utc_date("ts_utc"))


def _date_pruning_filter(first: date, last: date) -> Column:
    """Build a pushdown filter covering a UTC date range, so the scan skips files of other days."""
    start, end = (
        calendar.utc_midnight(f"DATE '{day}'") for day in (first, last + _ONE_DAY)
    )
    in_local_range = F.col(NEW_DETECTORS.date).between(
        first - _ONE_DAY, last + _ONE_DAY
    )
    return in_local_range | F.col("utc").between(start, end)


def _recompute_days(
    warehouse: Warehouse, detector_days: DataFrame, settings: Settings
) -> None:
    """Recompute daily KPIs from stored lines for the given ``(det_name_alt, d_utc)`` pairs."""
    if not (
        days := [
            row.d_utc for row in detector_days.select("d_utc").distinct().collect()
        ]
    ):
        return
    months = {
        month_of(day + offset * _ONE_DAY) for day in days for offset in (-1, 0, 1)
    }
    stored = warehouse.read(tables.LIVE_KPI_LINES, months).filter(
        _date_pruning_filter(min(days), max(days))
    )
    lines = _with_utc_day(stored, settings.zone).join(
        detector_days, detector_days.columns, "semi"
    )
    values = Network(lambda _: lines, warehouse.read, settings).rated_values(
        [NEW_DETECTORS]
    )
    daily_kpis = marts.build_kpi_daily(
        values, indicators.build_kpi_definitions(warehouse.spark, settings.catalog)
    )

    table = tables.LIVE_KPI_DAILY
    slices = [(month_of(day), str(day)) for day in days]
    month_column = {"utc_month": calendar.to_month_key("d_utc")}
    stale_keys = facts.with_entity_id(
        detector_days, NEW_DETECTORS, warehouse.read(tables.DIM_DETECTOR)
    )
    recomputed, rewrite = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            with_small_tasks(table.conform(daily_kpis.withColumns(month_column)))
        ),
        lambda: storing.plan_rewrite(
            warehouse, table, stale_keys.withColumns(month_column), slices
        ),
    )
    unchanged = rewrite.rows.join(stale_keys, ["entity_id", "d_utc"], "anti")
    rewrite.replace_by(unchanged.unionByName(recomputed))


def update_daily_indicators(
    feed: Feed, warehouse: Warehouse, settings: Settings = Settings()
) -> StreamingQuery:
    """Incrementally update the live daily indicators.

    A higher-ranked line can move a reading to any other hour of its month. Each batch therefore
    recomputes, per detector, the UTC days of both its own lines and the stored lines that share
    their deduplication key.
    """

    @intermediates()
    def process_batch(batch: DataFrame, _: int) -> None:
        lines = materialize(with_small_tasks(batch))
        with warehouse.together() as txn:
            rewrite = _plan_upsert(txn, tables.LIVE_KPI_LINES, lines)
            keys = lines.select(*NEW_DETECTORS.slot).distinct()
            candidates = rewrite.rows.join(keys, keys.columns, "semi").unionByName(
                lines
            )
            affected = _with_utc_day(candidates, settings.zone).select(
                "det_name_alt", "d_utc"
            )
            _, detector_days = run_concurrently(
                txn.spark,
                lambda: _merge_lines(rewrite, lines, settings),
                lambda: materialize(with_small_tasks(affected.distinct())),
            )
            _recompute_days(txn, detector_days, settings)

    is_eligible = readings.is_valid(NEW_DETECTORS) & settings.fact_policy.allows(
        NEW_DETECTORS.layout
    )
    lines = feed.rows(warehouse.spark, _READINGS_TABLE).filter(is_eligible)
    return start(
        lines.writeStream.foreachBatch(process_batch),
        feed,
        warehouse,
        "daily_indicators",
    )


def track_month_sizes(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Count lines and distinct hours per month and detector; ``month_sizes`` reads the result.

    The state for each detector name and month is a few counters and an hourly bitmap, so its size
    is constant regardless of input volume.
    """
    is_valid = readings.is_valid(NEW_DETECTORS)
    hour_of_month = (F.dayofmonth(NEW_DETECTORS.date) - 1) * 24 + F.col(
        NEW_DETECTORS.hour
    )
    bit_count_exprs = (
        f"bit_count(bit_or(if(slot DIV 64 = {word}, shiftleft(1L, slot % 64), 0L)))"
        for word in range(_BITMAP_WORDS_PER_MONTH)
    )
    counts = (
        feed.rows(warehouse.spark, _READINGS_TABLE)
        .withColumn("slot", F.when(is_valid, hour_of_month))
        .groupBy(*tables.LIVE_NAME_COUNTS.key)
        .agg(
            F.expr("count(*) AS n_received"),
            F.expr("count_if(slot IS NULL) AS n_invalid"),
            F.expr(f"{' + '.join(bit_count_exprs)} AS n_hours"),
            F.expr("max(ingested_at) AS last_ingested_at"),
        )
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: storing.upsert(warehouse, tables.LIVE_NAME_COUNTS, updates)
    )
    return start(writer, feed, warehouse, "month_sizes")


def month_sizes(
    warehouse: Warehouse, thresholds: GuardrailThresholds = GuardrailThresholds()
) -> DataFrame:
    """Return the running counts per month and whether they meet the processing thresholds."""
    return (
        warehouse.read(tables.LIVE_NAME_COUNTS)
        .groupBy("month_key")
        .agg(
            F.sum("n_received").alias("n_received"),
            F.sum("n_invalid").alias("n_invalid"),
            F.sum("n_hours").alias("n_rows"),
            F.expr("count_if(n_hours > 0) AS n_names"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        )
        .withColumn("large_enough", thresholds.large_enough())
    )
