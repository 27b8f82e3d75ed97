"""Raise anomaly alerts from a stream of quality features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanetrust.functions import calendar
from lanetrust.operators import anomaly, timeline
from lanetrust.plans import storing
from lanetrust.session import materialize
from lanetrust.settings import Settings
from lanetrust.sources.warehouse import Warehouse
from lanetrust.streaming.runner import Feed, start
from lanetrust.tables import ANOMALY_ALERTS, QA_HISTORY


def _with_previous_month(features: DataFrame, zone: str) -> DataFrame:
    with_day = features.withColumn("day", calendar.local_date("ts_utc", zone))
    return with_day.withColumn(
        "month_key", calendar.to_month_key("add_months(day, -1)")
    )


def _detect_alerts(
    features: DataFrame, lookups: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    with_baselines = anomaly.with_precomputed_baselines(
        features, lookups, settings.zone
    )
    scored = anomaly.with_anomaly_score(
        anomaly.with_zscores(with_baselines, settings.anomaly)
    )
    anomalies = scored.filter(F.col("anomaly_score") >= settings.anomaly.threshold)
    return ANOMALY_ALERTS.conform(
        anomalies.withColumnRenamed("month_key", "baseline_month")
    )


def alerts(
    features: DataFrame, baselines: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return rows that are anomalous relative to the previous month's baselines.

    A month's own baselines are not available until it ends. Each row is scored independently.
    """
    with_baseline_month = _with_previous_month(features, settings.zone)
    return _detect_alerts(
        with_baseline_month, anomaly.build_baseline_lookups(baselines), settings
    )


def raise_alerts(
    feed: Feed,
    warehouse: Warehouse,
    baselines: DataFrame,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Append the feed's ``alerts`` to a table exactly once, even if a batch is replayed.

    Baseline lookups are materialized once and partitioned by month, so a batch reads only the
    months it needs.
    """
    lookups = {
        level: materialize(lookup, "month_key")
        for level, lookup in anomaly.build_baseline_lookups(
            materialize(baselines)
        ).items()
    }

    def process_batch(batch: DataFrame, _: int) -> None:
        with_baseline_month = _with_previous_month(batch, settings.zone)
        month_filter = F.col("month_key").isin(
            timeline.collect_month_keys(with_baseline_month)
        )
        pruned_lookups = {
            level: lookup.filter(month_filter) for level, lookup in lookups.items()
        }
        batch_alerts = _detect_alerts(
            with_baseline_month, pruned_lookups, settings
        ).distinct()
        storing.insert_new(warehouse, ANOMALY_ALERTS, batch_alerts)

    features = feed.rows(warehouse.spark, QA_HISTORY)
    return start(
        features.writeStream.foreachBatch(process_batch), feed, warehouse, "alerts"
    )


def read_alerts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(ANOMALY_ALERTS)
