"""Anomaly rates by time and location, and correlations between anomalies and confidence."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust import tasks
from lanetrust.functions import calendar, labels
from lanetrust.operators.confidence import (
    compute_volume_p95,
    with_component_scores,
    with_confidence,
)
from lanetrust.operators.correlation import compute_pairwise_correlations
from lanetrust.operators.diagnostics import aggregate_by_utc_month
from lanetrust.operators.indicators import compute_indicator_values
from lanetrust.operators.ranking import top_n_per_group

SIGNALS = ("confidence_score", "value", "missing_rate", "anomaly_score")


def with_signals(
    detector_df: DataFrame, signals: DataFrame, *columns: str
) -> DataFrame:
    """Left join ``columns`` from ``signals`` on detector and hour; unmatched rows get nulls.

    Joining before hours are expanded into indicator values shuffles a sixth of the rows. Both sides
    grow at the same rate, so neither is broadcast, even if its compressed files are small. Both are
    repartitioned to the task count that the larger side needs.
    """
    join_keys = ["entity_id", "ts_utc"]
    selected_signals = signals.selectExpr("det_id15 AS entity_id", "ts_utc", *columns)
    join_inputs = detector_df.drop(*columns), selected_signals
    n_tasks = max(map(tasks.tasks_for, join_inputs))
    base_df, selected_signals = (
        tasks.repartition_by_keys(df, *join_keys, tasks=n_tasks) for df in join_inputs
    )
    return base_df.join(selected_signals.hint("merge"), join_keys, "left")


def score_with_signals(
    detector_hours: DataFrame, anomaly_scores: DataFrame
) -> DataFrame:
    """Score indicator values, taking freshness and anomaly components from ``anomaly_scores``."""
    hours = with_signals(
        detector_hours, anomaly_scores, "freshness_lag_h", "is_anomaly"
    )
    scored_hours = with_confidence(hours).withColumn(
        "anomaly_score", F.expr("if(is_anomaly, 0D, 1D)")
    )
    return with_component_scores(
        compute_indicator_values(scored_hours),
        compute_volume_p95(compute_indicator_values(detector_hours)),
    )


def _compute_correlations(
    signals: DataFrame, group_keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    signals_with_month = signals.withColumn(
        "first_day", F.trunc(calendar.utc_date("ts_utc"), "month")
    )
    correlations = compute_pairwise_correlations(
        signals_with_month, ["first_day", *group_keys], pairs
    )
    month = calendar.to_month_key("first_day").alias("utc_month")
    return correlations.select(month, "*").drop("first_day")


def compute_signal_correlation(signals: DataFrame) -> DataFrame:
    """Compute the signal correlation matrix per UTC month and family, using pairwise deletion."""
    return _compute_correlations(
        signals, ["kpi_family"], list(product(SIGNALS, repeat=2))
    )


def confidence_drivers(signals: DataFrame) -> DataFrame:
    """Correlate confidence with each of the other signals, per UTC month and indicator."""
    confidence, *drivers = SIGNALS
    pairs = [(confidence, driver) for driver in drivers]
    return (
        _compute_correlations(signals, ["kpi_family", "vehicle_class"], pairs)
        .drop("signal_a")
        .withColumnRenamed("signal_b", "driver")
    )


def compute_anomaly_timeline(
    hourly_df: DataFrame, bucket_duration: str = "1 day"
) -> DataFrame:
    """Count network-wide scored hours, anomalous hours and affected detectors per time bucket.

    ``bucket_duration`` is an interval such as ``6 hours``. Buckets align to 1970-01-01 00:00 UTC.
    """
    return (
        hourly_df.groupBy(F.window("ts_utc", bucket_duration), "entity_id")
        .agg(F.count("*").alias("scored"), F.count_if("is_anomaly").alias("flagged"))
        .groupBy(
            F.expr("window.start AS bucket_start"), F.expr("window.end AS bucket_end")
        )
        .agg(
            F.sum("scored").alias("scored_hours"),
            F.sum("flagged").alias("anomaly_hours"),
            F.expr("count_if(flagged > 0) AS anomalous_detectors"),
        )
    )


def compute_detector_anomaly_rates(hourly_df: DataFrame) -> DataFrame:
    """Compute each detector's fraction of anomalous hours per UTC month."""
    return aggregate_by_utc_month(
        hourly_df.withColumnRenamed("entity_id", "det_id15"),
        ["det_id15"],
        anomaly_hours=F.count_if("is_anomaly"),
        total_hours=F.count("*"),
    ).selectExpr("*", "anomaly_hours / total_hours AS anomaly_rate")


def compute_street_anomaly_rates(
    detector_rates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute monthly anomaly rates per street. Detectors with a null street form one group."""
    return (
        detector_rates.join(locations.select("det_id15", "strasse"), "det_id15")
        .groupBy("utc_month", "strasse")
        .agg(*(F.sum(name).alias(name) for name in ("anomaly_hours", "total_hours")))
        .selectExpr("*", "anomaly_hours / total_hours AS anomaly_rate")
    )


def rank_by_anomaly_rate(
    rates: DataFrame, entity_col: str, limit: int = 20
) -> DataFrame:
    """Return each month's top detectors or streets by anomaly rate, with rank and urgency tier."""
    ranked_df = top_n_per_group(
        rates.filter(F.isnotnull(entity_col)),
        ["utc_month"],
        ["anomaly_rate DESC", entity_col],
        limit,
    )
    return ranked_df.select(
        "utc_month", "rank", entity_col, "anomaly_hours", "total_hours", "anomaly_rate"
    ).withColumn("tier", labels.urgency_tier("rank"))
