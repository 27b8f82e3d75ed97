"""Queries that incorporate stored quality features and anomaly scores into confidence scoring."""

from pyspark.sql import DataFrame, SparkSession

from lanetrust.operators import (
    confidence,
    facts,
    indicators,
    marts,
    signals,
    traffic_models,
)
from lanetrust.operators.anomaly import FEATURES
from lanetrust.plans.network import DETECTOR_KINDS, Network
from lanetrust.queries.anomalies import ANOMALY_INPUT_SQL, ANOMALY_SCORES_SQL
from lanetrust.queries.facts import DETECTOR_HOURS_SQL
from lanetrust.queries.indicators import CONFIDENCE_SCORES_SQL, KPI_HOURLY_MART_SQL
from lanetrust.session import materialize
from lanetrust.tables import KPI_HOURLY_MART
from lanetrust.tasks import repartition_by_keys, materialize_in_small_tasks

_VALUE_KEY = ("kpi_id", "entity_id", "ts_utc")


def confidence_from_stored_qa(spark: SparkSession, folder: str) -> DataFrame:
    """Score detector-hour confidence from stored features, including duplicates and lateness."""
    network = Network.from_folder(spark, folder)
    features_df = signals.with_signals(
        network.hours(DETECTOR_KINDS), network.latest_features(), "run_id", *FEATURES
    )
    return confidence.with_confidence(features_df).selectExpr(
        "entity_id AS det_id15",
        "ts_utc",
        "month_key",
        "run_id IS NOT NULL AS has_features",
        "confidence_score",
        "freshness_score",
        "confidence_label",
    )


CONFIDENCE_FROM_STORED_QA_SQL = f"""
SELECT det_id15, ts_utc, month_key, run_id IS NOT NULL AS has_features,
    least(greatest(1 - coalesce(missing_rate, 0) - coalesce(duplicate_rate, 0) - lateness, 0), 1)
        ::DECIMAL(12,6) AS confidence_score,
    least(1 - lateness, 1)::DECIMAL(12,6) AS freshness_score,
    CASE WHEN confidence_score >= 0.85 THEN 'high'
         WHEN confidence_score >= 0.60 THEN 'medium' ELSE 'low' END AS confidence_label
FROM (
    SELECT *, 0.02 * least(coalesce(freshness_lag_h, 0), 10) AS lateness
    FROM ({DETECTOR_HOURS_SQL}) LEFT JOIN ({ANOMALY_INPUT_SQL}) USING (det_id15, ts_utc, month_key)
)
"""


def _compute_hours_and_scores(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return detector-hours and their anomaly scores, scanning the readings only once."""
    network = Network.from_folder(spark, folder)
    hours_df = materialize_in_small_tasks(
        network.hours(DETECTOR_KINDS).drop(*facts.SOURCE_QUALITY)
    )
    return hours_df, network.anomaly_scores(hours_df)


def weighted_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Score detector indicators on anomalies, nulls, freshness, volume and constant drift."""
    scored_df = signals.score_with_signals(*_compute_hours_and_scores(spark, folder))
    weighted_df = confidence.with_weighted_confidence(scored_df)
    return weighted_df.select(*_VALUE_KEY, "weighted_score", "weighted_label")


WEIGHTED_CONFIDENCE_SQL = f"""
SELECT kpi_id, entity_id, ts_utc,
    round((1 - 0.35 * coalesce(is_anomaly, false)::INT - 0.25 * (1 - drift_score)
        - 0.15 * (1 - null_score) - 0.15 * (1 - stored.freshness_score)
        - 0.10 * (1 - volume_score))::DECIMAL(18,13), 6)::DOUBLE AS weighted_score,
    CASE WHEN weighted_score >= 0.85 THEN 'high'
         WHEN weighted_score >= 0.70 THEN 'medium' ELSE 'low' END AS weighted_label
FROM (SELECT *, entity_id AS det_id15 FROM ({CONFIDENCE_SCORES_SQL}) WHERE entity_type = 'detector')
JOIN ({CONFIDENCE_FROM_STORED_QA_SQL}) AS stored USING (det_id15, ts_utc)
LEFT JOIN ({ANOMALY_SCORES_SQL}) USING (det_id15, ts_utc)
"""


def weighted_confidence_with_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``weighted_confidence`` with drift estimated from the counts, not held constant."""
    hours_df, scores_df = _compute_hours_and_scores(spark, folder)
    drift_df = materialize(
        traffic_models.daily_drift(repartition_by_keys(hours_df, "entity_id"))
    )
    enriched_df = traffic_models.with_drift_score(hours_df, drift_df)
    weighted_df = confidence.with_weighted_confidence(
        signals.score_with_signals(enriched_df, scores_df)
    )
    return weighted_df.select(
        *_VALUE_KEY, "drift_score", "weighted_score", "weighted_label"
    )


def quality_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return every hourly detector indicator with its stored missing rate and anomaly result."""
    hours_df, scores_df = _compute_hours_and_scores(spark, folder)
    signal_cols = ("missing_rate", "anomaly_score", "is_anomaly", "top_driver")
    scored_df = signals.with_signals(
        confidence.with_confidence(hours_df), scores_df, *signal_cols
    )
    values_df = marts.with_kpi_names(
        indicators.compute_indicator_values(scored_df),
        indicators.build_kpi_definitions(spark),
    )
    return KPI_HOURLY_MART.conform(
        values_df,
        *_VALUE_KEY,
        "kpi_family",
        "vehicle_class",
        "value",
        "confidence_score",
        *signal_cols,
    )


QUALITY_SIGNALS_SQL = f"""
SELECT kpi_id, entity_id, ts_utc, kpi_family, vehicle_class, value, confidence_score, missing_rate,
    scores.anomaly_score, is_anomaly, top_driver
FROM (SELECT *, entity_id AS det_id15 FROM ({KPI_HOURLY_MART_SQL}) WHERE entity_type = 'detector')
LEFT JOIN ({ANOMALY_INPUT_SQL}) USING (det_id15, ts_utc)
LEFT JOIN ({ANOMALY_SCORES_SQL}) AS scores USING (det_id15, ts_utc)
"""
SIGNAL_PAIRS_SQL = f"""
SELECT *, unnest(names) AS signal_b, unnest(numbers) AS b FROM (
    SELECT *, unnest(names) AS signal_a, unnest(numbers) AS a FROM (
        SELECT strftime(timezone('UTC', ts_utc), '%Y_%m') AS utc_month, kpi_family, vehicle_class,
            ['confidence_score', 'value', 'missing_rate', 'anomaly_score'] AS names,
            [confidence_score, value, missing_rate, anomaly_score] AS numbers
        FROM ({QUALITY_SIGNALS_SQL})))
"""
CORRELATION_SQL = """
count(a + b) AS n_pairs,
CASE WHEN count(DISTINCT a) FILTER (b IS NOT NULL) > 1
    AND count(DISTINCT b) FILTER (a IS NOT NULL) > 1 THEN corr(a, b) END AS correlation
"""


def signal_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate confidence, value, missing rate and anomaly score per month and KPI family."""
    return signals.compute_signal_correlation(quality_signals(spark, folder))


SIGNAL_CORRELATION_SQL = f"""
SELECT utc_month, kpi_family, signal_a, signal_b, {CORRELATION_SQL}
FROM ({SIGNAL_PAIRS_SQL}) GROUP BY ALL
"""


def confidence_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate missing rate, anomaly score and value with confidence, per indicator."""
    return signals.confidence_drivers(quality_signals(spark, folder))


CONFIDENCE_DRIVERS_SQL = f"""
SELECT utc_month, kpi_family, vehicle_class, signal_b AS driver, {CORRELATION_SQL}
FROM ({SIGNAL_PAIRS_SQL}) WHERE signal_a = 'confidence_score' AND signal_b <> signal_a GROUP BY ALL
"""
