"""Detector maintenance queries: outages, flow mismatches, late corrections and drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanetrust import tasks
from lanetrust.functions import calendar
from lanetrust.operators import confidence, maintenance, readings, traffic_models
from lanetrust.plans.network import CROSS_SECTION_KINDS, DETECTOR_KINDS, Network
from lanetrust.queries.facts import (
    FACT_DETECTOR_HOURLY_SQL,
    FACT_MQ_HOURLY_SQL,
    PUNCTUAL_FACTS_SQL,
    QA_FEATURES_HOURLY_SQL,
)
from lanetrust.queries.indicators import LABEL_OF_MEAN_SQL
from lanetrust.tables import DIM_DETECTOR


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of consecutive low-confidence hours for each detector."""
    hourly_df = Network.from_folder(spark, folder).hours(DETECTOR_KINDS)
    return maintenance.find_outage_episodes(confidence.with_confidence(hourly_df))


OUTAGE_EPISODES_SQL = f"""
WITH low AS (
    SELECT *, lag(ts_utc) OVER (PARTITION BY det_id15 ORDER BY ts_utc) AS earlier
    FROM ({QA_FEATURES_HOURLY_SQL}) WHERE missing_rate > 0.5
)
SELECT det_id15, start_utc, max(ts_utc) AS end_utc, count(*) AS n_hours,
    count(*) FILTER (missing_rate = 1) AS blind_hours
FROM (
    SELECT *, max(CASE WHEN earlier + to_hours(1) IS DISTINCT FROM ts_utc THEN ts_utc END)
        OVER (PARTITION BY det_id15 ORDER BY ts_utc) AS start_utc
    FROM low
) GROUP BY ALL
"""


def cross_section_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each cross-section's reported flow with the total from its lane detectors."""
    network = Network.from_folder(spark, folder)
    return maintenance.reconcile_cross_sections(
        network.hours(CROSS_SECTION_KINDS),
        network.hours(DETECTOR_KINDS),
        network.read(DIM_DETECTOR),
    )


CROSS_SECTION_RECONCILIATION_SQL = f"""
WITH hours AS (
    SELECT mq_id15, own.month_key, ts_utc, own.flow_q, count(det_id15) AS n_lanes,
        sum(lane.flow_q) AS lane_sum,
        own.flow_q IS NOT NULL AND n_lanes > 0 AND count(lane.flow_q) = n_lanes AS comparable
    FROM ({FACT_MQ_HOURLY_SQL}) AS own LEFT JOIN dim_detector USING (mq_id15)
    LEFT JOIN ({FACT_DETECTOR_HOURLY_SQL}) AS lane USING (det_id15, ts_utc, vehicle_class_id)
    WHERE vehicle_class_id = 1 GROUP BY mq_id15, own.month_key, ts_utc, own.flow_q
)
SELECT mq_id15, month_key, n_lanes, count(*) AS mq_hours,
    count(*) FILTER (comparable) AS compared_hours,
    count(*) FILTER (comparable AND flow_q <> lane_sum) AS mismatch_hours,
    coalesce(sum(flow_q) FILTER (comparable), 0)::BIGINT AS mq_flow,
    coalesce(sum(lane_sum) FILTER (comparable), 0)::BIGINT AS lane_flow,
    coalesce(sum(abs(flow_q - lane_sum)) FILTER (comparable), 0)::BIGINT AS abs_difference
FROM hours GROUP BY ALL
"""


def late_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detector-days whose flow or confidence changed due to late-arriving readings."""
    before_df, after_df = (
        confidence.with_confidence(
            Network.from_folder(spark, folder, lines=row_filter).hours(DETECTOR_KINDS)
        )
        for row_filter in (~readings.is_late(), None)
    )
    return maintenance.find_changed_days(before_df, after_df)


LATE_CORRECTION_IMPACT_SQL = f"""
WITH hours AS (
    SELECT side, det_id15, ts_utc, max(flow_q) FILTER (vehicle_class_id = 1) AS flow_q,
        1 - avg((flow_q IS NULL OR speed_v IS NULL)::INT)::DECIMAL(12,6) AS confidence_score
    FROM (
        SELECT 'before' AS side, * FROM ({PUNCTUAL_FACTS_SQL})
        UNION ALL SELECT 'after', * FROM ({FACT_DETECTOR_HOURLY_SQL})
    ) GROUP BY ALL
),
days AS (
    SELECT side, det_id15, timezone('UTC', ts_utc)::DATE AS d_utc, count(*) AS n,
        sum(flow_q)::BIGINT AS flow, sum(confidence_score) AS total, {LABEL_OF_MEAN_SQL} AS label
    FROM hours GROUP BY ALL
)
SELECT det_id15, d_utc, coalesce(b.n, 0) AS hours_before, coalesce(a.n, 0) AS hours_after,
    b.flow AS flow_before, a.flow AS flow_after, b.total::DOUBLE / b.n AS confidence_before,
    a.total::DOUBLE / a.n AS confidence_after, b.label AS label_before, a.label AS label_after
FROM (FROM days WHERE side = 'before') AS b
FULL JOIN (FROM days WHERE side = 'after') AS a USING (det_id15, d_utc)
WHERE b.n IS DISTINCT FROM a.n OR b.flow IS DISTINCT FROM a.flow OR b.total IS DISTINCT FROM a.total
"""


def detector_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster detectors by daily traffic profile; a large distance indicates a poor cluster fit."""
    profiles_df = traffic_models.compute_daily_profiles(
        Network.from_folder(spark, folder).hours(DETECTOR_KINDS)
    )
    return traffic_models.cluster_daily_profiles(profiles_df).drop("pattern")


def expected_flow_model(
    spark: SparkSession, folder: str, test_every: int = 5
) -> DataFrame:
    """Predict flow for hours with a missing count and for test days held out for evaluation."""
    is_test_day = F.dayofmonth(calendar.local_date("ts_utc")) % test_every == 0
    role = (
        F.when(F.isnull("qkfz"), "missing")
        .when(is_test_day, "test")
        .otherwise("training")
    )
    is_training = F.col("role") == "training"
    hourly_df = (
        Network.from_folder(spark, folder)
        .hours(DETECTOR_KINDS)
        .withColumn("role", role)
    )
    predictions_df = (
        traffic_models.with_expected_flow(hourly_df, is_training)
        .withColumn(
            "is_trained", F.bool_or(is_training).over(Window.partitionBy("entity_id"))
        )
        .filter(F.col("is_trained") & ~is_training)
        .selectExpr(
            "entity_id AS det_id15", "ts_utc", "role", "qkfz AS flow_q", "expected_flow"
        )
    )
    return (
        tasks.materialize_in_small_tasks(predictions_df)
        if tasks.is_large_input(hourly_df)
        else predictions_df
    )


def learned_drift_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score gradual drift in vehicle counts per detector and day, from 1 (no drift) to 0."""
    return traffic_models.daily_drift(
        Network.from_folder(spark, folder).hours(DETECTOR_KINDS)
    )
