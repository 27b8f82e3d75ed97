"""Queries on KPI values, their confidence scores and the marts that serve them."""

from pyspark.sql import DataFrame, SparkSession

from lanetrust.operators import confidence, marts
from lanetrust.operators.indicators import build_kpi_definitions
from lanetrust.plans import build
from lanetrust.plans.network import DETECTOR_KINDS, Network
from lanetrust.queries.dimensions import UTC_CALENDAR_SQL
from lanetrust.queries.facts import (
    FACT_DETECTOR_HOURLY_SQL,
    FACT_MQ_HOURLY_SQL,
    FACT_QUALITY_HOURLY_SQL,
    QA_FEATURES_HOURLY_SQL,
)
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.warehouse import Warehouse
from lanetrust.tables import (
    CONFIDENCE_HOURLY_MART,
    KPI_HOURLY_MART,
    KPI_VALUES,
    VALUE_HOURLY_MART,
)


def kpi_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six hourly flow and speed KPIs for each detector and cross-section."""
    values_df = Network.from_folder(spark, folder).values()
    return KPI_VALUES.conform(
        values_df, *KPI_VALUES.key, "month_key", "kpi_name", "value"
    )


KPI_VALUES_SQL = f"""
WITH facts AS (
    SELECT 'detector' AS entity_type, det_id15 AS entity_id, * EXCLUDE (det_id15)
    FROM ({FACT_DETECTOR_HOURLY_SQL})
    UNION ALL SELECT 'mq', * FROM ({FACT_MQ_HOURLY_SQL})
),
kpis (kpi_id, kpi_name, vehicle_class_id) AS (
    VALUES (1, 'flow_kfz_hourly', 1), (2, 'speed_kfz_hourly', 1), (3, 'flow_pkw_hourly', 2),
        (4, 'speed_pkw_hourly', 2), (5, 'flow_lkw_hourly', 3), (6, 'speed_lkw_hourly', 3)
)
SELECT kpi_id, entity_type, entity_id, ts_utc, month_key, kpi_name,
    (CASE WHEN kpi_name LIKE 'flow%' THEN flow_q ELSE speed_v END)::DECIMAL(18,6) AS value
FROM facts JOIN kpis USING (vehicle_class_id)
"""


def volume_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact 95th percentile per month, KPI and entity type."""
    return confidence.compute_volume_p95(Network.from_folder(spark, folder).values())


VOLUME_P95_SQL = f"""
SELECT month_key, kpi_id, entity_type, count(*) AS n_values,
    quantile_cont(value::DOUBLE, 0.95) AS value_p95
FROM ({KPI_VALUES_SQL}) WHERE value IS NOT NULL GROUP BY ALL
"""


def volume_p95_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ``volume_p95`` with a relative rank error below 0.001."""
    return confidence.estimate_volume_p95(Network.from_folder(spark, folder).values())


def confidence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confidence score, label and five component scores for each hourly KPI value."""
    scored_df = Network.from_folder(spark, folder).scored_values()
    return scored_df.select(
        *KPI_VALUES.key,
        "month_key",
        "confidence_score",
        "confidence_label",
        *confidence.COMPONENTS,
    )


SCORED_VALUES_SQL = f"""
SELECT v.*, (1 - coalesce(missing_rate, 0))::DECIMAL(12,6) AS confidence_score,
    CASE WHEN confidence_score >= 0.85 THEN 'high'
         WHEN confidence_score >= 0.60 THEN 'medium' ELSE 'low' END AS confidence_label,
    1::DOUBLE AS freshness_score,
    CASE WHEN kpi_name LIKE 'speed%' THEN 1 WHEN value IS NULL THEN 0 WHEN value_p95 <= 0 THEN 1
         ELSE least(greatest(value::DOUBLE / value_p95, 0), 1) END AS volume_score,
    (value IS NOT NULL)::DOUBLE AS null_score, 1::DOUBLE AS anomaly_score, 1::DOUBLE AS drift_score
FROM ({KPI_VALUES_SQL}) AS v
LEFT JOIN ({VOLUME_P95_SQL}) USING (month_key, kpi_id, entity_type)
LEFT JOIN (
    SELECT 'detector' AS entity_type, det_id15 AS entity_id, ts_utc, missing_rate
    FROM ({QA_FEATURES_HOURLY_SQL})
) USING (entity_type, entity_id, ts_utc)
"""
CONFIDENCE_SCORES_SQL = f"SELECT * EXCLUDE (kpi_name, value) FROM ({SCORED_VALUES_SQL})"


def kpi_hourly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly KPI values with confidence scores, display names and UTC calendar columns."""
    hourly_df = Network.from_folder(spark, folder).hourly_mart()
    return KPI_HOURLY_MART.conform(hourly_df).drop("month_key")


KPI_HOURLY_MART_SQL = f"""
SELECT kpi_id, entity_type, entity_id, ts_utc, shown AS kpi_name, kpi_name AS kpi_name_raw,
    split_part(shown, '_', 1) AS kpi_family, split_part(shown, '_', 2) AS vehicle_class,
    split_part(shown, '_', 3) AS grain, {UTC_CALENDAR_SQL}, value, confidence_score,
    confidence_label, freshness_score, volume_score, null_score, anomaly_score, drift_score
FROM (SELECT *, replace(kpi_name, 'flow_', 'volume_') AS shown FROM ({SCORED_VALUES_SQL}))
"""


def value_hourly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly KPI values with display names and UTC calendar columns, omitting confidence."""
    hourly_df = marts.build_kpi_hourly(
        Network.from_folder(spark, folder).values(), build_kpi_definitions(spark)
    )
    return VALUE_HOURLY_MART.conform(hourly_df).drop("month_key")


VALUE_HOURLY_MART_SQL = f"""
SELECT * EXCLUDE (confidence_score, confidence_label, freshness_score, volume_score, null_score,
    anomaly_score, drift_score)
FROM ({KPI_HOURLY_MART_SQL})
"""


def confidence_hourly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly confidence and component scores with display names and UTC calendar columns."""
    hourly_df = Network.from_folder(spark, folder).hourly_mart()
    return CONFIDENCE_HOURLY_MART.conform(hourly_df).drop("month_key")


CONFIDENCE_HOURLY_MART_SQL = f"SELECT * EXCLUDE (value) FROM ({KPI_HOURLY_MART_SQL})"


def kpi_daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate KPI values and confidence scores by day for each detector and cross-section."""
    return marts.build_kpi_daily(
        Network.from_folder(spark, folder).rated_values(), build_kpi_definitions(spark)
    )


LABEL_OF_MEAN_SQL = """
CASE WHEN sum(confidence_score) >= 0.85 * count(*) THEN 'high'
     WHEN sum(confidence_score) >= 0.70 * count(*) THEN 'medium' ELSE 'low' END
"""
KPI_DAILY_MART_SQL = f"""
SELECT kpi_id, entity_type, entity_id, d_utc, kpi_name, kpi_family, vehicle_class, grain,
    avg(value) AS value_avg, avg(confidence_score) AS confidence_score_avg,
    min(confidence_score) AS confidence_score_min, {LABEL_OF_MEAN_SQL} AS confidence_label_daily
FROM ({KPI_HOURLY_MART_SQL}) GROUP BY ALL
"""


def global_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all detectors into one network-wide row per KPI and hour."""
    scored_df = Network.from_folder(spark, folder).scored_values(DETECTOR_KINDS)
    return marts.build_global_rollup(scored_df).drop("month_key")


GLOBAL_ROLLUP_SQL = f"""
SELECT kpi_id, ts_utc, 'global' AS entity_type, 0::BIGINT AS entity_id, count(*) AS n_detectors,
    coalesce(sum(value), 0)::DECIMAL(38,6) AS value, avg(value) AS value_avg,
    avg(confidence_score) AS confidence_score, {LABEL_OF_MEAN_SQL} AS confidence_label,
    avg(freshness_score) AS freshness_score, avg(volume_score) AS volume_score,
    avg(null_score) AS null_score, avg(anomaly_score) AS anomaly_score,
    avg(drift_score) AS drift_score
FROM ({KPI_HOURLY_MART_SQL}) AS hourly WHERE hourly.entity_type = 'detector' GROUP BY kpi_id, ts_utc
"""


def build_kpi_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema for every month in the readings and return per-table statistics."""
    network = Network.from_folder(spark, folder)
    warehouse = Warehouse.scratch(Dataset(spark, folder))
    build.build_months(warehouse, network, network.months())
    return build.star_schema_report(warehouse)


STAR_SCHEMA_ROWS_SQL = f"""
SELECT 'fact_detector_hourly' AS table_name, month_key, ts_utc, flow_q::DECIMAL(18,6) AS figure
FROM ({FACT_DETECTOR_HOURLY_SQL})
UNION ALL SELECT 'fact_mq_hourly', month_key, ts_utc, flow_q FROM ({FACT_MQ_HOURLY_SQL})
UNION ALL SELECT 'fact_quality_hourly', month_key, ts_utc, hist_cor FROM ({FACT_QUALITY_HOURLY_SQL})
UNION ALL SELECT 'qa_features_hourly', month_key, ts_utc, missing_rate
FROM ({QA_FEATURES_HOURLY_SQL})
UNION ALL SELECT 'kpi_values', month_key, ts_utc, value FROM ({KPI_VALUES_SQL})
UNION ALL SELECT 'confidence_scores', month_key, ts_utc, confidence_score
FROM ({CONFIDENCE_SCORES_SQL})
"""
BUILD_KPI_WAREHOUSE_SQL = f"""
SELECT month_key, table_name, count(*) AS n_rows, count(*) - count(figure) AS n_null,
    sum(figure)::DECIMAL(38,6) AS total, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM ({STAR_SCHEMA_ROWS_SQL}) GROUP BY ALL
"""
