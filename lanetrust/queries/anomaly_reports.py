"""Queries that aggregate anomaly scores by time, detector and street."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lanetrust.operators import marts, signals
from lanetrust.plans.network import Network
from lanetrust.queries.anomalies import ANOMALY_INPUT_SQL, ANOMALY_SCORES_SQL
from lanetrust.queries.dimensions import LATEST_MASTER_ROWS_SQL, UTC_CALENDAR_SQL
from lanetrust.tables import ANOMALY_HOURLY_MART, DIM_DETECTOR

DATED_SCORES_SQL = f"""
SELECT *, {UTC_CALENDAR_SQL}, strftime(d_utc, '%Y_%m') AS utc_month FROM ({ANOMALY_SCORES_SQL})
"""


def anomaly_hourly_mart(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2023, 1, 1, tzinfo=UTC),
    end: datetime = datetime(2023, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Return hourly anomaly scores, missing rates and UTC calendar columns for a time range."""
    hourly_scores = Network.from_folder(spark, folder).anomalies_between(start, end)
    return ANOMALY_HOURLY_MART.conform(hourly_scores).drop("month_key", "created_at")


ANOMALY_HOURLY_MART_SQL = f"""
SELECT det_id15 AS entity_id, ts_utc, 'detector' AS entity_type, d_utc, year_utc, month_utc,
    day_utc, hour_utc, run_id, model_name, anomaly_score, is_anomaly, top_driver, driver_value,
    missing_rate
FROM ({DATED_SCORES_SQL}) JOIN ({ANOMALY_INPUT_SQL}) USING (det_id15, ts_utc, run_id)
WHERE utc_month IN ('2023_01', '2023_02')
"""


def anomaly_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate anomalies by detector and UTC day."""
    return marts.anomaly_daily(Network.from_folder(spark, folder).anomaly_mart())


ANOMALY_DAILY_SQL = f"""
SELECT det_id15 AS entity_id, d_utc, count(*) FILTER (is_anomaly) AS anomaly_hours,
    avg(is_anomaly::INT) AS anomaly_rate, max(is_anomaly::INT) AS any_anomaly,
    avg(anomaly_score) AS anomaly_score_avg
FROM ({DATED_SCORES_SQL}) GROUP BY ALL
"""


def anomaly_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomaly rate, sentinel score count and modal top driver per month and detector."""
    network = Network.from_folder(spark, folder)
    return marts.anomaly_monthly(network.anomaly_mart(), network.read(DIM_DETECTOR))


ANOMALY_COUNTS_SQL = """
count(*) AS n_total, count(*) FILTER (is_anomaly) AS n_anomaly,
((2000000 * n_anomaly + n_total) // (2 * n_total) * 0.000001)::DECIMAL(12,6) AS anomaly_rate,
count(*) FILTER (anomaly_score = 999) AS n_score_999, now() AS last_scored_at
"""
ANOMALY_MONTHLY_SQL = f"""
SELECT month_key, det_id15, model_name, n_total, n_anomaly, anomaly_rate, n_score_999,
    top_driver_mode, det_name_alt, last_scored_at
FROM (
    SELECT month_key, det_id15, model_name, {ANOMALY_COUNTS_SQL},
        first(top_driver ORDER BY times DESC, top_driver) AS top_driver_mode
    FROM (
        SELECT *, count(*) OVER (PARTITION BY month_key, det_id15, top_driver) AS times
        FROM ({ANOMALY_SCORES_SQL})
    ) GROUP BY month_key, det_id15, model_name
) LEFT JOIN dim_detector USING (det_id15)
"""


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return network-wide anomaly totals per month and model."""
    return marts.anomaly_summary(anomaly_monthly(spark, folder))


ANOMALY_SUMMARY_SQL = f"""
SELECT month_key, model_name, count(DISTINCT det_id15) AS n_detectors, {ANOMALY_COUNTS_SQL}
FROM ({ANOMALY_SCORES_SQL}) GROUP BY month_key, model_name
"""


def anomaly_timeline(
    spark: SparkSession, folder: str, bucket: str = "1 day"
) -> DataFrame:
    """Count scored and anomalous detector-hours network-wide per time bucket (daily by default)."""
    return signals.compute_anomaly_timeline(
        Network.from_folder(spark, folder).anomaly_mart(), bucket
    )


ANOMALY_TIMELINE_SQL = f"""
SELECT timezone('UTC', d_utc::TIMESTAMP) AS bucket_start,
    timezone('UTC', (d_utc + 1)::TIMESTAMP) AS bucket_end, count(*) AS scored_hours,
    count(*) FILTER (is_anomaly) AS anomaly_hours,
    count(DISTINCT det_id15) FILTER (is_anomaly) AS anomalous_detectors
FROM ({DATED_SCORES_SQL}) GROUP BY d_utc
"""


def street_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of anomalous detector-hours per street and month."""
    network = Network.from_folder(spark, folder)
    detector_rates = signals.compute_detector_anomaly_rates(network.anomaly_mart())
    return signals.compute_street_anomaly_rates(detector_rates, network.places())


ANOMALY_RATE_SQL = """
count(*) FILTER (is_anomaly) AS anomaly_hours, count(*) AS total_hours,
anomaly_hours / total_hours AS anomaly_rate
"""
STREET_ANOMALY_RATE_SQL = f"""
SELECT utc_month, strasse, {ANOMALY_RATE_SQL}
FROM ({DATED_SCORES_SQL}) SEMI JOIN dim_detector USING (det_id15)
LEFT JOIN ({LATEST_MASTER_ROWS_SQL}) USING (det_id15)
GROUP BY utc_month, strasse
"""


def top_sensors(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return the detectors with the highest anomaly rates in each month."""
    rates = signals.compute_detector_anomaly_rates(
        Network.from_folder(spark, folder).anomaly_mart()
    )
    return signals.rank_by_anomaly_rate(rates, "det_id15", limit)


TIER_SQL = (
    "CASE WHEN rank <= 3 THEN 'critical' WHEN rank <= 10 THEN 'high' ELSE 'normal' END"
)
TOP_SENSORS_SQL = f"""
SELECT utc_month,
    row_number() OVER (PARTITION BY utc_month ORDER BY anomaly_rate DESC, det_id15)::INT AS rank,
    det_id15, anomaly_hours, total_hours, anomaly_rate, {TIER_SQL} AS tier
FROM (
    SELECT utc_month, det_id15, {ANOMALY_RATE_SQL} FROM ({DATED_SCORES_SQL})
    GROUP BY utc_month, det_id15
) QUALIFY rank <= 20
"""


def top_streets(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return the streets with the highest anomaly rates in each month."""
    return signals.rank_by_anomaly_rate(
        street_anomaly_rate(spark, folder), "strasse", limit
    )


TOP_STREETS_SQL = f"""
SELECT utc_month,
    row_number() OVER (PARTITION BY utc_month ORDER BY anomaly_rate DESC, strasse)::INT AS rank,
    strasse, anomaly_hours, total_hours, anomaly_rate, {TIER_SQL} AS tier
FROM ({STREET_ANOMALY_RATE_SQL}) WHERE strasse IS NOT NULL QUALIFY rank <= 20
"""
