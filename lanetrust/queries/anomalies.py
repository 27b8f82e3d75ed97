"""Queries that fit the anomaly model to the stored quality features and score them."""

from pyspark.sql import DataFrame, SparkSession

from lanetrust.operators import anomaly, baselines
from lanetrust.operators.anomaly import AnomalyModel
from lanetrust.plans.network import Network
from lanetrust.plans.score import score_months
from lanetrust.queries.facts import DETECTOR_HOURS_SQL
from lanetrust.session import materialize
from lanetrust.settings import Settings
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.warehouse import Warehouse

_HOUR_KEY = ("det_id15", "ts_utc", "month_key")

STORED_FEATURES_SQL = """
SELECT *, strftime(timezone('Europe/Berlin', ts_utc), '%Y_%m') AS month_key FROM qa_history
"""


def latest_qa_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run that most recently wrote quality features for each month."""
    return anomaly.get_latest_runs(Network.from_folder(spark, folder).stored_features())


LATEST_QA_RUN_SQL = f"""
SELECT month_key, run_id, count(*) AS n_rows, max(created_at) AS last_created_at,
    max(ts_utc) AS last_ts, count(*) OVER (PARTITION BY month_key) AS n_runs
FROM ({STORED_FEATURES_SQL}) GROUP BY month_key, run_id
QUALIFY row_number() OVER (
    PARTITION BY month_key ORDER BY max(created_at) DESC, max(ts_utc) DESC, run_id DESC) = 1
"""


def anomaly_input(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scoring input: the latest run's features for hours that have fact rows."""
    return Network.from_folder(spark, folder).anomaly_input()


ANOMALY_INPUT_SQL = f"""
SELECT det_id15, ts_utc, month_key, run_id, row_count, missing_rate, duplicate_rate, freshness_lag_h
FROM ({STORED_FEATURES_SQL})
SEMI JOIN ({LATEST_QA_RUN_SQL}) USING (month_key, run_id)
SEMI JOIN ({DETECTOR_HOURS_SQL}) USING (det_id15, ts_utc)
"""
ROW_PER_FEATURE_SQL = """
hour(timezone('Europe/Berlin', ts_utc))::INT AS hour_local, unnest([1, 2, 3, 4]) AS precedence,
unnest(['row_count', 'missing_rate', 'duplicate_rate', 'freshness_lag_h']) AS feature,
unnest([row_count, missing_rate, duplicate_rate, freshness_lag_h])::DOUBLE AS x
"""
FEATURE_VALUES_SQL = f"SELECT *, {ROW_PER_FEATURE_SQL} FROM ({ANOMALY_INPUT_SQL})"


def robust_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each feature's median and robust scale at detector-hour, detector and global level."""
    return anomaly.fit_baselines(materialize(anomaly_input(spark, folder)))


ROBUST_BASELINES_SQL = f"""
WITH members AS (
    SELECT month_key, unnest(['detector_hour', 'detector', 'global']) AS level,
        unnest([det_id15, det_id15, NULL]) AS det_id15,
        unnest([hour_local, NULL, NULL]) AS hour_local, feature, x
    FROM ({FEATURE_VALUES_SQL})
)
SELECT month_key, level, det_id15, hour_local, feature, count(*) AS n_rows, median(x) AS median,
    CASE WHEN count(x) > 0 THEN greatest(1.4826 * mad(x), 1e-6) END AS scale
FROM members GROUP BY ALL HAVING level = 'global' OR count(*) >= 10
"""


def robust_baselines_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Fit approximate medians and median absolute deviations at detector and global level."""
    return baselines.fit_approx_baselines(materialize(anomaly_input(spark, folder)))


def trimmed_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-detector baselines, iteratively removing outliers and refitting until none remain."""
    return baselines.fit_trimmed_baselines(anomaly_input(spark, folder))


def robust_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute robust z-scores per detector-hour and feature, using the most specific baseline."""
    features_with_baselines = anomaly.with_in_sample_baselines(
        anomaly_input(spark, folder)
    )
    return anomaly.unpivot_zscores(anomaly.with_zscores(features_with_baselines))


ZSCORES_OF_JUDGED_SQL = f"""
SELECT * EXCLUDE (level), CASE WHEN median IS NOT NULL THEN level END AS level,
    CASE WHEN scale <= 1.0001e-6 THEN CASE WHEN x = median THEN 0 ELSE 999 END
         ELSE round(abs(x - median) / scale, 6) END AS z
FROM (
    SELECT *, unnest([1, 2, 3]) AS generality,
        unnest(['detector_hour', 'detector', 'global']) AS level,
        unnest([det_id15 || ' ' || hour_local, det_id15::VARCHAR, '']) AS grp
    FROM judged
)
LEFT JOIN (
    SELECT month_key, level, concat_ws(' ', det_id15, hour_local) AS grp, feature, median, scale
    FROM ({ROBUST_BASELINES_SQL})
) USING (month_key, level, grp, feature)
QUALIFY row_number() OVER (
    PARTITION BY det_id15, ts_utc, run_id, feature ORDER BY median IS NULL, generality) = 1
"""
ROBUST_ZSCORES_SQL = f"""
WITH judged AS ({FEATURE_VALUES_SQL})
SELECT det_id15, ts_utc, feature, month_key, level, z FROM ({ZSCORES_OF_JUDGED_SQL})
"""


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomaly score, fixed-threshold flag and top driver for each detector-hour."""
    scores = Network.from_folder(spark, folder).anomaly_scores()
    return scores.select(
        *_HOUR_KEY,
        "run_id",
        "model_name",
        "anomaly_score",
        "is_anomaly",
        "top_driver",
        "driver_value",
    )


SCORES_OF_JUDGED_SQL = f"""
SELECT det_id15, ts_utc, month_key, run_id, 'robust_zscore_mad_v1_0' AS model_name,
    z AS anomaly_score, coalesce(z >= 4, false) AS is_anomaly,
    CASE WHEN z IS NULL THEN '' ELSE feature END AS top_driver, coalesce(z, -1) AS driver_value
FROM ({ZSCORES_OF_JUDGED_SQL})
QUALIFY row_number() OVER (
    PARTITION BY det_id15, ts_utc, run_id ORDER BY z DESC NULLS LAST, precedence) = 1
"""
ANOMALY_SCORES_SQL = f"WITH judged AS ({FEATURE_VALUES_SQL}) {SCORES_OF_JUDGED_SQL}"


def anomaly_scores_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Flag anomalies using each month's 99th percentile score as the threshold."""
    settings = Settings(anomaly=AnomalyModel(threshold_mode="quantile"))
    scores = Network.from_folder(spark, folder, settings).anomaly_scores()
    return scores.select(*_HOUR_KEY, "anomaly_score", "threshold_used", "is_anomaly")


ANOMALY_SCORES_QUANTILE_SQL = f"""
WITH scores AS ({ANOMALY_SCORES_SQL}),
thresholds AS (
    SELECT month_key, list(anomaly_score ORDER BY anomaly_score) AS sorted,
        99 * (count(*) - 1) AS hundredths, sorted[hundredths // 100 + 1] AS below,
        below + (sorted[(hundredths + 99) // 100 + 1] - below) * (hundredths % 100) / 100
            AS threshold_used
    FROM scores WHERE anomaly_score IS NOT NULL GROUP BY month_key
)
SELECT det_id15, ts_utc, month_key, anomaly_score, threshold_used,
    coalesce(anomaly_score >= threshold_used, false) AS is_anomaly
FROM scores LEFT JOIN thresholds USING (month_key)
"""


def anomaly_scores_lookback(
    spark: SparkSession, folder: str, lookback_days: int = 14
) -> DataFrame:
    """Score anomalies against baselines that include a lookback window before each month."""
    settings = Settings(anomaly=AnomalyModel(lookback_days=lookback_days))
    scores = Network.from_folder(spark, folder, settings).anomaly_scores()
    return scores.select(
        *_HOUR_KEY, "anomaly_score", "is_anomaly", "top_driver", "lookback_rows"
    )


def run_anomaly_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every month with enough rows, write the scores and return a per-month summary."""
    network = Network.from_folder(spark, folder)
    warehouse = Warehouse.scratch(Dataset(spark, folder))
    return score_months(warehouse, network.stored_features(), network.fact_hours())


RUN_ANOMALY_SCORING_SQL = f"""
SELECT month_key, run_id, 'robust_zscore_mad_v1_0' AS model_name,
    CASE WHEN n >= 5000 THEN 'scored' ELSE 'skipped' END AS status, coalesce(n, 0) AS input_rows,
    CASE WHEN n >= 5000 THEN n ELSE 0 END AS written_rows,
    CASE WHEN n >= 5000 THEN flagged ELSE 0 END AS anomalies,
    CASE WHEN n >= 5000 THEN 4::DOUBLE END AS threshold_used
FROM ({LATEST_QA_RUN_SQL})
LEFT JOIN (
    SELECT month_key, count(*) AS n, count(*) FILTER (is_anomaly) AS flagged
    FROM ({ANOMALY_SCORES_SQL}) GROUP BY ALL
) USING (month_key)
"""
