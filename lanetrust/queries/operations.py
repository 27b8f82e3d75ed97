"""Operational queries: run logs, audits and published marts."""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrust import tables
from lanetrust.layouts import DETECTOR
from lanetrust.operators import audit, confidence, facts, lineage, reconciliation
from lanetrust.operators.anomaly import AnomalyModel
from lanetrust.operators.readings import is_late
from lanetrust.plans import build, constraints, publish, refresh, runs
from lanetrust.plans.network import Network
from lanetrust.queries.anomalies import ANOMALY_INPUT_SQL
from lanetrust.queries.anomaly_reports import DATED_SCORES_SQL
from lanetrust.queries.dashboard import HOURS_BY_UTC_MONTH_SQL
from lanetrust.queries.facts import (
    DETECTOR_HOURS_SQL,
    FACT_DETECTOR_HOURLY_SQL,
    FACT_MQ_HOURLY_SQL,
    IS_LATE_SQL,
)
from lanetrust.queries.indicators import KPI_VALUES_SQL, STAR_SCHEMA_ROWS_SQL
from lanetrust.queries.readings import (
    BEST_MQ_LINES_SQL,
    BEST_NEW_LINES_SQL,
    BEST_OLD_LINES_SQL,
)
from lanetrust.session import materialize, union_all
from lanetrust.settings import Settings
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.warehouse import Warehouse


def _read_file_history(spark: SparkSession, folder: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return lineage.build_file_history(
        dataset.read(tables.RUN_FILES), dataset.read(tables.FILE_MANIFEST)
    )


DECISIONS_SQL = """
SELECT run_id, source_url, month_key, dataset_version, action AS decision, message AS reason,
    created_at AS decided_at, row_count
FROM run_files LEFT JOIN file_manifest USING (source_url)
"""


def file_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every logged ingestion decision with the source file's month and layout."""
    return _read_file_history(spark, folder).drop("row_count")


FILE_HISTORY_SQL = f"SELECT * EXCLUDE (row_count) FROM ({DECISIONS_SQL})"


def recent_files(
    spark: SparkSession,
    folder: str,
    since: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    limit: int = 100,
) -> DataFrame:
    """Return the latest ``limit`` file ingestion decisions logged at or after ``since``."""
    return lineage.get_recent_files(_read_file_history(spark, folder), since, limit)


RECENT_FILES_SQL = f"""
SELECT row_number() OVER (ORDER BY decided_at DESC, run_id, source_url)::INT AS rank, *
FROM ({DECISIONS_SQL}) WHERE decided_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' QUALIFY rank <= 100
"""


def changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months that received new data and must be rebuilt, per ingestion run."""
    return lineage.find_changed_months(_read_file_history(spark, folder))


CHANGED_MONTHS_SQL = """
SELECT run_id, month_key, count(*) AS n_files, sum(coalesce(row_count, 0))::BIGINT AS n_rows
FROM run_files JOIN file_manifest USING (source_url) WHERE action = 'ingested' GROUP BY ALL
"""


def ingestion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return file counts by action and the overall outcome of each ingestion run."""
    dataset = Dataset(spark, folder)
    return lineage.summarize_ingestion_runs(
        dataset.read(tables.INGESTION_RUNS), dataset.read(tables.RUN_FILES)
    )


INGESTION_SUMMARY_SQL = """
SELECT run_id, triggered_by, count(*) FILTER (action = 'ingested') AS ingested,
    count(*) FILTER (action = 'skipped_unchanged') AS skipped_unchanged,
    count(*) FILTER (action = 'skip_missing') AS skip_missing,
    count(*) FILTER (action = 'failed') AS failed,
    count(action) - ingested - skipped_unchanged - skip_missing - failed AS other_actions,
    CASE WHEN failed > 0 THEN 'failed' WHEN ingested > 0 THEN 'ingested'
         WHEN skip_missing > 0 THEN 'missing' ELSE 'unchanged' END AS outcome
FROM ingestion_runs LEFT JOIN run_files USING (run_id) GROUP BY run_id, triggered_by
"""


def close_open_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Close interrupted runs based on their logged file actions and return the updated run log."""
    return runs.close_open_runs(Warehouse.scratch(Dataset(spark, folder))).drop(
        "payload"
    )


CLOSE_OPEN_RUNS_SQL = """
WITH outcomes AS (
    SELECT run_id, 'running' AS status, max(created_at) AS last_file_at,
        bool_or(action IN ('failed', 'error')) AS failed,
        first(message ORDER BY created_at, source_url)
            FILTER (action IN ('failed', 'error')) AS message
    FROM run_files GROUP BY run_id
)
SELECT run_id, triggered_by,
    CASE failed WHEN true THEN 'failed' WHEN false THEN 'success' ELSE status END AS status,
    started_at, coalesce(last_file_at, ended_at) AS ended_at,
    CASE WHEN failed THEN substr(message, 1, 500) ELSE notes END AS notes,
    failed IS NOT NULL AS closed
FROM ingestion_runs LEFT JOIN outcomes USING (run_id, status)
"""


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the successful, partial and failed month runs for each batch request."""
    return lineage.run_summary(Dataset(spark, folder).read(tables.MONTH_RUNS))


RUN_SUMMARY_SQL = """
SELECT ingestion_run_id, count(*) AS n_months, count(*) FILTER (status = 'success') AS n_ok,
    count(*) FILTER (status = 'partial') AS n_skipped, n_months - n_ok - n_skipped AS n_failed,
    CASE WHEN n_failed > 0 THEN 'completed_with_errors' ELSE 'completed' END AS status,
    coalesce(string_agg(DISTINCT month_key, ',' ORDER BY month_key)
        FILTER (status NOT IN ('success', 'partial')), '') AS failed_months
FROM (SELECT *, printf('%d_%02d', source_year, source_month) AS month_key FROM month_runs)
WHERE ingestion_run_id IS NOT NULL GROUP BY ingestion_run_id
"""


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input rows that violate each key, foreign key and check constraint."""
    return audit.violations(constraints.INPUT_RULES, Dataset(spark, folder).read).drop(
        "n_rows"
    )


CONSTRAINT_AUDIT_SQL = """
WITH lines (table_name, k, d, h, known) AS (
    SELECT 'readings_new', det_name_alt, datum_ortszeit, stunde_ortszeit,
        det_name_alt IN (SELECT det_name_alt FROM dim_detector) FROM readings_new
    UNION ALL SELECT 'readings_old', detid_15::VARCHAR, tag, stunde,
        detid_15 IN (SELECT det_id15 FROM dim_detector) FROM readings_old
    UNION ALL SELECT 'readings_mq', mq_name, tag, stunde,
        mq_name IN (SELECT mq_kurzname FROM dim_mq) FROM readings_mq
)
SELECT table_name, unnest(['not_null', 'hour_range', 'unique', 'foreign_key']) AS rule,
    unnest([
        count(*) FILTER (NOT whole),
        count(*) FILTER (h NOT BETWEEN 0 AND 23),
        count(*) FILTER (whole) - count(DISTINCT (k, d, h)) FILTER (whole),
        count(k) FILTER (known IS NOT TRUE)
    ]) AS violations
FROM (VALUES ('readings_new'), ('readings_old'), ('readings_mq')) AS audited (table_name)
LEFT JOIN (SELECT *, k IS NOT NULL AND d IS NOT NULL AND h IS NOT NULL AS whole FROM lines)
    USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'readings_old', 'entity_id', count(*) FROM readings_old WHERE detid_15 <= 0
UNION ALL SELECT 'qa_history', 'unique', count(*) - count(DISTINCT (det_id15, ts_utc, run_id))
    FROM qa_history
UNION ALL SELECT 'qa_history', 'foreign_key', count(*) FROM qa_history
    WHERE det_id15 NOT IN (SELECT det_id15 FROM dim_detector)
        OR run_id NOT IN (SELECT run_id FROM month_runs)
UNION ALL SELECT 'dim_detector', 'unique', count(det_name_alt) - count(DISTINCT det_name_alt)
    FROM dim_detector
UNION ALL SELECT 'dim_detector', 'foreign_key', count(*) FROM dim_detector
    WHERE mq_id15 NOT IN (SELECT mq_id15 FROM dim_mq)
UNION ALL SELECT 'run_files', 'foreign_key', count(*) FROM run_files
    WHERE run_id NOT IN (SELECT run_id FROM ingestion_runs)
        OR source_url NOT IN (SELECT source_url FROM file_manifest)
UNION ALL SELECT 'file_manifest', 'domain', count(*) FROM file_manifest
    WHERE NOT (source_type = 'detectors' AND dataset_version IN ('old', 'new')
            OR source_type = 'cross_sections' AND dataset_version = 'old')
        OR NOT regexp_full_match(month_key, '[0-9]{4}_(0[1-9]|1[0-2])')
UNION ALL SELECT 'month_runs', 'domain', count(*) FROM month_runs
    WHERE status NOT IN ('running', 'success', 'failed', 'partial')
        OR source_layout NOT IN ('old', 'new', 'mixed')
"""


def partition_health(
    spark: SparkSession,
    folder: str,
    utc_months: Collection[str] = ("2023_03", "2024_03", "2024_04", "2025_01"),
) -> DataFrame:
    """Count the rows outside the declared UTC month partitions in each time-keyed table."""
    network = Network.from_folder(spark, folder)
    hourly_df = materialize(network.hours())
    is_detector = F.col("entity_type") == DETECTOR
    scored_df = confidence.scored_values(hourly_df)
    dfs_by_table = {
        tables.QA_HISTORY.name: network.read(tables.QA_HISTORY),
        tables.FACT_DETECTOR.name: facts.unpivot_to_facts(
            hourly_df.filter(is_detector), "det_id15"
        ),
        tables.FACT_MQ.name: facts.unpivot_to_facts(
            hourly_df.filter(~is_detector), "mq_id15"
        ),
        tables.FACT_QUALITY.name: facts.build_quality_facts(
            hourly_df.filter(is_detector)
        ),
        tables.KPI_VALUES.name: scored_df,
        tables.CONFIDENCE_SCORES.name: scored_df,
        tables.ANOMALY_SCORES.name: network.anomaly_scores(
            hourly_df.filter(is_detector)
        ),
    }
    return audit.check_partition_health(dfs_by_table, utc_months)


PARTITION_HEALTH_SQL = f"""
WITH hours AS (
    SELECT table_name, strftime(timezone('UTC', ts_utc), '%Y_%m') AS utc_month,
        utc_month NOT IN ('2023_03', '2024_03', '2024_04', '2025_01') AS outside
    FROM (
        SELECT table_name, ts_utc FROM ({STAR_SCHEMA_ROWS_SQL})
        UNION ALL SELECT 'qa_history', ts_utc FROM qa_history
        UNION ALL SELECT 'anomaly_scores', ts_utc FROM ({ANOMALY_INPUT_SQL}))
)
SELECT table_name, count(utc_month) AS n_rows, count(*) FILTER (outside) AS rows_outside,
    count(DISTINCT utc_month) FILTER (outside) AS months_outside
FROM (
    SELECT unnest(['qa_history', 'fact_detector_hourly', 'fact_mq_hourly', 'fact_quality_hourly',
        'kpi_values', 'confidence_scores', 'anomaly_scores']) AS table_name
) LEFT JOIN hours USING (table_name) GROUP BY ALL
"""


def publish_report_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eight reporting marts as views and return their row and month counts."""
    network = Network.from_folder(spark, folder)
    warehouse = Warehouse.scratch(Dataset(spark, folder))
    publish.publish_network(warehouse, network, network.months())
    return publish.mart_report(publish.register_views(warehouse))


PUBLISH_REPORT_MARTS_SQL = f"""
WITH hourly AS ({HOURS_BY_UTC_MONTH_SQL}), scores AS ({DATED_SCORES_SQL})
SELECT unnest(['kpi_hourly_mart', 'value_hourly_mart', 'confidence_hourly_mart']) AS mart,
    count(*) AS n_rows, count(DISTINCT utc_month) AS n_months FROM hourly
UNION ALL SELECT 'kpi_daily_mart', count(DISTINCT (kpi_id, entity_type, entity_id, d_utc)),
    count(DISTINCT utc_month) FROM hourly
UNION ALL SELECT 'anomaly_hourly_mart', count(*), count(DISTINCT utc_month) FROM scores
UNION ALL SELECT 'anomaly_daily', count(DISTINCT (det_id15, d_utc)), count(DISTINCT utc_month)
    FROM scores
UNION ALL SELECT 'anomaly_monthly', count(DISTINCT (det_id15, month_key)), count(DISTINCT month_key)
    FROM scores
UNION ALL SELECT 'anomaly_summary', count(DISTINCT month_key), count(DISTINCT month_key) FROM scores
"""


def refresh_report_marts(
    spark: SparkSession,
    folder: str,
    corrected_months: Sequence[str] = ("2022_12", "2023_03"),
    withdrawn_months: Sequence[str] = ("2023_04",),
) -> DataFrame:
    """Report how the published marts change after backfilling late data and removing withdrawn months."""
    settings = Settings(anomaly=AnomalyModel(min_rows=0))
    on_time_network = Network.from_folder(spark, folder, settings, ~is_late())
    current_network = Network.from_folder(
        spark, folder, settings, ~F.col("month_key").isin(*withdrawn_months)
    )
    warehouse = Warehouse.scratch(Dataset(spark, folder))
    features = on_time_network.stored_features()

    refresh.rebuild_months(
        warehouse, on_time_network, on_time_network.months(), features
    )
    marts_before = publish.read_marts(warehouse)
    refresh_result = refresh.rebuild_months(
        warehouse, current_network, [*corrected_months, *withdrawn_months], features
    )
    run_ids = [run.run_id for run in refresh_result.runs.values()]
    return publish.mart_changes(marts_before, publish.read_marts(warehouse), run_ids)


MART_MONTHS_SQL = f"""
WITH hourly AS (
    SELECT *, strftime(timezone('Europe/Berlin', ts_utc), '%Y_%m')
        IN ('2022_12', '2023_03', '2023_04') AS refreshed
    FROM ({HOURS_BY_UTC_MONTH_SQL})
),
scores AS ({DATED_SCORES_SQL})
SELECT unnest(['kpi_hourly_mart', 'value_hourly_mart', 'confidence_hourly_mart']) AS mart,
    utc_month AS mart_month, count(*) AS n_rows,
    unnest([sum(value), sum(value), sum(confidence_score)])::DOUBLE AS total,
    count(*) FILTER (refreshed) AS recomputed
FROM hourly GROUP BY utc_month
UNION ALL SELECT 'kpi_daily_mart', utc_month, count(*), sum(mean), NULL
    FROM (
        SELECT utc_month, avg(value) AS mean FROM hourly
        GROUP BY utc_month, kpi_id, entity_type, entity_id, d_utc
    ) GROUP BY ALL
UNION ALL SELECT unnest(['anomaly_hourly_mart', 'anomaly_daily']), utc_month,
    unnest([count(*), count(DISTINCT (det_id15, d_utc))]), count(*) FILTER (is_anomaly), NULL
    FROM scores GROUP BY utc_month
UNION ALL SELECT unnest(['anomaly_monthly', 'anomaly_summary']), month_key,
    unnest([count(DISTINCT det_id15), 1]), count(*) FILTER (is_anomaly), NULL
    FROM scores GROUP BY month_key
"""
IN_FORCE_SQL = f"""
month_key <> '2023_04' AND (month_key IN ('2022_12', '2023_03') OR NOT ({IS_LATE_SQL}))
"""
REFRESH_REPORT_MARTS_SQL = f"""
WITH before AS (
    WITH readings_old AS (FROM main.readings_old WHERE NOT ({IS_LATE_SQL})),
    readings_new AS (FROM main.readings_new WHERE NOT ({IS_LATE_SQL})),
    readings_mq AS (FROM main.readings_mq WHERE NOT ({IS_LATE_SQL}))
    FROM ({MART_MONTHS_SQL})
),
after AS (
    WITH readings_old AS (FROM main.readings_old WHERE {IN_FORCE_SQL}),
    readings_new AS (FROM main.readings_new WHERE {IN_FORCE_SQL}),
    readings_mq AS (FROM main.readings_mq WHERE {IN_FORCE_SQL})
    FROM ({MART_MONTHS_SQL})
)
SELECT mart, mart_month, coalesce(before.n_rows, 0) AS rows_before,
    coalesce(after.n_rows, 0) AS rows_after, coalesce(after.total, 0) AS total_after,
    coalesce(after.recomputed, 0 * before.recomputed) AS rows_recomputed
FROM before FULL JOIN after USING (mart, mart_month)
"""


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and count its key, foreign key and check constraint violations."""
    network = Network.from_folder(spark, folder)
    seed_dataset = Dataset(spark, folder, only=(tables.DIM_DETECTOR, tables.DIM_MQ))
    warehouse = Warehouse.scratch(seed_dataset)
    build.build_months(warehouse, network, network.months())
    return audit.violations(constraints.STAR_SCHEMA_RULES, warehouse.read)


WAREHOUSE_AUDIT_SQL = f"""
WITH hours AS (
    SELECT count(*) AS n,
        count(*) FILTER (det_id15 NOT IN (SELECT det_id15 FROM dim_detector)) AS unknown
    FROM ({DETECTOR_HOURS_SQL})
),
indicators AS (
    SELECT count(*) AS n, count(*) FILTER (entity_id <= 0) AS wrong FROM ({KPI_VALUES_SQL})
),
months AS (
    SELECT strptime(month_key, '%Y_%m') AS first_day FROM (
        SELECT month_key FROM readings_old UNION SELECT month_key FROM readings_new
        UNION SELECT month_key FROM readings_mq)
),
audited (table_name, n_rows, rules, broken) AS (
    SELECT 'dim_detector', count(*), ['unique', 'fk_mq', 'primary_key'],
        [count(det_name_alt) - count(DISTINCT det_name_alt),
         count(*) FILTER (mq_id15 NOT IN (SELECT mq_id15 FROM dim_mq))] FROM dim_detector
    UNION ALL SELECT 'dim_mq', count(*), ['unique', 'primary_key'],
        [count(*) - count(DISTINCT mq_kurzname)] FROM dim_mq
    UNION ALL SELECT 'dim_vehicle_class', 3, ['unique', 'primary_key'], []
    UNION ALL SELECT 'kpi_definition', 6, ['unique', 'primary_key'], []
    UNION ALL SELECT 'dim_time_hour', sum(date_diff('hour', timezone('Europe/Berlin', first_day),
        timezone('Europe/Berlin', first_day + INTERVAL 1 MONTH))), ['primary_key'], [] FROM months
    UNION ALL SELECT 'fact_detector_hourly', 3 * n,
        ['fk_detector', 'primary_key', 'fk_time', 'fk_class', 'layout'], [3 * unknown] FROM hours
    UNION ALL SELECT 'fact_mq_hourly', count(*),
        ['fk_mq', 'primary_key', 'fk_time', 'fk_class', 'layout'], [] FROM ({FACT_MQ_HOURLY_SQL})
    UNION ALL SELECT 'fact_quality_hourly', n,
        ['fk_detector', 'primary_key', 'fk_time', 'layout'], [unknown] FROM hours
    UNION ALL SELECT 'qa_features_hourly', n,
        ['fk_detector', 'primary_key', 'fk_time', 'fk_run'], [unknown] FROM hours
    UNION ALL SELECT 'kpi_values', n,
        ['entity', 'primary_key', 'fk_time', 'fk_kpi', 'fk_run'], [wrong] FROM indicators
    UNION ALL SELECT 'confidence_scores', n,
        ['entity', 'primary_key', 'fk_time', 'fk_kpi', 'fk_run', 'fk_value'], [wrong]
        FROM indicators
)
SELECT table_name, unnest(rules) AS rule, n_rows::BIGINT AS n_rows,
    unnest(list_resize(broken, len(rules), 0)) AS violations
FROM audited
"""


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows loaded as facts and those dropped at each step, per readings table and month."""
    network = Network.from_folder(spark, folder)
    return union_all(
        reconciliation.reconcile_row_counts(
            network.read(table), kind, network.dimension(kind)
        ).select(F.lit(table.name).alias("table_name"), "*")
        for kind, table in tables.READINGS.items()
    )


LOAD_RECONCILIATION_SQL = f"""
WITH lines (table_name, month_key, line_id, k, d, h, right_layout) AS (
    SELECT 'readings_new', month_key, line_id, det_name_alt, datum_ortszeit, stunde_ortszeit,
        month_key >= '2023' FROM readings_new
    UNION ALL SELECT 'readings_old', month_key, line_id, detid_15::VARCHAR, tag, stunde,
        month_key < '2023' FROM readings_old
    UNION ALL SELECT 'readings_mq', month_key, line_id, mq_name, tag, stunde,
        month_key < '2023' FROM readings_mq
),
delivered AS (
    SELECT table_name, month_key, right_layout, count(*) AS n_rows, count(DISTINCT line_id) n_lines,
        count(DISTINCT line_id) FILTER (
            k IS NOT NULL AND strftime(d, '%Y_%m') = month_key AND h BETWEEN 0 AND 23) AS n_valid
    FROM lines GROUP BY ALL
),
winners (table_name, month_key, known, timely) AS (
    SELECT 'readings_new', month_key, det_name_alt IN (SELECT det_name_alt FROM dim_detector),
        utc IS NULL OR epoch_us(utc) % 3600000000 = 0
            AND strftime(timezone('Europe/Berlin', utc), '%Y_%m') = month_key
    FROM ({BEST_NEW_LINES_SQL})
    UNION ALL SELECT 'readings_old', month_key, true, true FROM ({BEST_OLD_LINES_SQL})
    UNION ALL SELECT 'readings_mq', month_key, mq_name IN (SELECT mq_kurzname FROM dim_mq), true
    FROM ({BEST_MQ_LINES_SQL})
),
staged AS (
    SELECT table_name, month_key, true AS right_layout, count(*) AS n_staged,
        count(*) FILTER (known) AS n_known, count(*) FILTER (known AND timely) AS n_timely
    FROM winners GROUP BY ALL
),
built AS (
    SELECT 'readings_' || source_layout AS table_name, month_key, count(*) // 3 AS n_loaded
    FROM ({FACT_DETECTOR_HOURLY_SQL}) GROUP BY ALL
    UNION ALL SELECT 'readings_mq', month_key, count(*) // 3
    FROM ({FACT_MQ_HOURLY_SQL}) GROUP BY ALL
)
SELECT table_name, month_key, n_rows, n_rows - n_lines AS replayed, n_lines - n_valid AS invalid,
    if(right_layout, 0, n_valid) AS wrong_layout, coalesce(n_valid - n_staged, 0) AS superseded,
    coalesce(n_staged - n_known, 0) AS unmapped, coalesce(n_known - n_timely, 0) AS bad_time,
    coalesce(n_timely - n_loaded, 0) AS collided, coalesce(n_loaded, 0) AS loaded
FROM delivered LEFT JOIN staged USING (table_name, month_key, right_layout)
LEFT JOIN built USING (table_name, month_key)
"""
