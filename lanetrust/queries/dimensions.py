"""Queries for master data, dimension repairs and guardrail checks."""

from pyspark.sql import DataFrame, SparkSession

from lanetrust.layouts import NEW_DETECTORS, OLD_DETECTORS
from lanetrust.operators import dimensions, readings, timeline
from lanetrust.plans import build, guard
from lanetrust.queries.readings import (
    MONTH_PROFILE_SQL,
    VALID_NEW_LINES_SQL,
    VALID_OLD_LINES_SQL,
)
from lanetrust.session import materialize
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.warehouse import Warehouse
from lanetrust.tables import DETECTOR_MASTER, DIM_DETECTOR, DIM_MQ, DIM_TIME, READINGS

_PROVENANCE_COLUMNS = ("snapshot_date", "source_file", "ingested_at")

MASTER_ROW_ORDER_SQL = ", ".join(
    f'"{name}" NULLS LAST' for name in DETECTOR_MASTER.columns
)


def latest_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest master record for each detector."""
    latest = dimensions.get_latest_detectors(
        Dataset(spark, folder).read(DETECTOR_MASTER)
    )
    return latest.select(*DIM_DETECTOR.columns, *_PROVENANCE_COLUMNS)


LATEST_MASTER_ROWS_SQL = f"""
SELECT * FROM detector_master WHERE det_id15 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY det_id15
    ORDER BY snapshot_date DESC NULLS LAST, ingested_at DESC, mq_id15 IS NULL,
        det_name_alt NULLS LAST, {MASTER_ROW_ORDER_SQL}
) = 1
"""
LATEST_DETECTORS_SQL = f"""
SELECT det_id15, mq_id15, det_name_alt, det_name_neu, spur, annotation, kommentar, inbetriebnahme,
    abbaudatum, deinstalliert, laenge_wgs84 AS lon_wgs84, breite_wgs84 AS lat_wgs84,
    snapshot_date, source_file, ingested_at
FROM ({LATEST_MASTER_ROWS_SQL})
"""


def latest_cross_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest master record for each cross-section."""
    latest = dimensions.get_latest_cross_sections(
        Dataset(spark, folder).read(DETECTOR_MASTER)
    )
    return latest.select(*DIM_MQ.columns, *_PROVENANCE_COLUMNS)


LATEST_CROSS_SECTIONS_SQL = f"""
SELECT mq_id15, mq_kurzname, strasse, "position", pos_detail, richtung,
    laenge_wgs84 AS lon_wgs84, breite_wgs84 AS lat_wgs84, snapshot_date, source_file, ingested_at
FROM detector_master WHERE mq_id15 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mq_id15
    ORDER BY snapshot_date DESC NULLS LAST, ingested_at DESC, det_id15 NULLS LAST,
        {MASTER_ROW_ORDER_SQL}
) = 1
"""


def _find_records_to_repair(warehouse: Warehouse) -> DataFrame:
    detector_names = readings.summarize_reporting_keys(
        warehouse.read(READINGS[NEW_DETECTORS]), NEW_DETECTORS
    )
    return guard.records_to_repair(warehouse, materialize(detector_names))


def repair_dim_detector_new(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert master records for unmapped new-layout names and return the detector dimension."""
    warehouse = Warehouse.scratch(Dataset(spark, folder))
    return guard.repair_detectors(warehouse, _find_records_to_repair(warehouse))


REPAIR_DIM_DETECTOR_NEW_SQL = f"""
WITH names AS (
    SELECT det_name_alt FROM ({VALID_NEW_LINES_SQL})
    JOIN ({MONTH_PROFILE_SQL}) USING (month_key) ANTI JOIN dim_detector USING (det_name_alt)
    WHERE month_key >= '2023' AND mapping_ratio < 0.99
),
m AS (
    SELECT * FROM ({LATEST_DETECTORS_SQL}) SEMI JOIN names USING (det_name_alt)
    QUALIFY det_id15 = min(det_id15) OVER (PARTITION BY det_name_alt)
)
SELECT det_id15,
    CASE WHEN m.det_id15 IS NULL THEN d.mq_id15 ELSE coalesce(m.mq_id15, 0) END AS mq_id15,
    {", ".join(f"coalesce(m.{name}, d.{name}) AS {name}" for name in DIM_DETECTOR.columns[2:])},
    CASE WHEN m.det_id15 IS NULL THEN 'kept'
         WHEN d.det_id15 IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM dim_detector AS d FULL JOIN m USING (det_id15)
"""


def repair_dim_mq(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the fallback row and repaired detectors' missing cross-sections; return ``dim_mq``."""
    warehouse = Warehouse.scratch(Dataset(spark, folder))
    return guard.repair_cross_sections(warehouse, _find_records_to_repair(warehouse))


REPAIR_DIM_MQ_SQL = f"""
SELECT *, 'kept' AS change FROM dim_mq
UNION ALL BY NAME
SELECT 0 AS mq_id15, 'UNKNOWN' AS mq_kurzname, 'inserted' AS change
WHERE 0 NOT IN (SELECT mq_id15 FROM dim_mq)
UNION ALL BY NAME
SELECT * EXCLUDE (snapshot_date, source_file, ingested_at), 'inserted' AS change
FROM ({LATEST_CROSS_SECTIONS_SQL})
WHERE mq_id15 IN (SELECT mq_id15 FROM ({REPAIR_DIM_DETECTOR_NEW_SQL}) WHERE change <> 'kept')
    AND mq_id15 <> 0 AND mq_id15 NOT IN (SELECT mq_id15 FROM dim_mq)
    AND mq_kurzname IS NOT NULL AND mq_kurzname NOT IN (SELECT mq_kurzname FROM dim_mq)
QUALIFY mq_id15 = min(mq_id15) OVER (PARTITION BY mq_kurzname)
"""


def repair_dim_detector_old(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a row for each missing old-layout ID and return the detector dimension."""
    dataset = Dataset(spark, folder)
    detector_ids = guard.old_ids(dataset.read(READINGS[OLD_DETECTORS]))
    return guard.repair_old_ids(Warehouse.scratch(dataset), detector_ids).dimension


REPAIR_DIM_DETECTOR_OLD_SQL = f"""
WITH ids AS (
    SELECT DISTINCT detid_15 AS det_id15 FROM ({VALID_OLD_LINES_SQL}) WHERE month_key < '2023'
),
added AS (
    SELECT det_id15, 0 AS mq_id15, 'UNKNOWN_' || det_id15 AS det_name_alt, true AS is_added
    FROM ids ANTI JOIN dim_detector USING (det_id15)
),
names AS (
    SELECT det_id15, det_name_alt AS master_name FROM ({LATEST_DETECTORS_SQL})
    SEMI JOIN ids USING (det_id15) WHERE EXISTS (FROM added)
)
SELECT d.* EXCLUDE (is_added) REPLACE (coalesce(master_name, d.det_name_alt) AS det_name_alt),
    CASE WHEN is_added THEN 'inserted'
         WHEN coalesce(master_name, d.det_name_alt) IS DISTINCT FROM d.det_name_alt THEN 'renamed'
         ELSE 'kept' END AS change
FROM (FROM dim_detector UNION ALL BY NAME FROM added) AS d LEFT JOIN names USING (det_id15)
"""


def guardrail_months(spark: SparkSession, folder: str) -> DataFrame:
    """Check each month against the completeness and mapping thresholds after dimension repairs."""
    dataset = Dataset(spark, folder)
    new_readings = dataset.read(READINGS[NEW_DETECTORS])
    old_readings = dataset.read(READINGS[OLD_DETECTORS])
    return guard.guard_months(Warehouse.scratch(dataset), new_readings, old_readings)


DETECTOR_MONTHS_SQL = """
SELECT strftime(unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH)), '%Y_%m') AS month_key
FROM (
    SELECT strptime(month_key, '%Y_%m') AS d
    FROM (SELECT month_key FROM readings_old UNION SELECT month_key FROM readings_new)
)
"""
GUARDRAIL_MONTHS_SQL = f"""
WITH profile AS ({MONTH_PROFILE_SQL}),
repaired AS (
    SELECT month_key, count(DISTINCT d.det_name_alt) / count(DISTINCT l.det_name_alt) AS ratio
    FROM ({VALID_NEW_LINES_SQL}) AS l
    LEFT JOIN ({REPAIR_DIM_DETECTOR_NEW_SQL}) AS d ON l.det_name_alt = d.det_name_alt
    GROUP BY ALL
),
figures AS (
    SELECT month_key, coalesce(n_rows, 0) AS n_rows, coalesce(n_names, 0) AS n_names,
        (SELECT max(n_rows) FROM profile) AS best_rows,
        (SELECT max(n_names) FROM profile) AS best_names,
        coalesce(mapping_ratio, 1) AS mapping_before,
        CASE WHEN mapping_before < 0.99 THEN ratio ELSE mapping_before END AS mapping_after
    FROM ({DETECTOR_MONTHS_SQL})
    LEFT JOIN profile USING (month_key) LEFT JOIN repaired USING (month_key)
    WHERE month_key >= '2023'
),
judged AS (
    SELECT *, concat_ws(';',
        CASE WHEN n_rows = 0 THEN 'no_data' END,
        CASE WHEN n_names < 5 THEN 'few_names' END,
        CASE WHEN n_rows < 5000 THEN 'few_rows' END,
        CASE WHEN best_names >= 5 AND n_names * 5 < best_names THEN 'names_ratio' END,
        CASE WHEN best_rows >= 5000 AND n_rows * 5 < best_rows THEN 'rows_ratio' END,
        CASE WHEN mapping_after < 0.99 THEN 'mapping' END) AS reasons
    FROM ({DETECTOR_MONTHS_SQL}) LEFT JOIN figures USING (month_key)
)
SELECT month_key, CASE WHEN reasons = '' THEN 'PASS' ELSE 'SKIP' END AS verdict, reasons,
    n_rows, n_names, mapping_before, mapping_after
FROM judged
"""


def guardrail_backfill_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill guardrail checks in order, using only prior months and their repairs as history."""
    dataset = Dataset(spark, folder)
    verdicts = guard.guard_in_order(
        Warehouse.scratch(dataset), dataset.read(READINGS[NEW_DETECTORS])
    )
    repair_columns = ("mapping_before", "n_repaired", "mapping_after")
    return verdicts.select(
        "month_key",
        "baseline_rows",
        "baseline_names",
        *repair_columns,
        "verdict",
        "reasons",
    )


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time dimension, extended to every hour of the months spanned by the readings."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(dataset)
    build.extend_time_dimension(
        warehouse, timeline.build_month_spine(*map(dataset.read, READINGS.values()))
    )
    return warehouse.read(DIM_TIME)


UTC_CALENDAR_SQL = """
timezone('UTC', ts_utc)::DATE AS d_utc, year(d_utc)::INT AS year_utc,
month(d_utc)::INT AS month_utc, day(d_utc)::INT AS day_utc,
hour(timezone('UTC', ts_utc))::INT AS hour_utc
"""
TIME_DIMENSION_SQL = f"""
WITH months AS (
    SELECT strptime(month_key, '%Y_%m') AS d FROM (
        SELECT month_key FROM readings_old UNION SELECT month_key FROM readings_new
        UNION SELECT month_key FROM readings_mq)
),
hours AS (
    SELECT unnest(range(timezone('Europe/Berlin', min(d)),
        timezone('Europe/Berlin', max(d) + INTERVAL 1 MONTH), INTERVAL 1 HOUR)) AS ts_utc
    FROM months
)
SELECT ts_utc, strftime(clock, '%Y_%m') AS month_key, clock::DATE AS date_local,
    hour(clock)::INT AS hour_local, month(clock)::INT AS month_local, {UTC_CALENDAR_SQL}
FROM (SELECT ts_utc, timezone('Europe/Berlin', ts_utc) AS clock FROM hours)
"""
