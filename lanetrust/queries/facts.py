"""Queries on the hourly fact tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrust.layouts import BOTH_LAYOUTS, TRAFFIC_COLUMNS
from lanetrust.operators import facts, readings, timeline
from lanetrust.operators.anomaly import FEATURES
from lanetrust.plans import build
from lanetrust.plans.network import CROSS_SECTION_KINDS, DETECTOR_KINDS, Network
from lanetrust.queries.dimensions import DETECTOR_MONTHS_SQL, LATEST_MASTER_ROWS_SQL
from lanetrust.queries.readings import (
    BEST_MQ_LINES_SQL,
    BEST_NEW_LINES_SQL,
    BEST_OLD_LINES_SQL,
)
from lanetrust.settings import Settings
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.warehouse import Warehouse
from lanetrust.tables import FACT_DETECTOR, READINGS

HOURS_OF_EACH_LAYOUT_SQL = f"""
SELECT * FROM (
    SELECT detid_15 AS det_id15, by_clock AS ts_utc, month_key, 'old' AS source_layout,
        filled, tag AS d, stunde AS h, qualitaet AS quality_old,
        q_kfz_det_hr AS qkfz, v_kfz_det_hr AS vkfz, q_pkw_det_hr AS qpkw, v_pkw_det_hr AS vpkw,
        q_lkw_det_hr AS qlkw, v_lkw_det_hr AS vlkw
    FROM ({BEST_OLD_LINES_SQL})
    UNION ALL BY NAME
    SELECT det_id15, coalesce(utc, by_clock) AS ts_utc, month_key, 'new' AS source_layout,
        filled, datum_ortszeit AS d, stunde_ortszeit AS h, vollstaendigkeit AS completeness_new,
        zscore_det0, zscore_det1, zscore_det2, hist_cor, qkfz, vkfz, qpkw, vpkw, qlkw, vlkw
    FROM ({BEST_NEW_LINES_SQL})
    JOIN (SELECT det_name_alt, min(det_id15) AS det_id15 FROM dim_detector GROUP BY ALL)
        USING (det_name_alt)
)
WHERE epoch_us(ts_utc) % 3600000000 = 0
    AND strftime(timezone('Europe/Berlin', ts_utc), '%Y_%m') = month_key
QUALIFY row_number() OVER (
    PARTITION BY det_id15, ts_utc, source_layout ORDER BY filled DESC, d DESC, h DESC) = 1
"""
DETECTOR_HOURS_SQL = f"""
SELECT * FROM ({HOURS_OF_EACH_LAYOUT_SQL}) WHERE (source_layout = 'new') = (month_key >= '2023')
"""


def fact_detector_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return flow and speed per detector, UTC hour and vehicle class from both source layouts."""
    return facts.unpivot_to_facts(
        Network.from_folder(spark, folder).hours(DETECTOR_KINDS), "det_id15"
    )


FACT_DETECTOR_HOURLY_SQL = f"""
SELECT det_id15, ts_utc, unnest([1, 2, 3])::SMALLINT AS vehicle_class_id, month_key,
    unnest([qkfz, qpkw, qlkw]) AS flow_q, unnest([vkfz, vpkw, vlkw]) AS speed_v, source_layout
FROM ({DETECTOR_HOURS_SQL})
"""


def fact_mq_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return flow and speed per cross-section, UTC hour and vehicle class."""
    return facts.unpivot_to_facts(
        Network.from_folder(spark, folder).hours(CROSS_SECTION_KINDS), "mq_id15"
    )


FACT_MQ_HOURLY_SQL = f"""
SELECT mq_id15, by_clock AS ts_utc, unnest([1, 2, 3])::SMALLINT AS vehicle_class_id, month_key,
    unnest([q_kfz_mq_hr, q_pkw_mq_hr, q_lkw_mq_hr]) AS flow_q,
    unnest([v_kfz_mq_hr, v_pkw_mq_hr, v_lkw_mq_hr]) AS speed_v, 'old' AS source_layout
FROM (
    SELECT * FROM ({BEST_MQ_LINES_SQL}) JOIN dim_mq ON mq_name = mq_kurzname
    WHERE month_key < '2023'
    QUALIFY row_number() OVER (PARTITION BY mq_id15, by_clock ORDER BY filled DESC, stunde DESC) = 1
)
"""


def fact_quality_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source-provided quality metrics per detector and hour."""
    return facts.build_quality_facts(
        Network.from_folder(spark, folder).hours(DETECTOR_KINDS)
    )


FACT_QUALITY_HOURLY_SQL = f"""
SELECT det_id15, ts_utc, month_key, quality_old, completeness_new,
    zscore_det0, zscore_det1, zscore_det2, hist_cor, source_layout
FROM ({DETECTOR_HOURS_SQL})
"""


def merge_both_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge detector-hours from both layouts in every month, keeping each layout's quality metrics."""
    hourly_df = Network.from_folder(
        spark, folder, Settings(fact_policy=BOTH_LAYOUTS)
    ).hours(DETECTOR_KINDS)
    key_cols = (F.col("entity_id").alias("det_id15"), "ts_utc", "month_key")
    return hourly_df.select(
        *key_cols, "source_layout", "in_both", *TRAFFIC_COLUMNS, *facts.SOURCE_QUALITY
    )


MERGE_BOTH_LAYOUTS_SQL = f"""
SELECT det_id15, ts_utc, month_key, source_layout, count(*) OVER same_hour = 2 AS in_both,
    qkfz, vkfz, qpkw, vpkw, qlkw, vlkw, max(quality_old) OVER same_hour AS quality_old,
    completeness_new, zscore_det0, zscore_det1, zscore_det2, hist_cor
FROM ({HOURS_OF_EACH_LAYOUT_SQL})
WINDOW same_hour AS (PARTITION BY det_id15, ts_utc)
QUALIFY source_layout = 'new' OR NOT in_both
"""


def qa_features_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data quality features for each detector-hour."""
    hourly_df = Network.from_folder(spark, folder).hours(DETECTOR_KINDS)
    return hourly_df.select(
        F.col("entity_id").alias("det_id15"), "ts_utc", "month_key", *FEATURES
    )


QA_FEATURES_HOURLY_SQL = f"""
SELECT det_id15, ts_utc, month_key, count(*)::INT AS row_count,
    avg((flow_q IS NULL OR speed_v IS NULL)::INT)::DECIMAL(18,6) AS missing_rate,
    0::DECIMAL(18,6) AS duplicate_rate, 0 AS freshness_lag_h
FROM ({FACT_DETECTOR_HOURLY_SQL}) GROUP BY det_id15, ts_utc, month_key
"""


def upsert_late_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write facts from on-time readings, then upsert the late-arriving facts by key."""
    on_time_df, late_df = (
        Network.from_folder(spark, folder, lines=row_filter).hours(
            DETECTOR_KINDS, by_day=True
        )
        for row_filter in (~readings.is_late(), readings.is_late())
    )
    warehouse = Warehouse.scratch(Dataset(spark, folder))
    initial_facts_df = facts.unpivot_to_facts(on_time_df, "det_id15")
    warehouse.replace(
        FACT_DETECTOR, build.with_audit_timestamps(initial_facts_df, datetime.now(UTC))
    )
    merged_at = datetime.now(UTC)
    build.merge_facts(
        warehouse, FACT_DETECTOR, facts.unpivot_to_facts(late_df, "det_id15"), merged_at
    )
    merged_df = warehouse.read(FACT_DETECTOR)
    return merged_df.withColumn("change", build.change_type_at(merged_at)).drop(
        "created_at", "updated_at"
    )


IS_LATE_SQL = """
timezone('UTC', ingested_at) >= strptime(month_key, '%Y_%m') + INTERVAL 1 MONTH + INTERVAL 3 DAY
"""
PUNCTUAL_FACTS_SQL = f"""
WITH readings_old AS (FROM main.readings_old WHERE NOT ({IS_LATE_SQL})),
readings_new AS (FROM main.readings_new WHERE NOT ({IS_LATE_SQL}))
{FACT_DETECTOR_HOURLY_SQL}
"""
UPSERT_LATE_FACTS_SQL = f"""
WITH stored AS ({PUNCTUAL_FACTS_SQL}),
updates AS (
    WITH readings_old AS (FROM main.readings_old WHERE {IS_LATE_SQL}),
    readings_new AS (FROM main.readings_new WHERE {IS_LATE_SQL})
    {FACT_DETECTOR_HOURLY_SQL}
)
SELECT *, 'kept' AS change FROM stored ANTI JOIN updates USING (det_id15, ts_utc, vehicle_class_id)
UNION ALL
SELECT *, 'updated' FROM updates SEMI JOIN stored USING (det_id15, ts_utc, vehicle_class_id)
UNION ALL
SELECT *, 'inserted' FROM updates ANTI JOIN stored USING (det_id15, ts_utc, vehicle_class_id)
"""


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the expected, present and missing hours per month in the detector facts."""
    network = Network.from_folder(spark, folder)
    months_df = timeline.build_month_spine(
        *(network.read(READINGS[kind]) for kind in DETECTOR_KINDS)
    )
    return timeline.compute_time_coverage(
        timeline.build_time_dimension(months_df), network.fact_hours()
    )


TIME_COVERAGE_SQL = f"""
WITH hours AS (
    SELECT *, unnest(range(start_utc, end_utc, INTERVAL 1 HOUR)) AS ts_utc FROM (
        SELECT month_key, timezone('Europe/Berlin', strptime(month_key, '%Y_%m')) AS start_utc,
            timezone('Europe/Berlin', strptime(month_key, '%Y_%m') + INTERVAL 1 MONTH) AS end_utc
        FROM ({DETECTOR_MONTHS_SQL}))
)
SELECT month_key, start_utc, end_utc, count(*) AS expected_hours, count(seen) AS present_hours,
    count(*) - count(seen) AS missing_hours, min(ts_utc) FILTER (seen IS NULL) AS first_missing
FROM hours LEFT JOIN (SELECT DISTINCT ts_utc AS seen FROM ({DETECTOR_HOURS_SQL})) ON ts_utc = seen
GROUP BY ALL
"""


def detector_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location and display label of each detector that has data."""
    network = Network.from_folder(spark, folder)
    detector_ids_df = network.fact_hours().select("det_id15").distinct()
    return network.places().join(detector_ids_df, "det_id15", "semi")


DETECTOR_LOOKUP_SQL = f"""
SELECT det_id15, strasse, richtung, "position", d.spur, lon_wgs84, lat_wgs84,
    concat(det_id15, ' — ', strasse, ' / ', richtung, ' / ', "position", ' / Spur ', d.spur,
        ' / (', lat_wgs84, ', ', lon_wgs84, ')') AS label
FROM dim_detector AS d LEFT JOIN ({LATEST_MASTER_ROWS_SQL}) USING (det_id15)
WHERE det_id15 IN (SELECT det_id15 FROM ({DETECTOR_HOURS_SQL}))
"""
