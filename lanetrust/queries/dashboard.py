"""Dashboard queries: filtered extracts and summary statistics from the KPI marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanetrust.layouts import DETECTOR, SOURCE_FORMATS, SourceFormat
from lanetrust.operators import diagnostics, marts, selection
from lanetrust.operators.indicators import build_kpi_definitions
from lanetrust.operators.selection import DashboardFilters
from lanetrust.plans.network import DETECTOR_KINDS, Network
from lanetrust.queries.indicators import KPI_DAILY_MART_SQL, KPI_HOURLY_MART_SQL
from lanetrust.sources.dataset import Dataset
from lanetrust.tables import DIM_DETECTOR

HOURS_BY_UTC_MONTH_SQL = f"""
SELECT strftime(d_utc, '%Y_%m') AS utc_month, * FROM ({KPI_HOURLY_MART_SQL})
"""


def _hourly(
    spark: SparkSession, folder: str, formats: Sequence[SourceFormat] = SOURCE_FORMATS
) -> DataFrame:
    return Network.from_folder(spark, folder).hourly_mart(formats, components=False)


def kpi_slice(
    spark: SparkSession,
    folder: str,
    filters: DashboardFilters = DashboardFilters(
        "2023_02", DETECTOR, "volume", label="low"
    ),
) -> DataFrame:
    """Return filtered KPIs at hourly and daily grain (default: a month's low-confidence flows)."""
    network = Network.from_folder(spark, folder)
    if filters.entity_type == marts.GLOBAL:
        scored_kpis = marts.build_global_rollup(network.scored_values(DETECTOR_KINDS))
    else:
        scored_kpis = network.scored_values(
            DETECTOR_KINDS if filters.entity_type == DETECTOR else SOURCE_FORMATS
        )
    hourly_kpis = marts.build_kpi_hourly(scored_kpis, build_kpi_definitions(spark))
    return selection.build_extract(hourly_kpis, build_kpi_definitions(spark), filters)


KPI_SLICE_SQL = f"""
WITH periods AS (
    SELECT 'hourly' AS period, ts_utc AS period_start, * REPLACE (value::DOUBLE AS value)
    FROM ({KPI_HOURLY_MART_SQL})
    UNION ALL BY NAME
    SELECT 'daily' AS period, timezone('UTC', d_utc::TIMESTAMP) AS period_start, *,
        value_avg AS value, confidence_score_avg AS confidence_score,
        confidence_label_daily AS confidence_label
    FROM ({KPI_DAILY_MART_SQL})
)
SELECT period, entity_id, vehicle_class, period_start, value, confidence_score, volume_score,
    null_score, 'Detektor' AS entity_type_label, 'Flow / Volume (vehicles/hour)' AS value_label
FROM periods
WHERE strftime(d_utc, '%Y_%m') = '2023_02' AND entity_type = 'detector' AND kpi_family = 'volume'
    AND confidence_label = 'low'
"""


def kpi_facets(spark: SparkSession, folder: str) -> DataFrame:
    """List filter values for month, entity type, KPI family, vehicle class and confidence label."""
    return selection.compute_facets(_hourly(spark, folder))


KPI_FACETS_SQL = f"""
SELECT facet, facet_value,
    (CASE WHEN facet = 'utc_month' THEN rank() OVER (PARTITION BY facet ORDER BY facet_value DESC)
          ELSE rank() OVER (PARTITION BY facet ORDER BY facet_value) END)::INT AS sort_order,
    count(*) AS n_rows
FROM ({HOURS_BY_UTC_MONTH_SQL})
UNPIVOT (facet_value FOR facet IN (
    utc_month, entity_type, kpi_family, vehicle_class, confidence_label))
GROUP BY facet, facet_value
"""


def detector_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly health per detector and KPI, with the detector's coordinates."""
    dim_detector = Dataset(spark, folder).read(DIM_DETECTOR)
    return diagnostics.compute_detector_health(
        _hourly(spark, folder, DETECTOR_KINDS), dim_detector
    )


DETECTOR_HEALTH_SQL = f"""
SELECT utc_month, entity_id, kpi_family, vehicle_class, avg(confidence_score) AS avg_confidence,
    avg(value) AS avg_value, count(*) AS periods,
    CASE WHEN sum(confidence_score) >= 0.9 * count(*) THEN 'High'
         WHEN sum(confidence_score) >= 0.7 * count(*) THEN 'Medium' ELSE 'Low' END AS health,
    lon_wgs84, lat_wgs84
FROM ({HOURS_BY_UTC_MONTH_SQL}) JOIN dim_detector ON entity_id = det_id15
WHERE entity_type = 'detector' AND lon_wgs84 IS NOT NULL AND lat_wgs84 IS NOT NULL GROUP BY ALL
"""


def detector_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each detector's mean confidence and low-confidence count at hourly and daily grain."""
    return diagnostics.compute_detector_stability(
        _hourly(spark, folder, DETECTOR_KINDS)
    )


DETECTOR_STABILITY_SQL = f"""
WITH periods AS (
    SELECT 'hourly' AS period, d_utc, entity_type, entity_id, kpi_family, confidence_score AS score
    FROM ({KPI_HOURLY_MART_SQL})
    UNION ALL
    SELECT 'daily', d_utc, entity_type, entity_id, kpi_family, confidence_score_avg
    FROM ({KPI_DAILY_MART_SQL})
)
SELECT period, strftime(d_utc, '%Y_%m') AS utc_month, entity_id, kpi_family, count(*) AS n_periods,
    avg(score) AS avg_conf, count(*) FILTER (round(score, 12) < 0.5) AS low_conf_periods
FROM periods WHERE entity_type = 'detector' GROUP BY ALL
"""


def confidence_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute network-wide mean confidence per UTC day and hour."""
    return diagnostics.compute_confidence_heatmap(_hourly(spark, folder))


CONFIDENCE_HEATMAP_SQL = f"""
SELECT entity_type, kpi_family, d_utc, hour_utc, count(*) AS n_rows,
    avg(confidence_score) AS avg_confidence
FROM ({KPI_HOURLY_MART_SQL}) GROUP BY ALL
"""


def daily_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each detector's values and confidence scores into daily rows with 24 hour columns."""
    return diagnostics.compute_daily_pattern(_hourly(spark, folder, DETECTOR_KINDS))


DAILY_PATTERN_SQL = f"""
SELECT entity_id, kpi_family, d_utc, measure,
    {", ".join(f"avg(figure) FILTER (hour_utc = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM (
    SELECT *, unnest(['value', 'confidence']) AS measure, unnest([value, confidence_score]) figure
    FROM ({KPI_HOURLY_MART_SQL}) WHERE entity_type = 'detector'
) GROUP BY ALL
"""


def entity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly data coverage for each detector and cross-section."""
    return diagnostics.compute_entity_coverage(_hourly(spark, folder))


ENTITY_COVERAGE_SQL = f"""
SELECT *, total_hours - visible_hours AS missing_hours,
    (round_even(1000 * visible_hours / total_hours, 0) / 10)::DECIMAL(4,1) AS coverage_pct
FROM (
    SELECT utc_month, entity_type, entity_id, unnest(['hourly', 'daily']) AS period,
        unnest([count(DISTINCT ts_utc), 24 * count(DISTINCT d_utc)]) AS visible_hours,
        24 * day(last_day(min(d_utc))) AS total_hours
    FROM ({HOURS_BY_UTC_MONTH_SQL}) GROUP BY utc_month, entity_type, entity_id
)
"""


def label_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of high, medium and low confidence hours per entity, KPI and month."""
    return diagnostics.compute_label_shares(_hourly(spark, folder))


LABEL_SHARES_SQL = f"""
SELECT utc_month, entity_type, entity_id, kpi_id, n_rows,
    (round_even(1000 * high / n_rows, 0) / 10)::DECIMAL(4,1) AS high_pct,
    (round_even(1000 * medium / n_rows, 0) / 10)::DECIMAL(4,1) AS medium_pct,
    (round_even(1000 * low / n_rows, 0) / 10)::DECIMAL(4,1) AS low_pct,
    (medium_pct + low_pct)::DECIMAL(4,1) AS medium_low_pct
FROM (
    SELECT utc_month, entity_type, entity_id, kpi_id, count(*) AS n_rows,
        count(*) FILTER (confidence_label = 'high') AS high,
        count(*) FILTER (confidence_label = 'medium') AS medium,
        count(*) FILTER (confidence_label = 'low') AS low
    FROM ({HOURS_BY_UTC_MONTH_SQL}) GROUP BY ALL
)
"""


def confidence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Bin confidence scores into ten equal-width bins spanning each entity's monthly range."""
    return diagnostics.compute_confidence_histogram(_hourly(spark, folder))


CONFIDENCE_HISTOGRAM_SQL = f"""
WITH candidates AS (
    SELECT *, unnest(range(1, 11))::INT AS bin FROM (
        SELECT utc_month, entity_type, entity_id, min(confidence_score) OVER own AS score_min,
            max(confidence_score) OVER own AS score_max, score_max - score_min AS width,
            10 * (confidence_score - score_min) AS distance
        FROM ({HOURS_BY_UTC_MONTH_SQL})
        WINDOW own AS (PARTITION BY utc_month, entity_type, entity_id))
)
SELECT utc_month, entity_type, entity_id, bin, score_min, score_max,
    count(*) FILTER (CASE WHEN width = 0 THEN bin = 5
        ELSE distance <= bin * width AND (bin = 1 OR distance > (bin - 1) * width) END) AS n_scores,
    100 * n_scores / count(*) AS "percent"
FROM candidates GROUP BY utc_month, entity_type, entity_id, bin, score_min, score_max
"""
