"""Diagnostic statistics for all entities in the hourly indicator mart, or any subset of it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.functions.labels import HEALTH_BANDS, HOURLY_BANDS
from lanetrust.functions.numbers import mean_score, percent
from lanetrust.layouts import DETECTOR
from lanetrust.operators.marts import mean_value

_ENTITY_KEY = ("entity_type", "entity_id")


def aggregate_by_utc_month(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by the month of ``d_utc`` and ``keys``, formatting ``utc_month`` once per group."""
    return (
        rows.groupBy(F.trunc("d_utc", "month").alias("first_day"), *keys)
        .agg(*(column.alias(name) for name, column in aggregates.items()))
        .select(
            calendar.to_month_key("first_day").alias("utc_month"), *keys, *aggregates
        )
    )


def _filter_detectors(hourly: DataFrame) -> DataFrame:
    return hourly.filter(F.col("entity_type") == DETECTOR)


def compute_detector_health(hourly: DataFrame, dim_detector: DataFrame) -> DataFrame:
    """Compute monthly health per detector and indicator, for detectors with coordinates."""
    locations = dim_detector.selectExpr(
        "det_id15 AS entity_id", "lon_wgs84", "lat_wgs84"
    ).dropna()
    monthly = aggregate_by_utc_month(
        _filter_detectors(hourly),
        ["entity_id", "kpi_family", "vehicle_class"],
        avg_confidence=mean_score("confidence_score"),
        avg_value=mean_value(),
        periods=F.count("confidence_score"),
    ).withColumn("health", HEALTH_BANDS.label("avg_confidence"))
    return monthly.join(locations, "entity_id").select(
        *monthly.columns, "lon_wgs84", "lat_wgs84"
    )


def compute_detector_stability(
    hourly: DataFrame, low_threshold: float = 0.5
) -> DataFrame:
    """Compute each detector's mean confidence and low-confidence count at hourly and daily grain."""
    keys = ("entity_id", "kpi_family")
    daily = (
        _filter_detectors(hourly)
        .groupBy(*keys, "kpi_id", "d_utc")
        .agg(
            mean_score("confidence_score").alias("mean"),
            F.count("*").alias("hours"),
            F.count_if(F.col("confidence_score") < low_threshold).alias("low_hours"),
        )
    )
    monthly = aggregate_by_utc_month(
        daily,
        keys,
        n_hours=F.sum("hours"),
        hourly_mean=F.expr("sum(mean * hours) / sum(hours)"),
        n_low_hours=F.sum("low_hours"),
        n_days=F.count("*"),
        daily_mean=F.avg("mean"),
        n_low_days=F.count_if(F.col("mean") < low_threshold),
    )
    return monthly.selectExpr(
        "*",
        """stack(2,
            'hourly', n_hours, hourly_mean, n_low_hours,
            'daily', n_days, daily_mean, n_low_days
        ) AS (period, n_periods, avg_conf, low_conf_periods)""",
    ).select("period", "utc_month", *keys, "n_periods", "avg_conf", "low_conf_periods")


def compute_confidence_heatmap(hourly: DataFrame) -> DataFrame:
    """Compute mean confidence per entity type, indicator family, UTC day and hour."""
    return hourly.groupBy("entity_type", "kpi_family", "d_utc", "hour_utc").agg(
        F.count("*").alias("n_rows"),
        mean_score("confidence_score").alias("avg_confidence"),
    )


def compute_daily_pattern(hourly: DataFrame) -> DataFrame:
    """Pivot each detector's mean value and confidence to daily rows with a column per UTC hour."""
    day_keys = ("entity_id", "kpi_family", "d_utc")
    return (
        _filter_detectors(hourly)
        .groupBy(*day_keys, "hour_utc")
        .agg(
            mean_value().alias("value"),
            F.expr("avg(CAST(confidence_score AS DOUBLE)) AS score"),
        )
        .selectExpr(
            *day_keys,
            "hour_utc",
            "stack(2, 'value', value, 'confidence', score) AS (measure, mean)",
        )
        .groupBy(*day_keys, "measure")
        .agg(
            *(
                F.expr(f"max(mean) FILTER (WHERE hour_utc = {h}) AS h{h:02d}")
                for h in range(24)
            )
        )
    )


def compute_entity_coverage(hourly: DataFrame) -> DataFrame:
    """Compute each entity's coverage per UTC month at hourly and daily grain."""
    daily = hourly.groupBy(*_ENTITY_KEY, "d_utc").agg(
        F.expr("bit_or(shiftleft(1, hour_utc)) AS hours")
    )
    monthly = aggregate_by_utc_month(
        daily,
        _ENTITY_KEY,
        by_hours=F.sum(F.bit_count("hours")),
        by_days=F.expr("count(*) * 24"),
        total_hours=F.expr("day(last_day(max(d_utc))) * 24L"),
    )
    return monthly.selectExpr(
        "utc_month",
        *_ENTITY_KEY,
        "stack(2, 'hourly', by_hours, 'daily', by_days) AS (period, visible_hours)",
        "total_hours",
    ).withColumns(
        {
            "missing_hours": F.expr("total_hours - visible_hours"),
            "coverage_pct": percent("visible_hours", "total_hours"),
        }
    )


def compute_label_shares(hourly: DataFrame) -> DataFrame:
    """Compute each confidence label's percentage of hours per entity, indicator and UTC month."""
    shares = {
        f"{label}_pct": percent(f"count_if(confidence_label = '{label}')", "count(*)")
        for label in HOURLY_BANDS.names
    }
    return aggregate_by_utc_month(
        hourly, [*_ENTITY_KEY, "kpi_id"], n_rows=F.count("*"), **shares
    ).selectExpr("*", "CAST(medium_pct + low_pct AS DECIMAL(4,1)) AS medium_low_pct")


def compute_confidence_histogram(hourly: DataFrame, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram over each entity's monthly score range, keeping empty bins.

    Bins are right-inclusive and use exact decimals. Constant scores go to the middle bin.
    """
    group_keys = ("utc_month", *_ENTITY_KEY)
    group_window = Window.partitionBy(*group_keys)
    score_bounds = {
        "score_min": F.min("confidence_score").over(group_window),
        "score_max": F.max("confidence_score").over(group_window),
    }
    bin_expr = F.expr(f"""CASE WHEN score_min = score_max THEN {(bins + 1) // 2}
        ELSE greatest(ceil((confidence_score - score_min) * {bins} / (score_max - score_min)), 1)
    END""")
    bin_counts = ", ".join(
        f"sum(if(bin = {bin_id}, n, 0))" for bin_id in range(1, bins + 1)
    )
    return (
        aggregate_by_utc_month(
            hourly, [*_ENTITY_KEY, "confidence_score"], n=F.count("confidence_score")
        )
        .filter("n > 0")
        .withColumns(score_bounds)
        .withColumn("bin", bin_expr)
        .groupBy(*group_keys, *score_bounds)
        .agg(F.expr(f"array({bin_counts}) AS sizes"), F.sum("n").alias("total"))
        .selectExpr("*", "posexplode(sizes) AS (place, n_scores)")
        .selectExpr(
            *group_keys,
            "place + 1 AS bin",
            *score_bounds,
            "n_scores",
            "100 * n_scores / total AS percent",
        )
    )
