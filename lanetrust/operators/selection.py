"""Dashboard filters, facets and extracts over the KPI marts."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.functions import calendar, labels
from lanetrust.months import first_day, shift, add_adjacent_months
from lanetrust.operators import marts
from lanetrust.session import union_all

ALL = "all"

_FACETS = ("entity_type", "kpi_family", "vehicle_class", "confidence_label")


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filter values. Set a field to ``all`` to disable that filter."""

    utc_month: str = ALL
    entity_type: str = ALL
    kpi_family: str = ALL
    vehicle_class: str = ALL
    label: str = ALL
    entity_id: int | str = ALL


def apply_filters(hourly: DataFrame, filters: DashboardFilters) -> DataFrame:
    """Apply every filter except the confidence label to the hourly mart.

    The UTC month filter also lists the local months that can overlap it, for partition pruning.
    """
    if filters.utc_month != ALL:
        start = first_day(filters.utc_month)
        end = first_day(shift(filters.utc_month, 1))
        hourly = hourly.filter(
            F.col("month_key").isin(add_adjacent_months([filters.utc_month]))
            & (F.col("d_utc") >= start)
            & (F.col("d_utc") < end)
        )
    for name in ("entity_type", "kpi_family", "vehicle_class", "entity_id"):
        if (value := getattr(filters, name)) != ALL:
            hourly = hourly.filter(F.col(name) == value)
    return hourly


def build_extract(
    hourly: DataFrame, definitions: DataFrame, filters: DashboardFilters
) -> DataFrame:
    """Build a filtered extract at hourly and daily grain, with display labels.

    Each grain is filtered on its own confidence label.
    """
    filtered = apply_filters(hourly, filters)
    hourly_rows = filtered.withColumns(
        {"period": F.lit("hourly"), "period_start": F.col("ts_utc")}
    )
    daily_rows = marts.build_kpi_daily(filtered, definitions).withColumns(
        {
            "period": F.lit("daily"),
            "period_start": calendar.utc_midnight("d_utc"),
            "value": F.col("value_avg"),
            "confidence_score": F.col("confidence_score_avg"),
            "confidence_label": F.col("confidence_label_daily"),
        }
    )
    combined = union_all([hourly_rows, daily_rows])
    if filters.label != ALL:
        combined = combined.filter(F.col("confidence_label") == filters.label)
    keys = ("period", "entity_id", "vehicle_class", "period_start")
    metrics = ("value", "confidence_score", "volume_score", "null_score")
    return combined.select(
        *keys,
        *metrics,
        labels.entity_type_label("entity_type").alias("entity_type_label"),
        labels.unit_label("kpi_family").alias("value_label"),
    )


def between(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to rows with ``ts_utc`` in the half-open interval ``[start, end)``."""
    return df.filter((F.col("ts_utc") >= start) & (F.col("ts_utc") < end))


def compute_facets(hourly: DataFrame) -> DataFrame:
    """Return each facet value with its row count and sort order. Months sort newest first."""
    counts = (
        hourly.groupBy(F.trunc("d_utc", "month").alias("first_day"), *_FACETS)
        .count()
        .withColumn("utc_month", calendar.to_month_key("first_day"))
        .unpivot("count", ["utc_month", *_FACETS], "facet", "facet_value")
        .groupBy("facet", "facet_value")
        .agg(F.sum("count").alias("n_rows"))
    )
    month = F.when(F.col("facet") == "utc_month", F.col("facet_value"))
    rank = F.row_number().over(
        Window.partitionBy("facet").orderBy(month.desc(), "facet_value")
    )
    return counts.select("facet", "facet_value", rank.alias("sort_order"), "n_rows")
