"""Transform staged readings into one row per entity and hour, then into fact tables.

Only the wide hourly rows (``entity_type``, ``entity_id``, ``ts_utc``, ``month_key``, the six flow
and speed columns and the source quality metrics) are shuffled. Facts, features and indicator values
are all projections of these rows, so they need no additional shuffle or join.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.functions.numbers import cast_to_common_type
from lanetrust.layouts import (
    DETECTOR,
    NEW,
    NEW_DETECTORS,
    OLD,
    OLD_CROSS_SECTIONS,
    OLD_DETECTORS,
    TRAFFIC_COLUMNS,
    VEHICLE_CLASSES,
    SourceFormat,
)
from lanetrust.months import LOCAL_ZONE
from lanetrust.operators.ranking import first_per_group
from lanetrust.operators.readings import reading_timestamp, with_completeness
from lanetrust.tasks import repartition_by_keys

HOUR_KEY = ("entity_id", "entity_type", "ts_utc", "month_key")
SOURCE_QUALITY = (*OLD_DETECTORS.quality.values(), *NEW_DETECTORS.quality.values())

_TRAFFIC_PIVOT_EXPRS = {
    f"{metric}{code}": f"if(vehicle_class_id = {class_id}, {column}, NULL)"
    for class_id, code in VEHICLE_CLASSES.items()
    for metric, column in (("q", "flow_q"), ("v", "speed_v"))
}


def with_entity_id(
    df: DataFrame,
    source_format: SourceFormat,
    dimension: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add ``entity_id`` from the source id for old-layout detectors, otherwise by name lookup."""
    if source_format is OLD_DETECTORS:
        return df.withColumn("entity_id", F.col(source_format.key))
    if source_format is NEW_DETECTORS:
        id_lookup = dimension.groupBy("det_name_alt").agg(
            F.min("det_id15").alias("entity_id")
        )
    else:
        id_lookup = dimension.selectExpr(
            "mq_kurzname AS mq_name", "mq_id15 AS entity_id"
        )
    return df.join(id_lookup, source_format.key, how)


def has_valid_device_time(zone: str = LOCAL_ZONE) -> Column:
    """Check that the device's ``utc`` is null, or a whole hour within the row's local month."""
    return F.isnull("utc") | calendar.is_whole_hour("utc") & calendar.in_local_month(
        "utc", zone
    )


def prepare_old_detector_readings(
    staged: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Normalize old-layout readings using their source ids, even if missing from the dimension."""
    return _normalize_to_utc_hours(
        with_entity_id(staged, OLD_DETECTORS), OLD_DETECTORS, zone
    )


def prepare_new_detector_readings(
    staged: DataFrame, dim_detector: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Normalize new-layout readings, dropping unmapped names and invalid device timestamps."""
    mapped = with_entity_id(
        staged.filter(has_valid_device_time(zone)), NEW_DETECTORS, dim_detector
    )
    return _normalize_to_utc_hours(mapped, NEW_DETECTORS, zone)


def prepare_cross_section_readings(
    staged: DataFrame, dim_mq: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Normalize readings reported directly by mapped cross-sections; lanes are never summed."""
    return _normalize_to_utc_hours(
        with_entity_id(staged, OLD_CROSS_SECTIONS, dim_mq), OLD_CROSS_SECTIONS, zone
    )


def _normalize_to_utc_hours(
    staged: DataFrame, source_format: SourceFormat, zone: str
) -> DataFrame:
    renames = {
        **dict(zip(source_format.traffic, TRAFFIC_COLUMNS, strict=True)),
        **source_format.quality,
    }
    time_columns = {
        "ts_utc": reading_timestamp(source_format, zone),
        "clock_hour": calendar.local_epoch_hours(
            source_format.date, source_format.hour
        ),
    }
    return (
        with_completeness(staged, source_format)
        .withColumns(time_columns)
        .selectExpr(
            f"'{source_format.entity_type}' AS entity_type",
            "entity_id",
            "month_key",
            f"'{source_format.layout}' AS source_layout",
            *(f"{source} AS {name}" for source, name in renames.items()),
            "n_measures",
            *time_columns,
        )
    )


def deduplicate_hours(
    readings: DataFrame, by_day: bool = False, n_partitions: int = 0
) -> DataFrame:
    """Deduplicate by entity, layout and UTC hour, keeping the most complete, then latest, reading.

    After staging an entity has at most 24 rows a day, so partitioning by entity does not cause skew.
    Downstream per-entity aggregates and windows reuse that partitioning. Use ``by_day`` for rows
    that will be written: the same shuffle then range-partitions by UTC day and id. It uses
    ``n_partitions`` if that exceeds the default parallelism; otherwise Spark chooses the count.
    """
    if by_day:
        with_date = readings.withColumn("d_utc", calendar.utc_date("ts_utc"))
        if n_partitions > readings.sparkSession.sparkContext.defaultParallelism:
            partitioned = with_date.repartitionByRange(
                n_partitions, "d_utc", "entity_id"
            )
        else:
            partitioned = with_date.repartitionByRange("d_utc", "entity_id")
    else:
        partitioned = repartition_by_keys(readings, "entity_id")
    key = [*_hour_key(partitioned), "source_layout"]
    order = ["n_measures DESC", "clock_hour DESC"]
    return first_per_group(partitioned, key, order).drop("n_measures", "clock_hour")


def _hour_key(hourly: DataFrame) -> tuple[str, ...]:
    """Return the hourly key, including ``d_utc`` if present so that Spark avoids another shuffle."""
    return ("d_utc", *HOUR_KEY) if "d_utc" in hourly.columns else HOUR_KEY


def merge_layouts(hourly: DataFrame) -> DataFrame:
    """Merge overlapping hours, taking traffic from the new layout and quality metrics from both."""
    is_new = F.col("source_layout") == NEW
    return hourly.groupBy(*_hour_key(hourly)).agg(
        F.when(F.bool_or(is_new), NEW).otherwise(OLD).alias("source_layout"),
        (F.count("*") > 1).alias("in_both"),
        *(F.max_by(name, is_new).alias(name) for name in TRAFFIC_COLUMNS),
        *(F.max(name).alias(name) for name in SOURCE_QUALITY),
    )


def unpivot_to_facts(hourly: DataFrame, id_column: str) -> DataFrame:
    """Unpivot each hourly row into three flow and speed facts, one per vehicle class, keeping nulls."""
    flows, speeds = (
        cast_to_common_type(hourly, TRAFFIC_COLUMNS[offset::2]) for offset in (0, 1)
    )
    class_metrics = zip(VEHICLE_CLASSES, flows, speeds, strict=True)
    stack_args = ", ".join(
        f"{class_id}S, {flow}, {speed}" for class_id, flow, speed in class_metrics
    )
    return hourly.selectExpr(
        f"entity_id AS {id_column}",
        "ts_utc",
        "month_key",
        "source_layout",
        f"stack({len(VEHICLE_CLASSES)}, {stack_args}) AS (vehicle_class_id, flow_q, speed_v)",
    ).select(
        id_column,
        "ts_utc",
        "vehicle_class_id",
        "month_key",
        "flow_q",
        "speed_v",
        "source_layout",
    )


def pivot_to_hours(facts: DataFrame, id_column: str, entity_type: str) -> DataFrame:
    """Pivot ``unpivot_to_facts`` output back to wide hourly rows, without source quality metrics."""
    traffic_aggs = (
        F.expr(f"max({expr}) AS {name}") for name, expr in _TRAFFIC_PIVOT_EXPRS.items()
    )
    grouped = facts.groupBy(F.col(id_column).alias("entity_id"), "ts_utc", "month_key")
    return grouped.agg(F.lit(entity_type).alias("entity_type"), *traffic_aggs)


def pivot_sorted_facts(facts: DataFrame, id_column: str, entity_type: str) -> DataFrame:
    """Pivot like ``pivot_to_hours``, optimized for stored facts that are unique and sorted by entity.

    Each batch is aggregated map-side. Only hours that are incomplete within a batch are shuffled.
    """
    key = ["entity_id", "ts_utc", "month_key"]
    traffic_columns = list(_TRAFFIC_PIVOT_EXPRS)
    pivot_exprs = (f"{expr} AS {name}" for name, expr in _TRAFFIC_PIVOT_EXPRS.items())
    wide = facts.selectExpr(
        f"{id_column} AS entity_id", *key[1:], *pivot_exprs, "1L AS n_facts"
    )
    # Arrow's "one" aggregation returns a non-null value if the group has any.
    aggregations = dict.fromkeys(traffic_columns, "one") | {"n_facts": "sum"}
    renames = {f"{name}_{agg_func}": name for name, agg_func in aggregations.items()}

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([*aggregations.items()])
            )
            yield from aggregated.select([*key, *renames]).rename_columns(
                renames
            ).to_batches()

    partials = wide.mapInArrow(aggregate_batches, wide.schema)
    is_complete = F.col("n_facts") == len(VEHICLE_CLASSES)
    merged = (
        partials.filter(~is_complete)
        .groupBy(key)
        .agg(*(F.max(name).alias(name) for name in traffic_columns))
    )
    hourly = partials.filter(is_complete).drop("n_facts").unionByName(merged)
    return hourly.select(
        *key, F.lit(entity_type).alias("entity_type"), *traffic_columns
    )


def build_quality_facts(detector_hours: DataFrame) -> DataFrame:
    """Select the quality metrics reported by the source, unchanged."""
    return detector_hours.selectExpr(
        "entity_id AS det_id15", "ts_utc", "month_key", *SOURCE_QUALITY, "source_layout"
    )


def with_quality_features(hourly: DataFrame) -> DataFrame:
    """Add quality features to each hourly row.

    ``missing_rate`` is the fraction of vehicle classes with a null flow or speed, for detectors
    only. Facts are unique and have no arrival time, so the duplicate rate and freshness lag are 0.
    """
    n_classes = len(VEHICLE_CLASSES)
    n_incomplete_sql = " + ".join(
        f"CAST(q{code} IS NULL OR v{code} IS NULL AS INT)"
        for code in VEHICLE_CLASSES.values()
    )
    rates_sql = ", ".join(
        f"CAST({n} / {n_classes} AS DECIMAL(18,6))" for n in range(n_classes + 1)
    )
    return hourly.selectExpr(
        "*",
        f"{n_classes} AS row_count",
        f"if(entity_type = '{DETECTOR}', array({rates_sql})[{n_incomplete_sql}], NULL) AS missing_rate",
        "CAST(0 AS DECIMAL(18,6)) AS duplicate_rate",
        "0 AS freshness_lag_h",
    )
