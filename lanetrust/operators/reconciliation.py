"""Reconcile row counts: each delivered line is loaded as facts or dropped by a specific step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.layouts import NEW, CutoverPolicy, SourceFormat, Policy
from lanetrust.months import LOCAL_ZONE
from lanetrust.operators import facts, readings


def _sum_if(condition: Column, value_sql: str) -> Column:
    return F.sum(F.when(condition, F.expr(value_sql)).otherwise(0))


def reconcile_row_counts(
    lines: DataFrame,
    kind: SourceFormat,
    dimension: DataFrame,
    policy: Policy = CutoverPolicy(),
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Count the rows delivered, dropped by each load step and loaded, per month.

    The steps mirror the fact load, in the same order. The input is scanned once: each aggregation
    groups one step's duplicates and carries their counts forward. The keys of rejected rows are
    set to null so that map-side aggregation collapses them.
    """
    reason = F.col("fate")
    is_retained = F.col("fate").isNull()
    is_valid = F.coalesce(readings.is_valid(kind), F.lit(False))
    staging_error = F.when(~is_valid, "invalid").when(
        ~policy.allows(kind.layout), "wrong_layout"
    )
    device_ts = F.col("utc") if kind.layout == NEW else F.lit(None).cast("timestamp")
    distinct_lines = (
        readings.with_completeness(lines, kind)
        .withColumns({"fate": staging_error, "utc": device_ts})
        .groupBy("line_id", "month_key", "fate", *kind.slot, "n_measures", "utc")
        .agg(F.count("*").alias("n_rows"))
    )

    dedup_keys = (F.when(is_retained, F.col(name)).alias(name) for name in kind.slot)
    deduped = distinct_lines.groupBy("month_key", "fate", *dedup_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_lines"),
        F.max(F.struct("n_measures", "line_id", "utc"))["utc"].alias("utc"),
    )

    load_error = F.when(F.isnull("entity_id"), "unmapped").when(
        ~facts.has_valid_device_time(zone), "bad_time"
    )
    reading_ts = readings.reading_timestamp(kind, zone)
    fact_keys = (
        F.when(is_retained, column) for column in (F.col("entity_id"), reading_ts)
    )
    hourly_counts = (
        facts.with_entity_id(deduped, kind, dimension, "left")
        .withColumns({"is_staged": is_retained, "fate": F.coalesce("fate", load_error)})
        .groupBy("month_key", "is_staged", "fate", *fact_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_winners"),
        )
    )
    return hourly_counts.groupBy("month_key").agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr("sum(n_rows - n_lines) AS replayed"),
        *(
            _sum_if(reason == name, "n_lines").alias(name)
            for name in ("invalid", "wrong_layout")
        ),
        _sum_if(F.col("is_staged"), "n_lines - n_winners").alias("superseded"),
        *(
            _sum_if(reason == name, "n_winners").alias(name)
            for name in ("unmapped", "bad_time")
        ),
        _sum_if(is_retained, "n_winners - 1").alias("collided"),
        F.count_if(is_retained).alias("loaded"),
    )
