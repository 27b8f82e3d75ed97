"""Detector maintenance reports: outages, flow mismatches and late corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.functions.labels import AVERAGE_BANDS
from lanetrust.functions.numbers import mean_score


def find_outage_episodes(scored_hours: DataFrame) -> DataFrame:
    """Find each detector's runs of consecutive hours with a low ``confidence_label``.

    Uses gaps-and-islands: the epoch hour minus the row number is constant across consecutive
    hours, so it identifies the episode.
    """
    row_number = F.row_number().over(Window.partitionBy("entity_id").orderBy("ts_utc"))
    return (
        scored_hours.filter("confidence_label = 'low'")
        .withColumn("episode", F.expr("unix_seconds(ts_utc) DIV 3600") - row_number)
        .groupBy(F.col("entity_id").alias("det_id15"), "episode")
        .agg(
            F.min("ts_utc").alias("start_utc"),
            F.max("ts_utc").alias("end_utc"),
            F.count("*").alias("n_hours"),
            F.expr("count_if(confidence_score = 0) AS blind_hours"),
        )
        .drop("episode")
    )


def reconcile_cross_sections(
    cross_section_hours: DataFrame, detector_hours: DataFrame, dim_detector: DataFrame
) -> DataFrame:
    """Compare each cross-section's reported flow with the sum of its lane flows, per month.

    Only hours with a non-null flow for the cross-section and all of its lanes are compared.
    """
    lanes = dim_detector.selectExpr("det_id15 AS entity_id", "mq_id15")
    lane_sums = (
        detector_hours.filter("qkfz IS NOT NULL")
        .join(lanes, "entity_id")
        .groupBy("mq_id15", "ts_utc")
        .agg(F.count("*").alias("lanes_seen"), F.sum("qkfz").alias("lane_sum"))
    )
    lane_counts = lanes.groupBy("mq_id15").agg(F.count("*").alias("n_lanes"))
    metrics = {
        "compared_hours": "1",
        "mismatch_hours": "CAST(qkfz != lane_sum AS INT)",
        "mq_flow": "qkfz",
        "lane_flow": "lane_sum",
        "abs_difference": "abs(qkfz - lane_sum)",
    }
    comparable = "qkfz IS NOT NULL AND lanes_seen = n_lanes"
    totals = (
        F.expr(f"sum(if({comparable}, {sql}, 0)) AS {name}")
        for name, sql in metrics.items()
    )
    return (
        cross_section_hours.selectExpr(
            "entity_id AS mq_id15", "ts_utc", "month_key", "qkfz"
        )
        .join(lane_counts, "mq_id15", "left")
        .fillna({"n_lanes": 0})
        .join(lane_sums.hint("merge"), ["mq_id15", "ts_utc"], "left")
        .groupBy("mq_id15", "month_key", "n_lanes")
        .agg(F.count("*").alias("mq_hours"), *totals)
    )


def find_changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find detector-days whose hour count, flow or confidence differs between two snapshots."""

    def aggregate_daily(scored_hours: DataFrame, side: str) -> DataFrame:
        day = calendar.utc_date("ts_utc").alias("d_utc")
        return (
            scored_hours.groupBy(F.col("entity_id").alias("det_id15"), day)
            .agg(
                F.count("*").alias(f"hours_{side}"),
                F.sum("qkfz").alias(f"flow_{side}"),
                mean_score("confidence_score").alias(f"confidence_{side}"),
            )
            .withColumn(f"label_{side}", AVERAGE_BANDS.label(f"confidence_{side}"))
        )

    metrics = ("hours", "flow", "confidence")
    columns = (
        f"{name}_{side}" for name in (*metrics, "label") for side in ("before", "after")
    )
    return (
        aggregate_daily(before, "before")
        .join(aggregate_daily(after, "after"), ["det_id15", "d_utc"], "full")
        .fillna(0, ["hours_before", "hours_after"])
        .filter(
            " OR ".join(
                f"{name}_before IS DISTINCT FROM {name}_after" for name in metrics
            )
        )
        .select("det_id15", "d_utc", *columns)
    )
