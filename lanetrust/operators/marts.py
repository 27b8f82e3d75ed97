"""Build the hourly, daily and monthly data marts for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.functions.labels import AVERAGE_BANDS
from lanetrust.functions.numbers import mean_score, rate
from lanetrust.layouts import DETECTOR
from lanetrust.operators.anomaly import NO_SPREAD_SCORE
from lanetrust.operators.confidence import COMPONENTS
from lanetrust.tables import (
    ANOMALY_MONTHLY,
    ANOMALY_SUMMARY,
    KPI_DAILY_MART,
    lineage_columns,
)

GLOBAL, GLOBAL_ID = "global", 0

_NAME_PARTS = ("kpi_family", "vehicle_class", "grain")


def build_kpi_names(definitions: DataFrame) -> DataFrame:
    """Build each KPI's display name (``flow_`` becomes ``volume_``) and split it into parts."""
    name_sql = "regexp_replace(kpi_name, '^flow_', 'volume_')"
    parts = (
        f"split_part({name_sql}, '_', {n}) AS {name}"
        for n, name in enumerate(_NAME_PARTS, 1)
    )
    return definitions.selectExpr(
        "kpi_id", "kpi_name AS kpi_name_raw", f"{name_sql} AS kpi_name", *parts
    )


def with_common_lineage(scored: DataFrame) -> DataFrame:
    """Add value and confidence lineage (run ID and timestamp) when one run computed both."""
    column_pairs = (
        *lineage_columns("value").items(),
        *lineage_columns("confidence").items(),
    )
    return scored.withColumns(
        {target: F.col(source) for source, target in column_pairs}
    )


def with_kpi_names(df: DataFrame, definitions: DataFrame) -> DataFrame:
    """Add the ``build_kpi_names`` columns. The lookup has one row per KPI, so it is broadcast."""
    return df.drop("kpi_name").join(
        F.broadcast(build_kpi_names(definitions)), "kpi_id", "left"
    )


def build_kpi_hourly(scored: DataFrame, definitions: DataFrame) -> DataFrame:
    """Add KPI names and UTC calendar columns to scored values."""
    return with_kpi_names(scored, definitions).withColumns(
        calendar.utc_calendar_columns("ts_utc")
    )


def mean_value() -> Column:
    """Return the mean KPI value aggregate. Values are integers, so they sum exactly as doubles."""
    return F.expr("avg(CAST(value AS DOUBLE))")


def build_kpi_daily(scored: DataFrame, definitions: DataFrame) -> DataFrame:
    """Compute the mean value and the mean and minimum confidence per KPI, entity and UTC day."""
    day = calendar.utc_date("ts_utc").alias("d_utc")
    daily = (
        scored.groupBy("kpi_id", "entity_type", "entity_id", day)
        .agg(
            mean_value().alias("value_avg"),
            mean_score("confidence_score").alias("confidence_score_avg"),
            F.expr("min(confidence_score) AS confidence_score_min"),
        )
        .withColumn(
            "confidence_label_daily", AVERAGE_BANDS.label("confidence_score_avg")
        )
    )
    mart = with_kpi_names(daily, definitions)
    return mart.selectExpr(
        *(name for name in KPI_DAILY_MART.columns if name in mart.columns)
    )


def build_global_rollup(scored: DataFrame) -> DataFrame:
    """Roll up all detectors into one entity per KPI and hour, with their total and mean value."""
    rollup = (
        scored.filter(F.col("entity_type") == DETECTOR)
        .groupBy("kpi_id", "ts_utc", "month_key")
        .agg(
            F.lit(GLOBAL).alias("entity_type"),
            F.lit(GLOBAL_ID).cast("long").alias("entity_id"),
            F.count("*").alias("n_detectors"),
            F.expr("CAST(coalesce(sum(value), 0) AS DECIMAL(38,6)) AS value"),
            mean_value().alias("value_avg"),
            mean_score("confidence_score").alias("confidence_score"),
            F.struct(*(F.avg(name).alias(name) for name in COMPONENTS)).alias(
                "components"
            ),
        )
    )
    label = AVERAGE_BANDS.label("confidence_score").alias("confidence_label")
    return rollup.select("*", label, "components.*").drop("components")


def build_anomaly_hourly(scores: DataFrame) -> DataFrame:
    """Key anomaly scores by detector entity and add UTC calendar columns."""
    return scores.withColumnRenamed("det_id15", "entity_id").withColumns(
        {"entity_type": F.lit(DETECTOR), **calendar.utc_calendar_columns("ts_utc")}
    )


def anomaly_daily(hourly: DataFrame) -> DataFrame:
    """Aggregate anomalies per detector and UTC day."""
    anomaly_count = F.count_if("is_anomaly")
    return hourly.groupBy("entity_id", "d_utc").agg(
        anomaly_count.alias("anomaly_hours"),
        (anomaly_count / F.count("*")).alias("anomaly_rate"),
        (anomaly_count > 0).cast("int").alias("any_anomaly"),
        F.avg("anomaly_score").alias("anomaly_score_avg"),
    )


def anomaly_monthly(hourly: DataFrame, dim_detector: DataFrame) -> DataFrame:
    """Aggregate anomalies, sentinel scores and top-driver mode per local month, detector and model.

    Detector names are added after aggregation with a sort-merge join. Without the hint, Spark
    would broadcast the dimension based on its file size, and every scoring task would also hold
    the whole network's names in memory.
    """
    return ANOMALY_MONTHLY.conform(
        hourly.groupBy("month_key", F.col("entity_id").alias("det_id15"), "model_name")
        .agg(
            F.count("*").alias("n_total"),
            F.count_if("is_anomaly").alias("n_anomaly"),
            F.count_if(F.col("anomaly_score") == NO_SPREAD_SCORE).alias("n_score_999"),
            F.mode("top_driver", deterministic=True).alias("top_driver_mode"),
            F.max("created_at").alias("last_scored_at"),
        )
        .withColumn("anomaly_rate", rate("n_anomaly", "n_total"))
        .join(
            dim_detector.select("det_id15", "det_name_alt").hint("merge"),
            "det_id15",
            "left",
        )
    )


def anomaly_summary(monthly: DataFrame) -> DataFrame:
    """Compute network-wide totals per month and model, pooling the anomaly rate over all hours."""
    return ANOMALY_SUMMARY.conform(
        monthly.groupBy("month_key", "model_name")
        .agg(
            F.count("*").alias("n_detectors"),
            *(
                F.sum(name).alias(name)
                for name in ("n_total", "n_anomaly", "n_score_999")
            ),
            F.max("last_scored_at").alias("last_scored_at"),
        )
        .withColumn("anomaly_rate", rate("n_anomaly", "n_total"))
    )
