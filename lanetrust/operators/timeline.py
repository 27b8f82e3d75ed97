"""Build month spines and the hourly time dimension, and measure the facts' time coverage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.months import LOCAL_ZONE
from lanetrust.session import create_literal_df, union_all


def create_months_df(spark: SparkSession, months: Iterable[str]) -> DataFrame:
    return create_literal_df(spark, [(month,) for month in months], "month_key string")


def collect_month_keys(*dfs: DataFrame) -> list[str]:
    """Collect the sorted distinct ``month_key`` values. Only one row per month is collected."""
    months_df = union_all(df.select("month_key") for df in dfs).distinct()
    return sorted(row.month_key for row in months_df.collect())


def build_month_spine(*dfs: DataFrame) -> DataFrame:
    """Return every ``month_key`` from the earliest to the latest in the inputs, without gaps."""
    start = calendar.month_start("month_key")
    return (
        union_all(df.select("month_key") for df in dfs)
        .agg(
            F.sequence(F.min(start), F.max(start), F.expr("INTERVAL 1 MONTH")).alias(
                "first_days"
            )
        )
        .selectExpr("explode(first_days) AS first_day")
        .select(calendar.to_month_key("first_day").alias("month_key"))
    )


def build_time_dimension(months_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Build one row per UTC hour of the given local months, with local and UTC calendar columns."""
    one_hour = F.expr("INTERVAL 1 HOUR")
    start = calendar.local_midnight("first_day", zone)
    end = calendar.local_midnight("add_months(first_day, 1)", zone)
    local_date = calendar.local_date("ts_utc", zone)
    return (
        months_df.withColumn("first_day", calendar.month_start("month_key"))
        .select(
            F.explode(F.sequence(start, end - one_hour, one_hour)).alias("ts_utc"),
            "month_key",
        )
        .withColumns(
            {
                "date_local": local_date,
                "hour_local": calendar.local_hour("ts_utc", zone),
                "month_local": F.month(local_date),
                **calendar.utc_calendar_columns("ts_utc"),
            }
        )
    )


def compute_time_coverage(dim_time: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each month's hours with and without facts, and find the first missing hour."""
    present_hours = facts.select("ts_utc").distinct().withColumn("present", F.lit(True))
    return (
        dim_time.join(present_hours, "ts_utc", "left")
        .groupBy("month_key")
        .agg(
            F.expr("min(ts_utc) AS start_utc"),
            F.expr("max(ts_utc) + INTERVAL 1 HOUR AS end_utc"),
            F.expr("count(*) AS expected_hours"),
            F.expr("count(present) AS present_hours"),
            F.expr("count_if(present IS NULL) AS missing_hours"),
            F.expr("min(ts_utc) FILTER (WHERE present IS NULL) AS first_missing"),
        )
    )
