"""Skew-resistant top-N and lag operations that avoid shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_SPLITS = 1024
"""Number of salt or range buckets used to split a group of unknown size."""


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by SQL sort expressions, with a 1-based ``rank``.

    Spark applies small window group limits map-side, which shrinks skewed groups before the
    shuffle. Above the threshold for that optimization, the limit is first applied per salt bucket.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64("*"), NUM_SPLITS))
        rows = _rank_and_limit(salted, [*keys, "_salt"], order_by, limit).drop("_salt")
    return _rank_and_limit(rows, keys, order_by, limit)


def _rank_and_limit(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return rows.withColumn("rank", F.expr(rank_sql)).filter(f"rank <= {limit}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Each map task shuffles only one row per group."""
    return top_n_per_group(rows, keys, order_by, 1).drop("rank")


def with_lag(
    rows: DataFrame, key: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the previous ``value_col`` for each key when ordered by ``order_col``.

    Each key's rows are split into range buckets that are sorted independently. Only the first rows
    of the buckets then share a window partition, where each takes the previous bucket's last value.
    """
    ranges = rows.groupBy(key).agg(
        F.min(order_col).alias("_low"), F.max(order_col).alias("_high")
    )
    bucketed = rows.join(ranges, key).withColumn(
        "_span", F.width_bucket(order_col, "_low", "_high", NUM_SPLITS)
    )
    bucket_window = Window.partitionBy(key, "_span").orderBy(order_col)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = bucketed.withColumns(
        {
            output_col: F.lag(value_col).over(bucket_window),
            "_follows": F.lag(order_col).over(bucket_window),
            "_span_end": F.last(value_col).over(full_window),
        }
    )
    boundary_window = Window.partitionBy(key, "_follows").orderBy(order_col)
    previous_value = F.coalesce(output_col, F.lag("_span_end").over(boundary_window))
    return lagged.select(*rows.columns, previous_value.alias(output_col))
