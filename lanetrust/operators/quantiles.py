"""Exact quantiles of groups that are far too large for one task.

Rows are first counted per distinct value, which combines in the map tasks. Quantiles are then
read off that frequency table, interpolating linearly at position ``q × (n − 1)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_LOG_UNIT = 1024


def _count_frequencies(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """How often (``n``) each non-null ``value`` occurs in each group."""
    counted = (
        rows.groupBy(*keys, value).agg(F.expr(f"count({value}) AS n")).filter("n > 0")
    )
    return counted.selectExpr(*keys, f"CAST({value} AS DOUBLE) AS value", "n")


def _count_bucketed_frequencies(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Frequencies with a logarithmic ``bucket``, about a thousandth of its magnitude wide."""
    return _count_frequencies(rows, keys, value).selectExpr(
        "*",
        f"floor(sign(value) * ln(1 + abs(value)) * {_BUCKETS_PER_LOG_UNIT}) AS bucket",
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Add the group's size, and how many of its values come up to and including each entry."""
    frame = f"PARTITION BY {', '.join(keys)} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING"
    return counts.withColumns(
        {
            "n_values": F.expr(f"sum(n) OVER ({frame} AND UNBOUNDED FOLLOWING)"),
            "n_through": F.expr(f"sum(n) OVER ({frame} AND CURRENT ROW)"),
        }
    )


def _quantile_position_sql(quantile: float, size: str = "n_values") -> str:
    """The quantile's zero-based position, in decimals so that a whole number stays one."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, got {quantile}")
    return f"(({size} - 1) * {quantile}BD)"


def _quantile_bounds(quantile: float, value: str = "value") -> tuple[Column, Column]:
    """Aggregates over ranked entries: the values on either side of the quantile's position."""
    below, above = (
        F.expr(
            f"min(if(n_through > {side}({_quantile_position_sql(quantile)}), {value}, NULL))"
        )
        for side in ("floor", "ceil")
    )
    return below, above


def _interpolate(
    ranked: DataFrame, keys: Sequence[str], quantile: float, name: str
) -> DataFrame:
    below, above = _quantile_bounds(quantile)
    fraction = F.expr(
        f"CAST({_quantile_position_sql(quantile, 'max(n_values)')} % 1 AS DOUBLE)"
    )
    return ranked.groupBy(*keys).agg(
        F.max("n_values").alias("n_values"),
        (below + (above - below) * fraction).alias(name),
    )


def discrete_quantile(
    rows: DataFrame, keys: Sequence[str], value: str, quantile: float, name: str
) -> DataFrame:
    """``n_values`` and the quantile per group, for values from a small domain such as counts.

    A task sorts one group's distinct values, however many rows share them.
    """
    ranked = _with_cumulative_counts(
        _count_frequencies(rows, keys, value), keys, "value"
    )
    return _interpolate(ranked, keys, quantile, name)


def continuous_quantile(
    rows: DataFrame, keys: Sequence[str], value: str, quantile: float, name: str
) -> DataFrame:
    """As ``discrete_quantile``, for values that may all differ.

    A histogram with logarithmic buckets locates the quantile. Only the one or two buckets around
    it are sorted.
    """
    counts = _count_bucketed_frequencies(rows, keys, value)
    histogram = counts.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
    position = _quantile_position_sql(quantile)
    around = (
        _with_cumulative_counts(histogram, keys, "bucket")
        .filter(f"n_through > floor({position}) AND n_through - n <= ceil({position})")
        .selectExpr(*keys, "bucket", "n_values", "n_through - n AS n_before")
    )
    in_bucket = Window.partitionBy(*keys, "bucket").orderBy("value")
    ranked = counts.join(around, [*keys, "bucket"]).withColumn(
        "n_through", F.col("n_before") + F.sum("n").over(in_bucket)
    )
    return _interpolate(ranked, keys, quantile, name)


def _with_middle_values(
    counts: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Add the group's two middle values of each column: ``<column>_below``, ``<column>_above``."""
    group = Window.partitionBy(*keys)
    for column in columns:
        below, above = _quantile_bounds(0.5, column)
        middle = {
            f"{column}_below": below.over(group),
            f"{column}_above": above.over(group),
        }
        counts = _with_cumulative_counts(counts, keys, column).withColumns(middle)
    return counts


def compute_compact_frequencies(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """A short frequency table per group that has the same median and MAD as its rows.

    A histogram bounds the median, hence each bucket's distance from it, and hence the MAD. A bucket
    that can hold neither matters only by its size, so its lowest value stands for all.
    """
    counts = _count_bucketed_frequencies(rows, keys, value)
    histogram = counts.groupBy(*keys, "bucket").agg(
        F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    least = "(low_below + low_above) / 2"
    most = "(high_below + high_above) / 2"
    distances = _with_middle_values(histogram, keys, "low", "high").selectExpr(
        "*",
        f"greatest(low - {most}, {least} - high, 0D) AS near",
        f"greatest(high - {least}, {most} - low) AS far",
    )
    # Joined on a struct, which is never null: no filter is inferred that would force a second scan.
    cell = F.struct(*keys, "bucket").alias("cell")
    settled = (
        _with_middle_values(distances, keys, "near", "far")
        .filter("low < high AND low NOT IN (low_below, low_above)")
        .filter("far < near_below OR near > far_above")
        .select(cell, "low")
    )
    return (
        counts.select("*", cell)
        .join(settled, "cell", "left")
        .groupBy(*keys, F.coalesce("low", "value").alias("value"))
        .agg(F.sum("n").alias("n"))
    )


def compute_median_and_mad(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """``median`` and the median absolute distance from it (``mad``), from one pass over the rows.

    Both are exact, and the values may all differ: a task sorts one group's histogram and the
    distinct values of the few buckets that decide.
    """
    distances = (
        _with_middle_values(
            compute_compact_frequencies(rows, keys, value), keys, "value"
        )
        .selectExpr("*", "(value_below + value_above) / 2 AS median")
        .selectExpr("*", "abs(value - median) AS distance")
    )
    nearer, farther = _quantile_bounds(0.5, "distance")
    return (
        _with_cumulative_counts(distances, keys, "distance")
        .groupBy(*keys)
        .agg(F.max("median").alias("median"), ((nearer + farther) / 2).alias("mad"))
    )
