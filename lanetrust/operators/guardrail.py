"""Completeness and mapping checks that a new-layout month must pass before processing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.layouts import NEW_DETECTORS
from lanetrust.operators import readings

PASS, SKIP = "PASS", "SKIP"

_SKETCH_BITS = 15
"""An HLL sketch with 2^15 registers uses at most 32 KB and has a standard error of about 0.6%."""


@dataclass(frozen=True)
class GuardrailThresholds:
    """Minimum thresholds for a month. The size ratios are relative to the largest month."""

    min_names: int = 5
    min_rows: int = 5000
    min_names_ratio: float = 0.20
    min_rows_ratio: float = 0.20
    min_mapping: float = 0.99

    def large_enough(self) -> Column:
        return (F.col("n_rows") >= self.min_rows) & (F.col("n_names") >= self.min_names)


def month_sizes(names: DataFrame, dim_detector: DataFrame) -> DataFrame:
    """Aggregate ``readings.summarize_reporting_keys`` into monthly counts and a mapping ratio."""
    known_names = (
        dim_detector.select("det_name_alt").distinct().withColumn("known", F.lit(True))
    )
    return (
        names.join(known_names, "det_name_alt", "left")
        .groupBy("month_key")
        .agg(
            F.sum("n_hours").alias("n_rows"),
            F.count("*").alias("n_names"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("known").alias("n_mapped"),
            F.expr("count(known) / count(*) AS mapping_ratio"),
        )
    )


def fill_missing_months(sizes: DataFrame, months: DataFrame) -> DataFrame:
    """Add rows for months without data, with zero counts and a mapping ratio of 1."""
    defaults = {"n_rows": 0, "n_names": 0, "n_mapped": 0, "mapping_ratio": 1.0}
    return sizes.join(months, "month_key", "full").fillna(defaults)


def with_baselines(sizes: DataFrame, cumulative: bool = False) -> DataFrame:
    """Add the maximum row and name counts across all months, or running maxima if ``cumulative``.

    The window is unpartitioned, but its input has only one row per month.
    """
    frame_end = Window.currentRow if cumulative else Window.unboundedFollowing
    window = Window.orderBy("month_key").rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    return sizes.withColumns(
        {
            f"baseline_{metric}": F.max(f"n_{metric}").over(window)
            for metric in ("rows", "names")
        }
    )


def with_verdict(
    profile: DataFrame, thresholds: GuardrailThresholds = GuardrailThresholds()
) -> DataFrame:
    """Add ``verdict`` and ``reasons`` from sizes, baselines and the post-repair ``mapping_after``."""

    def is_below_ratio(metric: str, min_baseline: int, min_ratio: float) -> Column:
        baseline = F.col(f"baseline_{metric}")
        return (baseline >= min_baseline) & (
            F.try_divide(f"n_{metric}", baseline) < min_ratio
        )

    checks = {
        "no_data": F.col("n_rows") == 0,
        "few_names": F.col("n_names") < thresholds.min_names,
        "few_rows": F.col("n_rows") < thresholds.min_rows,
        "names_ratio": is_below_ratio(
            "names", thresholds.min_names, thresholds.min_names_ratio
        ),
        "rows_ratio": is_below_ratio(
            "rows", thresholds.min_rows, thresholds.min_rows_ratio
        ),
        "mapping": F.col("mapping_after") < thresholds.min_mapping,
    }
    reasons = F.concat_ws(
        ";", *(F.when(failed, reason) for reason, failed in checks.items())
    )
    return profile.withColumns(
        {"verdict": F.when(reasons == "", PASS).otherwise(SKIP), "reasons": reasons}
    )


def estimate_month_sizes(lines: DataFrame) -> DataFrame:
    """Estimate distinct names and hourly rows per month, and for ``all`` months, in one scan.

    Only fixed-size HLL sketches are shuffled, and the total is a union of the monthly sketches.
    """
    sketches = (
        lines.filter(readings.is_valid(NEW_DETECTORS))
        .groupBy("month_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg(F.xxhash64(NEW_DETECTORS.key), _SKETCH_BITS).alias(
                "names"
            ),
            F.hll_sketch_agg(F.xxhash64(*NEW_DETECTORS.slot), _SKETCH_BITS).alias(
                "rows"
            ),
        )
    )
    return (
        sketches.rollup("month_key")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("approx_names"),
            F.hll_sketch_estimate(F.hll_union_agg("rows")).alias("approx_rows"),
        )
        .fillna({"month_key": "all"})
    )
