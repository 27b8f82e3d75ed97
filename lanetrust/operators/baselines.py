"""Anomaly baseline variants: approximate (sketch-based) and outlier-trimmed."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.operators.anomaly import (
    FEATURES,
    LEVELS,
    MAD_TO_SIGMA,
    NO_SPREAD_SCORE,
    AnomalyModel,
    unpivot_features_sql,
)
from lanetrust.session import union_all


def fit_approx_baselines(
    df: DataFrame, model: AnomalyModel = AnomalyModel(), rank_error: float = 0.002
) -> DataFrame:
    """Estimate ``median`` and unscaled ``mad`` per detector and globally with mergeable sketches.

    Memory per group is bounded, so this also suits high-cardinality features.
    """
    accuracy = round(1 / rank_error)
    history = df.selectExpr(
        *LEVELS["detector"], *(f"CAST({name} AS DOUBLE) AS {name}" for name in FEATURES)
    )

    def approx_median(expr: str, alias: str) -> Column:
        return F.expr(f"percentile_approx({expr}, 0.5, {accuracy}) AS {alias}")

    def fit_level(level: str, min_rows: int) -> DataFrame:
        keys = list(LEVELS[level])
        medians = history.groupBy(keys).agg(
            *(approx_median(name, f"median_{name}") for name in FEATURES)
        )
        return (
            history.join(F.broadcast(medians) if level == "global" else medians, keys)
            .groupBy(medians.columns)
            .agg(
                F.count("*").alias("n_rows"),
                *(F.count(name).alias(f"n_{name}") for name in FEATURES),
                *(
                    approx_median(f"abs({name} - median_{name})", f"mad_{name}")
                    for name in FEATURES
                ),
            )
            .where(F.col("n_rows") >= min_rows)
            .selectExpr(
                *keys,
                f"'{level}' AS level",
                unpivot_features_sql(n_values="n_{}", median="median_{}", mad="mad_{}"),
            )
        )

    return (
        union_all([fit_level("detector", model.min_samples), fit_level("global", 1)])
        .where("n_values > 0")
        .select(
            "month_key", "level", "det_id15", "feature", "n_values", "median", "mad"
        )
    )


def _trim_outliers(
    values: np.ndarray, model: AnomalyModel
) -> tuple[int, int, float | None, float | None]:
    n_rounds = 0
    while values.size:
        median = np.median(values)
        abs_deviations = np.abs(values - median)
        scale = max(MAD_TO_SIGMA * np.median(abs_deviations), model.min_scale)
        if scale <= model.flat_scale:
            z_scores = np.where(abs_deviations == 0, 0, NO_SPREAD_SCORE)
        else:
            z_scores = np.floor(abs_deviations / scale * 1e6 + 0.5) / 1e6
        if z_scores.max() < model.threshold:
            return values.size, n_rounds, median, scale
        values = values[z_scores < model.threshold]
        n_rounds = n_rounds + 1
    return 0, n_rounds, None, None


def fit_trimmed_baselines(
    df: DataFrame, model: AnomalyModel = AnomalyModel()
) -> DataFrame:
    """Fit each detector's monthly baselines, removing outliers and refitting until none remain.

    A group has at most 745 values, one per hour of the month, so it can iterate to convergence in
    one task. This avoids reshuffling the whole table for every iteration of the slowest group.
    """

    @F.pandas_udf("n_kept bigint, n_rounds int, median double, scale double")
    def trim_outliers_udf(groups: pd.Series) -> pd.DataFrame:
        fits = [_trim_outliers(values, model) for values in groups]
        return pd.DataFrame(fits, columns=["n_kept", "n_rounds", "median", "scale"])

    keys = ("month_key", "det_id15")
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"collect_list(CAST({name} AS DOUBLE)) AS {name}")
                for name in FEATURES
            )
        )
        .selectExpr(*keys, unpivot_features_sql(numbers="{}"))
        .selectExpr("*", "CAST(size(numbers) AS BIGINT) AS n_values")
        .where(F.col("n_values") >= model.min_samples)
        .withColumn("fit", trim_outliers_udf("numbers"))
        .select(*keys, "feature", "n_values", "fit.*")
    )
