"""Per-detector traffic models: expected flow, daily profiles and drift detection."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.functions.numbers import clamp
from lanetrust.months import LOCAL_ZONE
from lanetrust.operators.anomaly import MAD_TO_SIGMA
from lanetrust.operators.quantiles import discrete_quantile
from lanetrust.session import run_concurrently, materialize
from lanetrust.tasks import repartition_by_keys, materialize_in_small_tasks

# Grouping keys for the expected flow corrections, from coarse to fine. Each has a shrinkage prior:
# the number of training hours at which its correction gets 50% weight.
_CORRECTIONS = (
    (("entity_id",), 0),
    (("entity_id", "is_weekend"), 4),
    (("entity_id", "hour_local"), 1),
    (("entity_id", "hour_local", "is_weekend"), 2),
)


def with_expected_flow(
    detector_hours: DataFrame, is_training: Column, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the ``expected_flow`` of all vehicles, fitted on the training hours only.

    The baseline is the network mean by local hour and weekday/weekend, 48 values in total. It is
    then scaled by each detector's median ratios over progressively finer groups, shrunk towards 1
    for small samples. Medians make the model robust to spikes and outages.
    """
    slot_keys = ["is_weekend", "hour_local"]
    hours = detector_hours.withColumns(
        {
            "is_weekend": F.weekday(calendar.local_date("ts_utc", zone)) >= 5,
            "hour_local": calendar.local_hour("ts_utc", zone),
            "seen": F.when(is_training & (F.col("qkfz") >= 0), F.col("qkfz")),
        }
    )
    slot_means = hours.groupBy(slot_keys).agg(F.avg("seen").alias("mean"))
    # A slot without training data falls back to the same hour on the other days, then to all slots.
    imputed_mean = F.coalesce(
        "mean",
        *(
            F.avg("mean").over(Window.partitionBy(*keys))
            for keys in (["hour_local"], [])
        ),
    )
    baseline_df = slot_means.select(
        *slot_keys, F.greatest(imputed_mean, F.lit(1.0)).alias("expected_flow")
    )
    fitted_df = hours.join(F.broadcast(baseline_df), slot_keys, "left")
    for keys, prior_hours in _CORRECTIONS:
        group_window = Window.partitionBy(*keys)
        ratio = F.try_divide("seen", "expected_flow")
        n_hours = F.count(ratio).over(group_window)
        shrunk_ratio = (n_hours * F.median(ratio).over(group_window) + prior_hours) / (
            n_hours + prior_hours
        )
        factor = F.when(n_hours > 0, shrunk_ratio).otherwise(1.0)
        fitted_df = fitted_df.withColumn(
            "expected_flow", F.col("expected_flow") * factor
        )
    return fitted_df.select(*detector_hours.columns, "expected_flow")


@dataclass(frozen=True)
class DriftModel:
    trend_days: int = 7
    """Rolling median window in calendar days. A deviation must persist for most of the window."""
    min_spread: float = 0.04
    harmless_z: float = 2.0
    """The drift score is 1 up to this z-score and falls to 0 at ``certain_z``."""
    certain_z: float = 6.0


def _compute_daily_levels(detector_hours: DataFrame, zone: str) -> DataFrame:
    """Compute the daily median log ratio of observed to expected flow, minus the network effect.

    A day with only zero counts is an outage: it is excluded from training and has a null level. The
    median across n detectors is weighted by (n - 1) / n because it includes the detector itself.
    This prevents a lone detector from cancelling out its own drift.
    """
    day_window = Window.partitionBy("entity_id", "d_utc")
    hours = (
        detector_hours.filter("qkfz >= 0")
        .withColumn("d_utc", calendar.utc_date("ts_utc"))
        .withColumn("is_outage", F.max("qkfz").over(day_window) == 0)
    )
    # Additive smoothing of five vehicles stabilizes the ratio in low-traffic hours.
    log_ratio_sql = "if(is_outage, NULL, ln((qkfz + 5D) / (expected_flow + 5)))"
    daily_df = materialize_in_small_tasks(
        with_expected_flow(hours, ~F.col("is_outage"), zone)
        .groupBy("entity_id", "d_utc", "is_outage")
        .agg(
            F.count("*").alias("n_hours"),
            F.expr(f"round(median({log_ratio_sql}), 3) AS log_ratio"),
        )
    )
    daily_network_medians = discrete_quantile(
        daily_df, ["d_utc"], "log_ratio", 0.5, "common"
    )
    return daily_df.join(
        F.broadcast(daily_network_medians), "d_utc", "left"
    ).selectExpr(
        *daily_df.columns, "log_ratio - common * (n_values - 1) / n_values AS level"
    )


def daily_drift(
    detector_hours: DataFrame, model: DriftModel = DriftModel(), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Measure the gradual drift of counts from their baseline, per detector and UTC day.

    The model is fitted on the detector's full history. The baseline is the modal daily level,
    which, unlike a median, is not biased by prolonged drift. The spread is estimated from
    differences between consecutive days, which slow drift barely affects.

    ``departure`` is a day's deviation from the baseline. ``trend`` is its rolling median, treating
    days without counts as zero deviation. ``drift_z`` is the absolute trend divided by the spread,
    and ``drift_score`` falls from 1 to 0 as ``drift_z`` increases.
    """
    detector_window = Window.partitionBy("entity_id")
    epoch_day = F.unix_date("d_utc")
    time_window = detector_window.orderBy(epoch_day)
    scaled_level = F.round(1000 * F.col("level")).cast("int")
    bandwidth = round(1000 * model.min_spread)
    level_window = detector_window.orderBy(scaled_level).rangeBetween(
        -bandwidth, bandwidth
    )
    mean_level = F.avg("level").over(level_window).alias("level")
    mode_candidate = F.struct(
        F.count("level").over(level_window), -epoch_day, mean_level
    )

    abs_diff = F.abs(F.col("level") - F.lag("level").over(time_window))
    # The difference between two days has sqrt(2) times the standard deviation of a single day.
    noise_sigma = MAD_TO_SIGMA * F.median("step").over(detector_window) / 2**0.5
    spread = F.greatest(noise_sigma, F.lit(model.min_spread))

    n_days = model.trend_days
    recent_deviations = F.collect_list("departure").over(
        time_window.rangeBetween(1 - n_days, 0)
    )
    padded_deviations = F.slice(
        F.concat(recent_deviations, F.array_repeat(F.lit(0.0), n_days)), 1, n_days
    )
    score = clamp(
        f"({model.certain_z} - drift_z) / {model.certain_z - model.harmless_z}"
    )
    return (
        repartition_by_keys(_compute_daily_levels(detector_hours, zone), "entity_id")
        .withColumns({"crowd": mode_candidate, "step": abs_diff})
        .withColumn(
            "departure", F.col("level") - F.max("crowd").over(detector_window)["level"]
        )
        .withColumn("trend", F.sort_array(padded_deviations)[n_days // 2])
        .withColumn("drift_z", F.abs("trend") / spread)
        .withColumnRenamed("entity_id", "det_id15")
        .select(
            "det_id15", "d_utc", "is_outage", "n_hours", "departure", "trend", "drift_z"
        )
        .withColumn("drift_score", score)
    )


def with_drift_score(detector_hours: DataFrame, drift_df: DataFrame) -> DataFrame:
    """Join the daily ``drift_score`` onto each hour as a score component, defaulting to 1."""
    daily_scores = drift_df.selectExpr("det_id15 AS entity_id", "d_utc", "drift_score")
    return (
        detector_hours.withColumn("d_utc", calendar.utc_date("ts_utc"))
        .join(daily_scores, ["entity_id", "d_utc"], "left")
        .selectExpr(*detector_hours.columns, "coalesce(drift_score, 1D) AS drift_score")
    )


def compute_daily_profiles(
    detector_hours: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each detector's peak hour and ``pattern`` (share of mean daily flow per local hour).

    Detectors that are missing an hour of the day or have only zero counts are excluded.
    """
    return (
        detector_hours.filter("qkfz >= 0")
        .groupBy("entity_id", calendar.local_hour("ts_utc", zone).alias("hour"))
        .agg(F.avg("qkfz").alias("mean"))
        .groupBy("entity_id")
        .agg(F.expr("sort_array(collect_list(struct(hour, mean))).mean AS means"))
        .filter("size(means) = 24 AND array_max(means) > 0")
        .selectExpr("*", "aggregate(means, 0D, (total, mean) -> total + mean) AS total")
        .selectExpr(
            "entity_id AS det_id15",
            "CAST(array_position(means, array_max(means)) - 1 AS INT) AS peak_hour",
            "transform(means, mean -> mean / total) AS pattern",
        )
    )


def cluster_daily_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Add a k-means ``cluster`` and the Euclidean ``distance`` to its centroid.

    Outliers can trap k-means in a poor local optimum, so the best of ``n_init`` fits is used.
    """
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector("pattern")
    )
    if len(features_df.select("pattern").distinct().take(2)) < 2:
        return features_df.drop("features").withColumns(
            {"cluster": F.lit(0), "distance": F.lit(0.0)}
        )
    estimators = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster")
        for seed in range(n_init)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(lambda kmeans=estimator: kmeans.fit(features_df) for estimator in estimators),
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    means_sql = ", ".join(f"avg(pattern[{hour}])" for hour in range(24))
    centroids = clustered_df.groupBy("cluster").agg(
        F.expr(f"array({means_sql}) AS centre")
    )
    squared_diffs_sql = (
        "zip_with(pattern, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    return clustered_df.join(F.broadcast(centroids), "cluster").selectExpr(
        *profiles.columns,
        "cluster",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )
