"""Robust anomaly scores for detector-hour data quality features.

A feature's baseline is its median and scaled median absolute deviation (MAD), taken from the most
specific group with enough rows: the detector at that local hour, the detector, or the whole
network. Baselines are computed per month, so months can be scored together or independently.

A detector has one row per hour, at most 745 per month, so the first two levels use window functions
over a single shuffle by detector and month. The global level is computed from frequency tables:
features are small counts and rates rounded to six decimal places, so their cardinality does not
grow with the network.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanetrust import tasks
from lanetrust.functions import calendar
from lanetrust.functions.numbers import round_to_six_places
from lanetrust.months import LOCAL_ZONE
from lanetrust.operators.quantiles import continuous_quantile, compute_median_and_mad
from lanetrust.session import union_all

FEATURES = ("row_count", "missing_rate", "duplicate_rate", "freshness_lag_h")
"""Feature names in tie-breaking order for the highest score."""

DETECTOR_LEVELS = {
    "detector_hour": ("det_id15", "month_key", "hour_local"),
    "detector": ("det_id15", "month_key"),
}
LEVELS = {**DETECTOR_LEVELS, "global": ("month_key",)}

MAD_TO_SIGMA = 1.4826
NO_SPREAD_SCORE = 999.0
"""Sentinel score for a value that differs from a zero-dispersion baseline. Not an upper bound."""


@dataclass(frozen=True)
class AnomalyModel:
    name: str = "robust_zscore_mad_v1_0"
    min_samples: int = 10
    """Minimum group size for a detector-level baseline, including rows with nulls."""
    min_scale: float = 1e-6
    threshold_mode: Literal["fixed", "quantile"] = "fixed"
    threshold: float = 4.0
    quantile: float = 0.99
    lookback_days: int = 0
    min_rows: int = 5000
    """The scoring job skips months with fewer rows."""

    def __post_init__(self) -> None:
        if self.threshold_mode not in ("fixed", "quantile"):
            raise ValueError(f"unknown threshold mode {self.threshold_mode!r}")

    @property
    def flat_scale(self) -> float:
        """The scale at or below which a baseline is treated as having zero dispersion."""
        return self.min_scale * 1.0001


def get_latest_runs(features: DataFrame) -> DataFrame:
    """Return the latest feature run and the total number of runs for each ``month_key``."""
    run_stats = features.groupBy("month_key", "run_id").agg(
        F.count("*").alias("n_rows"),
        F.max("created_at").alias("last_created_at"),
        F.max("ts_utc").alias("last_ts"),
    )
    latest_runs = run_stats.groupBy("month_key").agg(
        F.expr("max(struct(last_created_at, last_ts, run_id, n_rows)) AS run"),
        F.count("*").alias("n_runs"),
    )
    return latest_runs.select(
        "month_key",
        "run.run_id",
        "run.n_rows",
        "run.last_created_at",
        "run.last_ts",
        "n_runs",
    )


def select_scorable_features(
    features: DataFrame, runs: DataFrame, facts: DataFrame | None = None
) -> DataFrame:
    """Filter features to ``runs`` (one per month) and, if given, the detector-hours in ``facts``.

    Facts are collected into arrays of at most 745 hours and joined on detector and month. Scoring
    needs the same partitioning, so features are shuffled only once, without the run ID, which is
    restored from the month. For large inputs, the arrays are materialized first so that the
    upstream fact shuffles also run in small tasks. The array sizes then determine the task count
    for scoring, which sorts each row several times.
    """
    monthly_runs = F.broadcast(runs.select("month_key", "run_id"))
    scorable = features.join(monthly_runs, ["month_key", "run_id"], "semi")
    if facts is not None:
        join_keys = list(LEVELS["detector"])
        n_tasks = max(map(tasks.tasks_for, (features, facts)))
        facts = tasks.repartition_by_keys(facts, *join_keys, tasks=n_tasks)
        hours = facts.groupBy(join_keys).agg(F.expr("collect_set(ts_utc) AS hours"))
        if tasks.is_large_input(facts):
            hours = tasks.materialize_in_small_tasks(
                hours.withColumn("n_hours", F.size("hours"))
            )
            n_tasks = max(
                n_tasks,
                tasks.task_count_for_rows(hours.agg(F.sum("n_hours")).first()[0] or 0),
            )
            hours = tasks.repartition_by_keys(
                hours.drop("n_hours"), *join_keys, tasks=n_tasks
            )
        scorable = (
            tasks.repartition_by_keys(
                scorable.drop("run_id"), *join_keys, tasks=n_tasks
            )
            .join(hours.hint("merge"), join_keys)
            .filter("array_contains(hours, ts_utc)")
            .join(monthly_runs, "month_key", "left")
        )
    return scorable.selectExpr("det_id15", "ts_utc", "month_key", "run_id", *FEATURES)


def unpivot_features_sql(**columns: str) -> str:
    """Build ``stack`` SQL with one row per ``feature``, substituting its name for ``{}``."""
    rows = (
        ", ".join(
            [f"'{name}'", *(template.format(name) for template in columns.values())]
        )
        for name in FEATURES
    )
    return f"stack({len(FEATURES)}, {', '.join(rows)}) AS ({', '.join(['feature', *columns])})"


def _with_model_inputs(df: DataFrame, zone: str) -> DataFrame:
    """Add the local hour and each feature cast to double as ``x_<feature>``."""
    input_columns = {
        f"x_{name}": F.expr(f"CAST({name} AS DOUBLE)") for name in FEATURES
    }
    return df.withColumns(
        {"hour_local": calendar.local_hour("ts_utc", zone), **input_columns}
    )


def _baseline_struct_sql(level: str, median: str, mad: str, model: AnomalyModel) -> str:
    scale = f"greatest({MAD_TO_SIGMA}D * {mad}, {model.min_scale}D)"
    return f"struct('{level}' AS level, {median} AS median, {scale} AS scale)"


def _with_detector_baselines(
    history: DataFrame, level: str, model: AnomalyModel
) -> DataFrame:
    """Add ``<level>_rows`` and a nullable baseline column ``<level>_<feature>`` per feature."""
    # Each window spans its whole partition. Ordering by hour lets both levels share one sort.
    window = f"""OVER (PARTITION BY {", ".join(LEVELS[level])} ORDER BY hour_local
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    medians = (
        f"percentile(x_{name}, 0.5) {window} AS median_{name}" for name in FEATURES
    )
    mads = (
        f"percentile(abs(x_{name} - median_{name}), 0.5) {window} AS mad_{name}"
        for name in FEATURES
    )
    baselines = (
        f"""CASE WHEN {level}_rows >= {model.min_samples} AND median_{name} IS NOT NULL
            THEN {_baseline_struct_sql(level, f"median_{name}", f"mad_{name}", model)}
        END AS {level}_{name}""" for name in FEATURES
    )
    return (
        history.selectExpr("*", f"count(*) {window} AS {level}_rows", *medians)
        .selectExpr("*", *mads)
        .selectExpr(*history.columns, f"{level}_rows", *baselines)
    )


def _fit_global_baselines(history: DataFrame, model: AnomalyModel) -> DataFrame:
    """Compute the network-wide ``baseline`` for each month and feature with non-null values."""
    values = history.selectExpr("month_key", unpivot_features_sql(value="x_{}"))
    return compute_median_and_mad(values, ["month_key", "feature"], "value").selectExpr(
        "month_key",
        "feature",
        f"{_baseline_struct_sql('global', 'median', 'mad', model)} AS baseline",
    )


def _pivot_baselines(baselines: DataFrame, level: str) -> DataFrame:
    """Pivot ``baseline`` into ``<level>_<feature>`` columns, with one row per group."""
    columns = (
        F.expr(f"max(baseline) FILTER (WHERE feature = '{name}') AS {level}_{name}")
        for name in FEATURES
    )
    return baselines.groupBy(*LEVELS[level]).agg(*columns)


def fit_baselines(
    df: DataFrame, model: AnomalyModel = AnomalyModel(), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the baseline ``median`` and ``scale`` per month, level, group and feature."""
    history = _with_model_inputs(df, zone)
    detector_baselines = [
        _with_detector_baselines(history, level, model)
        .filter(f"{level}_rows >= {model.min_samples}")
        .selectExpr(
            *keys, f"{level}_rows AS n_rows", *(f"{level}_{name}" for name in FEATURES)
        )
        .distinct()
        .selectExpr(
            *keys,
            f"'{level}' AS level",
            "n_rows",
            unpivot_features_sql(baseline=level + "_{}"),
        )
        for level, keys in DETECTOR_LEVELS.items()
    ]
    global_baselines = (
        history.groupBy("month_key")
        .count()
        .selectExpr(
            "month_key", "'global' AS level", "count AS n_rows", unpivot_features_sql()
        )
        .join(_fit_global_baselines(history, model), ["month_key", "feature"], "left")
    )
    group_keys = ("month_key", "level", "det_id15", "hour_local")
    return union_all([*detector_baselines, global_baselines]).select(
        *group_keys, "feature", "n_rows", "baseline.median", "baseline.scale"
    )


def with_in_sample_baselines(
    df: DataFrame, model: AnomalyModel = AnomalyModel(), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add baselines at every level, fitted on groups that include the row itself."""
    history = fitted = _with_model_inputs(df, zone)
    for level in reversed(DETECTOR_LEVELS):
        fitted = _with_detector_baselines(fitted, level, model)
    monthly_baselines = _pivot_baselines(
        _fit_global_baselines(history, model), "global"
    )
    return fitted.join(F.broadcast(monthly_baselines), "month_key", "left")


def build_baseline_lookups(baselines: DataFrame) -> dict[str, DataFrame]:
    """Split ``fit_baselines`` output into per-level lookups for ``with_precomputed_baselines``."""
    valid_df = baselines.filter("median IS NOT NULL").selectExpr(
        "*", "struct(level, median, scale) AS baseline"
    )
    return {
        level: _pivot_baselines(valid_df.filter(F.col("level") == level), level)
        for level in LEVELS
    }


def with_precomputed_baselines(
    df: DataFrame, lookups: dict[str, DataFrame], zone: str = LOCAL_ZONE
) -> DataFrame:
    """Join a batch or streaming DataFrame to the baselines fitted for each ``month_key``."""
    df = _with_model_inputs(df, zone)
    for level, keys in LEVELS.items():
        df = df.join(lookups[level], list(keys), "left")
    return df


def with_zscores(df: DataFrame, model: AnomalyModel = AnomalyModel()) -> DataFrame:
    """Add each feature's most specific ``baseline_<feature>`` and z-score ``z_<feature>``."""
    baseline_exprs = (
        f"coalesce({', '.join(f'{level}_{name}' for level in LEVELS)}) AS baseline_{name}"
        for name in FEATURES
    )
    scores = {}
    for name in FEATURES:
        median = f"baseline_{name}.median"
        scale = f"baseline_{name}.scale"
        scores[f"z_{name}"] = F.when(
            F.expr(f"{scale} <= {model.flat_scale}D"),
            F.expr(f"if(x_{name} <=> {median}, 0D, {NO_SPREAD_SCORE}D)"),
        ).otherwise(round_to_six_places(f"abs(x_{name} - {median}) / {scale}"))
    return df.selectExpr("*", *baseline_exprs).withColumns(scores)


def unpivot_zscores(df: DataFrame) -> DataFrame:
    """Unpivot ``with_zscores`` output to one row per detector-hour and feature."""
    return df.selectExpr(
        "det_id15",
        "ts_utc",
        "month_key",
        unpivot_features_sql(level="baseline_{}.level", z="z_{}"),
    ).select("det_id15", "ts_utc", "feature", "month_key", "level", "z")


def with_anomaly_score(df: DataFrame) -> DataFrame:
    """Add the maximum z-score as ``anomaly_score`` and its feature name as ``top_driver``."""
    max_zscore = f"greatest({', '.join(f'z_{name}' for name in FEATURES)})"
    when_clauses = " ".join(f"WHEN z_{name} THEN '{name}'" for name in FEATURES)
    return df.selectExpr("*", f"{max_zscore} AS anomaly_score").selectExpr(
        "*",
        f"CASE anomaly_score {when_clauses} ELSE '' END AS top_driver",
        "coalesce(anomaly_score, -1D) AS driver_value",
    )


def with_anomaly_flags(
    scored: DataFrame, model: AnomalyModel = AnomalyModel()
) -> DataFrame:
    """Add ``threshold_used`` and ``is_anomaly``, flagging scores at or above the threshold.

    Quantile mode needs additional passes over the scores, so it materializes them first.
    """
    if model.threshold_mode == "quantile":
        scored = tasks.materialize_in_small_tasks(scored)
        thresholds = continuous_quantile(
            scored, ["month_key"], "anomaly_score", model.quantile, "threshold_used"
        )
        monthly_thresholds = tasks.materialize_in_small_tasks(
            thresholds.drop("n_values")
        )
        scored = scored.join(F.broadcast(monthly_thresholds), "month_key", "left")
    else:
        scored = scored.withColumn("threshold_used", F.lit(float(model.threshold)))
    return scored.selectExpr(
        "*", "coalesce(anomaly_score >= threshold_used, FALSE) AS is_anomaly"
    )


def _with_lookback(df: DataFrame, days: int, zone: str) -> DataFrame:
    """Copy each row to months starting at most ``days`` later, flagging copies as ``is_lent``."""
    if not days:
        return df.withColumn("is_lent", F.lit(False))
    end_date = calendar.local_date(
        f"timestamp_seconds(unix_seconds(ts_utc) + {days} * 86400L)", zone
    )
    months = F.sequence(
        calendar.month_start("month_key"), end_date, F.expr("INTERVAL 1 MONTH")
    )
    target_month = calendar.to_month_key("first_day")
    return (
        df.withColumn("first_day", F.explode(months))
        .withColumns(
            {"is_lent": target_month != F.col("month_key"), "month_key": target_month}
        )
        .drop("first_day")
    )


def score(
    df: DataFrame, model: AnomalyModel = AnomalyModel(), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Score one run's features per month against baselines from that month and its lookback."""
    history = with_in_sample_baselines(
        _with_lookback(df, model.lookback_days, zone), model, zone
    )
    lookback_count = F.count_if("is_lent").over(
        Window.partitionBy(*DETECTOR_LEVELS["detector"])
    )
    scored = with_anomaly_score(with_zscores(history, model)).select(
        *df.columns,
        F.lit(model.name).alias("model_name"),
        "anomaly_score",
        "top_driver",
        "driver_value",
        "is_lent",
        (lookback_count if model.lookback_days else F.expr("0L")).alias(
            "lookback_rows"
        ),
    )
    return with_anomaly_flags(scored, model).filter("NOT is_lent").drop("is_lent")
