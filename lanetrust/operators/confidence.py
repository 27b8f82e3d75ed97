"""Confidence scores for indicator values, from 0 to 1."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.functions.labels import AVERAGE_BANDS, HOURLY_BANDS
from lanetrust.functions.numbers import clamp, round_to_six_places
from lanetrust.operators.indicators import (
    FLOW,
    INDICATORS,
    Indicator,
    compute_indicator_values,
)
from lanetrust.operators.quantiles import discrete_quantile

COMPONENTS = (
    "freshness_score",
    "volume_score",
    "null_score",
    "anomaly_score",
    "drift_score",
)

_PEER_GROUP = ("month_key", "kpi_id", "entity_type")
_VOLUME_QUANTILE = 0.95
# Penalty of 0.02 per hour of lag, capped at 0.2.
_LAG_PENALTY = "least(0.02 * coalesce(freshness_lag_h, 0), 0.2)"


def with_confidence(features: DataFrame) -> DataFrame:
    """Add confidence and freshness scores as exact decimals, plus the confidence label.

    Confidence is 1 minus the missing rate, the duplicate rate and the lag penalty. Null quality
    features incur no penalty.
    """
    penalty = (
        f"coalesce(missing_rate, 0) + coalesce(duplicate_rate, 0) + {_LAG_PENALTY}"
    )
    return features.withColumns(
        {
            "confidence_score": clamp(f"1 - ({penalty})").cast("decimal(12,6)"),
            "freshness_score": clamp(f"1 - {_LAG_PENALTY}").cast("decimal(12,6)"),
        }
    ).withColumn("confidence_label", HOURLY_BANDS.label("confidence_score"))


def compute_volume_p95(values: DataFrame) -> DataFrame:
    """Compute the exact 95th percentile per month, indicator and entity type.

    Flows and speeds are integers, so a group has only a few thousand distinct values at any scale.
    """
    return discrete_quantile(
        values, _PEER_GROUP, "value", _VOLUME_QUANTILE, "value_p95"
    )


def estimate_volume_p95(values: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Approximate ``compute_volume_p95`` with mergeable sketches of bounded size."""
    estimate = F.percentile_approx(
        F.col("value").cast("double"), _VOLUME_QUANTILE, round(1 / rank_error)
    )
    return (
        values.filter("value IS NOT NULL")
        .groupBy(*_PEER_GROUP)
        .agg(F.count("*").alias("n_values"), estimate.alias("value_p95"))
    )


def with_component_scores(values: DataFrame, p95: DataFrame) -> DataFrame:
    """Add the component scores, which are diagnostic and do not affect ``confidence_score``.

    A flow's volume score is its ratio to ``p95``. That table has one row per month, indicator and
    entity type regardless of network size, so it is broadcast. The anomaly and drift scores
    default to 1 if the input lacks those columns.
    """
    missing_scores = [
        name for name in ("anomaly_score", "drift_score") if name not in values.columns
    ]
    volume_score = F.expr(f"""CASE
        WHEN NOT startswith(kpi_name, '{FLOW}') THEN 1D
        WHEN value IS NULL THEN 0D
        WHEN value_p95 > 0 THEN least(greatest(value / value_p95, 0D), 1D)
        ELSE 1D
    END""")
    p95_lookup = F.broadcast(p95.select(*_PEER_GROUP, "value_p95"))
    return (
        values.join(p95_lookup, list(_PEER_GROUP), "left")
        .withColumns(
            {
                "freshness_score": F.col("freshness_score").cast("double"),
                "volume_score": volume_score,
                "null_score": F.isnotnull("value").cast("double"),
                **dict.fromkeys(missing_scores, F.lit(1.0)),
            }
        )
        .drop("value_p95")
    )


def scored_values(
    features: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Compute indicator values with confidence and component scores from hourly feature rows."""
    values = compute_indicator_values(with_confidence(features), indicators)
    return with_component_scores(values, compute_volume_p95(values))


@dataclass(frozen=True)
class ConfidenceWeights:
    """The maximum penalty each component can subtract from the weighted confidence."""

    anomaly: float = 0.35
    drift: float = 0.25
    null: float = 0.15
    freshness: float = 0.15
    volume: float = 0.10


def with_weighted_confidence(
    scored: DataFrame, weights: ConfidenceWeights = ConfidenceWeights()
) -> DataFrame:
    """Add a confidence score penalized by ``weight * (1 - score)`` for all five components."""
    penalties = (
        f"{weight}D * (1 - {name}_score)" for name, weight in asdict(weights).items()
    )
    return (
        scored.withColumn("weighted_score", clamp(f"1 - ({' + '.join(penalties)})"))
        .withColumn("weighted_score", round_to_six_places("weighted_score"))
        .withColumn("weighted_label", AVERAGE_BANDS.label("weighted_score"))
    )
