"""Test anomaly scoring against hand-computed values and a pandas reference implementation."""

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from lanetrust.operators import anomaly, baselines
from lanetrust.operators.anomaly import FEATURES, AnomalyModel
from lanetrust.queries import anomalies
from lanetrust.tables import ANOMALY_SCORES, QA_FEATURES
from tests.support.compare import assert_same_rows, run_sql, collect_sorted
from tests.support.rows import frame, utc


def days(
    detector: int, feature: str, values: list, start="2023-05-01 06:00", **overrides
) -> list:
    """Build one feature row per value, at the same hour on consecutive days."""
    return [
        {
            "det_id15": detector,
            "ts_utc": utc(start) + timedelta(day),
            feature: value,
            "run_id": "r",
        }
        | {"month_key": start[:7].replace("-", "_"), "created_at": utc(start)}
        | overrides
        for day, value in enumerate(values)
    ]


def collect_zscores(spark, rows: list[dict], feature: str) -> list[tuple]:
    fitted_df = anomaly.with_in_sample_baselines(frame(spark, QA_FEATURES, rows))
    scores_df = anomaly.unpivot_zscores(anomaly.with_zscores(fitted_df)).where(
        f"feature = '{feature}'"
    )
    return [
        row[2:] for row in collect_sorted(scores_df, "det_id15", "ts_utc", "level", "z")
    ]


def test_zscores_use_scaled_mad(spark):
    scores = collect_zscores(
        spark, days(1, "row_count", [*range(1, 10), 100, None]), "row_count"
    )
    assert [z for _, z in (scores[0], *scores[-2:])] == [1.214083, 25.495751, None]


def test_zero_mad_assigns_sentinel_zscore_to_deviating_and_null_values(spark):
    rates = [Decimal(0)] * 9 + [Decimal("0.333333"), None]
    scores = collect_zscores(spark, days(1, "missing_rate", rates), "missing_rate")
    assert [z for _, z in scores[-3:]] == [0, 999, 999]


def test_baseline_level_falls_back_by_sample_size_and_feature(spark):
    rows = [
        *days(1, "row_count", [3] + [None] * 9),
        *days(2, "row_count", [3] * 9),
        *days(2, "row_count", [3], "2023-05-20 07:00"),
        *days(3, "row_count", [3] * 9),
        *days(4, "row_count", [None] * 10),
    ]
    levels = [level for level, _ in collect_zscores(spark, rows, "row_count")]
    assert levels == ["detector_hour"] * 10 + ["detector"] * 10 + ["global"] * 19
    assert set(collect_zscores(spark, rows, "missing_rate")) == {(None, None)}


def test_ties_resolve_to_first_feature_and_all_null_features_score_null(spark):
    rows = [
        *days(1, "freshness_lag_h", [0], duplicate_rate=Decimal(0)),
        *days(1, "row_count", [None], "2023-06-01 06:00"),
    ]
    scores_df = anomaly.score(frame(spark, QA_FEATURES, rows))
    assert collect_sorted(
        scores_df, "anomaly_score", "is_anomaly", "top_driver", "driver_value"
    ) == [
        (None, False, "", -1.0),
        (0.0, False, "duplicate_rate", 0.0),
    ]


def test_outlier_trimming_iterates_until_convergence(spark):
    values = [0, 0, 0, 0, 0, 1, 1, 9, 30, 30, 1000, 1000, None]
    features_df = frame(spark, QA_FEATURES, days(1, "row_count", values))
    trimmed_df = baselines.fit_trimmed_baselines(features_df)
    assert collect_sorted(trimmed_df, "n_values", "n_kept", "n_rounds", "median") == [
        (12, 5, 2, 0.0)
    ]


@pytest.fixture(scope="module")
def inputs(any_dataset) -> pd.DataFrame:
    pdf = run_sql(anomalies.ANOMALY_INPUT_SQL, any_dataset).to_pandas()
    pdf["hour"] = pdf.ts_utc.dt.tz_convert("Europe/Berlin").dt.hour
    return pdf.astype(dict.fromkeys(FEATURES, float))


def fit(values: pd.Series) -> tuple[float, float]:
    median = values.median()
    return median, np.maximum(1.4826 * (values - median).abs().median(), 1e-6)


def distance(values, median, scale):
    zscores = np.floor(abs(values - median) / scale * 1e6 + 0.5) / 1e6
    return np.where(scale <= 1.0001e-6, np.where(values == median, 0, 999), zscores)


def test_lookback_scores_match_pandas(spark, any_dataset, inputs):
    levels = [(["det_id15", "hour"], 10), (["det_id15"], 10), (["everyone"], 1)]
    expected = []
    for month in inputs.month_key.unique():
        month_start = pd.Timestamp(month.replace("_", "-"), tz="Europe/Berlin")
        in_lookback = inputs.ts_utc.between(
            month_start - pd.Timedelta(hours=336), month_start, inclusive="left"
        )
        history = inputs[in_lookback | (inputs.month_key == month)].assign(
            everyone=0, lent=in_lookback
        )
        zscores = pd.DataFrame(index=history.index)
        for feature in FEATURES:
            median = scale = pd.Series(np.nan, history.index)
            for group_cols, min_rows in levels:
                keys = [history[name] for name in group_cols]
                groups = history[feature].groupby(keys)
                level_median = groups.transform("median").where(
                    groups.transform("size") >= min_rows
                )
                level_scale = 1.4826 * (history[feature] - level_median).abs().groupby(
                    keys
                ).transform("median")
                median = median.fillna(level_median)
                scale = scale.fillna(level_scale.clip(lower=1e-6))
            zscores[feature] = distance(history[feature], median, scale)
        max_zscore = zscores.max(axis=1)
        scored = history.assign(
            anomaly_score=max_zscore,
            is_anomaly=max_zscore >= 4,
            top_driver=zscores.fillna(-1).idxmax(axis=1).where(max_zscore.notna(), ""),
            lookback_rows=history.groupby("det_id15").lent.transform("sum"),
        )
        expected += scored[~history.lent].replace({np.nan: None}).to_dict("records")
    assert any(row["lookback_rows"] for row in expected)
    assert_same_rows(anomalies.anomaly_scores_lookback(spark, any_dataset), expected)


def test_trimmed_baselines_match_pandas(spark, any_dataset, inputs):
    values = inputs.melt(["month_key", "det_id15"], list(FEATURES), "feature").dropna()
    expected = []
    for (month, detector, feature), group in values.groupby(
        ["month_key", "det_id15", "feature"]
    ):
        iterations = [group.value]
        while (is_outlier := distance(iterations[-1], *fit(iterations[-1])) >= 4).any():
            iterations.append(iterations[-1][~is_outlier])
        median, scale = fit(iterations[-1])
        if len(group) >= 10:
            expected.append(
                {"month_key": month, "det_id15": detector, "feature": feature}
                | {
                    "n_values": len(group),
                    "n_kept": len(iterations[-1]),
                    "n_rounds": len(iterations) - 1,
                }
                | {"median": median, "scale": scale}
            )
    assert_same_rows(anomalies.trimmed_baselines(spark, any_dataset), expected)


def test_approximate_baselines_are_within_rank_error(spark, any_dataset, inputs):
    def is_approx_median(estimate: float, values: pd.Series) -> bool:
        lower_bound, upper_bound = np.quantile(
            values, [0.495, 0.505], method="inverted_cdf"
        )
        return lower_bound <= estimate <= upper_bound

    estimates = anomalies.robust_baselines_approx(spark, any_dataset).toArrow()
    groups_sql = f"""SELECT month_key, level, det_id15, feature FROM ({anomalies.ROBUST_BASELINES_SQL})
        WHERE level <> 'detector_hour' AND median IS NOT NULL"""
    assert_same_rows(estimates.select(range(4)), run_sql(groups_sql, any_dataset))
    for row in estimates.to_pylist():
        group = inputs[inputs.month_key == row["month_key"]]
        group = (
            group
            if row["level"] == "global"
            else group[group.det_id15 == row["det_id15"]]
        )
        values = group[row["feature"]].dropna()
        assert row["n_values"] == len(values)
        assert is_approx_median(row["median"], values)
        assert is_approx_median(row["mad"], (values - row["median"]).abs())
