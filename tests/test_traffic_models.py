"""Tests for the traffic models on held-out sample days and synthetic data with known faults."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.operators import traffic_models
from lanetrust.queries import maintenance, signals
from lanetrust.queries.facts import DETECTOR_HOURS_SQL
from tests.support.compare import assert_same_rows, run_sql, collect_sorted


@pytest.fixture(scope="module")
def flows(sample):
    hourly_pdf = (
        run_sql(DETECTOR_HOURS_SQL, sample)
        .select(["det_id15", "ts_utc", "qkfz"])
        .to_pandas()
    )
    local_ts = hourly_pdf.ts_utc.dt.tz_convert("Europe/Berlin")
    return hourly_pdf.assign(hour=local_ts.dt.hour, day=local_ts.dt.day)


def make_synthetic_traffic(
    spark, factor_sql: str, detectors: int = 8, days: int = 70
) -> DataFrame:
    """Generate hourly flows with daily seasonality and noise.

    Flows are scaled by ``factor_sql``, an expression that may reference ``entity_id`` and ``day``.
    """
    base_flow_sql = "(50 + 20 * entity_id) * (2 + sin(id % 24 / 4)) * (0.9 + pmod(hash(id), 100) / 500)"
    return spark.range(detectors * days * 24).selectExpr(
        f"id DIV {days * 24} AS entity_id",
        f"id DIV 24 % {days} AS day",
        f"timestamp_seconds(1672617600 + id % {days * 24} * 3600) AS ts_utc",
        f"CAST({base_flow_sql} * ({factor_sql}) AS INT) AS qkfz",
    )


def test_expected_flow_beats_detector_mean_baseline_on_held_out_days(
    spark, sample, flows
):
    is_training = flows.qkfz.notna() & (flows.day % 5 != 0)
    detector_means = flows[is_training].groupby("det_id15").qkfz.mean()
    predictions = maintenance.expected_flow_model(spark, sample).toArrow()
    expected_pdf = flows[~is_training & flows.det_id15.isin(detector_means.index)]
    assert_same_rows(
        predictions.select(["det_id15", "ts_utc"]), expected_pdf.to_dict("records")
    )
    test_pdf = predictions.to_pandas().query("role == 'test'")
    model_mae = (test_pdf.expected_flow - test_pdf.flow_q).abs().mean()
    assert (
        model_mae
        < 0.4 * (test_pdf.det_id15.map(detector_means) - test_pdf.flow_q).abs().mean()
    )


def test_expected_flow_is_finite_and_non_negative(spark, any_dataset):
    predictions = (
        maintenance.expected_flow_model(spark, any_dataset).toPandas().expected_flow
    )
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )


def test_held_out_hours_do_not_leak_into_training(spark):
    baseline_df, perturbed_df = (
        traffic_models.with_expected_flow(
            make_synthetic_traffic(spark, factor_sql), F.expr("day % 5 != 0")
        )
        for factor_sql in ("1", "if(day % 5 = 0, 9, 1)")
    )
    assert_same_rows(baseline_df.drop("qkfz"), perturbed_df.drop("qkfz").toArrow())


def test_drift_flags_gradual_decline_but_not_spikes_outages_or_holidays(spark):
    faults_sql = """if(day >= 50, 0.7, 1) * CASE
        WHEN entity_id = 0 THEN 1 - greatest(day - 20, 0) / 120
        WHEN entity_id = 1 AND day % 9 = 0 THEN 8
        WHEN entity_id = 2 AND day IN (30, 31) THEN 0
        WHEN entity_id = 3 AND day BETWEEN 30 AND 40 THEN NULL
        ELSE 1 END"""
    drift_pdf = traffic_models.daily_drift(
        make_synthetic_traffic(spark, faults_sql)
    ).toPandas()
    declining_pdf = drift_pdf[drift_pdf.det_id15 == 0].sort_values("d_utc")
    assert drift_pdf[drift_pdf.det_id15 != 0].drift_score.min() == 1
    assert (
        declining_pdf.drift_score.iloc[:24].min() == 1
        and declining_pdf.drift_score.iloc[-10:].max() == 0
    )
    assert declining_pdf.trend.iloc[-1] == pytest.approx(
        math.log(1 - 46 / 120), abs=0.08
    )


def test_early_outage_or_long_gap_does_not_lower_drift_score(spark):
    faults_sql = """CASE
        WHEN entity_id = 0 AND day < 9 THEN 0
        WHEN entity_id = 1 AND day BETWEEN 30 AND 35 THEN 3
        WHEN entity_id = 1 AND day BETWEEN 36 AND 59 THEN NULL
        ELSE 1 END"""
    drift_df = traffic_models.daily_drift(make_synthetic_traffic(spark, faults_sql))
    assert collect_sorted(drift_df.where("drift_score < 1"), "det_id15", "d_utc") == [
        (1, date(2023, 1, 2) + timedelta(day)) for day in (33, 34, 35)
    ]
    assert drift_df.where("is_outage").count() == 9


@pytest.mark.parametrize("detectors", [1, 4])
def test_gradual_decline_is_detected_with_few_or_no_peers(spark, detectors):
    decline_sql = "if(entity_id = 0, 1 - greatest(day - 20, 0) / 120, 1)"
    drift_df = traffic_models.daily_drift(
        make_synthetic_traffic(spark, decline_sql, detectors)
    )
    last_day_scores = collect_sorted(
        drift_df.where("d_utc = '2023-03-12'"), "det_id15", "drift_score"
    )
    assert last_day_scores == [(0, 0), (1, 1), (2, 1), (3, 1)][:detectors]


def test_drift_lowers_weighted_confidence_by_its_weight(spark, hostile):
    sort_keys = ["kpi_id", "entity_id", "ts_utc"]
    baseline_pdf = (
        run_sql(signals.WEIGHTED_CONFIDENCE_SQL, hostile)
        .to_pandas()
        .sort_values(sort_keys)
    )
    adjusted_pdf = (
        signals.weighted_confidence_with_drift(spark, hostile)
        .toPandas()
        .sort_values(sort_keys)
    )
    assert adjusted_pdf.drift_score.between(0, 1).all()
    expected = baseline_pdf.weighted_score.values - 0.25 * (
        1 - adjusted_pdf.drift_score.values
    )
    assert adjusted_pdf.weighted_score.values == pytest.approx(expected, abs=1.1e-6)


def test_daily_drift_score_is_joined_to_hourly_rows(spark):
    hourly_df = make_synthetic_traffic(spark, "1", detectors=1, days=2)
    drift_df = spark.sql(
        "SELECT 0 AS det_id15, DATE '2023-01-03' AS d_utc, 0.25D AS drift_score"
    )
    scores_df = (
        traffic_models.with_drift_score(hourly_df, drift_df)
        .select("day", "drift_score")
        .distinct()
    )
    assert collect_sorted(scores_df, "day", "drift_score") == [(0, 1.0), (1, 0.25)]


def test_clusters_are_compact_and_distances_are_to_nearest_centroid(
    spark, sample, flows
):
    hourly_means = (
        flows[flows.qkfz >= 0].pivot_table("qkfz", "det_id15", "hour").dropna()
    )
    profiles = hourly_means.div(hourly_means.sum(axis=1), axis=0).dropna()
    clusters_pdf = maintenance.detector_pattern_clusters(spark, sample).toPandas()
    clusters_pdf = clusters_pdf.set_index("det_id15").sort_index()
    assert list(clusters_pdf.index) == list(profiles.index)
    assert list(clusters_pdf.peak_hour) == list(profiles.idxmax(axis=1))
    centroids = profiles.groupby(clusters_pdf.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert clusters_pdf.distance.values == pytest.approx(distances.min(axis=1))
    assert (clusters_pdf.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize(("flow", "n_shapes"), [("7", 3), ("0", 0), ("NULL", 0)])
def test_clustering_groups_identical_profiles_and_handles_empty_input(
    spark, flow, n_shapes
):
    hourly_df = make_synthetic_traffic(spark, "1", 3, 2).withColumn(
        "qkfz", F.expr(f"CAST({flow} AS INT)")
    )
    assignments = traffic_models.cluster_daily_profiles(
        traffic_models.compute_daily_profiles(hourly_df)
    ).collect()
    assert (
        len(assignments) == n_shapes and len({row.cluster for row in assignments}) <= 1
    )
    assert all(row.distance < 1e-12 for row in assignments)
