"""Tests for the jobs that build, refresh and publish monthly partitions."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from lanetrust import tables
from lanetrust.layouts import NEW_DETECTORS
from lanetrust.operators import indicators
from lanetrust.plans import build
from lanetrust.plans.network import Network
from tests.support.compare import collect_sorted
from tests.support.rows import frame, line
from tests.support.site import TINY_NETWORK_SETTINGS


def collect_flow_counts(site) -> list[tuple]:
    flow_df = site.warehouse.read(tables.KPI_VALUES).filter("kpi_id = 1")
    return collect_sorted(
        flow_df.groupBy("month_key", "value").count(), "month_key", "value", "count"
    )


def stage(site, *records: dict) -> Network:
    table = tables.STAGED[NEW_DETECTORS]
    site.warehouse.replace(table, frame(site.spark, table, records))
    return Network.from_warehouse(site.warehouse, TINY_NETWORK_SETTINGS)


def test_build_months_respects_stored_kpi_definitions_and_allowlist(spark, site):
    speed_kpi_df = indicators.build_kpi_definitions(spark).filter("kpi_id = 2")
    site.warehouse.replace(
        tables.KPI_DEFINITIONS, speed_kpi_df.withColumn("is_active", F.lit(False))
    )
    stale_scores = [{"month_key": "2024_03", "run_id": "earlier", "model_name": "any"}]
    site.warehouse.replace(
        tables.ANOMALY_SCORES, frame(spark, tables.ANOMALY_SCORES, stale_scores)
    )
    allowlist_settings = replace(
        TINY_NETWORK_SETTINGS, indicators=["flow_kfz_hourly", "speed_kfz_hourly"]
    )
    network = replace(
        stage(site, line(NEW_DETECTORS, 1, "A", "2024-03-01", 0)),
        settings=allowlist_settings,
    )
    build.build_months(site.warehouse, network, ["2024_02", "2024_03"])
    build.build_months(site.warehouse, network, ["2024_03"])

    assert site.stored(tables.CONFIDENCE_SCORES, "kpi_id") == [(1,)]
    assert site.counts(tables.KPI_DEFINITIONS, "is_active") == [(False, 1), (True, 5)]
    assert site.counts(tables.DIM_TIME, "month_key") == [
        ("2024_02", 696),
        ("2024_03", 743),
    ]
    assert not site.warehouse.months(tables.ANOMALY_SCORES)
    _, latest_run_id = site.stored(tables.MONTH_RUNS, "started_at", "run_id")[-1]
    assert site.stored(tables.KPI_VALUES, "run_id") == [(latest_run_id,)]
