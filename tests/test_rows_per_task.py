"""Tests that the number of rows a task sorts or buffers is bounded, regardless of size on disk."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from lanetrust import queries, tables, tasks
from tests.support.compare import assert_same_rows


def rows_per_task(df: DataFrame) -> list[int]:
    return sorted(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture
def facts_per_task(monkeypatch) -> list[int]:
    """Capture per-task row counts for the latest write to the detector fact table."""

    def spy_parquet(self, path, original_parquet=DataFrameWriter.parquet):
        if f"/{tables.FACT_DETECTOR.name}/" in path:
            row_counts[:] = rows_per_task(self._df)
        original_parquet(self, path)

    row_counts = []
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return row_counts


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, []), (600_000, [100_000, 250_000, 250_000])]
)
def test_materialize_in_chunks_splits_identical_rows_by_row_count(
    spark, n_rows, expected
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_conf = session.conf.getAll
    materialized_df = tasks.materialize_in_chunks(
        session.range(n_rows, numPartitions=1).selectExpr("0 AS flow")
    )
    assert rows_per_task(materialized_df) == expected
    assert (
        materialized_df.sparkSession is session and session.conf.getAll == original_conf
    )


@pytest.mark.parametrize("name", ["build_kpi_warehouse"])
def test_fact_write_limits_rows_sorted_per_task(
    spark, hostile, facts_per_task, monkeypatch, name
):
    query = queries.discover_queries()[name]
    expected = query(spark, hostile).toArrow()
    n_facts = sum(facts_per_task)
    chunk_size = max(facts_per_task) // 6
    monkeypatch.setattr(tasks, "TASK_ROWS", chunk_size)
    assert_same_rows(query(spark, hostile), expected)
    assert sum(facts_per_task) == n_facts and max(facts_per_task) <= 3 * chunk_size


@pytest.mark.parametrize("name", ["anomaly_monthly", "anomaly_summary"])
def test_detector_names_are_not_broadcast_to_scoring_tasks(
    spark, hostile, capsys, name
):
    report_df = queries.discover_queries()[name](spark, hostile)
    assert report_df.collect()
    report_df.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "BroadcastHashJoin [det_id15" not in plan


def test_scoring_partition_count_scales_with_row_count(
    spark, hostile, capsys, monkeypatch
):
    query = queries.discover_queries()["anomaly_summary"]
    expected = query(spark, hostile).toArrow()
    n_tasks_by_size = spark.sparkContext.defaultParallelism + 1
    n_hours = queries.discover_queries()["fact_quality_hourly"](spark, hostile).count()
    chunk_size = max(n_hours // (3 * n_tasks_by_size), 1)
    monkeypatch.setattr(tasks, "tasks_for", lambda _: n_tasks_by_size)
    monkeypatch.setattr(tasks, "TASK_ROWS", chunk_size)
    summary_df = query(spark, hostile)
    summary_df.explain()
    partition_counts = re.findall(
        r"partitioning\(det_id15\S+ month_key\S+ (\d+)\)", capsys.readouterr().out
    )
    assert {*map(int, partition_counts)} == {-(-n_hours // chunk_size)}
    assert_same_rows(summary_df.toArrow(), expected, ignore=["last_scored_at"])
