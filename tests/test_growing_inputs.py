"""Test that the alternative query plans used for large inputs scale and return the same rows."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from lanetrust import queries, tables, tasks
from lanetrust.layouts import BOTH_LAYOUTS, NEW_DETECTORS
from lanetrust.operators import anomaly, readings, signals
from lanetrust.operators.facts import pivot_sorted_facts, pivot_to_hours
from lanetrust.plans.network import Network
from lanetrust.settings import Settings
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.rows import frame, line


@pytest.fixture
def many(spark) -> int:
    """Return a power of two greater than the session's core and shuffle partition counts."""
    return 1 << max(spark.sparkContext.defaultParallelism, 8).bit_length()


@pytest.fixture
def grow(monkeypatch, many):
    """Return a callable that simulates large inputs by patching the task estimate to ``many``."""
    return lambda: monkeypatch.setattr(tasks, "tasks_for", lambda _: many)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def first_write(spark, hostile, monkeypatch):
    """Stop a query at its first write that reads from ``source`` and return the unwritten DataFrame."""

    def run_query(name: str, source: str = "readings_new") -> DataFrame:
        def intercept_write(self, path, original_parquet=DataFrameWriter.parquet):
            if source in "".join(self._df.inputFiles()):
                raise KeyboardInterrupt(self._df)
            original_parquet(self, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", intercept_write)
        with pytest.raises(KeyboardInterrupt) as exc_info:
            queries.discover_queries()[name](spark, hostile)
        return exc_info.value.args[0]

    return run_query


def test_deduplication_ranks_only_rows_with_duplicate_keys(spark, monkeypatch):
    def record_ranked_ids(df, *args, original_first_per_group=readings.first_per_group):
        ranked_ids.extend(collect_sorted(df, "line_id"))
        return original_first_per_group(df, *args)

    ranked_ids, source_format = [], NEW_DETECTORS
    lines = [line(source_format, n, "A", "2024-03-02", n % 24) for n in range(23, 49)]
    monkeypatch.setattr(readings, "first_per_group", record_ranked_ids)
    deduplicated_df = readings.deduplicate_lines_with_prefilter(
        frame(spark, tables.READINGS[source_format], lines), source_format
    )
    assert ranked_ids == [(23,), (24,), (47,), (48,)]
    assert collect_sorted(deduplicated_df, "line_id") == [(n,) for n in range(25, 49)]


@pytest.mark.parametrize(
    "settings",
    [Settings(), Settings(fact_policy=BOTH_LAYOUTS, keep_repeated_hour=True)],
)
def test_prefiltered_deduplication_returns_same_hourly_rows(
    spark, any_dataset, grow, settings
):
    network = Network.from_folder(
        spark, any_dataset, settings, lines=~readings.is_late()
    )
    network = network.in_months(network.months()[1:])
    expected = network.hours(by_day=True).toArrow()
    grow()
    assert_same_rows(network.hours(by_day=True).toArrow(), expected)


@pytest.mark.parametrize("speed", ["int", "double", "decimal(12,6)"])
def test_sorted_pivot_is_independent_of_arrow_batch_boundaries(spark, speed):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    facts_df = session.range(1, 400, numPartitions=4).selectExpr(
        "nullif(id DIV 72, 0) AS det_id15",
        "timestamp_seconds(1709337600 + id DIV 3 % 24 * 3600) AS ts_utc",
        "smallint(id % 3 + 1) AS vehicle_class_id",
        "'2024_03' AS month_key",
        "int(nullif(id % 5, 0)) AS flow_q",
        f"CAST(nullif(id % 11, 0) / -4 AS {speed}) AS speed_v",
    )
    expected = pivot_to_hours(facts_df, "det_id15", "detector").toArrow()
    assert_same_rows(pivot_sorted_facts(facts_df, "det_id15", "detector"), expected)


def partition_counts(plan: str) -> set[int]:
    return {int(n) for n in re.findall(r"Exchange \w+partitioning\(.*, (\d+)\)", plan)}


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
def test_shuffle_partitions_scale_up_for_write_but_never_down(
    spark, grow, many, plan_of, setting
):
    session = spark.newSession()
    grow()
    for configured, expected in ((2, many), (many + 1, many + 1)):
        session.conf.set(setting, configured)
        df = session.range(9).selectExpr("id % 3").distinct()
        assert partition_counts(plan_of(tasks.with_small_tasks(df))) == {expected}
        assert session.conf.get(setting) == str(configured)


@pytest.mark.parametrize(
    "name",
    [
        "expected_flow_model",
        "learned_drift_score",
        "build_kpi_warehouse",
        "anomaly_scores",
        "anomaly_monthly",
        "anomaly_summary",
        "confidence_drivers",
        "weighted_confidence",
    ],
)
def test_all_readings_shuffles_scale_with_input_size(
    grow, many, first_write, plan_of, name
):
    grow()
    assert partition_counts(plan_of(first_write(name))) == {many}


@pytest.mark.parametrize(
    "name",
    [
        "expected_flow_model",
        "anomaly_scores_quantile",
        "weighted_confidence",
    ],
)
def test_large_inputs_return_same_rows_in_caller_session(spark, hostile, grow, name):
    query = queries.discover_queries()[name]
    expected = query(spark, hostile).toArrow()
    grow()
    result_df = query(spark, hostile)
    assert result_df.sparkSession is spark
    assert_same_rows(result_df.toArrow(), expected, ignore=["last_scored_at"])


def test_quantile_threshold_shuffles_scale_with_input_size(
    spark, grow, many, plan_of, monkeypatch
):
    def record_write_plan(self, path, original_parquet=DataFrameWriter.parquet):
        plans.append(plan_of(self._df))
        original_parquet(self, path)

    plans = []
    model = anomaly.AnomalyModel(threshold_mode="quantile")
    scores_df = spark.range(101).selectExpr(
        "'2024_03' AS month_key", "double(id) AS anomaly_score"
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write_plan)
    grow()
    flagged_df = anomaly.with_anomaly_flags(scores_df, model).filter("is_anomaly")
    assert partition_counts("".join([*plans, plan_of(flagged_df)])) == {many}
    assert {*collect_sorted(flagged_df, "anomaly_score", "threshold_used")} == {
        (99, 99),
        (100, 99),
    }


def test_signal_join_shuffles_scale_with_input_size(spark, grow, many, plan_of):
    hourly_df = spark.range(3).selectExpr(
        "id AS entity_id", "timestamp_seconds(id) AS ts_utc"
    )
    scores_df = hourly_df.filter("entity_id > 0").selectExpr(
        "entity_id AS det_id15", "ts_utc", "7 AS z"
    )
    grow()
    joined_df = signals.with_signals(hourly_df, scores_df, "z")
    plan = plan_of(joined_df)
    assert partition_counts(plan) == {many} and plan.count("- Exchange") == 2
    assert collect_sorted(joined_df, "entity_id", "z") == [(0, None), (1, 7), (2, 7)]
