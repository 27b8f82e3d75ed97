"""Scalability tests: broadcast size, rows per task and shuffles stay bounded on large networks."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from lanetrust import queries, tables, tasks
from lanetrust.layouts import OLD_DETECTORS
from lanetrust.operators import audit
from lanetrust.operators.sieve import split_by_bloom_filter
from lanetrust.plans import build, storing
from lanetrust.session import create_literal_df
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.rows import frame, utc, write_table

FACT_TABLE = tables.FACT_DETECTOR


@pytest.fixture
def plain(spark):
    """A session that uses sort-based writes and does not split small inputs across idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture each DataFrame written to Parquet, keyed by output path."""

    def spy_parquet(self, path, original_parquet=DataFrameWriter.parquet):
        dfs_by_path[path] = self._df
        original_parquet(self, path)

    dfs_by_path = {}
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return dfs_by_path


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def make_flow_facts(spark, detector_ids: range, flow: int) -> DataFrame:
    """Build hourly facts for the given detectors on 2 March 2024."""
    hourly_df = spark.range(
        24 * detector_ids.start, 24 * detector_ids.stop, numPartitions=1
    ).selectExpr(
        "id DIV 24 AS det_id15",
        "timestamp_seconds(1709337600 + id % 24 * 3600) AS ts_utc",
        "1 AS vehicle_class_id",
        "'2024_03' AS month_key",
        f"{flow} AS flow_q",
        "50 AS speed_v",
        "'new' AS source_layout",
    )
    return FACT_TABLE.conform(build.with_audit_timestamps(hourly_df, utc("2024-04-01")))


@pytest.mark.parametrize(("words", "at_most"), [(1, 5002), (64, 400), (1 << 20, 110)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, at_most):
    df = spark.range(-2, 5000).selectExpr("nullif(greatest(id, -1), -1) AS key")
    keys_df = df.filter("key IS NULL OR key % 50 = 0").selectExpr(
        "CAST(key AS INT) AS key"
    )
    candidates, unmatched = (
        [row.key for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df, words)
    )
    assert {None, *range(0, 5000, 50)} <= {*candidates} and len(candidates) <= at_most
    assert len(candidates) + len(unmatched) == 5002 and not {*candidates} & {*unmatched}


def test_readings_use_small_input_partitions_without_changing_session_config(
    plain, tmp_path
):
    table = tables.READINGS[OLD_DETECTORS]
    original_conf = plain.conf.getAll
    ids_df = plain.range(1_500_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS line_id"
    )
    ids_df.write.parquet(f"{tmp_path}/{table.name}.parquet")
    readings_df = Dataset(plain, str(tmp_path)).read(table)
    assert readings_df.rdd.getNumPartitions() == 4 and readings_df.count() == 1_500_000
    assert readings_df.sparkSession is plain and plain.conf.getAll == original_conf


def test_scored_values_use_concurrent_writers_and_inherit_session_config(
    plain, tmp_path, written
):
    warehouse = Warehouse(plain, str(tmp_path))
    table = tables.SCORED_VALUES
    months = [f"2024_{n:02d}" for n in range(1, 13)]
    for time_zone in ("Asia/Tokyo", "UTC"):
        plain.conf.set("spark.sql.session.timeZone", time_zone)
        warehouse.replace(
            table, frame(plain, table, [{"month_key": month} for month in months])
        )
        write_conf = written.popitem()[1].sparkSession.conf
        assert int(write_conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= len(
            months
        )
        assert write_conf.get("spark.sql.session.timeZone") == time_zone
    assert warehouse.months(table) == months


def test_large_merge_shuffles_only_candidate_rows(spark, warehouse, monkeypatch):
    def spy_merge(stored_df, *args, original_merge=storing.merge):
        merged_row_counts.append(stored_df.count())
        return original_merge(stored_df, *args)

    merged_row_counts, file_counts = [], []
    warehouse.replace(FACT_TABLE, make_flow_facts(spark, range(1000), 0))
    monkeypatch.setattr(storing, "merge", spy_merge)
    monkeypatch.setattr(storing, "tasks_for", lambda _: 2)
    monkeypatch.setattr(storing, "_MAX_SCATTER", 0.5)
    for flow in (999, 998):
        late_facts_df = make_flow_facts(spark, range(flow, 1001), flow)
        build.merge_facts(warehouse, FACT_TABLE, late_facts_df, utc("2024-05-01"))
        stored_df = warehouse.read(FACT_TABLE)
        counts_df = stored_df.groupBy("flow_q").count()
        assert collect_sorted(counts_df, "flow_q", "count") == [
            (0, 24 * flow),
            (flow, 24 * (1001 - flow)),
        ]
        file_counts.append(len(stored_df.inputFiles()))
    assert merged_row_counts == [24, 72] and file_counts == [2, 1]


def test_task_count_is_based_on_input_file_size(spark, tmp_path, monkeypatch):
    folder = tmp_path / "50% of a+b"
    spark.range(2, numPartitions=2).write.parquet(str(folder))
    first_file, second_file = folder.glob("*.parquet")
    monkeypatch.setattr(tasks, "TASK_BYTES", 1)
    assert (
        tasks.tasks_for(spark.read.parquet(str(first_file)))
        == first_file.stat().st_size
    )
    total_bytes = first_file.stat().st_size + second_file.stat().st_size
    assert tasks.tasks_for(spark.read.parquet(str(folder))) == total_bytes
    assert tasks.tasks_for(spark.range(2)) == 0


def test_audit_shuffles_hour_bitmaps_and_counts_violations_exactly(spark, plan_of):
    parent = tables.Table("parent", "id bigint, ts timestamp", ("id", "ts"), ("id",))
    child = tables.Table("child", parent.schema)
    rng = random.Random(1)
    offsets = (
        timedelta(hours=n, microseconds=m) for n in range(-70, 70) for m in (-1, 0, 1)
    )
    timestamps = [None, *(utc("1970-01-01") + offset for offset in offsets)]
    keys_by_table = {
        table: [(rng.choice([1, 2, None]), rng.choice(timestamps)) for _ in range(1500)]
        for table in (parent, child)
    }
    foreign_key = audit.ForeignKey(parent.key, parent)
    constraints = {
        child: audit.Constraints(primary_key=parent.key, foreign_keys=[foreign_key])
    }
    violations_df = audit.violations(
        constraints,
        lambda table: create_literal_df(spark, keys_by_table[table], table.schema),
    )

    assert "partial_bit_or" in plan_of(violations_df)
    non_null_keys = [key for key in keys_by_table[child] if None not in key]
    parent_keys = {*keys_by_table[parent]}
    assert collect_sorted(violations_df, "rule", "n_rows", "violations") == [
        ("foreign_key", 1500, sum(key not in parent_keys for key in non_null_keys)),
        ("primary_key", 1500, 1500 - len({*non_null_keys})),
    ]


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("learned_drift_score", "entity_id"),
        ("robust_zscores", "det_id15, month_key"),
    ],
)
def test_window_parallelism_scales_with_input_without_changing_results(
    spark, hostile, written, plan_of, monkeypatch, name, keys
):
    query = queries.discover_queries()[name]
    n_tasks = spark.sparkContext.defaultParallelism + 9
    expected = query(spark, hostile).toArrow()
    written.clear()
    monkeypatch.setattr(tasks, "tasks_for", lambda _: n_tasks)
    result_df = query(spark, hostile)
    plans = [plan_of(df) for df in (*written.values(), result_df)]
    median_plans = [
        plan for plan in plans if re.search(rf"Window .*percentile.*\({keys},", plan)
    ]
    assert median_plans and all(
        f"partitioning({keys}, {n_tasks})" in plan for plan in median_plans
    )
    assert_same_rows(result_df.toArrow(), expected, ignore=["last_scored_at"])


def test_publish_report_marts_scans_readings_once(spark, hostile, written):
    queries.discover_queries()["publish_report_marts"](spark, hostile)
    assert (
        sum("readings_new" in "".join(df.inputFiles()) for df in written.values()) == 1
    )


def test_drift_input_is_repartitioned_by_materialized_size(
    spark, hostile, plan_of, monkeypatch
):
    def assert_partitioning_and_abort(hourly_df):
        assert f"partitioning(entity_id, {n_tasks})" in plan_of(hourly_df)
        raise KeyboardInterrupt

    n_tasks = spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(tasks, "tasks_for", lambda _: n_tasks)
    monkeypatch.setattr(
        "lanetrust.operators.traffic_models.daily_drift", assert_partitioning_and_abort
    )
    with pytest.raises(KeyboardInterrupt):
        queries.discover_queries()["weighted_confidence_with_drift"](spark, hostile)
