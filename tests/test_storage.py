"""Tests for the warehouse, the shared scratch directory and the database sink."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from lanetrust.layouts import OLD_DETECTORS
from lanetrust.plans import storing
from lanetrust.session import create_literal_df, materialize, new_scratch_path
from lanetrust.sources.database import Database
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.warehouse import Warehouse
from lanetrust.tables import STAGED, Table
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.rows import frame, line, write_table

MONTHLY_TABLE = Table(
    "monthly", "month_key string, id int, text string", ("id",), ("month_key",)
)
UNPARTITIONED_TABLE = Table("plain", MONTHLY_TABLE.schema, ("id",))
INITIAL_ROWS = [("2023_01", 1, "a"), ("2023_02", 2, "b"), ("2023_03", 3, "c")]


def rows(spark, *values):
    return create_literal_df(spark, values, MONTHLY_TABLE.schema)


def stored(warehouse, table=MONTHLY_TABLE):
    return collect_sorted(warehouse.read(table), *table.columns)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(MONTHLY_TABLE, rows(spark, *INITIAL_ROWS))
    return warehouse


def test_reload_overwrites_or_clears_only_selected_months(spark, filled):
    untouched_files = filled.read(MONTHLY_TABLE, ["2023_01"]).inputFiles()
    source_df = rows(spark, ("2023_01", 8, "not selected"), ("2023_02", 9, "new"))
    for _ in range(2):
        storing.reload_months(filled, MONTHLY_TABLE, source_df, "2023_02..2023_04")
        assert stored(filled) == [INITIAL_ROWS[0], ("2023_02", 9, "new")]
    assert filled.months(MONTHLY_TABLE) == ["2023_01", "2023_02"]
    assert filled.read(MONTHLY_TABLE, ["2023_01"]).inputFiles() == untouched_files


def test_replace_retains_superseded_files_for_existing_readers(spark, filled):
    snapshot_df = filled.read(MONTHLY_TABLE)
    filled.replace(MONTHLY_TABLE, rows(spark), ["2023_02"])
    assert collect_sorted(snapshot_df, *MONTHLY_TABLE.columns) == INITIAL_ROWS
    assert [Path(folder).name for folder in filled.superseded(MONTHLY_TABLE)] == [
        "month_key=2023_02"
    ]


def test_replace_rejects_rows_outside_target_partitions(spark, filled):
    with pytest.raises(ValueError, match="outside"):
        filled.replace(MONTHLY_TABLE, rows(spark, ("2023_01", 8, "stray")), ["2023_02"])
    assert stored(filled) == INITIAL_ROWS


def test_failed_write_preserves_existing_data(spark, filled):
    failing_df = filled.read(MONTHLY_TABLE).selectExpr(
        "month_key", "id", "raise_error('stop') AS text"
    )
    with pytest.raises(Exception, match="stop"):
        filled.replace(MONTHLY_TABLE, failing_df)
    assert stored(Warehouse(spark, filled.folder.path)) == INITIAL_ROWS


def test_multi_table_transaction_is_atomic(spark, filled):
    with pytest.raises(KeyboardInterrupt), filled.together() as transaction:
        transaction.clear(MONTHLY_TABLE)
        raise KeyboardInterrupt
    with filled.together() as transaction:
        transaction.clear(MONTHLY_TABLE, ["2023_01"])
        transaction.replace(UNPARTITIONED_TABLE, transaction.read(MONTHLY_TABLE))
        assert (stored(filled), stored(filled, UNPARTITIONED_TABLE)) == (
            INITIAL_ROWS,
            [],
        )
    assert stored(filled) == stored(filled, UNPARTITIONED_TABLE) == INITIAL_ROWS[1:]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, filled):
    untouched_files = filled.read(MONTHLY_TABLE, ["2023_01", "2023_03"]).inputFiles()
    updates = [("2023_02", 2, None), ("2023_04", 4, "d")]
    for _ in range(2):
        storing.upsert(filled, MONTHLY_TABLE, rows(spark, *updates))
        assert stored(filled) == [
            INITIAL_ROWS[0],
            updates[0],
            INITIAL_ROWS[2],
            updates[1],
        ]
    assert (
        filled.read(MONTHLY_TABLE, ["2023_01", "2023_03"]).inputFiles()
        == untouched_files
    )


def test_upsert_rewrites_only_affected_buckets(spark, warehouse):
    table = replace(MONTHLY_TABLE, split_by="pmod(id, 4)")
    warehouse.replace(
        table, rows(spark, *(("2023_01", n, "old") for n in range(8))).coalesce(1)
    )
    original_files = set(warehouse.read(table).inputFiles())
    storing.upsert(warehouse, table, rows(spark, ("2023_01", 5, "new")))
    assert stored(warehouse, table) == [
        ("2023_01", n, "new" if n == 5 else "old") for n in range(8)
    ]
    assert len(original_files & set(warehouse.read(table).inputFiles())) == 3


def test_insert_new_skips_existing_keys(spark, warehouse):
    storing.insert_new(warehouse, UNPARTITIONED_TABLE, rows(spark, INITIAL_ROWS[0]))
    for _ in range(2):
        storing.insert_new(
            warehouse,
            UNPARTITIONED_TABLE,
            rows(spark, ("other", 1, "ignored"), *INITIAL_ROWS[1:]),
        )
    assert stored(warehouse, UNPARTITIONED_TABLE) == INITIAL_ROWS
    assert len(warehouse.loads(UNPARTITIONED_TABLE)) == 2 and not warehouse.superseded(
        UNPARTITIONED_TABLE
    )


def test_reader_sees_commits_from_another_writer(spark, filled):
    reader = Warehouse(spark, filled.folder.path)
    assert len(reader.months(MONTHLY_TABLE)) == 3
    filled.clear(MONTHLY_TABLE, ["2023_01"])
    filled.clear(MONTHLY_TABLE, ["2023_02"])
    assert reader.months(MONTHLY_TABLE) == ["2023_03"]


def test_partition_values_support_special_characters(spark, warehouse):
    table = Table("odd", MONTHLY_TABLE.schema, sliced_by=("month_key", "text"))
    special_value = "run 1/2: 100% [a*]"
    warehouse.replace(
        table, rows(spark, ("2023_01", 1, special_value), ("2023_01", 2, "other"))
    )
    warehouse.replace(
        table, rows(spark, ("2023_01", 3, special_value)), [("2023_01", special_value)]
    )
    assert stored(warehouse, table) == [
        ("2023_01", 2, "other"),
        ("2023_01", 3, special_value),
    ]


def test_table_is_seeded_from_initial_dataset(spark, tmp_path):
    write_table(
        tmp_path,
        UNPARTITIONED_TABLE,
        [dict(zip(UNPARTITIONED_TABLE.columns, INITIAL_ROWS[0], strict=True))],
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Dataset(spark, str(tmp_path))
    )
    assert stored(warehouse, UNPARTITIONED_TABLE) == INITIAL_ROWS[:1]
    for row in INITIAL_ROWS[1:]:
        warehouse.append(UNPARTITIONED_TABLE, rows(spark, row))
    assert stored(warehouse, UNPARTITIONED_TABLE) == INITIAL_ROWS


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,3000]"])
def test_cluster_requires_checkpoint_dir_and_database_url(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")
    with pytest.raises(RuntimeError, match="database.url"):
        Database.from_session(cluster_session)


def test_database_replaces_months_and_round_trips_values(spark):
    table = STAGED[OLD_DETECTORS]
    database = Database.from_session(spark)
    edge_values = {
        "qualitaet": Decimal("-0.000001"),
        "q_kfz_det_hr": None,
        "source_file": "süd's" * 999,
    }
    november_row = line(OLD_DETECTORS, 1, 2**63 - 1, "2022-11-30", 23, **edge_values)
    stale_row = line(OLD_DETECTORS, 2, 1, "2022-12-01", 0)
    december_row = line(OLD_DETECTORS, 3, -1, "2022-12-31", 5, v_lkw_det_hr=-1)
    database.replace_months(
        table,
        frame(spark, table, [november_row, stale_row]),
        "tag",
        ["2022_11", "2022_12"],
    )
    for _ in range(2):
        database.replace_months(
            table, frame(spark, table, [december_row] * 2), "tag", ["2022_12"]
        )

    oversized_text_df = frame(
        spark, table, [december_row | {"source_file": "x" * 40_000}]
    )
    with pytest.raises(Exception, match="source_file has a text of more than"):
        database.replace_months(table, oversized_text_df, "tag", ["2022_12"])

    def read_date_range(start: date, end: date):
        return database.read_dates(table, "tag", start, end)

    assert_same_rows(
        read_date_range(date(2022, 11, 30), date(2023, 1, 1)),
        [november_row, december_row],
    )
    assert read_date_range(date(2022, 12, 1), date(2022, 12, 31)).isEmpty()
