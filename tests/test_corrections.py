"""Test key-based corrections, preflight checks and job step logging."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lanetrust import tables
from lanetrust.layouts import NEW_DETECTORS, SourceFormat
from lanetrust.plans import build, preflight, runs, storing
from lanetrust.plans.network import Network
from tests.support.compare import collect_sorted
from tests.support.rows import frame, line, utc
from tests.support.site import TINY_NETWORK_SETTINGS

FACTS = (tables.FACT_DETECTOR, tables.FACT_MQ, tables.FACT_QUALITY)


def lines(
    site,
    source_format: SourceFormat,
    key: object,
    *readings: tuple[str, int, int | None],
) -> dict:
    """Build a readings DataFrame from (day, hour, total flow) tuples, keyed by source format."""
    rows = (
        line(source_format, 1, key, day, hour, **{source_format.traffic[0]: flow})
        for day, hour, flow in readings
    )
    return {source_format: frame(site.spark, tables.READINGS[source_format], rows)}


def build_from_deliveries(site, readings_by_format: dict, *months: str) -> None:
    network = Network.from_lines(
        site.warehouse, readings_by_format, TINY_NETWORK_SETTINGS
    )
    build.build_months(site.warehouse, network, months)


def files(site, *stored_tables: tables.Table, months=((),)) -> set[str]:
    return {
        file
        for table in stored_tables
        for file in site.warehouse.read(table, months).inputFiles()
    }


def test_late_arriving_facts_rewrite_only_affected_files_in_day_partition(spark, site):
    def make_facts_df(detectors: range, hours: range, flow: int):
        detectors_df = spark.range(detectors.start, detectors.stop).toDF("det_id15")
        hour_start = F.lit(utc("2024-03-02")) + F.make_dt_interval(F.lit(0), "hour")
        df = detectors_df.withColumn("hour", F.explode(F.lit(list(hours)))).withColumn(
            "ts_utc", hour_start
        )
        constants = {
            "vehicle_class_id": 1,
            "month_key": "2024_03",
            "source_layout": "new",
        }
        constants |= {"flow_q": flow, "speed_v": 50}
        return df.withColumns({name: F.lit(value) for name, value in constants.items()})

    table = tables.FACT_DETECTOR
    conf_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 24 * 100)
    try:
        initial_df = build.with_audit_timestamps(
            make_facts_df(range(1000), range(72), 1), utc("2024-04-01")
        )
        site.warehouse.replace(table, initial_df.coalesce(1))
        initial_files = files(site, table)
        first_update_df = make_facts_df(range(250, 350), range(30, 31), 2)
        build.merge_facts(site.warehouse, table, first_update_df, utc("2024-05-01"))
    finally:
        spark.conf.set(conf_key, original_value)

    replaced_files = initial_files - files(site, table)
    assert len(initial_files) == 30
    assert [Path(file).parent.name for file in replaced_files] == [
        "part=2024-03-03"
    ] * 2
    assert {
        f"file://{file}" for file in site.warehouse.superseded(table)
    } == replaced_files
    assert site.counts(table, "flow_q") == [(1, 71_900), (2, 100)]

    second_update_df = make_facts_df(range(999, 1001), range(30, 31), 3)
    build.merge_facts(site.warehouse, table, second_update_df, utc("2024-06-01"))
    assert len(initial_files - files(site, table)) == 3
    assert site.counts(table, "flow_q") == [(1, 71_899), (2, 100), (3, 2)]
    storing.reload_months(site.warehouse, table, initial_df.limit(0), "2024_03")
    assert not files(site, table)


def test_kpi_values_and_confidence_share_one_table_with_separate_run_ids(spark, site):
    run_ids = {"value_run_id": "first", "confidence_run_id": "second"}
    row = {"kpi_id": 1, "month_key": "2024_03", "ts_utc": utc("2024-03-05"), **run_ids}
    site.warehouse.replace(
        tables.SCORED_VALUES, frame(spark, tables.SCORED_VALUES, [row])
    )
    assert site.stored(tables.KPI_VALUES, "run_id") == [("first",)]
    assert site.stored(tables.CONFIDENCE_SCORES, "run_id") == [("second",)]
    with pytest.raises(ValueError, match="part of scored_values"):
        site.warehouse.replace(
            tables.KPI_VALUES, site.warehouse.read(tables.KPI_VALUES)
        )


def test_preflight_reports_warehouse_state_without_writing(spark, site):
    def run_preflight() -> list[tuple]:
        warehouse_path = Path(site.warehouse.folder.path)
        mtimes_before = {
            path: path.stat().st_mtime_ns for path in warehouse_path.rglob("*")
        }
        report_df = preflight.preflight_months(site.warehouse, ["2024_03", "2024_10"])
        rows = collect_sorted(
            report_df, "expected_hours", "stored_hours", "stored_rows", "missing_tables"
        )
        preflight.describe_stored_columns(site.warehouse).collect()
        assert {
            path: path.stat().st_mtime_ns for path in warehouse_path.rglob("*")
        } == mtimes_before
        return rows

    required_tables = ",".join(
        sorted(table.name for table in preflight.REQUIRED_TABLES)
    )
    assert run_preflight() == [
        (743, 0, 0, required_tables),
        (745, 0, 0, required_tables),
    ]
    assert not site.warehouse.folder.exists()

    build_from_deliveries(
        site, lines(site, NEW_DETECTORS, "A", ("2024-03-01", 0, 1)), "2024_03"
    )
    assert run_preflight() == [(743, 743, 17, ""), (745, 0, 0, "")]
    matching_columns_df = preflight.describe_stored_columns(site.warehouse).filter(
        "stored_type = declared_type"
    )
    assert collect_sorted(matching_columns_df, "table_name", "column_name") == sorted(
        (table.name, name)
        for table in (tables.DIM_TIME, tables.MEASURED_RUNS, tables.QA_FEATURES)
        for name in table.columns
    )

    drifted_table = replace(
        tables.DIM_TIME, schema="ts_utc timestamp, hour_local bigint, note string"
    )
    site.warehouse.replace(
        drifted_table, frame(spark, drifted_table, [{"ts_utc": utc("2024-10-27")}])
    )
    assert [row[1] for row in run_preflight()] == [0, 1]
    schema_drift_df = preflight.describe_stored_columns(site.warehouse).filter(
        "NOT stored_type <=> declared_type"
    )
    assert {
        *collect_sorted(schema_drift_df, "column_name", "stored_type", "declared_type")
    } > {
        ("hour_local", "bigint", "int"),
        ("note", "string", None),
        ("d_utc", None, "date"),
    }
