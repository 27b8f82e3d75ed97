"""Small test cases with expected results calculated by hand from each report's definition."""

from datetime import date
from decimal import Decimal

from lanetrust import tables
from lanetrust.functions import calendar
from lanetrust.layouts import NEW_DETECTORS, OLD_DETECTORS
from lanetrust.operators import (
    audit,
    diagnostics,
    dimensions,
    lineage,
    maintenance,
    manifest,
    reconciliation,
    signals,
)
from lanetrust.plans.constraints import STAR_SCHEMA_RULES
from lanetrust.queries.maintenance import late_correction_impact
from lanetrust.session import create_literal_df
from tests.support.compare import collect_sorted
from tests.support.rows import frame, line, utc, write_table


def collect_all_columns(df) -> list[tuple]:
    return collect_sorted(df, *df.columns)


def master(spark, *rows: tuple):
    columns = (
        "det_id15",
        "mq_id15",
        "snapshot_date",
        "ingested_at",
        "det_name_alt",
        "strasse",
    )
    return frame(
        spark,
        tables.DETECTOR_MASTER,
        (dict(zip(columns, row, strict=True)) for row in rows),
    )


def test_latest_master_records(spark):
    old = date(2020, 1, 1)
    new = date(2021, 1, 1)
    early = utc("2022-01-01")
    late = utc("2022-02-01")
    master_df = master(
        spark,
        (1, 10, old, late, "loaded last", "Old Road"),
        (1, 10, new, early, "newest snapshot", None),
        (1, 10, None, late, "undated", "No Road"),
        (2, None, new, early, "a", "A"),
        (2, 20, new, early, "z", "B"),
        (2, 20, new, early, "Z", "C"),
        (None, 20, new, early, "no detector", "D"),
        (3, 30, new, early, "a", "E"),
        (None, 30, new, late, None, "F"),
    )
    detectors = collect_sorted(
        dimensions.get_latest_detectors(master_df), "det_id15", "det_name_alt"
    )
    assert detectors == [(1, "newest snapshot"), (2, "Z"), (3, "a")]
    cross_sections = collect_sorted(
        dimensions.get_latest_cross_sections(master_df), "mq_id15", "strasse"
    )
    assert cross_sections == [(10, None), (20, "C"), (30, "F")]


def test_skips_cross_section_whose_name_conflicts_with_fallback(spark):
    candidate_rows = [{"mq_id15": 7, "mq_kurzname": "UNKNOWN"}]

    def repair_dimension(*existing_rows: dict) -> list[tuple]:
        input_dfs = (
            frame(spark, tables.DIM_MQ, rows)
            for rows in (existing_rows, candidate_rows, candidate_rows)
        )
        return collect_sorted(
            dimensions.add_missing_cross_sections(*input_dfs), "mq_id15", "mq_kurzname"
        )

    assert repair_dimension() == [(0, "UNKNOWN")]
    assert repair_dimension({"mq_id15": 0, "mq_kurzname": "none"}) == [
        (0, "none"),
        (7, "UNKNOWN"),
    ]


def test_source_gaps(spark):
    def make_source_row(url: str, month: str, layout: str) -> dict:
        return {
            "source_url": url,
            "month_key": month,
            "dataset_version": layout,
            "source_type": "detectors",
        }

    landing_rows = [make_source_row("a", "2022_12", "old")] * 2 + [
        make_source_row("b", "2022_12", "new")
    ]
    manifest_rows = [
        make_source_row("a", "2022_12", "old"),
        make_source_row("c", "2023_02", "new"),
    ]
    gaps_df = manifest.compute_source_gaps(
        frame(spark, tables.LANDING_FILES, landing_rows),
        frame(spark, tables.FILE_MANIFEST, manifest_rows),
    )
    assert gaps_df.count() == 9
    assert collect_all_columns(gaps_df.filter("status != 'not_needed'")) == [
        ("2022_12", "new_detectors", False, 1, 0, 1, "present"),
        ("2022_12", "old_cross_sections", True, 0, 0, 0, "missing"),
        ("2022_12", "old_detectors", True, 1, 1, 0, "present"),
        ("2023_01", "new_detectors", True, 0, 0, 0, "missing"),
        ("2023_02", "new_detectors", True, 0, 1, 0, "present"),
    ]


def test_ingestion_summary(spark):
    actions_by_run = {
        "a": ["failed", "ingested"],
        "b": ["ingested", "ingested", "skip_missing"],
        "c": ["skip_missing", "skipped_unchanged"],
        "d": ["error"],
        "unknown": ["failed"],
    }
    runs_df = frame(
        spark, tables.INGESTION_RUNS, ({"run_id": run_id} for run_id in "abcde")
    )
    run_file_rows = (
        {"run_id": run_id, "action": action}
        for run_id in actions_by_run
        for action in actions_by_run[run_id]
    )
    summary_df = lineage.summarize_ingestion_runs(
        runs_df, frame(spark, tables.RUN_FILES, run_file_rows)
    )
    assert collect_all_columns(summary_df.drop("triggered_by")) == [
        ("a", 1, 0, 0, 1, 0, "failed"),
        ("b", 2, 0, 1, 0, 0, "ingested"),
        ("c", 0, 1, 1, 0, 0, "missing"),
        ("d", 0, 0, 0, 0, 1, "unchanged"),
        ("e", 0, 0, 0, 0, 0, "unchanged"),
    ]


def test_run_summary(spark):
    attempts = [
        ("a", "success", 2024, 1),
        ("a", "partial", 2024, 2),
        ("b", "failed", 2024, 10),
        ("b", "running", 2024, 9),
        ("b", "failed", 2024, 9),
        ("b", "failed", 2024, None),
        (None, "failed", 2024, 1),
    ]
    schema = "ingestion_run_id string, status string, source_year int, source_month int"
    assert collect_all_columns(
        lineage.run_summary(create_literal_df(spark, attempts, schema))
    ) == [
        ("a", 2, 1, 1, 0, "completed", ""),
        ("b", 4, 0, 0, 4, "completed_with_errors", "2024_09,2024_10"),
    ]


def test_partition_health_uses_utc_month_boundaries(spark):
    timestamps = [
        "2023-02-28 23:00",
        "2023-03-01 00:00",
        "2023-03-31 23:00",
        "2023-04-01",
        "2023-04-02",
    ]
    hourly_df = create_literal_df(
        spark, [(utc(ts),) for ts in timestamps], "ts_utc timestamp"
    )
    health_df = audit.check_partition_health(
        {"full": hourly_df, "empty": hourly_df.limit(0)}, ["2023_03"]
    )
    assert collect_all_columns(health_df) == [("empty", 0, 0, 0), ("full", 5, 3, 2)]


def test_cross_sections_are_compared_only_when_all_lanes_report(spark):
    def make_hourly_df(flows: dict[int, list]):
        rows = (
            (entity_id, utc(f"2022-06-01 0{hour}:00"), "2022_06", flow)
            for entity_id in flows
            for hour, flow in enumerate(flows[entity_id])
        )
        return create_literal_df(
            spark, rows, "entity_id long, ts_utc timestamp, month_key string, qkfz int"
        )

    detectors_df = frame(
        spark, tables.DIM_DETECTOR, ({"det_id15": n, "mq_id15": 10} for n in (1, 2))
    )
    cross_section_flows_df = make_hourly_df({10: [30, 30, 30, None, 30, 30], 20: [5]})
    detector_flows_df = make_hourly_df(
        {1: [10, 10, 10, 10, 40, 10], 2: [20, 15, None, 20, -1]}
    )
    assert collect_all_columns(
        maintenance.reconcile_cross_sections(
            cross_section_flows_df, detector_flows_df, detectors_df
        )
    ) == [
        (10, "2022_06", 2, 6, 3, 2, 90, 94, 14),
        (20, "2022_06", 0, 1, 0, 0, 0, 0, 0),
    ]


def test_late_correction_impact(spark, tmp_path):
    on_time = {"ingested_at": utc("2022-07-03 23:59")}
    late = {"ingested_at": utc("2022-07-04")}
    readings = [
        line(OLD_DETECTORS, 1, 1, "2022-06-10", 12, v_lkw_det_hr=None, **on_time),
        line(OLD_DETECTORS, 2, 1, "2022-06-10", 12, q_kfz_det_hr=120, **late),
        line(OLD_DETECTORS, 3, 1, "2022-06-11", 12, **on_time),
        line(OLD_DETECTORS, 4, 1, "2022-06-11", 12, **late),
        line(OLD_DETECTORS, 5, 1, "2022-06-13", 1, **late),
    ]
    write_table(tmp_path, tables.READINGS[OLD_DETECTORS], readings)
    write_table(tmp_path, tables.READINGS[NEW_DETECTORS], [])
    write_table(tmp_path, tables.DIM_DETECTOR, [])
    assert collect_all_columns(late_correction_impact(spark, str(tmp_path))) == [
        (1, date(2022, 6, 10), 1, 1, 100, 120, 0.666667, 1.0, "low", "high"),
        (1, date(2022, 6, 12), 0, 1, None, 100, None, 1.0, None, "high"),
    ]


def test_entity_coverage_rounds_half_to_even(spark):
    hourly_df = spark.range(18).selectExpr(
        "'detector' AS entity_type",
        "1L AS entity_id",
        "TIMESTAMP '2023-04-01 20:00:00Z' + make_dt_interval(0, id DIV 2) AS ts_utc",
    )
    coverage_df = diagnostics.compute_entity_coverage(
        hourly_df.withColumns(calendar.utc_calendar_columns("ts_utc"))
    )
    assert collect_all_columns(coverage_df.drop("entity_type", "entity_id")) == [
        ("2023_04", "daily", 48, 720, 672, Decimal("6.7")),
        ("2023_04", "hourly", 9, 720, 711, Decimal("1.2")),
    ]


def test_ranks_detectors_and_streets_by_anomaly_rate(spark):
    anomaly_flags = {
        1: [True],
        2: [False] * 3,
        3: [True, False],
        4: [True, False],
        5: [True],
    }
    rows = (
        (entity_id, date(2023, 1, 1), flag)
        for entity_id in anomaly_flags
        for flag in anomaly_flags[entity_id]
    )
    detector_rates_df = signals.compute_detector_anomaly_rates(
        create_literal_df(spark, rows, "entity_id long, d_utc date, is_anomaly boolean")
    )
    assert collect_sorted(
        signals.rank_by_anomaly_rate(detector_rates_df, "det_id15", 4),
        "rank",
        "det_id15",
        "anomaly_rate",
        "tier",
    ) == [
        (1, 1, 1.0, "critical"),
        (2, 5, 1.0, "critical"),
        (3, 3, 0.5, "critical"),
        (4, 4, 0.5, "high"),
    ]
    streets = [(1, "Pooled"), (2, "Pooled"), (3, "b"), (4, "Z"), (5, None)]
    street_rates_df = signals.compute_street_anomaly_rates(
        detector_rates_df,
        create_literal_df(spark, streets, "det_id15 long, strasse string"),
    )
    assert collect_sorted(
        signals.rank_by_anomaly_rate(street_rates_df, "strasse"),
        "rank",
        "strasse",
        "anomaly_rate",
    ) == [
        (1, "Z", 0.5),
        (2, "b", 0.5),
        (3, "Pooled", 0.25),
    ]


def test_anomaly_timeline_supports_custom_window_duration(spark):
    scores = [
        (1, "05:00", True),
        (1, "06:00", True),
        (1, "11:00", True),
        (2, "07:00", False),
    ]
    rows = (
        (entity_id, utc(f"2023-01-01 {time}"), flag) for entity_id, time, flag in scores
    )
    hourly_df = create_literal_df(
        spark, rows, "entity_id long, ts_utc timestamp, is_anomaly boolean"
    )
    assert collect_all_columns(
        signals.compute_anomaly_timeline(hourly_df, "6 hours")
    ) == [
        (utc("2023-01-01 00:00"), utc("2023-01-01 06:00"), 1, 1, 1),
        (utc("2023-01-01 06:00"), utc("2023-01-01 12:00"), 3, 2, 1),
    ]


def test_each_row_is_counted_at_the_first_step_that_drops_it(spark):
    layout, day = NEW_DETECTORS, "2023-03-26"
    readings = [
        *[line(layout, 1, "A", day, 1)] * 3,
        *[line(layout, 2, "A", day, None)] * 2,
        line(layout, 3, "A", "2022-12-01", 1),
        line(layout, 4, "A", day, 1, qkfz=None, utc=utc("1970-01-01")),
        line(layout, 5, "a", day, 1),
        line(layout, 6, "a", day, 1, utc=utc("1970-01-01")),
        line(layout, 7, "A", day, 9, utc=utc("2023-03-26 07:30")),
        line(layout, 8, "A", day, 2),
        line(layout, 9, "A", day, 3),
    ]
    detectors_df = frame(
        spark, tables.DIM_DETECTOR, [{"det_id15": 1, "det_name_alt": "A"}]
    )
    row_counts_df = reconciliation.reconcile_row_counts(
        frame(spark, tables.READINGS[layout], readings), layout, detectors_df
    )
    assert collect_all_columns(row_counts_df) == [
        ("2022_12", 1, 0, 0, 1, 0, 0, 0, 0, 0),
        ("2023_03", 11, 3, 1, 0, 2, 1, 1, 1, 2),
    ]


def test_audit_detects_injected_violation_of_each_constraint_type(spark):
    valid_row = {
        **dict.fromkeys(
            ("det_id15", "mq_id15", "vehicle_class_id", "kpi_id", "entity_id"), 1
        ),
        **dict.fromkeys(
            ("det_name_alt", "mq_kurzname", "code", "kpi_name", "run_id"), "x"
        ),
        "ts_utc": utc("2023-01-01"),
        "source_layout": "new",
        "entity_type": "detector",
    }
    violation_overrides = {
        tables.DIM_DETECTOR: [{"det_id15": 2, "mq_id15": 9}],
        tables.DIM_TIME: [{}, {"ts_utc": None}],
        tables.FACT_DETECTOR: [
            {"det_id15": 9},
            {"vehicle_class_id": 9, "source_layout": "New"},
        ],
        tables.QA_FEATURES: [{"ts_utc": utc("2030-01-01")}],
        tables.KPI_VALUES: [{"kpi_id": 9}, {"entity_type": "global", "run_id": "y"}],
        tables.CONFIDENCE_SCORES: [{"entity_id": 2}],
    }

    def read_table(table: tables.Table):
        return frame(
            spark,
            table,
            (
                valid_row | overrides
                for overrides in [{}, *violation_overrides.get(table, [])]
            ),
        )

    audit_results = collect_all_columns(audit.violations(STAR_SCHEMA_RULES, read_table))
    assert len(audit_results) == 39
    assert [row for row in audit_results if row[3]] == [
        ("confidence_scores", "fk_value", 2, 1),
        ("dim_detector", "fk_mq", 2, 1),
        ("dim_detector", "unique", 2, 1),
        ("dim_time_hour", "primary_key", 3, 2),
        ("fact_detector_hourly", "fk_class", 3, 1),
        ("fact_detector_hourly", "fk_detector", 3, 1),
        ("fact_detector_hourly", "layout", 3, 1),
        ("kpi_values", "entity", 3, 1),
        ("kpi_values", "fk_kpi", 3, 1),
        ("kpi_values", "fk_run", 3, 1),
        ("qa_features_hourly", "fk_time", 2, 1),
    ]
