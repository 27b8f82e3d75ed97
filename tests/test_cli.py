import re

import pytest

from lanetrust import tables
from lanetrust.cli import FAILURE, OK, STOPPED, main
from lanetrust.layouts import NEW_DETECTORS, CutoverPolicy
from lanetrust.months import previous_month
from lanetrust.settings import Settings
from tests.support.rows import line, write_table
from tests.support.site import truncate_file, make_new_layout_file

SETTINGS_TOML = """
zone = "Europe/Berlin"
thresholds = { min_names = 1, min_rows = 3 }
fact_policy = { first_new_month = "2020_01" }

[staging_policy]
old_years = [2018, 2019]
overrides = { 2019_12 = { new = true } }

[formats."*.csv"]
compressed = false
"""


@pytest.fixture
def settings_file(tmp_path) -> str:
    (tmp_path / "settings.toml").write_text(SETTINGS_TOML)
    return str(tmp_path / "settings.toml")


def test_settings_are_read_from_toml(settings_file):
    settings = Settings.from_toml(settings_file)
    assert (settings.thresholds.min_rows, settings.thresholds.min_mapping) == (3, 0.99)
    assert settings.fact_policy == CutoverPolicy("2020_01")
    assert settings.staging_policy.overrides == {"2019_12": {"new": True}}
    assert not settings.formats["*.csv"].compressed


def test_pipeline_steps_run_individually(site, settings_file):
    path_args = [site.warehouse.folder.path, "--inputs", str(site.inputs)]
    args_with_settings = [*path_args, "--settings", settings_file]
    site.deliver(
        make_new_layout_file(1, "2024_01"),
        truncate_file(make_new_layout_file(2, "2024_02")),
    )

    assert main(["stage", site.landing, *path_args, "--months", "2024"]) == FAILURE
    assert main(["guard", *path_args]) == STOPPED
    assert main(["guard", *args_with_settings]) == OK
    assert main(["preflight", *args_with_settings]) == OK
    assert main(["build", *args_with_settings]) == OK
    assert main(["score", *args_with_settings, "--min-rows", "1"]) == OK
    assert main(["publish", *args_with_settings]) == OK
    assert main(["recover", *path_args]) == OK
    assert site.stored(tables.ANOMALY_SUMMARY, "month_key", "n_total") == [
        ("2024_01", 3)
    ]

    site.warehouse.clear(tables.STAGED[NEW_DETECTORS])
    assert (
        main(
            [
                "rebuild",
                *args_with_settings,
                "--months",
                "2024_01",
                "--database",
                "reports",
            ]
        )
        == OK
    )
    assert site.spark.table("reports.anomaly_summary").isEmpty()


def test_snapshots_correct_compact_and_steps_commands(site, tmp_path, capsys):
    path_args = [site.warehouse.folder.path, "--inputs", str(site.inputs)]
    late_reading = line(NEW_DETECTORS, 1, "A", "2024-03-01", 5)
    write_table(tmp_path / "late", tables.READINGS[NEW_DETECTORS], [late_reading])
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "march.csv").write_text("det_id15\n3")

    assert main(["snapshots", f"{tmp_path}/lists", *path_args]) == OK
    assert site.stored(tables.DETECTOR_MASTER, "det_id15") == [(1,), (2,), (3,)]
    assert main(["correct", f"{tmp_path}/late", *path_args]) == OK
    assert main(["compact", *path_args]) == OK
    capsys.readouterr()
    assert main(["steps", *path_args, "--months", "2024"]) == OK
    assert re.search(
        r"correct *\|success *\|scored_values *\|6 ", capsys.readouterr().out
    )


def test_update_defaults_to_previous_month(site, settings_file):
    site.deliver(
        make_new_layout_file(1, previous_month()), make_new_layout_file(2, "2024_01")
    )
    path_args = [site.warehouse.folder.path, "--inputs", str(site.inputs)]
    assert main(["update", site.landing, *path_args, "--settings", settings_file]) == OK
    assert site.warehouse.months(tables.KPI_VALUES) == [previous_month()]


def test_query_writes_parquet_to_output_directory(spark, sample, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["query", "run_summary", sample, "--output", output_path]) == OK
    assert "failed_months" in spark.read.parquet(output_path).columns
