from datetime import date

import pytest
from pyspark.sql import functions as F

from lanetrust import months
from lanetrust.functions import calendar
from lanetrust.layouts import NEW, OLD, CutoverPolicy, LayoutPolicy
from lanetrust.operators import timeline
from tests.support.compare import collect_sorted
from tests.support.rows import utc


def test_months_are_selected_by_list_range_or_year():
    assert months.parse_month_selection("2022_11..2023_01") == [
        "2022_11",
        "2022_12",
        "2023_01",
    ]
    assert months.parse_month_selection(["2024_05", "2024_01", "2024_05"]) == [
        "2024_01",
        "2024_05",
    ]
    assert months.parse_month_selection([2023, "2024"]) == months.month_range(
        "2023_01", "2024_12"
    )


@pytest.mark.parametrize(
    "selection", ["2023_13", "2023-01", "23_01", "2023_02..2023_01", "../x"]
)
def test_malformed_selections_are_rejected(selection):
    with pytest.raises(ValueError):
        months.parse_month_selection(selection)


def test_utc_date_bounds_account_for_time_zone_offset():
    assert months.get_utc_date_bounds("2023_03") == (
        date(2023, 2, 28),
        date(2023, 3, 31),
    )
    assert months.get_utc_date_bounds("2023_03", "America/Chicago") == (
        date(2023, 3, 1),
        date(2023, 4, 1),
    )
    assert months.get_utc_date_bounds("2023_03", "UTC") == (
        date(2023, 3, 1),
        date(2023, 3, 31),
    )


@pytest.mark.parametrize(
    ("day", "hour", "first", "last"),
    [
        ("2024-01-15", 0, "2024-01-14 23:00", "2024-01-14 23:00"),
        ("2024-03-31", 1, "2024-03-31 00:00", "2024-03-31 00:00"),
        ("2024-03-31", 2, "2024-03-31 01:00", "2024-03-31 01:00"),
        ("2024-03-31", 3, "2024-03-31 01:00", "2024-03-31 01:00"),
        ("2024-10-27", 1, "2024-10-26 23:00", "2024-10-26 23:00"),
        ("2024-10-27", 2, "2024-10-27 00:00", "2024-10-27 01:00"),
        ("2024-10-27", 3, "2024-10-27 02:00", "2024-10-27 02:00"),
        ("1969-12-31", 23, "1969-12-31 22:00", "1969-12-31 22:00"),
    ],
)
def test_local_hours_convert_to_utc_across_dst_transitions(
    spark, day, hour, first, last
):
    hour_starts_df = spark.range(1).select(
        calendar.earliest_hour_start(f"DATE '{day}'", str(hour)).alias("first"),
        calendar.latest_hour_start(f"DATE '{day}'", str(hour)).alias("last"),
    )
    assert collect_sorted(hour_starts_df, "first", "last") == [(utc(first), utc(last))]


def test_time_dimension_handles_dst_transitions(spark):
    dim_time_df = timeline.build_time_dimension(
        timeline.create_months_df(spark, ["2024_01", "2024_03", "2024_10"])
    )
    counts_df = dim_time_df.groupBy("month_key").agg(
        F.count("*").alias("hours"), F.expr("count_if(hour_local = 2) AS twos")
    )
    assert collect_sorted(counts_df, "month_key", "hours", "twos") == [
        ("2024_01", 744, 31),
        ("2024_03", 743, 30),
        ("2024_10", 745, 32),
    ]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (CutoverPolicy(), ["old", "old", "old", "new"]),
        (LayoutPolicy(), ["new", "old", "old", "new"]),
        (
            LayoutPolicy(both_years=[2023], other_years=()),
            ["", "old", "old", "old new"],
        ),
        (
            LayoutPolicy(new_years=[2023], other_years=[OLD]),
            ["old", "old", "old", "new"],
        ),
        (
            LayoutPolicy(overrides={"2022_12": {NEW: True}}),
            ["new", "old", "old new", "new"],
        ),
        (
            LayoutPolicy(overrides={"2022_12": {NEW: True}}, enabled=[OLD]),
            ["", "old", "old", ""],
        ),
        (LayoutPolicy(manual=True, enabled=[NEW]), ["new"] * 4),
    ],
)
def test_layout_policies(spark, policy, expected):
    allowed_layouts = F.concat_ws(
        " ", *(F.when(policy.allows(layout), layout) for layout in (OLD, NEW))
    )
    months_df = timeline.create_months_df(
        spark, ["2016_05", "2022_11", "2022_12", "2023_01"]
    )
    assert [row[0] for row in months_df.select(allowed_layouts).collect()] == expected
