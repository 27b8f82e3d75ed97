"""Test CSV cell parsing. The malformed values are synthetic."""

import csv
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanetrust.functions import cells
from lanetrust.session import create_literal_df
from tests.support.compare import records
from tests.support.rows import utc


def assert_parses(
    spark, parse_expr: Column | str, valid: dict, invalid: list[str]
) -> None:
    expected = valid | dict.fromkeys([*invalid, "", "NaN", "n/a", None])
    input_df = create_literal_df(
        spark, [(text,) for text in expected], "text string"
    ).repartition(1)
    parsed_rows = records(
        input_df.withColumn(
            "value", F.expr(parse_expr) if isinstance(parse_expr, str) else parse_expr
        )
    )
    assert {row["text"]: row["value"] for row in parsed_rows} == expected


def test_parses_integers(spark):
    valid = {"12": 12, "12.00": 12, "-1": -1, "007": 7, "-2147483648": -(2**31)}
    invalid = ["12.5", "+5", "12,0", "12.", "1e2", "1d", "2147483648", "١٢", "-", "1 2"]
    assert_parses(spark, cells.to_integer("text"), valid, invalid)


def test_parses_integers_with_decimal_comma(spark):
    valid = {"12,0": 12, "12.0": 12, "730100000000101": 730100000000101}
    assert_parses(
        spark, cells.to_integer("text", "bigint", ".,"), valid, ["12,5", "9" * 20]
    )


def test_parses_decimals(spark):
    valid = {
        "0,92": "0.92",
        ".5": "0.5",
        "+5.": "5",
        "-1,5e-2": "-0.015",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999999999999999999999999999": "0",
        "999999.9999994": "999999.999999",
        "1e-999999999": "0",
    }
    invalid = [
        "inf",
        "1d",
        "1f",
        ".",
        "1,000.5",
        "0x10",
        "1e",
        "999999.9999995",
        "1e999999999",
    ]
    expected = {text: Decimal(number) for text, number in valid.items()}
    assert_parses(spark, cells.to_decimal("text", "decimal(12,6)"), expected, invalid)


def test_parses_dates(spark):
    valid = {"29.02.2024": date(2024, 2, 29), "2024-02-29": date(2024, 2, 29)}
    invalid = [
        "31.02.2024",
        "1.2.2024",
        "2024",
        "2024-02-29 00:00",
        "02/29/2024",
        "0000-01-01",
    ]
    assert_parses(spark, cells.to_date("text"), valid, invalid)


def test_parses_timestamps(spark):
    valid = {
        "2024-07-01T12:00:00Z": "2024-07-01 12:00",
        "2024-07-01 12:00:00+02:00": "2024-07-01 10:00",
        "2024-07-01 12:00:00-0130": "2024-07-01 13:30",
        "2024-07-01 12:00+01": "2024-07-01 11:00",
        "2024-07-01 12:00:00.25": "2024-07-01 10:00:00.25",
        "2024-07-01T12:00": "2024-07-01 10:00",
        "2024-10-27 02:00:00": "2024-10-27 00:00",
        "2024-03-31 02:00:00": "2024-03-31 01:00",
    }
    invalid = [
        "25:61",
        "12:00",
        "2024",
        "2024-02-30 00:00:00",
        "2024-07-01 12:00:00 CET",
    ]
    expected = {text: utc(timestamp) for text, timestamp in valid.items()}
    assert_parses(spark, cells.to_timestamp("text", "Europe/Berlin"), expected, invalid)


def test_parses_http_dates(spark):
    valid = {"Mon, 19 Apr 2021 01:34:20 GMT": utc("2021-04-19 01:34:20")}
    invalid = [
        "0",
        "Mon, 31 Apr 2021 01:34:20 GMT",
        "Mon, 19 Foo 2021 01:34:20 GMT",
        "2021-04-19",
    ]
    assert_parses(spark, cells.parse_http_date("text"), valid, invalid)


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
def test_split_line_matches_csv_module(spark, delimiter):
    rng = random.Random(1)
    alphabet = f'{delimiter}{delimiter}""" ,\\aä '
    lines = ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(2000)]
    lines += [
        "".join(rng.choices(f"{delimiter}111 \t", k=rng.randint(1, 8)))
        for _ in range(500)
    ]
    lines.append(f'"{"long, " * 20000}"{delimiter}end')
    split_df = (
        create_literal_df(
            spark, [(line, delimiter) for line in lines], "line string, mark string"
        )
        .repartition(1)
        .withColumn("cells", cells.split_line("line", "mark"))
    )
    for row in records(split_df):
        expected = next(csv.reader([row["line"]], delimiter=delimiter))
        assert row["cells"] == [cell.strip() for cell in expected], row["line"]
