"""Helpers for comparing DataFrames with independently computed results."""

import math
from collections.abc import Collection, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | Iterable[Mapping],
    ignore: Collection[str] = (),
) -> None:
    """Assert that the rows match in any order, allowing a small floating-point tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    else:
        expected = pa.Table.from_pylist(list(expected), schema)
    assert actual.num_rows == expected.num_rows
    compared_fields = [field for field in schema if field.name not in ignore]
    sort_fields = sorted(
        compared_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (f.name, "ascending") for f in sort_fields if not pa.types.is_nested(f.type)
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for name in (field.name for field in compared_fields):
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        mismatches = [index for index, pair in enumerate(pairs) if not _close(*pair)]
        assert not mismatches, (
            f"{name} differs in {len(mismatches)} rows, first "
            f"{actual.take(mismatches[:1]).to_pylist()} != {expected.take(mismatches[:1]).to_pylist()}"
        )
