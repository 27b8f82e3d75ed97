"""Build small test tables from partially specified rows."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetrust.layouts import SourceFormat
from lanetrust.session import create_literal_df
from lanetrust.tables import Table


def utc(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def frame(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with nulls."""
    return create_literal_df(
        spark, ([row.get(col) for col in table.columns] for row in rows), table.schema
    )


def write_table(
    data_dir: Path, table: Table, rows: Iterable[Mapping], name: str = ""
) -> None:
    data_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    path = data_dir / f"{name or table.name}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_table(data_dir: str | Path, table: Table) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def line(
    kind: SourceFormat,
    number: int,
    key: object,
    day: str | None,
    hour: int | None,
    **overrides,
) -> dict:
    """Build a reading with all six flow and speed values, deriving ``month_key`` from ``day``."""
    return {
        "line_id": number,
        "month_key": day and day[:7].replace("-", "_"),
        kind.key: key,
        kind.date: day and date.fromisoformat(day),
        kind.hour: hour,
        "det_index": 0,
        **dict(zip(kind.traffic, (100, 50, 90, 52, 10, 40), strict=True)),
        "ingested_at": utc("2020-01-01"),
    } | overrides
