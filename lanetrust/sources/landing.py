"""The landing folder for fetched source files: ``<landing>/<YYYY_MM>/<kind>/<file>``.

Each file is one *delivery*: a row with the ``tables.LANDING_FILES`` schema, but with the file's
``path`` and ``length`` instead of ``content``. This keeps file contents out of joins and shuffles,
and lets tasks stream files of any size on demand.

A fetcher can record a file's metadata in a JSON receipt under ``<landing>/receipts``, written
before the file itself. This allows multiple deliveries of the same URL to coexist. Without a
receipt, the source URL and fetch time default to the file's path and modification time. Receipts
in a partition such as ``month_key=2024_03`` are read only for that month.
"""

import re
from collections.abc import Collection, Iterator
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanetrust.layouts import SOURCE_FORMATS, source_format_name
from lanetrust.months import MONTH_PATTERN
from lanetrust.session import create_literal_df
from lanetrust.sources.folders import Folder
from lanetrust.sources.packing import repartition_by_size
from lanetrust.sources.streams import create_file, list_files, open_file
from lanetrust.tables import LANDING_FILES

Landing = str | DataFrame
"""A landing folder path, or a DataFrame of deliveries with a ``path`` or ``content`` column."""

File = tuple[str, int, int]
"""A file's path, modification time in microseconds and size in bytes."""
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint"

_RECEIPTS_FOLDER = "receipts"
_RECEIPT_SCHEMA = (
    "file string, delivery_id bigint, source_url string, fetched_at timestamp, etag string, "
    "last_modified string"
)
_UNPARTITIONED_PATTERN = re.compile("(?!month_key=|[._])")
_FILE_PATTERN = (
    f"(?s)/({MONTH_PATTERN}/(?:{'|'.join(fmt.name for fmt in SOURCE_FORMATS)})/[^/]+)$"
)
_MONTH_GLOB = "[0-9][0-9][0-9][0-9]_[01][0-9]"
# Incomplete writes and Hadoop checksums are the only files not treated as deliveries.
_AUXILIARY_FILE_PATTERN = re.compile(r"\..*\.(draft|crc)")


def list_landed_months(spark: SparkSession, landing: Landing) -> list[str]:
    """Return the months that have deliveries."""
    if isinstance(landing, DataFrame):
        return sorted(
            row.month_key for row in landing.select("month_key").distinct().collect()
        )
    folder = Folder(spark, landing)
    if not folder.exists():
        raise FileNotFoundError(f"there is no landing folder at {landing}")
    return folder.glob(_MONTH_GLOB)


def read_deliveries(
    spark: SparkSession, landing: Landing, months: Collection[str] | None = None
) -> DataFrame:
    """Return deliveries for the given months (default: all) without opening the source files."""
    if isinstance(landing, DataFrame):
        return (
            landing
            if months is None
            else landing.filter(F.col("month_key").isin(*months))
        )
    root = Folder(spark, landing).address
    selected_months = [
        month
        for month in list_landed_months(spark, landing)
        if months is None or month in months
    ]
    folders = [
        f"{root}/{month}/{fmt.name}"
        for month in selected_months
        for fmt in SOURCE_FORMATS
    ]
    return join_receipts(
        list_files_distributed(spark, folders), landing, selected_months
    )


def list_file_metadata(folder: str) -> list[File]:
    """List a folder's files, truncating mtimes to milliseconds, the precision of some stores."""
    files = (
        file
        for file in list_files(folder)
        if not _AUXILIARY_FILE_PATTERN.fullmatch(file.base_name)
    )
    return [
        (f"{folder}/{file.base_name}", file.mtime_ns // 10**6 * 1000, file.size)
        for file in files
    ]


def to_file_batch(files: list[File]) -> pa.RecordBatch:
    """Convert file metadata to an Arrow record batch matching ``FILE_SCHEMA``."""
    timestamp_type = pa.timestamp("us", "UTC")
    fields = {
        "path": pa.string(),
        "modificationTime": timestamp_type,
        "length": pa.int64(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(files, pa.struct(fields)))


def list_files_distributed(spark: SparkSession, folders: Collection[str]) -> DataFrame:
    """List the files in the given folders on the executors.

    Spark's built-in file sources would skip empty files and names that start with ``_``.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                to_file_batch(list_file_metadata(folder))
                for folder in batch["folder"].to_pylist()
            )

    return create_literal_df(spark, zip(folders), "folder string").mapInArrow(
        list_partition, FILE_SCHEMA
    )


def collect_months(files_df: DataFrame) -> list[str]:
    """Collect the distinct months from the paths in a file listing."""
    months_df = files_df.select(F.split_part("path", F.lit("/"), F.lit(-3))).distinct()
    return sorted(month for (month,) in months_df.collect())


def join_receipts(
    files_df: DataFrame, landing: str, months: Collection[str]
) -> DataFrame:
    """Left-join a file listing for the given months to those months' current receipts."""
    relative_path = F.regexp_extract("path", _FILE_PATTERN, 1)
    valid_df = files_df.withColumn("file", relative_path).filter("file != ''")
    receipts_df = _read_receipts(
        Folder(files_df.sparkSession, f"{landing}/{_RECEIPTS_FOLDER}"), months
    )
    return valid_df.join(receipts_df, "file", "left").selectExpr(
        "coalesce(delivery_id, unix_micros(modificationTime)) AS delivery_id",
        "coalesce(source_url, path) AS source_url",
        "regexp_extract(file, '/([a-z]+)_([a-z_]+)/', 1) AS dataset_version",
        "regexp_extract(file, '/([a-z]+)_([a-z_]+)/', 2) AS source_type",
        "substring_index(file, '/', 1) AS month_key",
        "coalesce(fetched_at, modificationTime) AS fetched_at",
        "etag",
        "last_modified",
        "path",
        "length",
    )


def _read_receipts(folder: Folder, months: Collection[str]) -> DataFrame:
    """Read receipts from the given month partitions, plus any unpartitioned receipts."""
    partitions = {f"month_key={month}" for month in months}
    names = [
        name
        for name in folder.glob("*")
        if name in partitions or _UNPARTITIONED_PATTERN.match(name)
    ]
    if not names:
        return create_literal_df(folder.spark, [], _RECEIPT_SCHEMA)
    paths = [f"{folder.path}/{name}" for name in names]
    return folder.spark.read.json(
        paths, _RECEIPT_SCHEMA, recursiveFileLookup=True
    ).distinct()


def repartition_for_reading(deliveries_df: DataFrame) -> DataFrame:
    """Balance paths across tasks by file size. Spark would put such small rows in a single task."""
    if "path" not in deliveries_df.columns:
        return deliveries_df
    if "length" in deliveries_df.columns:
        return repartition_by_size(deliveries_df)
    return repartition_by_size(deliveries_df.withColumn("length", F.lit(0))).drop(
        "length"
    )


def iter_content_streams(batch: pa.RecordBatch) -> Iterator[BinaryIO]:
    """Yield a binary stream per delivery within a task, closing each before opening the next."""
    if "path" in batch.column_names:
        streams = map(open_file, batch["path"].to_pylist())
    else:
        streams = (
            BufferedReader(pa.BufferReader(blob.as_buffer()))
            for blob in batch["content"]
        )
    for stream in streams:
        with stream:
            yield stream


def write_deliveries(deliveries_df: DataFrame, landing: str) -> None:
    """Write fetched deliveries and their receipts to the landing folder from the executors.

    File names are deterministic and writes are atomic, so task retries and repeated calls are
    idempotent. Files are written with Arrow because Spark has no binary file sink.
    """
    safe_name = F.regexp_replace(
        F.substring_index("source_url", "/", -1), "[^A-Za-z0-9._-]", "_"
    )
    relative_path = F.format_string(
        "%s/%s/%d_%s",
        "month_key",
        source_format_name(),
        "delivery_id",
        F.right(safe_name, F.lit(100)),
    )
    is_valid_path = F.concat(F.lit("/"), relative_path).rlike(f"^{_FILE_PATTERN}")
    path_error = F.raise_error(
        F.concat(F.lit("not a month and kind of source: "), relative_path)
    )
    files_df = LANDING_FILES.conform(deliveries_df).withColumn(
        "file", F.when(is_valid_path, relative_path).otherwise(path_error)
    )

    receipts_df = files_df.select(
        "month_key", *StructType.fromDDL(_RECEIPT_SCHEMA).names
    )
    receipts_df.hint("rebalance", "month_key").write.partitionBy("month_key").json(
        f"{landing}/{_RECEIPTS_FOLDER}",
        mode="append",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )

    root = Folder(deliveries_df.sparkSession, landing).address

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file"].to_pylist(), batch["content"], strict=True
            ):
                with create_file(f"{root}/{path}") as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file"])

    written_df = files_df.select("file", "content").mapInArrow(
        write_files, "file string"
    )
    written_df.write.format("noop").mode("append").save()
