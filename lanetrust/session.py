"""SparkSession setup and helpers for materializing and sharing intermediate results."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetrust.sources.folders import Folder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Updates rewrite whole files, so split even one day of a very large network across several.
    "spark.sql.files.maxRecordsPerFile": "5000000",
    # Let tasks that write only one or two month partitions skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # The jobs share most of their stages; compile each only once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Each row group is read by a single task, which can take many minutes at the default size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 100_000,
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 8,
}

_intermediate_folders: ContextVar[list[Folder] | None] = ContextVar(
    "intermediates", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_log = logging.getLogger(__name__)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("lanetrust")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM. False for ``local-cluster``."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='lanetrust-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path below the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _create_local_temp_folder()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def intermediates() -> Iterator[None]:
    """Scope the tables created by ``materialize`` to a ``with`` block or decorated function.

    The tables are deleted on exit, even on failure, so DataFrames that read them must not escape
    the scope. Only scratch folders created inside the scope are deleted.
    """
    created_folders = []
    token = _intermediate_folders.set(created_folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in created_folders:
            try:
                folder.remove()
            except (Py4JError, OSError):
                _log.warning("could not remove the intermediate table %s", folder.path)


def materialize(
    rows: DataFrame,
    *partition_cols: str,
    reader: SparkSession | None = None,
    **options: int,
) -> DataFrame:
    """Truncate lineage by writing a Parquet table to shared storage, which survives executor loss.

    The table is deleted when the innermost ``intermediates`` scope exits, or kept if there is none.
    It is written with ``options`` and read back in the ``reader`` session (default: the input's).
    """
    folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, "step"))
    if (created_folders := _intermediate_folders.get()) is not None:
        created_folders.append(folder)
    writer = rows.write.options(**_SMALL_ROW_GROUP_OPTIONS, **options)
    writer.partitionBy(*partition_cols).parquet(folder.path)
    materialized_df = (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder.path)
    )
    _materialized_folders[materialized_df] = folder
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete an intermediate table early. ``df`` must have been returned by ``materialize``."""
    if df not in _materialized_folders:
        raise ValueError("this frame is no intermediate table")
    _materialized_folders.pop(df).remove()


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with intermediates():
        return outer_context.run(materialize, build_df())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or log entries, whose size the optimizer knows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
