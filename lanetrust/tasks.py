"""Keep Spark task sizes for hourly data constant, regardless of the detector network's size.

Spark sizes tasks and broadcasts by compressed bytes. Readings, facts and values are 20 to 100
times larger in memory than on disk, so a default-sized task would sort gigabytes. Their scans
and writes therefore use a separate session; the caller's configuration is never modified.
"""

from collections import defaultdict
from collections.abc import Mapping
from contextlib import suppress
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lanetrust.session import materialize
from lanetrust.sources.folders import Folder

TASK_BYTES = 4 << 20
"""Target Parquet bytes per task: a few hundred thousand readings, or 1-2 million values."""

TASK_ROWS = 250_000
"""Hourly rows per sort task. A byte limit is not enough: stuck detector data compresses to ~0."""

_REJECTS_CORE_SETTINGS = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
_SMALL_TASKS = {
    _REJECTS_CORE_SETTINGS: "false",  # Allows inheriting the caller's checkpoint directory.
    "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
    "spark.sql.files.openCostInBytes": str(TASK_BYTES // 32),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * TASK_BYTES),
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
}
_PARTITION_COUNTS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_session_cache: WeakKeyDictionary[
    SparkSession, dict[tuple, tuple[Mapping[str, str], SparkSession]]
]
_session_cache = WeakKeyDictionary()


def _get_small_task_session(
    spark: SparkSession, max_writers: int = 0, tasks: int = 0, packed: bool = True
) -> SparkSession:
    """Return a session with the current configuration of ``spark`` plus small-task overrides.

    Shuffles use at least ``tasks`` partitions, rounded up to a power of two to limit the number
    of cached sessions. If ``packed`` is false, each task reads at most one file.
    """
    current_conf = spark.conf.getAll
    target_conf = (
        current_conf
        | _SMALL_TASKS
        | {"spark.sql.maxConcurrentOutputFileWriters": str(max_writers)}
    )
    if not packed:
        target_conf["spark.sql.files.openCostInBytes"] = target_conf[
            "spark.sql.files.maxPartitionBytes"
        ]
    keys_to_increase = [
        name for name in _PARTITION_COUNTS if int(current_conf.get(name, tasks)) < tasks
    ]
    partition_overrides = dict.fromkeys(
        keys_to_increase, str(1 << (tasks - 1).bit_length())
    )
    target_conf |= partition_overrides
    if target_conf == current_conf:
        return spark
    cache = _session_cache.setdefault(spark, {})
    cache_key = (max_writers, packed, *partition_overrides.values())
    cached_conf, session = cache.get(cache_key, (None, None))
    if cached_conf != target_conf:
        session = spark.newSession()
        session.conf.set(_REJECTS_CORE_SETTINGS, "false")
        for name, value in target_conf.items() - session.conf.getAll.items():
            with suppress(
                AnalysisException
            ):  # Static settings are shared by all sessions.
                session.conf.set(name, value)
        cache[cache_key] = target_conf, session
    return session


def _bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to ``spark`` through a union with an empty DataFrame.

    A union runs in the session of its first input, and the optimizer prunes the empty side.
    """
    if rows.sparkSession is spark:
        return rows
    return (
        spark.range(1)
        .filter("false")
        .drop("id")
        .unionByName(rows, allowMissingColumns=True)
    )


def with_small_tasks(rows: DataFrame, max_writers: int = 0) -> DataFrame:
    """Bind ``rows`` to a small-task session for writing. Call this before any ``observe``.

    A task that writes to at most ``max_writers`` output partitions skips the sort.
    Each shuffle has a partition for every input split; Spark coalesces the small ones.
    """
    return _bind_to_session(
        _get_small_task_session(rows.sparkSession, max_writers, tasks_for(rows)), rows
    )


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in small tasks and read it back in small splits, in its own session."""
    return _bind_to_session(rows.sparkSession, materialize(with_small_tasks(rows)))


def materialize_in_chunks(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so that each task reads at most ``TASK_ROWS`` rows of the result."""
    spark = rows.sparkSession
    materialized_df = materialize(
        rows,
        reader=_get_small_task_session(spark, packed=False),
        maxRecordsPerFile=TASK_ROWS,
    )
    return _bind_to_session(spark, materialized_df)


def scan(spark: SparkSession, schema: str, *paths: str, **options: str) -> DataFrame:
    """Read hourly Parquet data in splits of ``TASK_BYTES`` into a DataFrame bound to ``spark``."""
    return _bind_to_session(
        spark,
        _get_small_task_session(spark)
        .read.options(**options)
        .schema(schema)
        .parquet(*paths),
    )


def tasks_for(rows: DataFrame) -> int:
    """Estimate the task count from a DataFrame's input file sizes, listing each folder once."""
    files_by_folder = defaultdict(list)
    total_bytes = 0
    for uri in rows.inputFiles():
        folder, _, name = unquote(uri).rpartition("/")
        files_by_folder[folder].append(name)
    for folder, file_names in files_by_folder.items():
        sizes = Folder(rows.sparkSession, folder).sizes()
        total_bytes += sum(sizes.get(name, 0) for name in file_names)
    return -(-total_bytes // TASK_BYTES)


def task_count_for_rows(n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows`` at ``TASK_ROWS`` rows per task."""
    return -(-n_rows // TASK_ROWS)


def is_large_input(rows: DataFrame) -> bool:
    """Return whether the input exceeds one task per core, so Spark would use larger tasks."""
    return tasks_for(rows) > rows.sparkSession.sparkContext.defaultParallelism


def repartition_by_keys(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, estimated from input size by default.

    Spark would otherwise coalesce partitions up to millions of rows, and each downstream window
    holds its own sorted copy. Spark still picks the count for inputs of at most one task per core.
    """
    tasks = tasks_for(rows) if tasks is None else tasks
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(tasks, *keys)
