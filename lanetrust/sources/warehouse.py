"""Partitioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes a partition before moving the new files in, so an interrupted job
can lose rows, and it cannot span multiple tables. Here each write goes to a new folder::

    <warehouse>/<table>/load=<id>/month_key=2023_01/part-….parquet

A numbered JSON commit record in ``<warehouse>/_published`` then lists the folders that make up each
table, or the retained files of a partially rewritten folder. Readers never see a partial write, a
job can read the partitions it overwrites, and nothing is ever deleted; ``superseded`` lists what a
retention job can remove. Only one job may write to a warehouse at a time.
"""

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrust.session import create_literal_df, new_scratch_path
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.folders import Folder
from lanetrust.steps import measured
from lanetrust.tables import Table
from lanetrust.tasks import TASK_BYTES, with_small_tasks, scan

Slice = str | tuple[str, ...]
"""Values of a table's leading partition columns, such as a month, or a month and a run."""

WHOLE_TABLE: tuple[Slice, ...] = ((),)

_COMMIT_LOG_FOLDER = "_published"
_MAX_OPEN_FILES = 24
"""Maximum number of partitions a task writes concurrently before falling back to a sort."""


def _commit_record_path(version: int) -> str:
    return f"{_COMMIT_LOG_FOLDER}/{version:010d}.json"


def _parse_slice(folder: str) -> tuple[str, ...]:
    return tuple(
        unquote(part.partition("=")[2]) for part in folder.split("/")[2:] if "=" in part
    )


def _filter_folders_by_slices(
    folders: Iterable[str], slices: Collection[Slice]
) -> list[str]:
    prefixes = {(item,) if isinstance(item, str) else tuple(item) for item in slices}
    depths = set(map(len, prefixes))
    parsed = ((folder, _parse_slice(folder)) for folder in folders)
    return [
        folder
        for folder, key in parsed
        if any(key[:depth] in prefixes for depth in depths)
    ]


@dataclass(frozen=True)
class _Load:
    table: str
    folders: list[str]
    replaces: Collection[Slice]


def _after(
    snapshot: dict[str, list[str]], loads: Iterable[_Load]
) -> dict[str, list[str]]:
    snapshot = dict(snapshot)
    for load in loads:
        existing = snapshot.get(load.table, [])
        retained = {*existing} - {*_filter_folders_by_slices(existing, load.replaces)}
        snapshot[load.table] = sorted(retained.union(load.folders))
    return snapshot


class Warehouse:
    """A collection of tables stored under one root folder.

    Until its first write, a table is read from ``initial`` if present there, which bootstraps
    existing dimensions and logs. Otherwise it is empty. ``database`` is the Spark catalog database
    in which views are registered; by default it is derived from the folder name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: Dataset | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.initial = initial
        self.folder = Folder(spark, folder)
        self.database = database or re.sub(
            "[^A-Za-z0-9]", "_", self.folder.path.rpartition("/")[2]
        )
        self._known: tuple[int, dict[str, list[str]]] | None = None
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, initial: Dataset) -> "Warehouse":
        """Create a warehouse in the shared scratch folder for a trial run on the given inputs."""
        return cls(initial.spark, new_scratch_path(initial.spark, "warehouse"), initial)

    def has(self, table: Table) -> bool:
        """Return whether the table has been written to this warehouse, even with zero rows."""
        return table.stored.name in self._contents()

    def read(self, table: Table, slices: Collection[Slice] = WHOLE_TABLE) -> DataFrame:
        """Read the table's current snapshot; later writes do not affect the returned DataFrame."""
        if not self.has(table) and self._has_initial(table):
            return table.shown(self.initial.read(table.stored))
        return self.read_files(
            table, _filter_folders_by_slices(self._places(table), slices)
        )

    def read_files(self, table: Table, relative_paths: Collection[str]) -> DataFrame:
        """Read specific files or folders of a table, given relative to the warehouse root."""
        if not relative_paths:
            return create_literal_df(self.spark, [], table.schema)
        stored = table.stored
        paths = [f"{self.folder.path}/{path}" for path in relative_paths]
        internal_columns = (
            "load string, part string" if table.split_by else "load string"
        )
        schema = f"{stored.schema}, {internal_columns}"
        root = f"{self.folder.path}/{stored.name}"
        if table.sliced_by:
            return table.shown(scan(self.spark, schema, *paths, basePath=root))
        return table.shown(
            self.spark.read.option("basePath", root).schema(schema).parquet(*paths)
        )

    def loads(self, table: Table) -> dict[str, list[tuple[str, ...]]]:
        """Map the location of each load that the table still references to its active slices."""
        slices_by_load = defaultdict(list)
        root = self.folder.address
        for folder in self._places(table):
            slices_by_load["/".join([root, *folder.split("/")[:2]])].append(
                _parse_slice(folder)
            )
        return dict(slices_by_load)

    def months(self, table: Table) -> list[str]:
        """List the months that contain rows, for a table partitioned by month."""
        return sorted({_parse_slice(folder)[0] for folder in self._places(table)})

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        slices: Collection[Slice] = WHOLE_TABLE,
        retained_files: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions in ``slices`` with ``rows``, preserving ``retained_files``."""
        if table.part_of:
            raise ValueError(
                f"{table.name} is written as a part of {table.part_of.name}"
            )
        load_path = f"{table.name}/load={uuid.uuid4().hex}"
        partition_columns = {
            name: F.expr(sql) for name, sql in table.partitioning.items()
        }
        rows, options = table.conform(rows), {}
        if table.sliced_by:
            rows = with_small_tasks(rows, 0 if table.clustered_by else _MAX_OPEN_FILES)
            options = {"parquet.block.size": TASK_BYTES}
        with measured(table.name, rows.withColumns(partition_columns)) as output_df:
            if table.clustered_by:
                output_df = output_df.sortWithinPartitions(
                    *partition_columns, table.clustered_by
                )
            writer = output_df.write.options(**options).partitionBy(*partition_columns)
            writer.parquet(f"{self.folder.path}/{load_path}")
        folders = self.folder.glob(
            load_path + "".join(f"/{name}=*" for name in table.partitioning)
        )
        if slices and (
            unexpected := {*folders} - {*_filter_folders_by_slices(folders, slices)}
        ):
            raise ValueError(
                f"rows lie outside the replaced slices: {sorted(unexpected)}"
            )
        self._publish([_Load(table.name, [*folders, *retained_files], slices)])

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append without rewriting. In a log table, rows supersede older ones with the same key."""
        if not self.has(table) and self._has_initial(table):
            self.replace(table, self.initial.read(table))
        if table.is_log:
            table, rows = table.stored, rows.withColumn(
                "version", F.lit(len(self._places(table)))
            )
        self.replace(table, rows, slices=())

    def clear(self, table: Table, slices: Collection[Slice] = WHOLE_TABLE) -> None:
        self._publish([_Load(table.name, [], slices)])

    @contextmanager
    def together(self) -> Iterator["Warehouse"]:
        """Open a transaction that reads its own writes and commits them atomically on success."""
        txn = _Transaction(self)
        yield txn
        self._publish(txn.pending)

    def superseded(self, table: Table) -> list[str]:
        """List the table's unreferenced folders and files. Call only when no job is running."""
        partition_glob = "".join(f"/{name}=*" for name in table.partitioning)
        active = {*self._places(table)}
        partly_active = {
            path.rpartition("/")[0]
            for path in active
            if "=" not in path.rpartition("/")[2]
        }
        files = {
            file
            for folder in partly_active
            for file in self.folder.glob(f"{folder}/*.parquet")
        }
        candidates = files.union(
            self.folder.glob(f"{table.stored.name}/load=*{partition_glob}")
        )
        return [
            f"{self.folder.path}/{path}"
            for path in sorted(candidates - partly_active - active)
        ]

    def _places(self, table: Table) -> list[str]:
        return self._contents().get(table.stored.name, [])

    def _has_initial(self, table: Table) -> bool:
        return (
            self.initial is not None and not table.sliced_by and self.initial.has(table)
        )

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        """Return the latest commit, listing the commit log only if the cache is empty or stale."""
        cached = self._known
        if cached is None or self.folder.exists(_commit_record_path(cached[0] + 1)):
            path = self.folder.last(f"{_COMMIT_LOG_FOLDER}/*.json")
            record = json.loads(self.folder.read_text(path)) if path else {}
            cached = self._known = record.get("number", 0), record.get("tables", {})
        return cached

    def _contents(self) -> dict[str, list[str]]:
        return self._latest()[1]

    def _publish(self, loads: list[_Load]) -> None:
        if not loads:
            return
        with self._lock:
            version, snapshot = self._latest()
            record = {"number": version + 1, "tables": _after(snapshot, loads)}
            self.folder.create_text(
                _commit_record_path(version + 1), json.dumps(record)
            )
            self._known = version + 1, record["tables"]


class _Transaction(Warehouse):
    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.spark,
            warehouse.folder.path,
            warehouse.initial,
            warehouse.database,
        )
        self.pending: list[_Load] = []
        self._published = warehouse

    def _contents(self) -> dict[str, list[str]]:
        return _after(self._published._contents(), list(self.pending))

    def _publish(self, loads: list[_Load]) -> None:
        self.pending.extend(loads)
