"""Table write strategies. All are idempotent, so they are safe to retry after an interruption."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.months import (
    LOCAL_ZONE,
    month_of,
    parse_month_selection,
    get_utc_date_bounds,
)
from lanetrust.operators.merge import MergeRule, merge
from lanetrust.operators.sieve import split_by_bloom_filter
from lanetrust.session import intermediates, materialize
from lanetrust.sources.warehouse import WHOLE_TABLE, Slice, Warehouse
from lanetrust.tables import LOGS, Table
from lanetrust.tasks import with_small_tasks, tasks_for

_MAX_SCATTER = 3
"""Repartition rows once their file count exceeds this multiple of the number of files needed."""


def reload_months(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    selection: str | Iterable[str | int],
) -> list[str]:
    """Overwrite the selected months, ranges or years from ``rows`` and return the month keys."""
    months = parse_month_selection(selection)
    warehouse.replace(table, rows.filter(F.col("month_key").isin(months)), months)
    return months


def collect_slices(table: Table, rows: DataFrame) -> list[Slice]:
    """Collect the distinct leaf partitions of ``rows``. The count is bounded by the date range."""
    partitions = rows.selectExpr(*table.partitioning.values()).distinct()
    return [tuple(partition) for partition in partitions.collect()]


def _resolve_update_slices(
    table: Table, updates: DataFrame
) -> tuple[DataFrame, Collection[Slice]]:
    if not table.sliced_by:
        return updates, WHOLE_TABLE
    updates = materialize(with_small_tasks(updates))
    return updates, collect_slices(table, updates)


def repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Range-partition rows so small partitions get one file and large ones a file per key range."""
    if not table.clustered_by:
        return rows
    return rows.repartitionByRange(
        *map(F.expr, table.partitioning.values()), table.clustered_by
    )


@dataclass(frozen=True)
class Rewrite:
    """A copy-on-write plan: existing ``rows`` to rewrite and ``spared`` files to leave as is."""

    warehouse: Warehouse
    table: Table
    slices: Collection[Slice]
    rows: DataFrame
    spared: Collection[str] = ()
    copied: DataFrame | None = None
    """The remaining rows of the rewritten files, which are copied over unchanged."""
    is_scattered: bool = False

    def narrowed_to(self, updates: DataFrame) -> "Rewrite":
        """Use a Bloom filter to limit ``rows`` to those that may match an updated entity and hour.

        The remaining rows are copied without a shuffle, and updated rows go to separate files.
        Data that fits in a single task is not split, as the overhead would outweigh the benefit.
        """
        if not self.table.clustered_by or (num_tasks := tasks_for(self.rows)) <= 1:
            return self
        candidates, unmatched = split_by_bloom_filter(
            self.rows, updates.select(*self.table.key[:2])
        )
        is_scattered = len(self.rows.inputFiles()) > _MAX_SCATTER * (
            len(self.slices) + num_tasks
        )
        return replace(
            self, rows=candidates, copied=unmatched, is_scattered=is_scattered
        )

    def replace_by(self, rows: DataFrame) -> None:
        table = self.table
        if self.copied is None:
            rows = repartition_for_write(table, rows)
        elif self.is_scattered:
            rows = repartition_for_write(
                table, table.conform(rows).unionByName(self.copied)
            )
        else:
            rows = repartition_for_write(table, table.conform(rows)).unionByName(
                self.copied
            )
        self.warehouse.replace(table, rows, self.slices, self.spared)


def plan_rewrite(
    warehouse: Warehouse, table: Table, updates: DataFrame, slices: Collection[Slice]
) -> Rewrite:
    """Prune each partition to the files that contain an entity updated in that partition.

    Pruning scans only the clustering column and is skipped if every partition is a single file.
    ``updates`` must include the clustering column and the columns that determine the partition.
    """
    existing = warehouse.read(table, slices)

    def to_relative_path(uri: str) -> str:
        return "/".join(unquote(uri).split("/")[-3 - len(table.partitioning) :])

    files = (
        set(map(to_relative_path, existing.inputFiles()))
        if table.clustered_by
        else set()
    )
    if len(files) == len({tuple(file.split("/")[2:-1]) for file in files}):
        return Rewrite(warehouse, table, slices, existing)
    partition_exprs = [
        f"{sql} AS {column}" for column, sql in table.partitioning.items()
    ]
    update_keys = updates.selectExpr(*partition_exprs, table.clustered_by).distinct()
    file_keys = existing.selectExpr(
        *partition_exprs, table.clustered_by, "input_file_name() AS file"
    ).distinct()
    matches = (
        file_keys.join(update_keys, update_keys.columns, "semi")
        .select("file")
        .distinct()
        .collect()
    )
    touched_files = {to_relative_path(row.file) for row in matches}
    return Rewrite(
        warehouse,
        table,
        slices,
        warehouse.read_files(table, touched_files),
        files - touched_files,
    )


@intermediates()
def upsert(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    rules: Mapping[str, MergeRule] | None = None,
    default: MergeRule = MergeRule.OVERWRITE,
) -> None:
    """Merge updates on the table key, rewriting only the files selected by ``plan_rewrite``."""
    updates, slices = _resolve_update_slices(table, updates)
    rewrite = plan_rewrite(warehouse, table, updates, slices).narrowed_to(updates)
    rewrite.replace_by(merge(rewrite.rows, updates, table.key, rules, default))


@intermediates()
def insert_new(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Append rows whose key is not yet in the table, without rewriting existing files."""
    rows, slices = _resolve_update_slices(table, rows)
    new_rows = rows.join(warehouse.read(table, slices), list(table.key), "anti")
    if not warehouse.loads(table) or not new_rows.isEmpty():
        warehouse.append(table, new_rows)


def read_latest_entries(
    warehouse: Warehouse, log_table: Table, keys: DataFrame
) -> DataFrame:
    """Read the latest log entries for ``keys``, filtering at scan time before any ranking."""
    entries = warehouse.read(log_table.stored).join(keys, list(log_table.key), "semi")
    return log_table.shown(entries)


def compact_logs(warehouse: Warehouse, max_writes: int = 100) -> list[str]:
    """Compact logs with more than ``max_writes`` writes to their current rows; return their names.

    Compaction does not change the rows that readers see. Recurring jobs call this to keep read
    cost bounded while amortizing the rewrite cost over many runs.
    """
    logs_to_compact = [log for log in LOGS if len(warehouse.loads(log)) > max_writes]
    for log in logs_to_compact:
        warehouse.replace(log, warehouse.read(log).hint("rebalance"))
    return [log.name for log in logs_to_compact]


def overlaps_local_months(months: Collection[str], zone: str = LOCAL_ZONE) -> Column:
    """Return a predicate that is true when ``d_utc`` overlaps any of the given local months."""
    conditions = (
        F.col("d_utc").between(*get_utc_date_bounds(month, zone)) for month in months
    )
    return reduce(or_, conditions, F.lit(False))


def replace_days(
    warehouse: Warehouse,
    table: Table,
    daily_rows: DataFrame,
    months: Collection[str],
    zone: str = LOCAL_ZONE,
) -> None:
    """Overwrite the UTC days of a daily table that overlap the given local months.

    A month's first or last UTC day overlaps the adjacent month, so ``daily_rows`` must have been
    aggregated from data that includes the adjacent months' hours.
    """
    is_affected = overlaps_local_months(months, zone)
    boundary_months = (
        month_of(day) for month in months for day in get_utc_date_bounds(month, zone)
    )
    utc_months = sorted({*months, *boundary_months})
    unchanged_rows = warehouse.read(table, utc_months).filter(~is_affected)
    new_rows = daily_rows.filter(is_affected).withColumn(
        "utc_month", calendar.to_month_key("d_utc")
    )
    rows = unchanged_rows.unionByName(table.conform(new_rows)).hint(
        "rebalance", "utc_month"
    )
    warehouse.replace(table, rows, utc_months)
