"""Streaming source that emits one row per new or modified file in the landing folder.

Spark's built-in file source skips empty files, names that start with ``_`` and files overwritten
in place. This source lists the folder once per trigger, one month at a time. Each month's new files
are recorded as its next journal entry, and an offset maps each month to its entry count. Replayed
batches therefore contain the same files, without relying on clock accuracy.

The driver holds one month's listing in memory at a time and only a digest for the other months.

``recent_months`` keeps the listing cost per trigger from growing with the history. Each trigger
lists that many of the latest months, the same number of older months in round-robin order, and any
month that is new or has a backlog. Late-arriving files for an old month may take several triggers
to be discovered, but are never missed.
"""

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from lanetrust.layouts import SOURCE_FORMATS
from lanetrust.months import MONTH_PATTERN
from lanetrust.sources.folders import Folder
from lanetrust.sources.landing import (
    FILE_SCHEMA,
    File,
    to_file_batch,
    list_file_metadata,
)
from lanetrust.sources.streams import create_file, list_files, list_folders, open_file

Offset = dict[str, int]

_KIND_NAMES = [fmt.name for fmt in SOURCE_FORMATS]
_JOURNAL_ENTRY_PATTERN = re.compile(rf"({MONTH_PATTERN})\.\d+\.json")


class ArrivalReader(DataSourceStreamReader):
    def __init__(
        self,
        landing: str,
        journal: str,
        files_per_batch: int,
        recent_months: int | None = None,
    ):
        self._landing = landing
        self._journal = journal
        self._files_per_batch = files_per_batch
        self._recent_months = recent_months
        # Listing digests for months with no backlog, least recently listed first.
        self._settled: dict[str, bytes] = {}

    @cached_property
    def _entries(self) -> Counter[str]:
        matches = (
            _JOURNAL_ENTRY_PATTERN.fullmatch(file.base_name)
            for file in list_files(self._journal)
        )
        return Counter(match[1] for match in matches if match)

    def _entry_path(self, month: str, index: int) -> str:
        return f"{self._journal}/{month}.{index}.json"

    def _reported(self, month: str, start: int, end: int) -> Iterator[File]:
        for index in range(start, end):
            with open_file(self._entry_path(month, index)) as entry:
                yield from map(tuple, json.load(entry))

    def _report_news(self, month: str, max_files: int) -> int:
        """Journal up to ``max_files`` of a month's new files and return the number recorded."""
        folders = (f"{self._landing}/{month}/{kind}" for kind in _KIND_NAMES)
        listing = sorted(
            file for folder in folders for file in list_file_metadata(folder)
        )
        digest = hashlib.sha256(json.dumps(listing).encode()).digest()
        if self._settled.pop(month, None) == digest:
            self._settled[month] = digest
            return 0
        new_files = sorted(
            {*listing}.difference(self._reported(month, 0, self._entries[month]))
        )
        if new_files:
            with create_file(self._entry_path(month, self._entries[month])) as entry:
                entry.write(json.dumps(new_files[:max_files]).encode())
            self._entries[month] += 1
        if len(new_files) <= max_files:
            self._settled[month] = digest
        return min(len(new_files), max_files)

    def _due_months(self) -> list[str]:
        names = list_folders(self._landing)
        months = sorted(name for name in names if re.fullmatch(MONTH_PATTERN, name))
        if self._recent_months is None:
            return months
        older_months = {*months[: -self._recent_months]}
        rescan_queue = [month for month in self._settled if month in older_months]
        return sorted({*months}.difference(rescan_queue[self._recent_months :]))

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        remaining_capacity = self._files_per_batch
        for month in self._due_months():
            if remaining_capacity:
                remaining_capacity -= self._report_news(month, remaining_capacity)
        return dict(sorted(self._entries.items()))

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        """Return a single partition, since a batch is only a bounded list of file metadata."""
        offset_ranges = [
            (month, start.get(month, 0), stop) for month, stop in end.items()
        ]
        return [InputPartition(offset_ranges)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield to_file_batch(
            [
                file
                for offset_range in partition.value
                for file in self._reported(*offset_range)
            ]
        )


class LandingSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return FILE_SCHEMA

    def streamReader(self, schema) -> ArrivalReader:
        options = self.options
        files_per_batch = int(options["filesPerBatch"])
        recent_months = (
            int(options["recentMonths"]) if "recentMonths" in options else None
        )
        return ArrivalReader(
            options["path"], options["journal"], files_per_batch, recent_months
        )


def stream_files(
    spark: SparkSession,
    landing: str,
    journal: str,
    files_per_batch: int,
    recent_months: int | None = None,
) -> DataFrame:
    """Stream metadata for arriving files. Enrich each batch with ``landing.join_receipts``.

    ``journal`` is a shared folder dedicated to this stream, ideally inside its checkpoint location.
    """
    if files_per_batch < 1:
        raise ValueError("a batch needs room for a file")
    if recent_months is not None and recent_months < 1:
        raise ValueError("a trigger must list at least the latest month")
    spark.dataSource.register(LandingSource)
    return spark.readStream.load(
        Folder(spark, landing).address,
        LandingSource.name(),
        journal=Folder(spark, journal).address,
        filesPerBatch=files_per_batch,
        **({"recentMonths": recent_months} if recent_months else {}),
    )
