"""Streaming must match batch results regardless of micro-batch boundaries, order and restarts."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanetrust import tables
from lanetrust.layouts import NEW_DETECTORS
from lanetrust.operators import indicators
from lanetrust.operators.readings import deduplicate_lines, is_valid
from lanetrust.queries.anomalies import robust_baselines
from lanetrust.sources.dataset import Dataset
from lanetrust.streaming import files
from tests.support.compare import collect_sorted
from tests.support.rows import read_table, write_table
from tests.support.site import make_new_layout_file

READINGS_TABLE = tables.READINGS[NEW_DETECTORS]


def crash_after_first_batch(start_query: Callable[[], StreamingQuery]) -> None:
    """Fail a stream after a batch is written but before it is checkpointed, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, process_and_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query().awaitTermination()


@pytest.fixture
def dataset(spark, hostile) -> Dataset:
    return Dataset(spark, hostile)


def test_catch_up_processes_files_skipped_by_spark_file_source(site):
    site.drop_in(make_new_layout_file(1, "2024_01", name="_A"))
    site.drop_in(make_new_layout_file(2, "2024_02") | {"content": b""})
    for _ in range(2):
        files.catch_up(*site.folders)
    assert collect_sorted(
        files.read_source_states(site.warehouse), "month_key", "n_deliveries", "status"
    ) == [
        ("2024_01", 1, "loaded"),
        ("2024_02", 1, "failed"),
    ]
