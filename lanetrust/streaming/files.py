"""Watch the landing folder, ingest new or corrected files, and refresh the affected months."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanetrust.operators import manifest
from lanetrust.operators.manifest import DELIVERY_KEY, FAILED
from lanetrust.plans.ingest import ingest_files
from lanetrust.plans.refresh import Refresh, refresh_pending
from lanetrust.plans.storing import compact_logs
from lanetrust.session import intermediates, materialize
from lanetrust.settings import Settings
from lanetrust.sources import landing
from lanetrust.sources.arrivals import stream_files
from lanetrust.sources.warehouse import Warehouse
from lanetrust.streaming.runner import Feed, checkpoint_of, start
from lanetrust.tables import ARRIVALS, FILE_MANIFEST, RAW_ROWS

_STREAM_NAME = "arrivals"
_TRIGGER_INTERVAL = "100 milliseconds"


@intermediates()
def _ingest_arrivals(
    files: DataFrame, folder: str, warehouse: Warehouse, settings: Settings
) -> None:
    """Log previously unseen deliveries and ingest those that are the latest for their source."""
    if not (months := landing.collect_months(files)):
        return
    deliveries = materialize(landing.join_receipts(files, folder, months))
    existing = (
        warehouse.read(ARRIVALS)
        .select(DELIVERY_KEY)
        .join(deliveries, "source_url", "semi")
    )
    new_arrivals = materialize(deliveries.join(existing, DELIVERY_KEY, "anti"))
    if new_arrivals.isEmpty():
        return
    latest_ids = manifest.get_latest_delivery_ids(
        existing.union(new_arrivals.select(DELIVERY_KEY))
    )
    with warehouse.together() as txn:
        txn.append(ARRIVALS, new_arrivals)
        latest_arrivals = new_arrivals.join(latest_ids, DELIVERY_KEY, "semi")
        ingest_files(
            latest_arrivals, txn, None, settings, "stream", keep_last_good=False
        )


def watch_landing(
    feed: Feed,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    recent_months: int | None = None,
) -> StreamingQuery:
    """Ingest files as they arrive in the feed's landing folder, until the stream is stopped.

    Any new or overwritten file triggers a batch, regardless of its name, size or date. A delivery
    is skipped if a newer one from the same source has already arrived. Batches commit atomically,
    so replaying a committed batch ingests nothing.

    If the feed has an interval, changed months are refreshed after every batch. Otherwise they stay
    pending and batches run back to back; ``catch_up`` stops the stream once the backlog is drained.

    Each trigger lists all months, or only the latest ``recent_months`` plus older ones in rotation.
    """

    def ingest_batch(files: DataFrame, _: int) -> None:
        _ingest_arrivals(files, feed.folder, warehouse, settings)
        if feed.interval:
            refresh_pending(feed.folder, warehouse, settings)
        compact_logs(warehouse)

    journal = f"{checkpoint_of(warehouse, _STREAM_NAME)}/journal"
    files = stream_files(
        warehouse.spark, feed.folder, journal, feed.files_per_batch, recent_months
    )
    polling_feed = replace(feed, interval=feed.interval or _TRIGGER_INTERVAL)
    return start(
        files.writeStream.foreachBatch(ingest_batch),
        polling_feed,
        warehouse,
        _STREAM_NAME,
    )


def catch_up(
    folder: str,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    files_per_batch: int = Feed.files_per_batch,
) -> Refresh:
    """Ingest the backlog in batches, then refresh each changed month once."""
    query = watch_landing(Feed(folder, files_per_batch), warehouse, settings)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return refresh_pending(folder, warehouse, settings)


def read_source_states(warehouse: Warehouse) -> DataFrame:
    """Return the latest delivery, delivery count and stored raw row count for each source."""
    arrivals = (
        warehouse.read(ARRIVALS)
        .groupBy("source_url")
        .agg(
            F.max("delivery_id").alias("delivery_id"),
            F.count("*").alias("n_deliveries"),
        )
    )
    row_counts = warehouse.read(RAW_ROWS).groupBy("source_url").count()
    is_failed = F.col("last_status") == FAILED
    return (
        arrivals.join(warehouse.read(FILE_MANIFEST), "source_url")
        .join(row_counts, "source_url", "left")
        .select(
            "source_url",
            "delivery_id",
            "month_key",
            "checksum_sha256",
            "n_deliveries",
            F.when(is_failed, FAILED).otherwise("loaded").alias("status"),
            F.when(~is_failed, F.expr("coalesce(count, 0)")).alias("row_count"),
        )
    )
