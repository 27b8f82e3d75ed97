"""Fingerprint deliveries and track known, changed and missing sources in the manifest."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.functions import cells
from lanetrust.layouts import SOURCE_FORMATS, CutoverPolicy, Policy, source_format_name
from lanetrust.operators.merge import MergeRule, merge
from lanetrust.operators.ranking import first_per_group, with_lag
from lanetrust.operators.timeline import build_month_spine
from lanetrust.session import materialize, union_all
from lanetrust.sources.landing import iter_content_streams, repartition_for_reading
from lanetrust.sources.streams import BUFFER_BYTES

INGESTED = "ingested"
SKIPPED = "skipped_unchanged"
MISSING = "skip_missing"
FAILED = "failed"
REGISTERED = "register"
SUCCESS = "success"

DELIVERY_KEY = ["source_url", "delivery_id"]


def get_latest_delivery_ids(deliveries: DataFrame) -> DataFrame:
    """Return the maximum ``delivery_id`` for each source."""
    return deliveries.groupBy("source_url").agg(
        F.max("delivery_id").alias("delivery_id")
    )


def resolve_deliveries(deliveries: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve the metadata rows in ``files`` to deliveries that are ready for extraction.

    Metadata with a ``path`` column is sufficient as is. Deliveries with inline content are
    filtered by a semi join, which avoids a shuffle unless ``files`` is too large to broadcast.
    """
    return (
        files
        if "path" in files.columns
        else deliveries.join(files, DELIVERY_KEY, "semi")
    )


def newest(files: DataFrame) -> DataFrame:
    """Return the metadata of each source's latest delivery, without ``content``."""
    return first_per_group(files.drop("content"), ["source_url"], ["delivery_id DESC"])


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each source."""
    return resolve_deliveries(deliveries, materialize(newest(deliveries)))


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums, sizes = [], []
        for stream in iter_content_streams(batch):
            digest, size = hashlib.sha256(), 0
            while chunk := stream.read(BUFFER_BYTES):
                digest.update(chunk)
                size += len(chunk)
            checksums.append(digest.hexdigest())
            sizes.append(size)
        hashed = batch.append_column(
            "checksum_sha256", pa.array(checksums, pa.string())
        )
        yield hashed.append_column("bytes", pa.array(sizes, pa.int64()))


def compute_fingerprints(deliveries: DataFrame) -> DataFrame:
    """Add the SHA-256 checksum and size of each delivery's stored bytes, and drop ``content``."""
    if "path" in deliveries.columns:
        schema = f"{deliveries.schema.toDDL()}, checksum_sha256 string, bytes bigint"
        return repartition_for_reading(deliveries).mapInArrow(_hash_files, schema)
    return deliveries.withColumns(
        {
            "checksum_sha256": F.sha2("content", 256),
            "bytes": F.length("content").cast("long"),
        }
    ).drop("content")


def compute_latest_fingerprints(deliveries: DataFrame) -> DataFrame:
    """Fingerprint each source's latest delivery without opening superseded files."""
    if "path" in deliveries.columns:
        return compute_fingerprints(materialize(newest(deliveries)))
    return newest(compute_fingerprints(deliveries))


def _known(manifest: DataFrame) -> DataFrame:
    return manifest.select(
        "source_url",
        F.col("checksum_sha256").alias("known"),
        F.col("last_status").isin(SUCCESS, SKIPPED).alias("is_loaded"),
    )


def with_unchanged_flag(fingerprints: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``unchanged``, which is true if the source is already loaded with the same checksum."""
    return fingerprints.join(_known(manifest), "source_url", "left").selectExpr(
        *fingerprints.columns, "checksum_sha256 <=> known AND is_loaded AS unchanged"
    )


def build_registration_decisions(
    fingerprints: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Build decisions for files that are only registered, so have no row counts or failures."""
    return with_unchanged_flag(fingerprints, manifest).selectExpr(
        "*",
        f"if(unchanged, '{SKIPPED}', '{REGISTERED}') AS action",
        "CAST(NULL AS BIGINT) AS row_count",
        "CAST(NULL AS STRING) AS message",
    )


def build_fetch_history(fingerprints: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each fetch by comparing its checksum with the source's previous one.

    The first fetch of each source is compared with the manifest.
    """
    change_type = F.expr("""CASE
        WHEN previous_checksum IS NULL THEN 'new'
        WHEN previous_checksum != checksum_sha256 THEN 'changed'
        WHEN fetched_before IS NULL AND NOT is_loaded THEN 'retry'
        ELSE 'unchanged'
    END AS change""")
    return (
        with_lag(
            fingerprints,
            "source_url",
            "delivery_id",
            "checksum_sha256",
            "fetched_before",
        )
        .join(_known(manifest), "source_url", "left")
        .withColumn("previous_checksum", F.coalesce("fetched_before", "known"))
        .select(
            "delivery_id",
            "source_url",
            "checksum_sha256",
            "bytes",
            "previous_checksum",
            change_type,
        )
    )


def upsert_manifest(
    manifest: DataFrame, decisions: DataFrame, run_id: str | None
) -> DataFrame:
    """Upsert fingerprints with an ``action`` into the manifest.

    ``first_seen_at`` is never overwritten. ``last_ingested_at`` is updated only when a file is
    ingested or registered.
    """
    is_accepted = F.col("action").isin(INGESTED, REGISTERED)
    updates = decisions.withColumns(
        {
            "last_modified": cells.parse_http_date("last_modified"),
            "first_seen_at": F.col("fetched_at"),
            "last_seen_at": F.col("fetched_at"),
            "last_ingested_at": F.when(is_accepted, F.col("fetched_at")),
            "last_ingestion_run_id": F.lit(run_id),
            "last_status": F.when(is_accepted, SUCCESS).otherwise(F.col("action")),
            "metadata": F.to_json(F.struct("etag"), {"ignoreNullFields": "false"}),
        }
    )
    rules = {
        "first_seen_at": MergeRule.KEEP,
        "last_ingested_at": MergeRule.NEW_IF_NOT_NULL,
    }
    return merge(manifest, updates, ["source_url"], rules).drop("change")


def build_expected_kinds(months: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per ``month_key`` and ``kind``, with ``required`` set by the policy."""
    formats = (
        F.struct(
            F.lit(kind.name).alias("kind"), policy.allows(kind.layout).alias("required")
        )
        for kind in SOURCE_FORMATS
    )
    return months.select("month_key", F.inline(F.array(*formats)))


def find_missing_sources(
    files: DataFrame, months: DataFrame, policy: Policy
) -> DataFrame:
    """Return a decision for each month and required source format that has no delivery.

    Unreadable files still count as delivered.
    """
    delivered = files.select("month_key", source_format_name().alias("kind")).distinct()
    return (
        build_expected_kinds(months, policy)
        .filter("required")
        .join(delivered, ["month_key", "kind"], "anti")
        .selectExpr(
            "concat('missing:', month_key, '/', kind) AS source_url",
            "month_key",
            "kind",
            f"'{MISSING}' AS action",
            "'nothing was delivered' AS message",
        )
    )


def compute_source_gaps(
    deliveries: DataFrame, manifest: DataFrame, policy: Policy = CutoverPolicy()
) -> DataFrame:
    """Compare landed and registered sources with those required, per month and source format."""
    source_columns = ("source_url", "month_key", source_format_name().alias("kind"))
    known_urls = manifest.selectExpr("source_url", "TRUE AS known")
    landed = (
        deliveries.select(*source_columns)
        .distinct()
        .join(known_urls, "source_url", "left")
    )
    registered = manifest.select(*source_columns, F.lit(True).alias("registered"))
    counts = (
        union_all([landed, registered])
        .groupBy("month_key", "kind")
        .agg(
            F.expr("count_if(registered IS NULL) AS n_landed"),
            F.expr("count(registered) AS n_registered"),
            F.expr("count_if(registered IS NULL AND known IS NULL) AS n_unregistered"),
        )
    )
    status = F.expr("""CASE
        WHEN n_landed + n_registered > 0 THEN 'present'
        WHEN required THEN 'missing'
        ELSE 'not_needed'
    END""")
    return (
        build_expected_kinds(build_month_spine(deliveries, manifest), policy)
        .join(counts, ["month_key", "kind"], "left")
        .fillna(0)
        .withColumn("status", status)
    )
