"""Queries on landed source files: header mapping, cleansing, change detection and missing sources."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lanetrust.layouts import SOURCE_FORMATS, NEW_DETECTORS, SourceFormat
from lanetrust.operators import manifest, staging
from lanetrust.plans.stage import trial_rows
from lanetrust.session import union_all
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.unpack import UnpackOptions, filter_readable, unpack
from lanetrust.tables import FILE_MANIFEST, LANDING_FILES


def _blocks(
    spark: SparkSession, folder: str, options: UnpackOptions = UnpackOptions()
) -> DataFrame:
    latest_deliveries_df = manifest.get_latest_deliveries(
        Dataset(spark, folder).read(LANDING_FILES)
    )
    return filter_readable(unpack(latest_deliveries_df, options))


def _union_reports_by_kind(
    blocks_df: DataFrame, report_fn: Callable[[DataFrame, SourceFormat], DataFrame]
) -> DataFrame:
    return union_all(
        report_fn(staging.of_kind(blocks_df, kind), kind) for kind in SOURCE_FORMATS
    )


def resolve_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each file's source columns to staging fields to detect schema drift."""
    return _union_reports_by_kind(
        _blocks(spark, folder, UnpackOptions(heads_only=True)), staging.header_report
    )


def cell_cleansing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count parsed, blank, missing and unparsable values per field, month and source format."""
    return _union_reports_by_kind(_blocks(spark, folder), staging.cleansing_report)


def trial_load(
    spark: SparkSession,
    folder: str,
    prefixes: Sequence[str] = ("ZSA", "KRD"),
    limit: int = 1000,
) -> DataFrame:
    """Stage each month's first rows for selected detectors to test a delivery before the full load."""
    deliveries_df = Dataset(spark, folder).read(LANDING_FILES)
    kind = NEW_DETECTORS
    return trial_rows(spark, deliveries_df, kind, limit, prefixes).select(
        "month_key", "row_number", *kind.slot, "qkfz", "vkfz", "source_file"
    )


def detect_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each fetch of a source file as new, changed, unchanged or due for a retry."""
    dataset = Dataset(spark, folder)
    fingerprints_df = manifest.compute_fingerprints(dataset.read(LANDING_FILES))
    return manifest.build_fetch_history(fingerprints_df, dataset.read(FILE_MANIFEST))


DETECT_FILE_CHANGES_SQL = """
WITH fetches AS (
    SELECT delivery_id, source_url, sha256(content) AS own, octet_length(content) AS size,
        lag(sha256(content)) OVER (PARTITION BY source_url ORDER BY delivery_id) AS earlier
    FROM landing_files
)
SELECT delivery_id, source_url, own AS checksum_sha256, size AS bytes,
    coalesce(earlier, known.checksum_sha256) AS previous_checksum,
    CASE WHEN previous_checksum IS NULL THEN 'new'
         WHEN previous_checksum <> own THEN 'changed'
         WHEN earlier IS NULL AND last_status NOT IN ('success', 'skipped_unchanged') THEN 'retry'
         ELSE 'unchanged' END AS change
FROM fetches LEFT JOIN file_manifest AS known USING (source_url)
"""


def source_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month's required sources with the manifest and the landed files."""
    dataset = Dataset(spark, folder)
    return manifest.compute_source_gaps(
        dataset.read(LANDING_FILES), dataset.read(FILE_MANIFEST)
    )


SOURCE_GAPS_SQL = """
WITH landed AS (
    SELECT month_key, dataset_version || '_' || source_type AS kind,
        count(DISTINCT source_url) AS n,
        count(DISTINCT source_url)
            FILTER (source_url NOT IN (SELECT source_url FROM file_manifest)) AS unknown
    FROM landing_files GROUP BY ALL
),
registered AS (
    SELECT month_key, dataset_version || '_' || source_type AS kind, count(*) AS n
    FROM file_manifest GROUP BY ALL
),
months AS (
    SELECT strftime(unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH)), '%Y_%m') month_key
    FROM (SELECT strptime(month_key, '%Y_%m') AS d FROM (FROM landed UNION BY NAME FROM registered))
),
expected AS (
    SELECT month_key, unnest(['old_detectors', 'old_cross_sections', 'new_detectors']) AS kind
    FROM months
)
SELECT month_key, kind, (kind = 'new_detectors') = (month_key >= '2023') AS required,
    coalesce(landed.n, 0) AS n_landed, coalesce(registered.n, 0) AS n_registered,
    coalesce(unknown, 0) AS n_unregistered,
    CASE WHEN n_landed > 0 OR n_registered > 0 THEN 'present'
         WHEN required THEN 'missing' ELSE 'not_needed' END AS status
FROM expected LEFT JOIN landed USING (month_key, kind) LEFT JOIN registered USING (month_key, kind)
"""
