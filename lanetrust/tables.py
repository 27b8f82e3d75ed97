"""Schema, key and partitioning definitions for every table that is read or written."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from lanetrust.functions.calendar import utc_date_sql
from lanetrust.layouts import (
    NEW_DETECTORS,
    OLD_CROSS_SECTIONS,
    OLD_DETECTORS,
    SourceFormat,
)
from lanetrust.operators.ranking import first_per_group


@dataclass(frozen=True)
class Table:
    name: str
    schema: str
    key: tuple[str, ...] = ()
    sliced_by: tuple[str, ...] = ()
    """Partition columns. A partition is the smallest unit that can be overwritten independently."""
    split_by: str | None = None
    """SQL for a hidden trailing partition column that keeps an updated table's partitions small."""
    clustered_by: str | None = None
    """The column that files are sorted by. Updates use it to find the affected files."""
    is_log: bool = False
    """Whether the table is append-only. Readers see the latest ``version`` of each key."""
    part_of: "Table | None" = None
    """The backing table that this table is a view of, with column aliases given by ``renamed``."""
    renamed: tuple[tuple[str, str], ...] = ()

    @property
    def stored(self) -> "Table":
        """The physical table definition, as stored on disk."""
        if self.is_log:
            return replace(self, is_log=False).plus("version bigint")
        return self.part_of or self

    def shown(self, stored_df: DataFrame) -> DataFrame:
        """Project stored rows to this table's columns, keeping a log's latest version per key."""
        if self.is_log:
            stored_df = first_per_group(
                stored_df, self.key, ["version DESC NULLS LAST"]
            )
        return stored_df.withColumnsRenamed(dict(self.renamed)).selectExpr(
            *self.columns
        )

    @property
    def partitioning(self) -> dict[str, str]:
        """A mapping from each partition column to its SQL expression."""
        hidden = {"part": f"CAST({self.split_by} AS STRING)"} if self.split_by else {}
        return {name: name for name in self.sliced_by} | hidden

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ") for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def plus(self, columns: str) -> "Table":
        """Return a copy with extra columns, which are not visible to readers of the base table."""
        return replace(self, schema=f"{self.schema}, {columns}")

    def retyped(self, overrides: Mapping[str, str]) -> "Table":
        """Return a copy with the given column types overridden, ignoring unknown columns."""
        columns = (
            f"{name} {overrides.get(name, dtype)}" for name, dtype in self.types.items()
        )
        return replace(self, schema=", ".join(columns))

    def conform(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select this table's columns, or the given ones, and cast them to their declared types."""
        types = self.types
        return df.selectExpr(
            *(
                (
                    f"CAST(`{name}` AS {types[name]}) AS `{name}`"
                    if name in types
                    else name
                )
                for name in columns or types
            )
        )


def _fields(source_format: SourceFormat) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in source_format.fields)


_BY_MONTH = ("month_key",)
_BY_UTC_MONTH = ("utc_month",)
_SOURCE_COLUMNS = (
    "source_url string, dataset_version string, source_type string, month_key string"
)
_COORDINATE_COLUMNS = "lon_wgs84 decimal(10,6), lat_wgs84 decimal(10,6)"

# Source files and their history.

LANDING_FILES = Table(
    "landing_files",
    f"delivery_id bigint, {_SOURCE_COLUMNS}, fetched_at timestamp, etag string, last_modified string, "
    "content binary",
    ("delivery_id",),
)
ARRIVALS = Table(
    "arrivals",
    f"delivery_id bigint, {_SOURCE_COLUMNS}, fetched_at timestamp",
    ("source_url", "delivery_id"),
)
FILE_MANIFEST = Table(
    "file_manifest",
    f"{_SOURCE_COLUMNS}, checksum_sha256 string, bytes bigint, last_modified timestamp, "
    "first_seen_at timestamp, last_seen_at timestamp, last_ingested_at timestamp, "
    "last_ingestion_run_id string, last_status string, metadata string",
    ("source_url",),
    is_log=True,
)
STAGING_MANIFEST = replace(FILE_MANIFEST, name="staging_manifest")
RAW_ROWS = Table(
    "raw_rows",
    f"run_id string, {_SOURCE_COLUMNS}, row_number bigint, archive_member string, member_index int, "
    "row_in_member bigint, detector_id string, detector_variant string, "
    "payload map<string,string>, loaded_at timestamp",
    ("source_url", "row_number"),
    ("month_key", "dataset_version", "source_type"),
    clustered_by="source_url",
)

# Run logs.

INGESTION_RUNS = Table(
    "ingestion_runs",
    "run_id string, triggered_by string, status string, started_at timestamp, "
    "ended_at timestamp, notes string, payload string",
    ("run_id",),
    is_log=True,
)
RUN_FILES = Table(
    "run_files",
    "run_id string, source_url string, action string, row_count bigint, message string, "
    "created_at timestamp",
    ("run_id", "source_url"),
)
FILE_DECISIONS = RUN_FILES.plus(
    "month_key string, kind string, dataset_version string, source_type string, "
    "delivery_id bigint, checksum_sha256 string, bytes bigint"
)
MONTH_RUNS = Table(
    "month_runs",
    "run_id string, ingestion_run_id string, started_at timestamp, finished_at timestamp, "
    "status string, source_year int, source_month int, source_layout string, notes string",
    ("run_id",),
    is_log=True,
)
MEASURED_RUNS = MONTH_RUNS.plus("payload string")
"""Month runs as logged by the jobs, with the job name and per-step row counts and durations."""
LOGS = (
    ARRIVALS,
    FILE_MANIFEST,
    STAGING_MANIFEST,
    INGESTION_RUNS,
    FILE_DECISIONS,
    MEASURED_RUNS,
)
"""Tables that every run appends a few rows to."""
PENDING_MONTHS = Table(
    "pending_months", "month_key string, ingestion_run_id string", _BY_MONTH, _BY_MONTH
)

# Readings: raw (one row per source line) and staged (one row per local hour).


def _make_staging_table(
    source_format: SourceFormat, leading_columns: str = ""
) -> Table:
    schema = f"{leading_columns}{_fields(source_format)}, month_key string, source_file string"
    return Table(f"staged_{source_format.name}", schema, source_format.slot, _BY_MONTH)


def _make_readings_table(name: str, source_format: SourceFormat) -> Table:
    return Table(
        name, f"line_id bigint, {STAGED[source_format].schema}, ingested_at timestamp"
    )


STAGED = {
    OLD_DETECTORS: _make_staging_table(OLD_DETECTORS),
    OLD_CROSS_SECTIONS: _make_staging_table(OLD_CROSS_SECTIONS),
    NEW_DETECTORS: _make_staging_table(
        NEW_DETECTORS, "det_name_alt string, det_index int, "
    ),
}
READINGS = {
    OLD_DETECTORS: _make_readings_table("readings_old", OLD_DETECTORS),
    OLD_CROSS_SECTIONS: _make_readings_table("readings_mq", OLD_CROSS_SECTIONS),
    NEW_DETECTORS: _make_readings_table("readings_new", NEW_DETECTORS),
}
STAGED_LINES = Table(
    "staged_lines", READINGS[NEW_DETECTORS].schema, NEW_DETECTORS.slot, _BY_MONTH
)
QUARANTINE = Table(
    "quarantine",
    "table_name string, line_id bigint, month_key string, reason string, source_file string, "
    "line string",
    ("table_name", "line_id"),
    _BY_MONTH,
)

# Master data and dimensions.

DETECTOR_MASTER = Table(
    "detector_master",
    "mq_kurzname string, det_name_alt string, det_name_neu string, det_id15 bigint, "
    "mq_id15 bigint, strasse string, position string, pos_detail string, richtung string, "
    "spur string, annotation string, laenge_wgs84 decimal(10,6), breite_wgs84 decimal(10,6), "
    "inbetriebnahme date, abbaudatum date, deinstalliert string, kommentar string, "
    "source_file string, ingested_at timestamp, snapshot_date date",
)
STAGED_SNAPSHOTS = DETECTOR_MASTER.plus("snapshot_file string")
DIM_DETECTOR = Table(
    "dim_detector",
    "det_id15 bigint, mq_id15 bigint, det_name_alt string, det_name_neu string, spur string, "
    "annotation string, kommentar string, inbetriebnahme date, abbaudatum date, "
    f"deinstalliert string, {_COORDINATE_COLUMNS}",
    ("det_id15",),
)
DIM_MQ = Table(
    "dim_mq",
    "mq_id15 bigint, mq_kurzname string, strasse string, position string, pos_detail string, "
    f"richtung string, {_COORDINATE_COLUMNS}",
    ("mq_id15",),
)
_UTC_CALENDAR_COLUMNS = (
    "d_utc date, year_utc int, month_utc int, day_utc int, hour_utc int"
)
DIM_TIME = Table(
    "dim_time_hour",
    "ts_utc timestamp, month_key string, date_local date, hour_local int, month_local int, "
    f"{_UTC_CALENDAR_COLUMNS}",
    ("ts_utc",),
)
DIM_VEHICLE_CLASS = Table(
    "dim_vehicle_class",
    "vehicle_class_id smallint, code string, label string",
    ("vehicle_class_id",),
)
KPI_DEFINITIONS = Table(
    "kpi_definition",
    "kpi_id int, kpi_name string, description string, grain string, owner string, "
    "formula string, is_active boolean, version int",
    ("kpi_name",),
)

# Star schema.

_DETECTOR_HOUR_COLUMNS = "det_id15 bigint, ts_utc timestamp, month_key string"
_CLASS_FACT_COLUMNS = (
    "ts_utc timestamp, vehicle_class_id smallint, month_key string, flow_q int, speed_v int, "
    "source_layout string, created_at timestamp, updated_at timestamp"
)
_KPI_COLUMNS = "kpi_id int, entity_type string, entity_id bigint"
_KPI_HOUR_COLUMNS = f"{_KPI_COLUMNS}, ts_utc timestamp, month_key string"
_LINEAGE_COLUMNS = (
    "value_run_id string, value_calculated_at timestamp, "
    "confidence_run_id string, confidence_calculated_at timestamp"
)
_KPI_HOUR_KEY = ("kpi_id", "entity_type", "entity_id", "ts_utc")
_CONFIDENCE_COLUMNS = (
    "confidence_score decimal(12,6), confidence_label string, freshness_score double, "
    "volume_score double, null_score double, anomaly_score double, drift_score double"
)
_ANOMALY_COLUMNS = (
    "run_id string, model_name string, anomaly_score double, is_anomaly boolean, "
    "top_driver string, driver_value double"
)


def _make_fact_table(name: str, schema: str, key: tuple[str, ...]) -> Table:
    """Define a fact table, partitioned by UTC day and clustered by ID to support upserts by key."""
    return Table(
        name, schema, key, _BY_MONTH, utc_date_sql("ts_utc"), clustered_by=key[0]
    )


FACT_DETECTOR = _make_fact_table(
    "fact_detector_hourly",
    f"det_id15 bigint, {_CLASS_FACT_COLUMNS}",
    ("det_id15", "ts_utc", "vehicle_class_id"),
)
FACT_MQ = _make_fact_table(
    "fact_mq_hourly",
    f"mq_id15 bigint, {_CLASS_FACT_COLUMNS}",
    ("mq_id15", "ts_utc", "vehicle_class_id"),
)
FACT_QUALITY = _make_fact_table(
    "fact_quality_hourly",
    f"{_DETECTOR_HOUR_COLUMNS}, quality_old decimal(12,6), completeness_new decimal(12,6), "
    "zscore_det0 decimal(12,6), zscore_det1 decimal(12,6), zscore_det2 decimal(12,6), "
    "hist_cor decimal(12,6), source_layout string",
    ("det_id15", "ts_utc"),
)
FACTS = (FACT_DETECTOR, FACT_MQ, FACT_QUALITY)
LATE_LINES = {
    fmt: Table(
        f"late_{table.name}", table.schema, fmt.slot, _BY_MONTH, fmt.date, fmt.key
    )
    for fmt, table in READINGS.items()
}
"""Lines that arrived after their month was built, deduplicated to the best one per local hour."""
STALE_MONTHS = Table(
    "stale_months", "month_key string, changed_at timestamp", _BY_MONTH, _BY_MONTH
)
"""Months whose facts are newer than their features, values and marts."""


def journal_of(fact_table: Table) -> Table:
    """Define the journal of facts overwritten by late lines, partitioned like the fact table."""
    journal = replace(fact_table, name=f"{fact_table.name}_journal")
    return journal.plus("was_stored boolean, applied string")


QA_HISTORY = Table(
    "qa_history",
    "det_id15 bigint, ts_utc timestamp, run_id string, row_count int, "
    "missing_rate decimal(18,6), duplicate_rate decimal(18,6), freshness_lag_h int, "
    "created_at timestamp",
    ("det_id15", "ts_utc", "run_id"),
)
QA_FEATURES = Table(
    "qa_features_hourly",
    f"{QA_HISTORY.schema}, month_key string",
    QA_HISTORY.key,
    _BY_MONTH,
)
SCORED_VALUES = Table(
    "scored_values",
    f"{_KPI_HOUR_COLUMNS}, value decimal(18,6), {_CONFIDENCE_COLUMNS}, {_LINEAGE_COLUMNS}",
    _KPI_HOUR_KEY,
    _BY_MONTH,
)
"""KPI values and confidence scores. They share a key and are stored together to avoid a join."""


def lineage_columns(prefix: str) -> dict[str, str]:
    """Map lineage columns to their stored names, prefixed with ``value`` or ``confidence``."""
    return {name: f"{prefix}_{name}" for name in ("run_id", "calculated_at")}


def _make_scored_values_view(name: str, prefix: str, columns: str) -> Table:
    renamed = tuple(
        (stored_name, alias) for alias, stored_name in lineage_columns(prefix).items()
    )
    schema = f"{_KPI_HOUR_COLUMNS}, {columns}, run_id string, calculated_at timestamp"
    return replace(
        SCORED_VALUES, name=name, schema=schema, part_of=SCORED_VALUES, renamed=renamed
    )


KPI_VALUES = _make_scored_values_view("kpi_values", "value", "value decimal(18,6)")
CONFIDENCE_SCORES = _make_scored_values_view(
    "confidence_scores", "confidence", _CONFIDENCE_COLUMNS
)
ANOMALY_SCORES = Table(
    "anomaly_scores",
    f"{_DETECTOR_HOUR_COLUMNS}, {_ANOMALY_COLUMNS}, threshold_used double, created_at timestamp",
    ("det_id15", "ts_utc", "run_id", "model_name"),
    ("month_key", "run_id", "model_name"),
)

# Reporting marts.

_KPI_NAME_PART_COLUMNS = "kpi_family string, vehicle_class string, grain string"
_HOURLY_MART_COLUMNS = f"{_KPI_HOUR_COLUMNS}, kpi_name string, kpi_name_raw string, {_KPI_NAME_PART_COLUMNS}, {_UTC_CALENDAR_COLUMNS}"

MART_DIM_DETECTOR = replace(DIM_DETECTOR, name="mart_dim_detector")
MART_DIM_MQ = replace(DIM_MQ, name="mart_dim_mq")
KPI_HOURLY_MART = Table(
    "kpi_hourly_mart",
    f"{_HOURLY_MART_COLUMNS}, value decimal(18,6), {_CONFIDENCE_COLUMNS}",
    _KPI_HOUR_KEY,
    _BY_MONTH,
)
VALUE_HOURLY_MART = Table(
    "value_hourly_mart",
    f"{_HOURLY_MART_COLUMNS}, value decimal(18,6)",
    _KPI_HOUR_KEY,
    _BY_MONTH,
)
CONFIDENCE_HOURLY_MART = Table(
    "confidence_hourly_mart",
    f"{_HOURLY_MART_COLUMNS}, {_CONFIDENCE_COLUMNS}",
    _KPI_HOUR_KEY,
    _BY_MONTH,
)
TRACED_HOURLY_MART = KPI_HOURLY_MART.plus(_LINEAGE_COLUMNS)
"""The hourly mart as stored, with lineage columns for each value and its confidence score."""
KPI_DAILY_MART = Table(
    "kpi_daily_mart",
    f"{_KPI_COLUMNS}, d_utc date, kpi_name string, {_KPI_NAME_PART_COLUMNS}, value_avg double, "
    "confidence_score_avg double, confidence_score_min decimal(12,6), "
    "confidence_label_daily string, utc_month string",
    ("kpi_id", "entity_type", "entity_id", "d_utc"),
    _BY_UTC_MONTH,
)
ANOMALY_HOURLY_MART = Table(
    "anomaly_hourly_mart",
    f"entity_id bigint, ts_utc timestamp, entity_type string, {_UTC_CALENDAR_COLUMNS}, {_ANOMALY_COLUMNS}, "
    "missing_rate decimal(18,6), month_key string, created_at timestamp",
    ("entity_id", "ts_utc"),
    _BY_MONTH,
)
ANOMALY_DAILY = Table(
    "anomaly_daily",
    "entity_id bigint, d_utc date, anomaly_hours bigint, anomaly_rate double, any_anomaly int, "
    "anomaly_score_avg double, utc_month string",
    ("entity_id", "d_utc"),
    _BY_UTC_MONTH,
)
ANOMALY_MONTHLY = Table(
    "anomaly_monthly",
    "month_key string, det_id15 bigint, model_name string, n_total bigint, n_anomaly bigint, "
    "anomaly_rate decimal(12,6), n_score_999 bigint, top_driver_mode string, "
    "det_name_alt string, last_scored_at timestamp",
    ("month_key", "det_id15", "model_name"),
    _BY_MONTH,
)
ANOMALY_SUMMARY = Table(
    "anomaly_summary",
    "month_key string, model_name string, n_detectors bigint, n_total bigint, n_anomaly bigint, "
    "anomaly_rate decimal(12,6), n_score_999 bigint, last_scored_at timestamp",
    ("month_key", "model_name"),
    _BY_MONTH,
)

# Tables maintained by streaming queries.

LIVE_LINES = replace(
    STAGED_LINES,
    name="live_lines",
    split_by=NEW_DETECTORS.date,
    clustered_by=NEW_DETECTORS.key,
)
LIVE_KPI_LINES = replace(LIVE_LINES, name="live_kpi_lines")
LIVE_KPI_DAILY = replace(
    KPI_DAILY_MART, name="live_kpi_daily", split_by="d_utc", clustered_by="entity_id"
)
LIVE_NAME_COUNTS = Table(
    "live_name_counts",
    "month_key string, det_name_alt string, n_received bigint, n_invalid bigint, n_hours bigint, "
    "last_ingested_at timestamp",
    ("month_key", "det_name_alt"),
    _BY_MONTH,
)
ANOMALY_ALERTS = Table(
    "anomaly_alerts",
    "det_id15 bigint, ts_utc timestamp, run_id string, baseline_month string, "
    "anomaly_score double, top_driver string",
    QA_HISTORY.key,
    ("baseline_month",),
)
