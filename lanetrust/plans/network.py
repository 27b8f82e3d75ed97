"""Lazy query plans for the datasets derived from a detector network's readings."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrust import tasks
from lanetrust.functions import calendar
from lanetrust.layouts import (
    SOURCE_FORMATS,
    NEW_DETECTORS,
    OLD_CROSS_SECTIONS,
    OLD_DETECTORS,
    CutoverPolicy,
    SourceFormat,
)
from lanetrust.months import months_between, add_lookback_months
from lanetrust.operators import (
    anomaly,
    confidence,
    dimensions,
    facts,
    indicators,
    marts,
    readings,
    selection,
    timeline,
)
from lanetrust.session import create_literal_df, union_all
from lanetrust.settings import Settings
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.warehouse import Warehouse
from lanetrust.tables import (
    DETECTOR_MASTER,
    DIM_DETECTOR,
    QA_HISTORY,
    READINGS,
    STAGED,
    Table,
)

DETECTOR_KINDS = (OLD_DETECTORS, NEW_DETECTORS)
CROSS_SECTION_KINDS = (OLD_CROSS_SECTIONS,)


@dataclass(frozen=True)
class Network:
    """Provides the staged readings of each source format and their reference tables.

    Methods that take ``formats`` scan only the readings in those source formats.
    """

    staged: Callable[[SourceFormat], DataFrame]
    read: Callable[[Table], DataFrame]
    settings: Settings = Settings()
    delivered: Callable[[SourceFormat], DataFrame] | None = None
    """Reads the raw records that ``staged`` deduplicates. Only set for file-based inputs."""

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        settings: Settings = Settings(),
        lines: Column | None = None,
    ) -> "Network":
        """Create a network from a folder of input tables; ``lines`` optionally filters readings."""
        dataset = Dataset(spark, folder)

        def read_raw(fmt: SourceFormat) -> DataFrame:
            raw_df = dataset.read(READINGS[fmt])
            return raw_df if lines is None else raw_df.filter(lines)

        def read_staged(fmt: SourceFormat) -> DataFrame:
            options = {
                "keep_repeated_hour": settings.keep_repeated_hour,
                "zone": settings.zone,
            }
            return readings.deduplicate_lines(read_raw(fmt), fmt, **options)

        return cls(read_staged, dataset.read, settings, read_raw)

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, settings: Settings = Settings()
    ) -> "Network":
        """Create a network from a warehouse's staging tables and dimensions."""

        def read_staged(fmt: SourceFormat) -> DataFrame:
            return warehouse.read(settings.typed(STAGED[fmt]))

        return cls(read_staged, warehouse.read, settings)

    @classmethod
    def from_lines(
        cls,
        warehouse: Warehouse,
        lines: Mapping[SourceFormat, DataFrame],
        settings: Settings = Settings(),
    ) -> "Network":
        """Create a network from raw records and warehouse dimensions. Omitted formats are empty."""

        def read_staged(fmt: SourceFormat) -> DataFrame:
            empty_df = create_literal_df(warehouse.spark, [], READINGS[fmt].schema)
            options = {
                "keep_repeated_hour": settings.keep_repeated_hour,
                "zone": settings.zone,
            }
            return readings.deduplicate_lines(lines.get(fmt, empty_df), fmt, **options)

        return cls(read_staged, warehouse.read, settings)

    def months(self) -> list[str]:
        """Return the months that have raw records in any source format."""
        return timeline.collect_month_keys(*map(self.read, READINGS.values()))

    def in_months(self, months: Collection[str]) -> "Network":
        """Return a copy that scans readings and stored features only for the given local months."""
        month_filter = F.col("month_key").isin(*months)
        time_filter = calendar.in_local_months("ts_utc", months, self.settings.zone)

        def read_filtered(table: Table) -> DataFrame:
            return (
                self.read(table).filter(time_filter)
                if table is QA_HISTORY
                else self.read(table)
            )

        return replace(
            self,
            staged=lambda fmt: self.staged(fmt).filter(month_filter),
            read=read_filtered,
            delivered=self.delivered
            and (lambda fmt: self.delivered(fmt).filter(month_filter)),
        )

    def dimension(self, fmt: SourceFormat) -> DataFrame:
        return self.read(dimensions.DIMENSION_BY_KIND[fmt][0])

    def _allowed(self, fmt: SourceFormat, sifted: bool) -> DataFrame:
        """Return staged readings the fact policy allows. Single-task inputs skip the pre-filter."""
        settings = self.settings
        is_allowed = self.settings.fact_policy.allows(fmt.layout)
        if (
            sifted
            and self.delivered
            and tasks.tasks_for(raw_df := self.delivered(fmt)) > 1
        ):
            return readings.deduplicate_lines_with_prefilter(
                raw_df.filter(is_allowed),
                fmt,
                settings.keep_repeated_hour,
                settings.zone,
            )
        return self.staged(fmt).filter(is_allowed)

    def _readings(self, fmt: SourceFormat, sifted: bool = False) -> DataFrame:
        staged_df = self._allowed(fmt, sifted)
        if fmt is NEW_DETECTORS:
            return facts.prepare_new_detector_readings(
                staged_df, self.dimension(fmt), self.settings.zone
            )
        if fmt is OLD_CROSS_SECTIONS:
            return facts.prepare_cross_section_readings(
                staged_df, self.dimension(fmt), self.settings.zone
            )
        return facts.prepare_old_detector_readings(staged_df, self.settings.zone)

    def n_lines(self) -> int:
        """Count all input records without shuffling them, as an upper bound on hourly rows."""
        read_records = self.delivered or self.staged
        return union_all(
            read_records(fmt).select("month_key") for fmt in SOURCE_FORMATS
        ).count()

    def hours(
        self,
        formats: Sequence[SourceFormat] = SOURCE_FORMATS,
        by_day: bool = False,
        n_ranges: int = 0,
    ) -> DataFrame:
        """Return one wide row per entity and UTC hour, with quality features.

        Rows are partitioned by entity for reporting, or ``by_day`` to match the fact table layout.
        Writes need every column, so ``by_day`` also lets records without duplicates skip the first
        shuffle.
        """
        readings_df = union_all(self._readings(fmt, sifted=by_day) for fmt in formats)
        hours = facts.deduplicate_hours(readings_df, by_day, n_ranges)
        layouts_may_overlap = not isinstance(self.settings.fact_policy, CutoverPolicy)
        if layouts_may_overlap and set(DETECTOR_KINDS) <= set(formats):
            hours = facts.merge_layouts(hours)
        return facts.with_quality_features(hours)

    def fact_hours(self, detector_hours: DataFrame | None = None) -> DataFrame:
        """Return the detector-hours that have facts, reusing the output of ``hours`` if provided.

        Otherwise the result may contain a few duplicates, which are left in to avoid a shuffle.
        """
        if detector_hours is None:
            detector_hours = union_all(self._readings(fmt) for fmt in DETECTOR_KINDS)
        return detector_hours.selectExpr("entity_id AS det_id15", "ts_utc", "month_key")

    def values(self, formats: Sequence[SourceFormat] = SOURCE_FORMATS) -> DataFrame:
        return indicators.compute_indicator_values(
            self.hours(formats), self.settings.catalog
        )

    def rated_values(
        self, formats: Sequence[SourceFormat] = SOURCE_FORMATS
    ) -> DataFrame:
        """Return indicator values with their confidence scores."""
        scored_hours = confidence.with_confidence(self.hours(formats))
        return indicators.compute_indicator_values(scored_hours, self.settings.catalog)

    def scored_values(
        self, formats: Sequence[SourceFormat] = SOURCE_FORMATS
    ) -> DataFrame:
        """Return indicator values with their confidence and component scores."""
        return confidence.scored_values(self.hours(formats), self.settings.catalog)

    def hourly_mart(
        self, formats: Sequence[SourceFormat] = SOURCE_FORMATS, components: bool = True
    ) -> DataFrame:
        """Build the hourly mart. Omitting component scores avoids computing a percentile."""
        values = (
            self.scored_values(formats) if components else self.rated_values(formats)
        )
        definitions = indicators.build_kpi_definitions(
            values.sparkSession, self.settings.catalog
        )
        return marts.build_kpi_hourly(values, definitions)

    def places(self) -> DataFrame:
        latest_detectors = dimensions.get_latest_detectors(self.read(DETECTOR_MASTER))
        return dimensions.get_detector_locations(
            self.read(DIM_DETECTOR), latest_detectors
        )

    def stored_features(self) -> DataFrame:
        """Return the quality features from all previous runs, with their local month."""
        month = calendar.local_month("ts_utc", self.settings.zone)
        return self.read(QA_HISTORY).withColumn("month_key", month)

    def latest_features(self, fact_hours: DataFrame | None = None) -> DataFrame:
        features = self.stored_features()
        return anomaly.select_scorable_features(
            features, anomaly.get_latest_runs(features), fact_hours
        )

    def anomaly_input(self, detector_hours: DataFrame | None = None) -> DataFrame:
        return self.latest_features(self.fact_hours(detector_hours))

    def anomaly_scores(self, detector_hours: DataFrame | None = None) -> DataFrame:
        features = self.anomaly_input(detector_hours)
        scores = anomaly.score(features, self.settings.anomaly, self.settings.zone)
        return scores.withColumn("created_at", F.current_timestamp())

    def anomaly_mart(self) -> DataFrame:
        return marts.build_anomaly_hourly(self.anomaly_scores())

    def anomalies_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the anomaly mart for a time range, reading only the months its baselines need."""
        months = months_between(start, end, self.settings.zone)
        filtered_network = self.in_months(
            add_lookback_months(months, self.settings.anomaly.lookback_days)
        )
        return selection.between(filtered_network.anomaly_mart(), start, end)
