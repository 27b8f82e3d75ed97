"""Write the star schema: facts, quality features, indicator values and confidence scores."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetrust import tables
from lanetrust.layouts import DETECTOR
from lanetrust.months import LOCAL_ZONE
from lanetrust.operators import confidence, facts, indicators, marts, timeline
from lanetrust.operators.indicators import Indicator
from lanetrust.operators.merge import INSERTED, KEPT, UPDATED, MergeRule
from lanetrust.plans import storing
from lanetrust.plans.network import Network
from lanetrust.plans.runs import Run, month_runs
from lanetrust.session import (
    run_concurrently,
    intermediates,
    create_literal_df,
    union_all,
)
from lanetrust.settings import Settings
from lanetrust.sources.warehouse import Warehouse
from lanetrust.steps import measured
from lanetrust.tables import Table
from lanetrust.tasks import materialize_in_chunks, with_small_tasks, task_count_for_rows

CONTROL_COLUMNS = {
    tables.FACT_DETECTOR: "flow_q",
    tables.FACT_MQ: "flow_q",
    tables.FACT_QUALITY: "hist_cor",
    tables.QA_FEATURES: "missing_rate",
    tables.KPI_VALUES: "value",
    tables.CONFIDENCE_SCORES: "confidence_score",
}
"""Maps each star schema table to the column used for its control total in reports."""


def build_months(warehouse: Warehouse, network: Network, months: Sequence[str]) -> None:
    """Overwrite the given months in the star schema, logging a separate run for each."""
    with month_runs(
        warehouse, months, network.settings.fact_policy, job="build"
    ) as runs:
        write_star_schema(warehouse, network, runs)


@intermediates()
def write_star_schema(
    warehouse: Warehouse, network: Network, runs: Mapping[str, Run]
) -> None:
    """Overwrite the runs' months in all tables in one transaction and clear their anomaly scores.

    The wide hourly rows are materialized once, ordered by day. Every table is a projection of them,
    so the writes run concurrently, need no shuffle and produce few files. Each task sorts the facts
    of one chunk, regardless of its compression ratio. The network's dimensions are also written
    unless the warehouse already has them. Late-arriving records previously applied to these months
    are deleted along with the facts they corrected.
    """
    spark = warehouse.spark
    months = list(runs)
    settings = network.settings

    def materialize_hours() -> DataFrame:
        filtered_network = network.in_months(months)
        hours_by_day = with_small_tasks(
            filtered_network.hours(
                by_day=True, n_ranges=task_count_for_rows(filtered_network.n_lines())
            )
        )
        with measured("hours", hours_by_day) as hours:
            return materialize_in_chunks(hours)

    with warehouse.together() as txn:
        missing_dims = (
            table
            for table in (tables.DIM_DETECTOR, tables.DIM_MQ)
            if not txn.has(table)
        )
        hours, active_indicators, *_ = run_concurrently(
            spark,
            materialize_hours,
            partial(prepare_dimensions, txn, months, settings),
            *(
                partial(txn.replace, table, network.read(table))
                for table in missing_dims
            ),
        )
        for table in (
            *tables.LATE_LINES.values(),
            *map(tables.journal_of, tables.FACTS),
        ):
            if txn.has(table):
                txn.clear(table, months)
        now = datetime.now(UTC)
        run_concurrently(
            spark,
            partial(write_indicators, txn, hours, runs, active_indicators, now),
            *(
                partial(
                    txn.replace,
                    settings.typed(table),
                    with_audit_timestamps(df, now),
                    months,
                )
                for table, df in build_fact_rows(hours).items()
            ),
        )


def prepare_dimensions(
    warehouse: Warehouse, months: Sequence[str], settings: Settings
) -> list[Indicator]:
    """Insert missing indicators, vehicle classes and hours; return the indicators to compute."""
    spark = warehouse.spark
    active_indicators, *_ = run_concurrently(
        spark,
        lambda: seed_indicators(warehouse, settings),
        lambda: storing.insert_new(
            warehouse, tables.DIM_VEHICLE_CLASS, indicators.build_vehicle_classes(spark)
        ),
        lambda: extend_time_dimension(
            warehouse, timeline.create_months_df(spark, months), settings.zone
        ),
    )
    return active_indicators


def build_fact_rows(hours: DataFrame) -> dict[Table, DataFrame]:
    """Derive a DataFrame for each of the three fact tables from the wide hourly rows."""
    is_detector = F.col("entity_type") == DETECTOR
    return {
        tables.FACT_DETECTOR: facts.unpivot_to_facts(
            hours.filter(is_detector), "det_id15"
        ),
        tables.FACT_MQ: facts.unpivot_to_facts(hours.filter(~is_detector), "mq_id15"),
        tables.FACT_QUALITY: facts.build_quality_facts(hours.filter(is_detector)),
    }


def write_indicators(
    warehouse: Warehouse,
    hours: DataFrame,
    runs: Mapping[str, Run],
    active_indicators: Sequence[Indicator],
    timestamp: datetime,
) -> None:
    """Overwrite features, values and confidence for the runs' months, given all their hours."""
    hours = with_audit_timestamps(with_run_ids(hours, runs), timestamp)
    months = list(runs)
    features = hours.filter(F.col("entity_type") == DETECTOR)
    outputs = {
        tables.SCORED_VALUES: marts.with_common_lineage(
            confidence.scored_values(hours, active_indicators)
        ),
        tables.QA_FEATURES: features.withColumnRenamed("entity_id", "det_id15"),
    }
    writes = (
        partial(warehouse.replace, table, df, months) for table, df in outputs.items()
    )
    run_concurrently(warehouse.spark, *writes)
    warehouse.clear(tables.ANOMALY_SCORES, months)
    if warehouse.has(tables.STALE_MONTHS):
        warehouse.clear(tables.STALE_MONTHS, months)


def with_run_ids(df: DataFrame, runs: Mapping[str, Run]) -> DataFrame:
    """Add the ``run_id`` of each row's month."""
    run_ids = [(month, run.run_id) for month, run in runs.items()]
    run_ids_df = create_literal_df(
        df.sparkSession, run_ids, "month_key string, run_id string"
    )
    return df.join(F.broadcast(run_ids_df), "month_key")


def with_audit_timestamps(df: DataFrame, timestamp: datetime | None) -> DataFrame:
    """Set every audit timestamp column that a target table may have."""
    audit_columns = ("created_at", "updated_at", "calculated_at")
    return df.withColumns(dict.fromkeys(audit_columns, F.lit(timestamp)))


def seed_indicators(warehouse: Warehouse, settings: Settings) -> list[Indicator]:
    """Insert missing catalog definitions and return the active indicators the settings allow."""
    definitions = indicators.build_kpi_definitions(warehouse.spark, settings.catalog)
    storing.insert_new(warehouse, tables.KPI_DEFINITIONS, definitions)
    active_df = warehouse.read(tables.KPI_DEFINITIONS).filter("is_active")
    if settings.indicators is not None:
        active_df = active_df.filter(F.col("kpi_name").isin(*settings.indicators))
    kpi_ids = dict(active_df.select("kpi_name", "kpi_id").collect())
    return [
        replace(kpi, kpi_id=kpi_ids[kpi.name])
        for kpi in settings.catalog
        if kpi.name in kpi_ids
    ]


def extend_time_dimension(
    warehouse: Warehouse, months: DataFrame, zone: str = LOCAL_ZONE
) -> None:
    """Insert the months' missing hours into the append-only time dimension."""
    storing.insert_new(
        warehouse, tables.DIM_TIME, timeline.build_time_dimension(months, zone)
    )


def merge_facts(
    warehouse: Warehouse, table: Table, updates: DataFrame, timestamp: datetime
) -> None:
    """Upsert late or corrected rows into a fact table, using ``timestamp`` for the audit columns.

    Only files that contain an affected entity and day are rewritten.
    """
    merge_rules = (
        {"created_at": MergeRule.KEEP} if "created_at" in table.columns else {}
    )
    storing.upsert(
        warehouse,
        table,
        table.conform(with_audit_timestamps(updates, timestamp)),
        merge_rules,
    )


def change_type_at(timestamp: datetime) -> Column:
    """Classify a flow and speed fact as inserted, updated or kept by the merge at ``timestamp``."""
    return (
        F.when(F.col("created_at") == timestamp, INSERTED)
        .when(F.col("updated_at") == timestamp, UPDATED)
        .otherwise(KEPT)
    )


def star_schema_report(
    warehouse: Warehouse, settings: Settings = Settings()
) -> DataFrame:
    """Report row count, time range, and control column null count and sum per month and table."""
    return union_all(
        warehouse.read(settings.typed(table))
        .groupBy("month_key", F.lit(table.name).alias("table_name"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({column} IS NULL) AS n_null"),
            F.expr(f"CAST(sum({column}) AS DECIMAL(38,6)) AS total"),
            F.expr("min(ts_utc) AS first_ts"),
            F.expr("max(ts_utc) AS last_ts"),
        )
        for table, column in CONTROL_COLUMNS.items()
    )
