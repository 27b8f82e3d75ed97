"""Inspect a warehouse before a build. The checks are read-only and do not log a run."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust import tables
from lanetrust.operators import timeline
from lanetrust.plans.build import CONTROL_COLUMNS
from lanetrust.session import create_literal_df, union_all
from lanetrust.settings import Settings
from lanetrust.sources.warehouse import Warehouse
from lanetrust.tables import Table

REQUIRED_TABLES = (
    tables.CONFIDENCE_SCORES,
    tables.DIM_DETECTOR,
    tables.DIM_TIME,
    tables.DIM_VEHICLE_CLASS,
    tables.FACT_DETECTOR,
    tables.FACT_MQ,
    tables.KPI_DEFINITIONS,
    tables.KPI_VALUES,
    tables.MONTH_RUNS,
    tables.QA_FEATURES,
)
DESCRIBED_TABLES = (
    tables.DIM_TIME,
    tables.FACT_MQ,
    tables.QA_FEATURES,
    tables.MEASURED_RUNS,
)


def preflight_months(
    warehouse: Warehouse, months: Collection[str], settings: Settings = Settings()
) -> DataFrame:
    """Report each month's bounds, time dimension coverage and row count a build would overwrite.

    Only tables stored in the warehouse folder are considered, not its fallback inputs. Missing
    tables and hours are reported without raising an error, since a build adds them. The result is a
    snapshot and is unaffected by later writes.
    """
    storage = Warehouse(warehouse.spark, warehouse.folder.path)
    expected_hours = timeline.build_time_dimension(
        timeline.create_months_df(storage.spark, set(months)), settings.zone
    )
    existing_df = union_all(
        storage.read(table, months).select("month_key") for table in CONTROL_COLUMNS
    )
    missing_tables = ",".join(
        table.name for table in REQUIRED_TABLES if not storage.has(table)
    )
    return (
        timeline.compute_time_coverage(expected_hours, storage.read(tables.DIM_TIME))
        .join(existing_df.groupBy("month_key").count(), "month_key", "left")
        .select(
            "month_key",
            "start_utc",
            "end_utc",
            "expected_hours",
            F.col("present_hours").alias("stored_hours"),
            F.expr("nvl(count, 0) AS stored_rows"),
            F.lit(missing_tables).alias("missing_tables"),
        )
    )


def describe_stored_columns(
    warehouse: Warehouse,
    target_tables: Collection[Table] = DESCRIBED_TABLES,
    settings: Settings = Settings(),
) -> DataFrame:
    """List the ``stored_type`` and ``declared_type`` of each column in the given tables.

    One file is sampled per write, so a column whose type changed between writes has two rows. A
    type is null if the column is missing from that schema. Tables without files produce no rows.
    """
    storage = Warehouse(warehouse.spark, warehouse.folder.path)
    column_rows = set()
    for table in target_tables:
        declared_types = settings.typed(table).types
        files = storage.read(table).inputFiles()
        for sample_file in {
            file.rpartition("/load=")[2].split("/")[0]: file for file in files
        }.values():
            stored_types = dict.fromkeys(table.sliced_by, "string")
            stored_types |= dict(
                storage.spark.read.parquet(unquote(sample_file)).dtypes
            )
            column_names = (
                stored_types.keys() - {*table.stored.columns} | declared_types.keys()
            )
            column_rows |= {
                (table.name, name, stored_types.get(name), declared_types.get(name))
                for name in column_names
            }
    schema = "table_name string, column_name string, stored_type string, declared_type string"
    return create_literal_df(warehouse.spark, sorted(column_rows, key=str), schema)
