"""Define the hourly indicators and compute their values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanetrust.functions.numbers import cast_to_common_type
from lanetrust.layouts import VEHICLE_CLASSES
from lanetrust.session import create_literal_df
from lanetrust.tables import DIM_VEHICLE_CLASS, KPI_DEFINITIONS

FLOW, SPEED = "flow", "speed"


@dataclass(frozen=True)
class Indicator:
    """The flow or speed of one vehicle class, or a derived metric defined by a formula."""

    kpi_id: int
    metric: str
    vehicle_class: str
    formula: str | None = None
    """SQL expression over the hourly flow and speed columns, such as ``try_divide(qlkw, qkfz)``."""

    def __post_init__(self) -> None:
        is_measured = (
            self.metric in (FLOW, SPEED)
            and self.vehicle_class in VEHICLE_CLASSES.values()
        )
        if not (is_measured or self.formula):
            raise ValueError(f"{self.name} is not measured, so it needs a formula")

    @property
    def name(self) -> str:
        return f"{self.metric}_{self.vehicle_class}_hourly"

    @property
    def description(self) -> str:
        return f"Hourly {self.metric} of vehicle class {self.vehicle_class}"

    @property
    def column(self) -> str:
        return (
            self.formula or ("q" if self.metric == FLOW else "v") + self.vehicle_class
        )


INDICATORS = (
    Indicator(1, FLOW, "kfz"),
    Indicator(2, SPEED, "kfz"),
    Indicator(3, FLOW, "pkw"),
    Indicator(4, SPEED, "pkw"),
    Indicator(5, FLOW, "lkw"),
    Indicator(6, SPEED, "lkw"),
)


def build_vehicle_classes(spark: SparkSession) -> DataFrame:
    rows = [
        (class_id, code, code.upper()) for class_id, code in VEHICLE_CLASSES.items()
    ]
    return create_literal_df(spark, rows, DIM_VEHICLE_CLASS.schema)


def build_kpi_definitions(
    spark: SparkSession, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Build the KPI definitions table with one active, version 1 row per indicator."""
    rows = [
        (kpi.kpi_id, kpi.name, kpi.description, "hourly", "team", kpi.column, True, 1)
        for kpi in indicators
    ]
    return create_literal_df(spark, rows, KPI_DEFINITIONS.schema)


def compute_indicator_values(
    hourly: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Unpivot to one row per hour and indicator (``kpi_id``, ``kpi_name``, ``value``), keeping nulls.

    Integers are much cheaper than decimals, so they are kept until a table schema is applied.
    """
    if not indicators:
        raise ValueError("there is no indicator to compute")
    columns = cast_to_common_type(hourly, (kpi.column for kpi in indicators))
    stack_args = ", ".join(
        f"{kpi.kpi_id}, '{kpi.name}', {column}"
        for kpi, column in zip(indicators, columns, strict=True)
    )
    stack_expr = f"stack({len(indicators)}, {stack_args}) AS (kpi_id, kpi_name, value)"
    return hourly.selectExpr("*", stack_expr)
