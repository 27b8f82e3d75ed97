"""Primary key, unique, foreign key and check constraints for the input and output tables."""

from dataclasses import replace

from lanetrust import tables
from lanetrust.layouts import SOURCE_FORMATS, OLD_DETECTORS, SourceFormat
from lanetrust.months import MONTH_PATTERN
from lanetrust.operators.audit import Constraints, ForeignKey
from lanetrust.operators.dimensions import DIMENSION_BY_KIND
from lanetrust.operators.manifest import MISSING
from lanetrust.tables import Table

_DETECTOR_FK = ForeignKey(["det_id15"], tables.DIM_DETECTOR)
_CROSS_SECTION_FK = ForeignKey(["mq_id15"], tables.DIM_MQ)
_TIME_FK = ForeignKey(["ts_utc"], tables.DIM_TIME)
_VEHICLE_CLASS_FK = ForeignKey(["vehicle_class_id"], tables.DIM_VEHICLE_CLASS)
_INDICATOR_FK = ForeignKey(["kpi_id"], tables.KPI_DEFINITIONS)
_KPI_VALUE_FK = ForeignKey(tables.KPI_VALUES.key, tables.KPI_VALUES)
_MONTH_RUN_FK = ForeignKey(["run_id"], tables.MONTH_RUNS)
_INGESTION_RUN_FK = ForeignKey(["run_id"], tables.INGESTION_RUNS)
_SOURCE_FK = ForeignKey(["source_url"], tables.FILE_MANIFEST)

_VALID_SOURCE_SQL = (
    f"concat(dataset_version, '_', source_type) IN {tuple(fmt.name for fmt in SOURCE_FORMATS)} "
    rf"AND month_key RLIKE r'^{MONTH_PATTERN}\z'"
)
_LAYOUT_CHECKS = {"layout": "(source_layout IN ('old', 'new')) IS TRUE"}
_VALID_RUN_SQL = (
    "status IN ('running', 'success', 'failed', 'partial') "
    "AND source_layout IN ('old', 'new', 'mixed')"
)
_ENTITY_CHECKS = {"entity": """(entity_type IN ('detector', 'mq') AND entity_id > 0
        OR entity_type = 'global' AND entity_id = 0) IS TRUE"""}


def _readings(fmt: SourceFormat) -> Constraints:
    checks = {"hour_range": f"{fmt.hour} BETWEEN 0 AND 23"}
    if fmt is OLD_DETECTORS:
        checks["entity_id"] = f"{fmt.key} > 0"
    dimension, column = DIMENSION_BY_KIND[fmt]
    return Constraints(
        fmt.slot, checks, fmt.slot, [ForeignKey([fmt.key], dimension, [column])]
    )


def _build_key_constraints(
    table: Table, base: Constraints = Constraints(), **foreign_keys: ForeignKey
) -> dict[Table, Constraints]:
    """Extend ``base`` with the table's primary and foreign keys, using keywords as rule names."""
    named_keys = [replace(key, rule=rule) for rule, key in foreign_keys.items()]
    return {
        table: replace(
            base, primary_key=base.primary_key or table.key, foreign_keys=named_keys
        )
    }


INPUT_RULES = {
    **{tables.READINGS[fmt]: _readings(fmt) for fmt in SOURCE_FORMATS},
    tables.QA_HISTORY: Constraints(
        unique=tables.QA_HISTORY.key, foreign_keys=[_DETECTOR_FK, _MONTH_RUN_FK]
    ),
    tables.DIM_DETECTOR: Constraints(
        unique=["det_name_alt"], foreign_keys=[_CROSS_SECTION_FK]
    ),
    tables.RUN_FILES: Constraints(foreign_keys=[_INGESTION_RUN_FK, _SOURCE_FK]),
    tables.FILE_MANIFEST: Constraints(checks={"domain": _VALID_SOURCE_SQL}),
    tables.MONTH_RUNS: Constraints(checks={"domain": _VALID_RUN_SQL}),
}

_FACT = Constraints(checks=_LAYOUT_CHECKS)
_INDICATOR_ROW = Constraints(checks=_ENTITY_CHECKS)
_SOURCE_CONSTRAINTS = Constraints(checks={"domain": _VALID_SOURCE_SQL})
# Missing source files are logged but have no manifest entry.
_DELIVERED_CONSTRAINTS = Constraints(applies_to=f"action != '{MISSING}'")

STAR_SCHEMA_RULES = {
    **_build_key_constraints(
        tables.DIM_DETECTOR,
        Constraints(unique=["det_name_alt"]),
        fk_mq=_CROSS_SECTION_FK,
    ),
    **_build_key_constraints(tables.DIM_MQ, Constraints(unique=["mq_kurzname"])),
    **_build_key_constraints(tables.DIM_VEHICLE_CLASS, Constraints(unique=["code"])),
    **_build_key_constraints(
        tables.KPI_DEFINITIONS, Constraints(unique=["kpi_name"], primary_key=["kpi_id"])
    ),
    **_build_key_constraints(tables.DIM_TIME),
    **_build_key_constraints(
        tables.FACT_DETECTOR,
        _FACT,
        fk_detector=_DETECTOR_FK,
        fk_time=_TIME_FK,
        fk_class=_VEHICLE_CLASS_FK,
    ),
    **_build_key_constraints(
        tables.FACT_MQ,
        _FACT,
        fk_mq=_CROSS_SECTION_FK,
        fk_time=_TIME_FK,
        fk_class=_VEHICLE_CLASS_FK,
    ),
    **_build_key_constraints(
        tables.FACT_QUALITY, _FACT, fk_detector=_DETECTOR_FK, fk_time=_TIME_FK
    ),
    **_build_key_constraints(
        tables.QA_FEATURES,
        fk_detector=_DETECTOR_FK,
        fk_time=_TIME_FK,
        fk_run=_MONTH_RUN_FK,
    ),
    **_build_key_constraints(
        tables.KPI_VALUES,
        _INDICATOR_ROW,
        fk_kpi=_INDICATOR_FK,
        fk_time=_TIME_FK,
        fk_run=_MONTH_RUN_FK,
    ),
    **_build_key_constraints(
        tables.CONFIDENCE_SCORES,
        _INDICATOR_ROW,
        fk_value=_KPI_VALUE_FK,
        fk_kpi=_INDICATOR_FK,
        fk_time=_TIME_FK,
        fk_run=_MONTH_RUN_FK,
    ),
}

WAREHOUSE_RULES = {
    **{tables.STAGED[fmt]: _readings(fmt) for fmt in SOURCE_FORMATS},
    **_build_key_constraints(tables.FILE_MANIFEST, _SOURCE_CONSTRAINTS),
    **_build_key_constraints(
        tables.RUN_FILES,
        _DELIVERED_CONSTRAINTS,
        fk_run=_INGESTION_RUN_FK,
        fk_source=_SOURCE_FK,
    ),
    **_build_key_constraints(
        tables.RAW_ROWS,
        _SOURCE_CONSTRAINTS,
        fk_run=_INGESTION_RUN_FK,
        fk_source=_SOURCE_FK,
    ),
    **_build_key_constraints(
        tables.MONTH_RUNS, Constraints(checks={"domain": _VALID_RUN_SQL})
    ),
    **STAR_SCHEMA_RULES,
    **_build_key_constraints(
        tables.ANOMALY_SCORES,
        fk_detector=_DETECTOR_FK,
        fk_time=_TIME_FK,
        fk_run=_MONTH_RUN_FK,
    ),
}
