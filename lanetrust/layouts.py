"""The three source file formats and the policies that select the layouts for each month.

Column names follow the sources: ``q`` is flow and ``v`` speed; ``kfz``, ``pkw`` and ``lkw`` are
all vehicles, cars and trucks; ``det`` is a detector and ``mq`` a cross-section.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanetrust.months import validate_month

OLD, NEW = "old", "new"
DETECTOR, CROSS_SECTION = "detector", "mq"

VEHICLE_CLASSES = {1: "kfz", 2: "pkw", 3: "lkw"}
TRAFFIC_COLUMNS = tuple(
    metric + code for code in VEHICLE_CLASSES.values() for metric in "qv"
)
QUALITY_TYPE = "decimal(12,6)"


@dataclass(frozen=True)
class Field:
    """A typed column and its source header aliases, in order of preference."""

    name: str
    type: str
    aliases: tuple[str, ...]


@dataclass(frozen=True, eq=False)
class SourceFormat:
    """A source file format and the schema of its readings."""

    layout: str
    source_type: str
    entity_type: str
    key: str
    date: str
    hour: str
    traffic: tuple[str, ...]
    """Flow and speed column names, in the order of ``TRAFFIC_COLUMNS``."""
    quality: Mapping[str, str]
    """Mapping from source quality columns to their fact table column names."""
    fields: tuple[Field, ...]

    @property
    def name(self) -> str:
        return f"{self.layout}_{self.source_type}"

    @property
    def slot(self) -> tuple[str, str, str]:
        """The natural key columns of a reading: entity key, local date and local hour."""
        return self.key, self.date, self.hour

    @property
    def measures(self) -> tuple[str, ...]:
        return *self.quality, *self.traffic


def _build_old_format(
    source_type: str, entity_type: str, key_field: Field, infix: str
) -> SourceFormat:
    traffic_aliases = {
        f"{alias[0]}_{alias[1:]}_{infix}_hr": alias for alias in TRAFFIC_COLUMNS
    }
    return SourceFormat(
        layout=OLD,
        source_type=source_type,
        entity_type=entity_type,
        key=key_field.name,
        date="tag",
        hour="stunde",
        traffic=tuple(traffic_aliases),
        quality={"qualitaet": "quality_old"},
        # Header names that occur in old-layout files.
        fields=(
            key_field,
            Field("tag", "date", ("tag", "datum", "date")),
            Field("stunde", "int", ("stunde", "hour")),
            Field("qualitaet", QUALITY_TYPE, ("qualitaet", "qualität", "quality")),
            *(
                Field(name, "int", (name, alias))
                for name, alias in traffic_aliases.items()
            ),
        ),
    )


OLD_DETECTORS = _build_old_format(
    "detectors", DETECTOR, Field("detid_15", "bigint", ("detid15", "detid")), "det"
)
OLD_CROSS_SECTIONS = _build_old_format(
    "cross_sections",
    CROSS_SECTION,
    Field("mq_name", "string", ("mqname", "mq", "mqkurzname")),
    "mq",
)

_PLAUSIBILITY_COLUMNS = ("zscore_det0", "zscore_det1", "zscore_det2", "hist_cor")
NEW_DETECTORS = SourceFormat(
    layout=NEW,
    source_type="detectors",
    entity_type=DETECTOR,
    key="det_name_alt",
    date="datum_ortszeit",
    hour="stunde_ortszeit",
    traffic=TRAFFIC_COLUMNS,
    quality={
        "vollstaendigkeit": "completeness_new",
        **{name: name for name in _PLAUSIBILITY_COLUMNS},
    },
    # Header names that occur in new-layout files.
    fields=(
        Field("datum_ortszeit", "date", ("datum(ortszeit)", "datum", "date")),
        Field(
            "stunde_ortszeit",
            "int",
            ("stundedestages(ortszeit)", "stundedestages", "stunde", "hour"),
        ),
        Field(
            "vollstaendigkeit",
            QUALITY_TYPE,
            ("vollständigkeit", "vollstaendigkeit", "datapointsrel"),
        ),
        *(Field(name, QUALITY_TYPE, (name,)) for name in _PLAUSIBILITY_COLUMNS),
        Field("qkfz", "int", ("qkfz", "kfz")),
        *(Field(name, "int", (name,)) for name in TRAFFIC_COLUMNS[1:]),
        Field("local_time", "timestamp", ("local_time",)),
        Field("utc", "timestamp", ("utc",)),
    ),
)

SOURCE_FORMATS = (OLD_DETECTORS, OLD_CROSS_SECTIONS, NEW_DETECTORS)


def source_format_name() -> Column:
    """Return the format name of a source file or manifest entry, matching ``SourceFormat.name``."""
    return F.concat_ws("_", "dataset_version", "source_type")


@dataclass(frozen=True)
class CutoverPolicy:
    """Select the old layout before ``first_new_month`` and the new layout from that month on."""

    first_new_month: str = "2023_01"

    def __post_init__(self) -> None:
        validate_month(self.first_new_month)

    def allows(self, layout: str) -> Column:
        """Check whether the layout is allowed for the row's ``month_key``."""
        return F.expr(
            f"month_key {'>=' if layout == NEW else '<'} '{self.first_new_month}'"
        )


@dataclass(frozen=True)
class LayoutPolicy:
    """Select layouts by year, with per-month overrides.

    ``overrides`` maps a month to the layouts it enables or disables, such as
    ``{"2022_12": {"new": True}}``. A layout missing from ``enabled`` is always disabled.
    In ``manual`` mode, only ``enabled`` is considered.
    """

    old_years: Collection[int] = range(2017, 2023)
    both_years: Collection[int] = ()
    new_years: Collection[int] = ()
    other_years: Collection[str] = (NEW,)
    overrides: Mapping[str, Mapping[str, bool]] = field(default_factory=dict)
    enabled: Collection[str] = (OLD, NEW)
    manual: bool = False

    def __post_init__(self) -> None:
        for month in self.overrides:
            validate_month(month)
        configured_layouts = set(self.other_years).union(
            self.enabled, *self.overrides.values()
        )
        if unknown := configured_layouts - {OLD, NEW}:
            raise ValueError(f"unknown layouts: {sorted(unknown)}")

    def allows(self, layout: str) -> Column:
        """Check whether the layout is allowed for the row's ``month_key``."""
        if self.manual or layout not in self.enabled:
            return F.lit(layout in self.enabled)
        year = F.substring("month_key", 1, 4).try_cast("int")
        allowed = (
            F.when(year.isin(*self.old_years), layout == OLD)
            .when(year.isin(*self.both_years), True)
            .when(year.isin(*self.new_years), layout == NEW)
            .otherwise(layout in self.other_years)
        )
        for month, layout_flags in self.overrides.items():
            if layout in layout_flags:
                allowed = F.when(
                    F.col("month_key") == month, layout_flags[layout]
                ).otherwise(allowed)
        return allowed


Policy = CutoverPolicy | LayoutPolicy
BOTH_LAYOUTS = LayoutPolicy(manual=True)
