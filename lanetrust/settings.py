"""Job configuration, defined in code or loaded from a TOML file."""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path

from lanetrust.layouts import SOURCE_FORMATS, CutoverPolicy, LayoutPolicy, Policy
from lanetrust.months import LOCAL_ZONE
from lanetrust.operators.anomaly import AnomalyModel
from lanetrust.operators.guardrail import GuardrailThresholds
from lanetrust.operators.indicators import INDICATORS, Indicator
from lanetrust.sources.unpack import TextFormat
from lanetrust.tables import Table

_FACT_COLUMNS = {"q": "flow_q", "v": "speed_v"}


@dataclass(frozen=True)
class Settings:
    zone: str = LOCAL_ZONE
    formats: Mapping[str, TextFormat] = field(default_factory=dict)
    """Source text formats, keyed by URL pattern."""
    snapshot_format: TextFormat = TextFormat(
        ";", "utf-8-sig", compressed=False, multiline=True
    )
    """Format of detector list snapshots. ``*.gz`` files are always treated as compressed."""
    staging_policy: Policy = LayoutPolicy()
    """Selects which layout's files are staged for each month."""
    keep_repeated_hour: bool = False
    """Stage both readings of the DST fall-back hour when the device distinguishes them."""
    column_types: Mapping[str, str] = field(default_factory=dict)
    """Measure type overrides, such as ``{"vkfz": "decimal(18,6)"}`` to preserve a speed of 47.5."""
    fact_policy: Policy = CutoverPolicy()
    """Selects which layout's staged readings are validated and loaded as facts for each month."""
    thresholds: GuardrailThresholds = GuardrailThresholds()
    repair_dimensions: bool = True
    catalog: Sequence[Indicator] = INDICATORS
    """Available indicator definitions."""
    indicators: Sequence[str] | None = None
    """Names of the enabled indicators. Defaults to all."""
    anomaly: AnomalyModel = AnomalyModel()

    def __post_init__(self) -> None:
        measures = {name for fmt in SOURCE_FORMATS for name in fmt.measures}
        for name, type_ in self.column_types.items():
            if name not in measures or not re.fullmatch(
                r"int|bigint|decimal\(\d+,[0-6]\)", type_
            ):
                raise ValueError(f"cannot read {name} as {type_}")

    def typed(self, table: Table) -> Table:
        """Apply ``column_types`` to a table, widening fact columns for a retyped flow or speed."""
        metrics = {
            name[0]
            for fmt in SOURCE_FORMATS
            for name in fmt.traffic
            if name in self.column_types
        }
        widened_types = {_FACT_COLUMNS[metric]: "decimal(38,6)" for metric in metrics}
        return table.retyped({**self.column_types, **widened_types})

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file whose keys and tables match this class's field names."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        parsers = {
            "formats": lambda section: {
                url: TextFormat(**opts) for url, opts in section.items()
            },
            "snapshot_format": lambda section: replace(cls.snapshot_format, **section),
            "catalog": lambda entries: [Indicator(**entry) for entry in entries],
            "staging_policy": _parse_policy,
            "fact_policy": _parse_policy,
            "thresholds": lambda section: GuardrailThresholds(**section),
            "anomaly": lambda section: AnomalyModel(**section),
        }
        parsed = {
            name: parse(config[name])
            for name, parse in parsers.items()
            if name in config
        }
        return cls(**(config | parsed))


def _parse_policy(section: Mapping) -> Policy:
    return (
        CutoverPolicy(**section)
        if "first_new_month" in section
        else LayoutPolicy(**section)
    )
