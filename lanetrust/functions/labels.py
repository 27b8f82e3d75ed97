"""Score bands and display labels for dashboards."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoreBands:
    """Thresholds that bucket a score into three bands. Lower bounds are inclusive."""

    high_from: float
    medium_from: float
    names: tuple[str, str, str] = ("high", "medium", "low")
    unknown: str = "low"

    def label(self, score: str) -> Column:
        high, medium, low = self.names
        return F.expr(f"""CASE
            WHEN {score} >= {self.high_from}D THEN '{high}'
            WHEN {score} >= {self.medium_from}D THEN '{medium}'
            WHEN {score} IS NOT NULL THEN '{low}'
            ELSE '{self.unknown}'
        END""")


HOURLY_BANDS = ScoreBands(0.85, 0.60)
AVERAGE_BANDS = ScoreBands(0.85, 0.70)
HEALTH_BANDS = ScoreBands(0.90, 0.70, ("High", "Medium", "Low"), "Unknown")

# Dashboard labels for entity types and units. Units are matched by keywords in the KPI family name.
ENTITY_TYPE_LABELS = {
    "detector": "Detektor",
    "global": "Gesamt (alle Detektoren)",
    "mq": "Messquerschnitt (MQ)",
}
UNIT_LABELS = {
    "Speed (km/h)": ("speed", "geschwindigkeit"),
    "Flow / Volume (vehicles/hour)": ("flow", "volume", "count", "verkehr"),
}
OTHER_UNIT_LABEL = "Selected KPI Value"


def entity_type_label(entity_type: str) -> Column:
    """Return the display label for an entity type. Unknown types are returned unchanged."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{label}'" for name, label in ENTITY_TYPE_LABELS.items()
    )
    return F.expr(f"CASE {entity_type} {when_clauses} ELSE {entity_type} END")


def unit_label(kpi_family: str) -> Column:
    when_clauses = " ".join(
        f"WHEN {kpi_family} RLIKE '(?i){'|'.join(keywords)}' THEN '{label}'"
        for label, keywords in UNIT_LABELS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE '{OTHER_UNIT_LABEL}' END")


def detector_label() -> Column:
    """Format a detector's id, location, lane and coordinates as one label, leaving nulls blank."""
    columns = (
        "det_id15",
        "strasse",
        "richtung",
        "position",
        "spur",
        "lat_wgs84",
        "lon_wgs84",
    )
    format_args = ", ".join(f"coalesce(CAST({name} AS STRING), '')" for name in columns)
    return F.expr(
        f"format_string('%s — %s / %s / %s / Spur %s / (%s, %s)', {format_args})"
    )


def urgency_tier(rank: str) -> Column:
    return F.expr(
        f"CASE WHEN {rank} <= 3 THEN 'critical' WHEN {rank} <= 10 THEN 'high' ELSE 'normal' END"
    )
