"""Master data lookups and backfills for the detector and cross-section dimensions.

The dimensions grow with the network, so no join here forces a broadcast. Spark broadcasts a side
that is below its broadcast threshold and shuffles it otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.functions import labels
from lanetrust.layouts import (
    NEW_DETECTORS,
    OLD_CROSS_SECTIONS,
    OLD_DETECTORS,
    SourceFormat,
)
from lanetrust.operators.merge import INSERTED, KEPT, MergeRule, insert_missing, merge
from lanetrust.operators.ranking import first_per_group
from lanetrust.session import create_literal_df, union_all
from lanetrust.tables import DETECTOR_MASTER, DIM_DETECTOR, DIM_MQ

UNKNOWN_ID, UNKNOWN_NAME = 0, "UNKNOWN"
RENAMED = "renamed"

DIMENSION_BY_KIND = {
    OLD_DETECTORS: (DIM_DETECTOR, "det_id15"),
    OLD_CROSS_SECTIONS: (DIM_MQ, "mq_kurzname"),
    NEW_DETECTORS: (DIM_DETECTOR, "det_name_alt"),
}
"""The dimension table and lookup column for each source format's ids or names."""


def _latest(master: DataFrame, key: str, *priority_exprs: str) -> DataFrame:
    """The newest snapshot's row per key. Ties end at the smallest row, whatever the row order."""
    tiebreakers = (
        f"{column} NULLS LAST" for column in (*priority_exprs, *DETECTOR_MASTER.columns)
    )
    order = ["snapshot_date DESC NULLS LAST", "ingested_at DESC", *tiebreakers]
    return first_per_group(
        master.filter(F.isnotnull(key)), [key], order
    ).withColumnsRenamed({"laenge_wgs84": "lon_wgs84", "breite_wgs84": "lat_wgs84"})


def get_latest_detectors(master: DataFrame) -> DataFrame:
    """Return the latest master record per detector, preferring one with a cross-section id."""
    return _latest(master, "det_id15", "mq_id15 IS NULL", "det_name_alt")


def get_latest_cross_sections(master: DataFrame) -> DataFrame:
    """Return the latest master record per cross-section, preferring the lowest detector id."""
    return _latest(master, "mq_id15", "det_id15")


def unmapped(
    keys: DataFrame, source_format: SourceFormat, dimension: DataFrame
) -> DataFrame:
    """Return the rows whose id or name has no exact match in the dimension."""
    dim_keys = dimension.select(
        F.col(DIMENSION_BY_KIND[source_format][1]).alias(source_format.key)
    ).distinct()
    return keys.join(dim_keys, source_format.key, "anti")


def find_missing_master_records(
    names: DataFrame, dim_detector: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return the matching ``get_latest_detectors`` row for each name missing from the dimension."""
    missing_names = unmapped(names.select("det_name_alt"), NEW_DETECTORS, dim_detector)
    matching_records = latest.join(missing_names, "det_name_alt", "semi")
    return DIM_DETECTOR.conform(
        first_per_group(matching_records, ["det_name_alt"], ["det_id15"])
    )


def upsert_master_records(dim_detector: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert master records into the dimension. A null never replaces a stored value."""
    updates = records.fillna({"mq_id15": UNKNOWN_ID})
    return merge(
        dim_detector, updates, DIM_DETECTOR.key, default=MergeRule.NEW_IF_NOT_NULL
    )


def add_missing_cross_sections(
    dim_mq: DataFrame, records: DataFrame, latest: DataFrame
) -> DataFrame:
    """Insert the unknown member and the ``get_latest_cross_sections`` rows the records reference.

    To keep names unique, cross-sections with a null or duplicate name are skipped.
    """
    unknown_member = create_literal_df(
        dim_mq.sparkSession,
        [(UNKNOWN_ID, UNKNOWN_NAME)],
        "mq_id15 bigint, mq_kurzname string",
    )
    dim_with_unknown = insert_missing(dim_mq, unknown_member, DIM_MQ.key)
    candidates = (
        DIM_MQ.conform(latest)
        .filter("mq_kurzname IS NOT NULL")
        .join(records.select("mq_id15").distinct(), "mq_id15", "semi")
        .join(dim_with_unknown, "mq_id15", "anti")
        .join(dim_with_unknown, "mq_kurzname", "anti")
    )
    inserts = first_per_group(candidates, ["mq_kurzname"], ["mq_id15"])
    return union_all([dim_with_unknown, inserts.withColumn("change", F.lit(INSERTED))])


def upsert_old_layout_ids(
    dim_detector: DataFrame, ids: DataFrame, latest: DataFrame
) -> DataFrame:
    """Insert a placeholder for each unknown ``detid_15`` and apply master names to all ``ids``."""
    ids_with_names = ids.selectExpr("detid_15 AS det_id15").join(
        latest.selectExpr("det_id15", "det_name_alt AS master_name"), "det_id15", "left"
    )
    is_new = F.isnull("mq_id15")
    placeholder = F.when(is_new, F.concat_ws("_", F.lit(UNKNOWN_NAME), "det_id15"))
    resolved_name = F.coalesce("master_name", placeholder, "det_name_alt")
    change_type = (
        F.when(is_new, INSERTED)
        .when(resolved_name.eqNullSafe(F.col("det_name_alt")), KEPT)
        .otherwise(RENAMED)
    )
    return (
        dim_detector.join(ids_with_names, "det_id15", "full")
        .withColumns({"det_name_alt": resolved_name, "change": change_type})
        .fillna({"mq_id15": UNKNOWN_ID})
        .select(*DIM_DETECTOR.columns, "change")
    )


def get_detector_locations(dim_detector: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the location and display label of each detector in the dimension."""
    addresses = latest.select("det_id15", "strasse", "richtung", "position")
    return (
        dim_detector.join(addresses, "det_id15", "left")
        .select(*addresses.columns, "spur", "lon_wgs84", "lat_wgs84")
        .withColumn("label", labels.detector_label())
    )
