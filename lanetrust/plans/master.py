"""Load the network operator's detector list snapshots into the master data staging table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrust.layouts import OLD, Field
from lanetrust.operators import staging
from lanetrust.operators.manifest import FAILED
from lanetrust.plans.runs import Run, ingestion_run
from lanetrust.session import intermediates, materialize
from lanetrust.settings import Settings
from lanetrust.sources.folders import Folder
from lanetrust.sources.landing import list_files_distributed
from lanetrust.sources.unpack import UnpackOptions, unpack
from lanetrust.sources.warehouse import Warehouse
from lanetrust.tables import DETECTOR_MASTER, STAGED_SNAPSHOTS

_FIELDS = [Field(name, type_, (name,)) for name, type_ in DETECTOR_MASTER.types.items()]


def _read_snapshot_blocks(folder: Folder, settings: Settings) -> DataFrame:
    """Read each snapshot file as a single text source, with its file name as ``source_url``."""
    if not folder.exists():
        raise FileNotFoundError(f"there is no snapshot folder at {folder.path}")
    files = list_files_distributed(folder.spark, [folder.address]).selectExpr(
        "*",
        "substring_index(path, '/', -1) AS source_url",
        "CAST(NULL AS STRING) AS month_key",
        f"'{OLD}' AS dataset_version",
        "'master' AS source_type",
    )
    file_format = settings.snapshot_format
    formats = {"*.gz": replace(file_format, compressed=True), "*": file_format}
    return unpack(materialize(files), UnpackOptions(formats))


@intermediates()
def stage_snapshots(
    folder: str,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    triggered_by: str = "manual",
) -> Run:
    """Stage one typed row per record in the folder's files, including duplicates.

    Columns are matched by header name. Strings are trimmed, and blank, missing or malformed values
    become null. ``ingested_at`` defaults to the run's start time.

    Loading is idempotent: a file's rows replace those previously loaded under the same file name.
    Snapshots no longer in the folder are retained. A file that is unreadable or has no ``det_id15``
    column is skipped; the other files are still loaded, and the run is marked as failed.
    """
    with ingestion_run(warehouse, triggered_by, job="snapshots") as run:
        blocks = _read_snapshot_blocks(Folder(warehouse.spark, folder), settings)
        validation_df = materialize(
            staging.source_problems(blocks, _FIELDS, "det_id15")
        )
        valid_files = validation_df.filter("problem IS NULL")
        records = staging.typed_records(
            blocks.join(valid_files, "source_url"), _FIELDS, settings.zone
        )
        audit_columns = {
            "snapshot_file": F.col("source_url"),
            "ingested_at": F.coalesce("ingested_at", F.lit(run.started_at)),
        }
        loaded_files = valid_files.select(F.col("source_url").alias("snapshot_file"))
        retained_df = warehouse.read(STAGED_SNAPSHOTS).join(
            loaded_files, "snapshot_file", "anti"
        )
        incoming_df = STAGED_SNAPSHOTS.conform(records.withColumns(audit_columns))
        warehouse.replace(STAGED_SNAPSHOTS, incoming_df.unionByName(retained_df))
        if error := validation_df.selectExpr(
            "min(concat(source_url, ': ', problem))"
        ).first()[0]:
            run.end(FAILED, error)
    return run
