"""Pipeline test harness with a landing directory and a warehouse for two synthetic detectors."""

from pathlib import Path

from pyspark.sql import SparkSession

from lanetrust import tables
from lanetrust.layouts import NEW_DETECTORS, OLD_DETECTORS
from lanetrust.operators.anomaly import AnomalyModel
from lanetrust.operators.guardrail import GuardrailThresholds
from lanetrust.settings import Settings
from lanetrust.sources.dataset import Dataset
from lanetrust.sources.landing import write_deliveries
from lanetrust.sources.streams import create_file
from lanetrust.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted
from tests.support.rows import write_table
from tests.support.source_files import (
    NEW_HEADER,
    OLD_HEADER,
    archive,
    make_deliveries_df,
    make_delivery,
    gzip_text,
)

TINY_NETWORK_SETTINGS = Settings(
    thresholds=GuardrailThresholds(min_names=1, min_rows=3),
    anomaly=AnomalyModel(min_rows=3),
)


def make_new_layout_file(
    delivery_id: int, month: str, flow: int = 1, hours: int = 3, name: str = "A"
) -> dict:
    """Build an archive delivery with one detector's readings for the first hours of a month."""
    day = f"{month.replace('_', '-')}-01"
    csv_text = "\n".join(
        [NEW_HEADER, *(f"{day};{hour};{flow};1;1;1;1;1" for hour in range(hours))]
    )
    return make_delivery(
        delivery_id,
        f"{name}.tgz",
        month,
        NEW_DETECTORS,
        archive({f"{name}.csv": csv_text}),
    )


def make_old_layout_file(delivery_id: int, month: str, detector_id: int = 1) -> dict:
    csv_text = (
        f"{OLD_HEADER}\n{detector_id};{month.replace('_', '-')}-01;5;1;1;1;1;1;1;1"
    )
    return make_delivery(
        delivery_id, f"{detector_id}.csv.gz", month, OLD_DETECTORS, gzip_text(csv_text)
    )


def truncate_file(delivery: dict) -> dict:
    return delivery | {"content": delivery["content"][:20]}


class PipelineHarness:
    """Test environment with detector ``A`` in the dimension table and ``B`` only in master data."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        known_detector = {
            "det_id15": 1,
            "mq_id15": 1,
            "det_name_alt": "A",
            "mq_kurzname": "M",
        }
        master_only_detector = {
            "det_id15": 2,
            "mq_id15": 2,
            "det_name_alt": "B",
            "mq_kurzname": "N",
        }
        self.inputs = base_dir / "inputs"
        write_table(self.inputs, tables.DIM_DETECTOR, [known_detector])
        write_table(self.inputs, tables.DIM_MQ, [known_detector])
        write_table(
            self.inputs, tables.DETECTOR_MASTER, [known_detector, master_only_detector]
        )
        self.spark = spark
        self.landing = str(base_dir / "landing")
        initial_dataset = Dataset(spark, str(self.inputs))
        self.warehouse = Warehouse(spark, str(base_dir / "warehouse"), initial_dataset)

    @property
    def folders(self) -> tuple[str, Warehouse]:
        return self.landing, self.warehouse

    def deliver(self, *deliveries: dict) -> None:
        write_deliveries(make_deliveries_df(self.spark, *deliveries), self.landing)

    def drop_in(self, delivery: dict) -> None:
        """Write a file to the landing directory under its original name, without a receipt."""
        format_name = f"{delivery['dataset_version']}_{delivery['source_type']}"
        target_dir = Path(self.landing, delivery["month_key"], format_name)
        with create_file(
            str(target_dir / delivery["source_url"].rpartition("/")[2])
        ) as stream:
            stream.write(delivery["content"])

    def stored(self, table: tables.Table, *columns: str) -> list[tuple]:
        return collect_sorted(self.warehouse.read(table), *columns)

    def counts(self, table: tables.Table, *columns: str) -> list[tuple]:
        counts_df = self.warehouse.read(table).groupBy(*columns).count()
        return collect_sorted(counts_df, *counts_df.columns)
