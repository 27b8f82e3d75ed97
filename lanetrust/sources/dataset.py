"""Reader for a folder of input tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanetrust.sources.folders import Folder
from lanetrust.tables import QA_HISTORY, READINGS, Table
from lanetrust.tasks import scan

_HOURLY_TABLE_NAMES = {table.name for table in (*READINGS.values(), QA_HISTORY)}


@dataclass(frozen=True)
class Dataset:
    """Input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str
    only: Collection[Table] | None = None
    """Optional allowlist. Other tables in the folder are treated as absent."""

    def has(self, table: Table) -> bool:
        is_allowed = self.only is None or table.name in (
            allowed.name for allowed in self.only
        )
        return is_allowed and Folder(self.spark, self.folder).exists(
            f"{table.name}.parquet"
        )

    def read(self, table: Table) -> DataFrame:
        path = f"{self.folder}/{table.name}.parquet"
        if table.name in _HOURLY_TABLE_NAMES:
            return scan(self.spark, table.schema, path)
        return self.spark.read.schema(table.schema).parquet(path)
