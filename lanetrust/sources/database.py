"""JDBC bulk loads and date-range reads for relational databases."""

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrust.functions import calendar
from lanetrust.months import first_day, shift
from lanetrust.session import is_local_mode, new_scratch_path
from lanetrust.sources.folders import Folder
from lanetrust.tables import Table

URL_SETTING = "spark.lanetrust.database.url"

_DERBY_MAX_VARCHAR_LENGTH = 32672
"""Derby cannot compare CLOB values, so strings use its maximum VARCHAR length instead."""


def _date_range_predicate(column: str, start: date, end: date) -> str:
    return f""""{column}" >= {{d '{start}'}} AND "{column}" < {{d '{end}'}}"""


def _enforce_max_length(column: str, max_bytes: int) -> Column:
    length_error = F.raise_error(
        F.lit(f"{column} has a text of more than {max_bytes} bytes")
    )
    return F.when(F.octet_length(column) > max_bytes, length_error).otherwise(
        F.col(column)
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database with its URL, connection properties and concurrent connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``URL_SETTING``.

        If it is unset, local mode falls back to a new embedded Derby database in the scratch
        folder. Only the owning process can open it, so clusters require an external database.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        db_folder = Folder(spark, new_scratch_path(spark, "database"))
        parsed_uri = urlparse(db_folder.uri)
        if parsed_uri.scheme != "file":
            raise RuntimeError(
                f"set {URL_SETTING}: an embedded database needs a folder on disk"
            )
        db_folder.make()
        path = unquote(parsed_uri.path)
        spark.sparkContext._jvm.System.setProperty(
            "derby.stream.error.file", f"{path}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{path}/readings;create=true")

    def replace_months(
        self, table: Table, df: DataFrame, date_column: str, months: Collection[str]
    ) -> None:
        """Overwrite the given months in a database table, creating the table if needed.

        Executors load a staging table in parallel, then each month is replaced with its
        deduplicated rows in one transaction. Task retries therefore add no duplicates, and readers
        never see a partial month. Oversized strings are not truncated; they fail the load before
        any month is replaced.
        """
        target = f'"{table.name}"'
        staging = f'"load_{uuid.uuid4().hex}"'
        text_type = "TEXT"
        if self.url.startswith("jdbc:derby:"):
            text_type = f"VARCHAR({_DERBY_MAX_VARCHAR_LENGTH})"
            string_cols = (
                name for name, type_ in table.types.items() if type_ == "string"
            )
            df = df.withColumns(
                {
                    name: _enforce_max_length(name, _DERBY_MAX_VARCHAR_LENGTH)
                    for name in string_cols
                }
            )
        sql_types = {
            f'"{name}"': text_type if type_ == "string" else type_.upper()
            for name, type_ in table.types.items()
        }
        with self._transaction() as statement:
            if not self._exists(statement, table.name):
                column_defs = ", ".join(
                    f"{name} {type_}" for name, type_ in sql_types.items()
                )
                statement.execute(f"CREATE TABLE {target} ({column_defs})")

        load_df = table.conform(
            df.filter(calendar.to_month_key(date_column).isin(*months))
        )
        properties = {"batchsize": "10000", **self.properties}
        load_df.limit(0).write.jdbc(self.url, staging, "error", properties)
        try:
            repartitioned_df = load_df.repartition(self.connections, *table.key)
            repartitioned_df.write.jdbc(self.url, staging, "append", properties)
            casts = ", ".join(
                f"CAST({name} AS {type_})" for name, type_ in sql_types.items()
            )
            for month in months:
                predicate = _date_range_predicate(
                    date_column, first_day(month), first_day(shift(month, 1))
                )
                with self._transaction() as statement:
                    statement.execute(f"DELETE FROM {target} WHERE {predicate}")
                    statement.execute(
                        f"INSERT INTO {target} SELECT DISTINCT {casts} FROM {staging} WHERE {predicate}"
                    )
        finally:
            with self._transaction() as statement:
                statement.execute(f"DROP TABLE {staging}")

    def read_dates(
        self, table: Table, date_column: str, start: date, end: date
    ) -> DataFrame:
        """Read rows from ``start`` (inclusive) to ``end`` (exclusive) over parallel connections."""
        n_days = max((end - start).days, 1)
        stride = -(-n_days // self.connections)
        lower_bounds = [start + timedelta(days) for days in range(0, n_days, stride)]
        predicates = [
            _date_range_predicate(date_column, day, min(day + timedelta(stride), end))
            for day in lower_bounds
        ]
        df = self.spark.read.jdbc(
            self.url,
            f'"{table.name}"',
            predicates=predicates,
            properties=dict(self.properties),
        )
        return table.conform(df)

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @staticmethod
    def _exists(statement, table_name: str) -> bool:
        connection = statement.getConnection()
        matches = connection.getMetaData().getTables(
            None, connection.getSchema(), table_name, None
        )
        with closing(matches):
            return matches.next()
