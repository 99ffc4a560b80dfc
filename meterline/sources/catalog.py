"""Catalog entries for external Parquet tables. Operations change only metadata, not data files."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterline.session import WRITE_SETTINGS, settings


def _quote_sql_string(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(path)}"
    )


@dataclass(frozen=True)
class CatalogEntry:
    """An external table, identified by its SQL name."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        """Return whether the table is registered. Raise if it is a view or a managed table."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        # Dropping a managed table would delete its files.
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} exists and does not belong to this warehouse"
            )
        return True

    def has_columns(self, schema: StructType) -> bool:
        """Return whether the table is registered with exactly these column names and types."""
        columns = [(field.name, field.dataType.simpleString()) for field in schema]
        return self.exists() and self.spark.table(self.name).dtypes == columns

    def schema(self) -> StructType | None:
        """Return the table's schema, or None if it is not registered."""
        return self.spark.table(self.name).schema if self.exists() else None

    def point_at(
        self,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        nested: bool = False,
    ) -> None:
        """Set the table's location to `path`, with recursive file lookup if `nested`.

        An unpartitioned table with the same schema is updated atomically, so it stays readable.
        """
        if not partition_by and self.has_columns(schema) and not self._is_partitioned():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(path)}"
            )
            return
        if self.exists():
            self.spark.sql(f"DROP TABLE {self.name}")
        layout_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        if nested:
            layout_clause = "OPTIONS (recursiveFileLookup true)"
        with settings(self.spark, WRITE_SETTINGS):
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()})"
                f" USING parquet {layout_clause} LOCATION {_quote_sql_string(path)}"
            )
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def add_partitions(self, column: str, values: Iterable[object]) -> None:
        """Register the partitions so that their current files are visible to queries."""
        partitions = " ".join(
            f"PARTITION ({column} = {_quote_sql_string(value)})" for value in values
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")

    def _is_partitioned(self) -> bool:
        return any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        )
