"""Read-only access to a folder of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from inciscope.schema import Table
from inciscope.sources.scratch import scratch_path
from inciscope.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Snapshot:
    """A folder that stores each table as ``<name>.parquet``, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def branch(self, *tables: Table) -> Warehouse:
        """Create a scratch warehouse seeded with the given tables; all others start empty.

        Jobs can write to it as they would in production; the snapshot is not copied or modified.
        """
        base_paths = {table: self.path(table) for table in tables}
        return Warehouse(self.spark, scratch_path(self.spark, "warehouse"), base_paths)
