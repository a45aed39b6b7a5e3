"""Helpers for running streaming queries that write to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from inciscope.schema import Table
from inciscope.sources import folders
from inciscope.sources.change_log import DELETED_COLUMN, log_ddl
from inciscope.sources.dumps import file_stream
from inciscope.sources.scratch import temporary_intermediates
from inciscope.sources.warehouse import Warehouse


def stream_table(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return file_stream(spark, files_per_batch).schema(table.ddl).parquet(folder)


def stream_changes(warehouse: Warehouse, table: Table) -> DataFrame:
    """Stream a table's inserted and updated rows, plus all rows of each new version.

    Pass each batch through `filter_current_version`.
    """
    folder = f"{warehouse.root}/{table.name}"
    folders.make_folder(warehouse.spark, folder)
    reader = file_stream(warehouse.spark).option("ignoreMissingFiles", True)
    version = regexp_extract("_metadata.file_path", r"v(\d+)/[^/]+$", 1).cast("int")
    return (
        reader.schema(log_ddl(table))
        .parquet(folder)
        .filter(f"{DELETED_COLUMN} IS NOT TRUE")
        .select(*table.columns, version.alias(f"_{table.name}_version"))
    )


def filter_current_version(
    warehouse: Warehouse, table: Table, batch_df: DataFrame
) -> DataFrame:
    """Keep the rows that `stream_changes` read from this table, excluding superseded versions.

    A batch that did not come from `stream_changes` is returned unchanged.
    """
    version_col = f"_{table.name}_version"
    if version_col not in batch_df.columns:
        return batch_df
    return batch_df.filter(col(version_col) >= warehouse.version(table)).drop(
        version_col
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, checkpointed under ``name`` in the warehouse.

    By default it processes all available data and stops. Set ``every`` to a trigger interval,
    such as ``"5 minutes"``, to keep it running.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_intermediates(warehouse.spark):
            write_batch(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .outputMode(output_mode)
        .trigger(**trigger)
        .start()
    )
