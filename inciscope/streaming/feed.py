"""Streaming ingestion and health monitoring for product dumps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from inciscope.functions.expressions import start_of_hour
from inciscope.jobs.ingest import land_lines
from inciscope.operators import feed
from inciscope.operators.numbering import iter_chunks
from inciscope.schema import FEED_HEALTH, LANDED_FILES
from inciscope.session import temporary_setting
from inciscope.sources.dumps import escape_glob, read_lines, stream_files
from inciscope.sources.warehouse import Warehouse
from inciscope.streaming.runner import start

FILES_PER_BATCH = 1000


def stream_ingest(
    warehouse: Warehouse,
    folder: str,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest dump files as they arrive in a folder, committing after each batch.

    Spark batches files by modification time, so the stream is used only for file discovery. Files
    are ingested in name order, ``files_per_batch`` at a time. ``landed_files`` records completed
    batches so that a restart resumes after them. The raw table itself tracks the ingested codes.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        pending_df = batch_df.join(warehouse.read(LANDED_FILES), "path", "left_anti")
        for files in iter_chunks(pending_df, ["file_name", "path"], files_per_batch):
            if paths := [escape_glob(file.path) for file in files.collect()]:
                land_lines(warehouse, read_lines(warehouse.spark, paths, source))
                warehouse.append(LANDED_FILES, files)

    return start(
        warehouse, "ingest", stream_files(warehouse.spark, folder), ingest_batch, every
    )


def stream_feed_health(
    warehouse: Warehouse,
    lines: DataFrame,
    every: str | None = None,
    state_partitions: int = 2,
) -> StreamingQuery:
    """Upsert line counts by validation status into ``feed_health``, per source and hour.

    Files can arrive days late, so there is no watermark. State is one row per source and hour, so a
    few ``state_partitions`` are enough regardless of how many tasks parse the lines.
    """
    counts = (
        feed.validate_lines(lines)
        .groupBy("source", start_of_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("line_count"),
            feed.count_status(feed.BLANK).alias("blank_count"),
            feed.count_status(feed.MALFORMED).alias("error_count"),
            feed.count_status(feed.OFFERED).alias("offered"),
            feed.count_status(feed.NO_CODE, feed.NOT_AN_OBJECT).alias("no_code"),
        )
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        warehouse.upsert(FEED_HEALTH, batch_df)

    with temporary_setting(
        lines.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        return start(
            warehouse, "feed_health", counts, upsert_batch, every, output_mode="update"
        )
