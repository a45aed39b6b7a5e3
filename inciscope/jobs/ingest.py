"""Ingest dump files into the raw table, keeping the first record for each product code."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp, min_by, struct, zeroifnull

from inciscope.operators import feed
from inciscope.operators.numbering import with_serial_ids
from inciscope.schema import RAW_PRODUCTS
from inciscope.sources.dumps import read_documents, read_lines
from inciscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_FORMATS = ("jsonl", "json")


@dataclass(frozen=True)
class LoadSummary:
    """Counts of records with a product code, inserted records, and malformed lines or documents."""

    offered: int
    inserted: int
    malformed: int


def ingest(
    warehouse: Warehouse,
    path: str,
    source: str | None = None,
    file_format: str = "jsonl",
) -> LoadSummary:
    """Ingest the files at ``path`` as JSON Lines (``jsonl``) or whole documents (``json``).

    ``source`` defaults to each file's directory name. Blank input, malformed input and records
    without a code are skipped; a missing path or an unknown format raises an error.
    """
    if _is_json_lines(file_format):
        return land_lines(warehouse, read_lines(warehouse.spark, path, source))
    return _insert_raw_records(
        warehouse,
        feed.validate_documents(read_documents(warehouse.spark, path, source)),
    )


def find_malformed(
    spark: SparkSession, path: str, file_format: str = "jsonl"
) -> DataFrame:
    """Return input skipped as malformed: the first ten such lines per file, or the documents."""
    if _is_json_lines(file_format):
        return feed.first_errors(read_lines(spark, path))
    report_df = feed.document_report(read_documents(spark, path))
    return report_df.filter("is_malformed").select("file_name", "source")


def diagnose_malformed(
    spark: SparkSession, path: str, source: str | None = None
) -> DataFrame:
    """Return every malformed JSONL line at ``path``, with the error's location and cause."""
    return feed.explain_errors(
        feed.errors_with_line_numbers(read_lines(spark, path, source))
    )


def _is_json_lines(file_format: str) -> bool:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; expected {' or '.join(FILE_FORMATS)}"
        )
    return file_format == "jsonl"


def land_lines(warehouse: Warehouse, lines: DataFrame) -> LoadSummary:
    """Ingest lines verbatim. Requires the columns source, file_name, line_text and position."""
    record_cols = {"raw_json": col("line_text"), "element_no": lit(None).cast("int")}
    return _insert_raw_records(
        warehouse, feed.validate_lines(lines).withColumns(record_cols)
    )


def _insert_raw_records(warehouse: Warehouse, validated_df: DataFrame) -> LoadSummary:
    """Insert the first record for each product code that is not already in the raw table.

    Deduplication and the join against existing codes share one shuffle. Partial aggregation emits
    one record per code per task, so a placeholder code on many lines does not become a hot key.
    """
    record = struct("source", "raw_json", "file_name", "element_no")
    deduped_df = validated_df.groupBy("product_code").agg(
        min_by(record, "position").alias("first"),
        feed.count_status(feed.OFFERED).alias("offered"),
        feed.count_status(feed.MALFORMED).alias("malformed"),
    )
    metrics = Observation()
    with warehouse.with_stored_keys(RAW_PRODUCTS, deduped_df) as (
        deduped_df,
        stored_df,
    ):
        new_records_df = (
            deduped_df.join(
                stored_df.withColumn("is_stored", lit(True)), "product_code", "left"
            )
            # Observe metrics in the write stage so retried tasks are not double-counted.
            .observe(
                metrics,
                *(zeroifnull(F.sum(c)).alias(c) for c in ("offered", "malformed")),
            )
            .filter("product_code IS NOT NULL AND is_stored IS NULL")
            .select("product_code", "first.*", localtimestamp().alias("ingested_at"))
        )
        last_id = warehouse.last_id(RAW_PRODUCTS)
        row_count = warehouse.append(
            RAW_PRODUCTS, with_serial_ids(new_records_df, after=last_id)
        )
    summary = LoadSummary(inserted=row_count, **metrics.get)
    log.info("Landed %d of %d records offered", summary.inserted, summary.offered)
    if summary.malformed:
        log.warning("Skipped %d malformed lines or documents", summary.malformed)
    return summary
