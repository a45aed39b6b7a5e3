"""Readers for product dumps: JSON Lines files and whole JSON documents, plain or gzipped.

A path may be a file, a folder or a glob. Unless the caller specifies a source for all files, each
file's source comes from its parent folder, named ``<name>`` or ``source=<name>``. As with Spark
partition folders, names may contain ``%XX`` escapes, and names starting with ``_`` or ``.`` are
skipped as incomplete. Passing such a file directly raises an error.

Every reader adds a ``position`` column that sorts rows into load order: by file name, then by
position within the file.
"""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substring_index,
    try_url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from inciscope.functions.expressions import named_struct
from inciscope.operators.rows import repartition_small_scan
from inciscope.sources import folders

# Gzip is not splittable. Lines of files above this size are repartitioned to parse in parallel.
LARGE_GZIP_BYTES = 32 << 20


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    source: str | None = None,
    large_gzip_bytes: int = LARGE_GZIP_BYTES,
) -> DataFrame:
    """Read one row per line, including blank lines: source, file_name, line_text and position."""
    lines = _with_line_positions(_describe(_read_text(spark, path), source))
    num_partitions = lines.rdd.getNumPartitions()
    if num_partitions > spark.sparkContext.defaultParallelism:
        is_large_gzip = col("file_name").endswith(".gz") & (
            col("length") > large_gzip_bytes
        )
        total_bytes = (
            list_files(spark, path)
            .filter(is_large_gzip)
            .agg(F.sum("length"))
            .first()[0]
        )
        if total_bytes:
            return lines.repartition(
                num_partitions + total_bytes // LARGE_GZIP_BYTES, "position"
            )
    return repartition_small_scan(lines)


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """List the file_name, path and length of every non-empty file without opening it."""
    return _select_file_metadata(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `list_files` metadata of files as they arrive in a folder."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _select_file_metadata(file_stream(spark).load(folder, "binaryFile", schema))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader that lifts Spark's one-week cutoff for late files."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Add the ``position`` column. Must be applied directly to a scan, before any shuffle.

    A task reads each file block sequentially, so its row counter preserves the order within
    the block and is reproducible on task retry.
    """
    position = named_struct(
        file_name=col("file_name"),
        file_id=col("file_id"),
        block_start=col("block_start"),
        counter=monotonically_increasing_id(),
    )
    return lines.select(
        "source",
        "file_name",
        col("value").alias("line_text"),
        position.alias("position"),
    )


def read_documents(
    spark: SparkSession, path: str, source: str | None = None
) -> DataFrame:
    """Read one row per non-empty file: source, file_name, body and position."""
    files = _describe(_read_text(spark, path, wholetext=True), source)
    position = struct("file_name", "file_id")
    return files.select(
        "source", "file_name", col("value").alias("body"), position.alias("position")
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    file_name = _unescape(col("_metadata.file_name")).alias("file_name")
    return files.select(file_name, "path", "length")


def _read_text(
    spark: SparkSession, path: str | list[str], wholetext: bool = False
) -> DataFrame:
    is_hidden = isinstance(path, str) and path.rpartition("/")[2].startswith(("_", "."))
    if is_hidden and folders.exists(spark, path) and folders.is_file(spark, path):
        raise ValueError(
            f"Spark skips files whose names start with _ or a dot; rename {path}"
        )
    try:
        return spark.read.text(path, wholetext=wholetext, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No dump files at {path}") from error
        raise


def _describe(df: DataFrame, source: str | None) -> DataFrame:
    path = col("_metadata.file_path")
    folder = substring_index(substring_index(path, "/", -2), "/", 1)
    source_name = (
        _unescape(regexp_replace(folder, "^source=", "")) if source is None else source
    )
    return df.select(
        lit(source_name).alias("source"),
        _unescape(col("_metadata.file_name")).alias("file_name"),
        xxhash64(path).alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def _unescape(name: Column) -> Column:
    """URL-decode twice: first the URI that Spark reports, then any escapes in the name itself."""

    def decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    return when(name.contains("%"), decode(decode(name))).otherwise(name)
