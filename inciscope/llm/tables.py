"""Readers for a snapshot's corpus tables: ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from inciscope.sources import folders

# Minimum split size: Spark creates at most one scan task per this many bytes.
_BYTES_PER_TASK = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use every core."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        folders.size(spark, f"{data_dir}/documents.parquet") < cores * _BYTES_PER_TASK
    )
    return docs.repartition(cores) if is_small else docs


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_good_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of each document labelled as good quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
