"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from inciscope.session import temporary_setting
from inciscope.sources.scratch import materialize, materialize_steps

BROADCAST_ROWS = 1_000_000

_HOT_KEY_MIN_ROWS = 2000
_HOT_KEY_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 100_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents for operators that require a unique ``doc_id``.

    Rows with a null id are dropped. Among rows that share an id, the one with the lexicographically
    greatest text is kept. The check for duplicates reads only the id column.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    rows = valid_docs.select(struct("*").alias("row"))
    window = Window.partitionBy("row.doc_id").orderBy(desc("row.text"), to_json("row"))
    return (
        rows.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a table of a few numeric columns for broadcast if it has at most `BROADCAST_ROWS` rows.

    Broadcasting avoids shuffling the texts in a join. Larger tables use a sort-merge join.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df.hint("merge")


def flag_hot_keys(
    corpus: DataFrame, transform: Callable[[DataFrame], DataFrame], key: str
) -> DataFrame:
    """Apply ``transform`` to the corpus and flag hot keys (thousands of rows) as ``crowded``.

    Hot keys are estimated from a sample of the documents, so use the flag only for partitioning.
    """
    counts = (
        transform(corpus.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)).groupBy(key).count()
    )
    hot_keys = materialize(
        counts.filter(col("count") >= _HOT_KEY_MIN_ROWS * _HOT_KEY_SAMPLE_FRACTION)
        .orderBy(desc("count"), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, lit(True).alias("crowded"))
    )
    return (
        transform(corpus)
        .join(broadcast(hot_keys), key, "left")
        .fillna({"crowded": False})
    )


def partition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Partition and sort by ``keys``, salting ``crowded`` rows with ``doc_id`` and ``start``.

    Range partitioning would also handle the skew, but evaluates the input twice to find its bounds.
    """
    salt = when(col("crowded"), xxhash64("doc_id", "start"))
    return df.repartition(*keys, salt).sortWithinPartitions(*keys)


def run_steps(spark: SparkSession, pipeline: Callable[[], DataFrame]) -> DataFrame:
    """Run a pipeline and write its result to shared scratch space, keeping disk usage low.

    Shuffle files are deleted after each job, and intermediate tables when the pipeline finishes.
    """
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize_steps(spark, pipeline)
