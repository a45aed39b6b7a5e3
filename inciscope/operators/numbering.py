"""Assign ids and row numbers without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from inciscope.sources.scratch import materialize

_ID_BUCKETS = 1 << 16


def max_id(df: DataFrame, if_empty: int | None = 0) -> Column:
    """Return the maximum ``id``, or ``if_empty`` for an empty table, as a scalar subquery."""
    return df.select(coalesce(F.max("id"), lit(if_empty))).scalar()


def with_serial_ids(df: DataFrame, after: Column | int = 0) -> DataFrame:
    """Add a unique ``id`` greater than ``after`` without a shuffle. Write the result immediately.

    Each task uses its own id range and is committed once, so ids stay unique when tasks are
    retried.
    """
    return df.withColumn("id", monotonically_increasing_id() + after + 1)


def with_deterministic_ids(
    df: DataFrame, keys: Sequence[str], after: Column | int = 0
) -> DataFrame:
    """Add a unique ``id`` greater than ``after`` that depends only on the set of key values.

    A hash alone would collide among billions of keys, so it is only used to choose a bucket.
    Keys are numbered in order within each bucket, and the buckets' ids are interleaved.
    """
    bucket = pmod(xxhash64(*keys), lit(_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return df.withColumn("id", (row_number - 1) * _ID_BUCKETS + bucket + after + 1)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order.

    Rows are range-partitioned, sorted and materialized with their position in the partition, which
    pins the sampled range boundaries. Only the per-partition counts go through a single task.
    """
    # The generated id holds the partition id in its upper bits and the row index in the lower 33.
    indexed = materialize(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    with_partition_id = indexed.withColumn("_range", shiftright("_slot", 33))
    offsets = with_partition_id.groupBy("_range").agg(
        (F.sum(count("*")).over(Window.orderBy("_range")) - count("*")).alias(
            "_before"
        ),
        F.min("_slot").alias("_first"),
    )
    row_number = col("_before") + (col("_slot") - col("_first")) + 1
    return with_partition_id.join(offsets, "_range").select(
        *df.columns, row_number.alias(name)
    )


def iter_chunks(
    df: DataFrame, order_by: Sequence[str], size: int | None
) -> Iterator[DataFrame]:
    """Yield a snapshot of ``df`` in ordered chunks of at most ``size`` rows.

    If ``size`` is None, ``df`` is yielded unchanged. Empty input yields one empty chunk.
    """
    if size is None:
        yield df
        return
    if size < 1:
        raise ValueError("A chunk must hold at least one row")
    numbered = with_global_row_number(df, order_by, "_place")
    total_rows = numbered.count()
    if total_rows > size:
        numbered = materialize(numbered)
    for start in range(0, max(total_rows, 1), size):
        yield numbered.filter(col("_place").between(start + 1, start + size)).drop(
            "_place"
        )
