"""DataFrame helpers for expression evaluation, partitioning, caching and row generation."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode_outer, inline

from inciscope.functions.expressions import named_struct
from inciscope.session import temporary_setting

_CACHE_PARTITIONING_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def with_column_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    With ``withColumn``, predicate pushdown would move a filter on the column below the projection
    and evaluate it twice. A generator blocks that pushdown.
    """
    return rows.select("*", explode_outer(array(expression)).alias(name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan evenly before expensive per-row work.

    With no more partitions than cores, the largest partition determines the runtime and the data
    is cheap to shuffle. Larger scans are balanced by task scheduling and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    # By default a cache keeps every shuffle partition, so a small result would write many tiny files.
    with temporary_setting(rows.sparkSession, _CACHE_PARTITIONING_CONF, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return an expression that explodes each row into one row per record of columns or literals."""
    return inline(array(*(named_struct(**record) for record in records)))


def constant_rows(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame of literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def row_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return rows.select(count("*")).scalar()
