"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from inciscope.sources import folders

_process_scratch_paths: list[str] = []
_materialized_paths: ContextVar[list[str]] = ContextVar(
    "materialized", default=_process_scratch_paths
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="inciscope-"))
        checkpoint_dir = context.getCheckpointDir()
    return folders.qualify_path(spark, f"{checkpoint_dir}/{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "intermediate")
    df.write.parquet(path)
    _materialized_paths.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it wrote."""
    outer_paths = _materialized_paths.get()
    with temporary_intermediates(spark):
        result = materialize(build_df())
        outer_paths.append(_materialized_paths.get().pop())
    return result


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside the block."""
    token = _materialized_paths.set([])
    try:
        yield
    finally:
        release_intermediates(spark)
        _materialized_paths.reset(token)


def release_intermediates(spark: SparkSession) -> None:
    """Delete the tables that `materialize` wrote in this process. Call after saving all results."""
    paths = _materialized_paths.get()
    while paths:
        fs, hadoop_path = folders.resolve_hadoop_path(spark, paths.pop())
        fs.delete(hadoop_path, True)
