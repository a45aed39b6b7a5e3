"""Join strategies for skewed join keys."""

import itertools
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from inciscope.sources import folders
from inciscope.sources.scratch import materialize

TILE_ROWS = 512

# Approximate file size up to which Spark automatically broadcasts a few columns of a table.
BROADCAST_FILE_BYTES = 20 << 20
_MAX_HOT_KEYS = 100_000
_HOT_KEY_SAMPLE_FRACTION = 0.001


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join facts to a dimension so that Spark can split skewed partitions.

    The dimension should have one or a few rows per key. Adaptive query execution (AQE) splits a
    skewed partition only if both sides are shuffled for the join itself and no later step reuses
    that partitioning. This rules out, for example, a dimension that was just grouped by the key.
    Joining on ``greatest(key, key)``, which equals the key but is a different expression to the
    planner, gives the join its own shuffles.
    """
    left, right = (
        side.withColumn("_key", greatest(key, key)) for side in (facts, dimension)
    )
    return left.join(right.drop(key), "_key", how).drop("_key")


def hot_key_lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a `lookup_join` optimized for a table scan dominated by a few hot keys.

    A dimension that is too large to broadcast would force a shuffle of every row. Instead, its
    rows for a bounded number of hot keys are broadcast, and only rows with other keys are
    shuffled. Hot keys are detected by sampling, which affects the join strategy but not the
    result. The dimension must have one row per key and only fixed-width columns.
    """
    spark = dimension.sparkSession
    cumulative_sizes = itertools.accumulate(
        folders.size(spark, unquote(f)) for f in dimension.inputFiles()
    )
    if all(size <= BROADCAST_FILE_BYTES for size in cumulative_sizes):
        return lookup_join(facts, dimension, key, how)
    hot_keys = (
        facts.select(key)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
        .orderBy(desc("count"), key)
        .limit(_MAX_HOT_KEYS)
    )
    hot_dim = broadcast(
        materialize(dimension.join(broadcast(hot_keys), key, "left_semi"))
    )
    cold_joined = lookup_join(
        facts.join(hot_dim, key, "left_anti"), dimension, key, how
    )
    return cold_joined.unionByName(facts.join(hot_dim, key))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, row_id: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted many-to-many inner join that spreads each hot key across many tasks.

    AQE detects skew from input size only, not from join fan-out. The left rows of a hot key are
    therefore hashed by ``row_id`` into salt buckets (tiles) of about ``tile_rows`` rows, and its
    right rows are replicated to each tile. Every match is still produced exactly once.
    """
    hot_keys = materialize(
        left.groupBy(key)
        .agg(ceil(count("*") / tile_rows).alias("_tiles"))
        .filter(col("_tiles") > 1)
    )
    if hot_keys.isEmpty():
        # Force a sort-merge join: Spark underestimates exploded rows and might broadcast a
        # large side.
        return left.hint("merge").join(right, key)
    num_tiles = coalesce("_tiles", lit(1))
    salted_left = lookup_join(left, hot_keys, key, "left").withColumn(
        "_tile", pmod(xxhash64(row_id), num_tiles)
    )
    salted_right = lookup_join(right, hot_keys, key, "left").withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    )
    # An explicit partition count stops AQE from coalescing tiles based on their small input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left, salted_right = (
        side.drop("_tiles").repartition(num_partitions, key, "_tile")
        for side in (salted_left, salted_right)
    )
    return salted_left.hint("merge").join(salted_right, [key, "_tile"]).drop("_tile")
