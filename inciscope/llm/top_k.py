"""Exact top-k inner-product search with norm-sorted scans.

Pruning follows Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems"
(SIGMOD 2017). Items are scanned by descending norm, and a query terminates once the product of the
norms falls below its k-th score. Until then, a partial sum over the top singular vectors plus a
Cauchy-Schwarz bound on the residual prunes most items. The remaining items are scored exactly.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from inciscope.llm.arrays import run_starts
from inciscope.operators.numbering import with_global_row_number
from inciscope.sources.scratch import materialize

# Fraction of the items' total squared norm covered by the partial sums.
_HEAD_ENERGY = 0.8
# Relative tolerance added to the norms in bounds, well above floating-point rounding error.
_SLACK = 1e-9
_SCAN_ROWS = 512
_SCORED_AT_ONCE = 1 << 19


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    block_queries: int = 2048,
    shard_items: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring items per query, breaking ties by the smaller id.

    Both inputs have ``vec_id`` and ``vector``. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``, which is an exact integer if both inputs have integer vectors.

    Items are sorted by norm into shards of ``shard_items``, and each task scans one shard for a
    block of about ``block_queries`` queries. The highest-norm shard is scanned first and sets each
    query's score threshold for the other shards. Items whose norm is too small to reach any
    threshold are never shuffled.

    Rows with a null id or vector are dropped, as are vectors with a null or non-finite component or
    a squared norm that overflows the score type. Vectors with fewer dimensions are zero-padded.
    Duplicate ids keep the greatest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, items)
    )
    number = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = materialize(_prepare_vectors(queries, number))
    ranked_items = with_global_row_number(
        _prepare_vectors(items, number), [desc("length"), "vec_id"], "place"
    )
    shard = ((col("place") - 1) / shard_items).cast("int")
    items = materialize(ranked_items.withColumn("shard", shard).drop("place"))
    dim = queries.union(items.drop("shard")).agg(F.max(size("vector"))).first()[0]
    basis = _top_singular_vectors(items, dim or 1)

    def scan_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_vectors = Vectors(block, basis)
        thresholds = block["floor"].fill_null(-np.inf).to_numpy()[query_vectors.order]
        matches = scan_top_k(
            query_vectors, Vectors(shard, basis), thresholds, k, skip_own_id
        )
        return pa.table(matches, names=["query_id", "vec_id", "score"])

    search = functools.partial(_map_tiles, scan_tile, number, block_queries)
    unbounded_queries = queries.withColumn("floor", lit(None).cast("double"))
    initial_matches = materialize(search(unbounded_queries, items.filter("shard = 0")))
    kth_score = when(count("*") == k, F.min("score")).cast("double")
    thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    bounded_queries = materialize(queries.join(thresholds, "vec_id", "left"))
    required_norm = coalesce(try_divide("floor", "length"), lit(-math.inf))
    is_candidate = (
        col("length") * (1 + _SLACK)
        >= bounded_queries.select(F.min(required_norm)).scalar()
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        initial_matches.union(
            search(bounded_queries, items.filter((col("shard") > 0) & is_candidate))
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _map_tiles(
    scan_tile: Callable[[pa.Table, pa.Table], pa.Table],
    number: str,
    block_queries: int,
    queries: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Apply ``scan_tile`` to every (query block, item shard) pair."""
    ddl = f"query_id bigint, vec_id bigint, score {number}"
    min_shard, max_shard = items.agg(F.min("shard"), F.max("shard")).first()
    if min_shard is None:
        return queries.limit(0).selectExpr(
            "vec_id query_id", "vec_id", f"{number}(0) score"
        )
    num_blocks = queries.count() // block_queries + 1
    shards = explode(sequence(lit(min_shard), lit(max_shard)))
    block = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    # Tiles are small but expensive, so set the partition count to stop AQE coalescing them by size.
    max_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(2 * num_blocks * (max_shard - min_shard + 1), max_partitions)
    grouped_queries, grouped_items = (
        df.repartition(num_partitions, "block", "shard").groupBy("block", "shard")
        for df in (
            queries.withColumn("block", block).withColumn("shard", shards),
            items.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1)))),
        )
    )
    return grouped_queries.cogroup(grouped_items).applyInArrow(scan_tile, ddl)


class Vectors:
    """Vectors sorted by descending norm, with precomputed bounds for pruning.

    Each row of ``bounds`` holds a vector's leading projected components, then its residual norm.
    The inner product of two such rows is an upper bound on that of the original vectors.
    """

    def __init__(self, rows: pa.Table, basis: np.ndarray):
        ids = rows["vec_id"].to_numpy()
        values = _to_matrix(rows["vector"].combine_chunks(), len(basis))
        norms = np.linalg.norm(values, axis=1) * (1 + _SLACK)
        self.order = order = np.lexsort((ids, -norms))
        self.ids = ids[order]
        self.values = values[order]
        self.lengths = norms[order]
        projected = self.values @ basis
        residual_norms = np.sqrt(
            np.maximum(self.lengths**2 - (projected**2).sum(axis=1), 0)
        )
        self.bounds = np.column_stack([projected, residual_norms])


def scan_top_k(
    queries: Vectors, items: Vectors, thresholds: np.ndarray, k: int, skip_own_id: bool
) -> list[np.ndarray]:
    """Return query ids, item ids and scores of each query's top ``k`` at or above its threshold."""
    thresholds = thresholds.copy()
    top_k = [
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0, items.values.dtype),
    ]
    start = 0
    while start < len(items.ids):
        active = np.flatnonzero(queries.lengths * items.lengths[start] >= thresholds)
        if not len(active):
            break
        # Start with small batches, since they set the thresholds used to prune later ones.
        stop = start + min(max(start, k + 1), _SCAN_ROWS)
        bounds = queries.bounds[active] @ items.bounds[start:stop].T
        rows, columns = np.nonzero(bounds >= thresholds[active, None])
        rows, columns = active[rows], columns + start
        scores = _exact_scores(queries.values, rows, items.values, columns)
        ids = items.ids[columns]
        is_candidate = (scores >= thresholds[rows]) & ~(
            skip_own_id & (ids == queries.ids[rows])
        )
        if is_candidate.any():
            candidates = (rows[is_candidate], ids[is_candidate], scores[is_candidate])
            rows, ids, scores = map(np.concatenate, zip(top_k, candidates))
            order = np.lexsort((ids, -scores, rows))
            group_starts = run_starts(rows[order])
            ranks = np.arange(len(order)) - np.repeat(
                group_starts, np.diff(group_starts, append=len(order))
            )
            top_indices = order[ranks < k]
            kth_indices = order[ranks == k - 1]
            top_k = [rows[top_indices], ids[top_indices], scores[top_indices]]
            thresholds[rows[kth_indices]] = scores[kth_indices]
        start = stop
    return [queries.ids[top_k[0]], *top_k[1:]]


def _exact_scores(
    queries: np.ndarray, rows: np.ndarray, items: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    num_chunks = len(rows) * items.shape[1] // _SCORED_AT_ONCE + 1
    pairs = zip(np.array_split(rows, num_chunks), np.array_split(columns, num_chunks))
    return np.concatenate(
        [np.einsum("ij,ij->i", queries[q], items[i]) for q, i in pairs]
    )


def _prepare_vectors(rows: DataFrame, number: str) -> DataFrame:
    vector = col("vector").cast(f"array<{number}>")
    squared_norm = aggregate(
        vector.cast("array<double>"), lit(0.0), lambda total, x: total + x * x
    )
    limit = 2.0**63 * (1 - _SLACK) if number == "bigint" else 1e300
    return (
        rows.filter(col("vec_id").isNotNull() & (squared_norm < limit))
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
        .withColumn("length", sqrt(squared_norm))
    )


def _top_singular_vectors(items: DataFrame, dim: int) -> np.ndarray:
    """Compute the top right singular vectors of all items from their dim x dim Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            values = _to_matrix(batch["vector"], dim).astype(float)
            gram += values.T @ values
        yield pa.record_batch({"cell": np.flatnonzero(gram), "part": gram[gram != 0]})

    partial_sums = items.mapInArrow(compute_partial_gram, "cell bigint, part double")
    cells = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    matrix = np.zeros(dim * dim)
    matrix[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    eigenvectors, eigenvalues, _ = np.linalg.svd(matrix.reshape(dim, dim))
    return eigenvectors[
        :,
        : np.searchsorted(np.cumsum(eigenvalues), _HEAD_ENERGY * eigenvalues.sum()) + 1,
    ]


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix
