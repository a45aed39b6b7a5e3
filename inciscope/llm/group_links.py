"""Connected components over within-group links, without materializing all pairs in a group.

Members are partitioned into tiles of bounded weight. Each task compares only members that are not
yet connected and emits a spanning forest, so a tile never outputs more rows than it has members.

A group that exceeds the tile weight is first hash-partitioned into tiles, with its smallest member
replicated to each as a pivot. This connects a large cluster of near-duplicates in linear time.
Members left outside their group's largest component are then compared block-wise with all other
members, so no link is missed.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from inciscope.llm.arrays import run_starts
from inciscope.operators.components import connected_components
from inciscope.operators.joins import lookup_join
from inciscope.sources.scratch import materialize

# Takes a tile and returns a function that filters candidate row indices to those linked to a row.
LinkerFactory = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_ANY_SIDE = -1
_EDGES_PER_TASK = 500_000


def find_linked_components(
    members: DataFrame, linker_factory: LinkerFactory, tile_weight: int
) -> DataFrame:
    """Return ``doc_id`` and ``root`` (its component's smallest id) for each non-root document.

    ``members`` must be materialized and contain ``group``, ``doc_id``, ``weight`` and any columns
    the linker needs.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / tile_weight).cast("int")

    oversized_groups = materialize(
        members.groupBy("group")
        .agg(
            count_blocks(F.sum("weight")).alias("tiles"), F.min("doc_id").alias("pivot")
        )
        .filter(col("tiles") > 1)
    )
    singletons = members.withColumns({"root": col("doc_id"), "side": lit(_ANY_SIDE)})
    if oversized_groups.isEmpty():
        return _compute_components(
            _build_spanning_forests(
                singletons.withColumn("tile", col("group")), linker_factory
            )
        )

    n_tiles = coalesce("tiles", lit(1))
    tile_indices = when(col("doc_id") == col("pivot"), sequence(lit(0), n_tiles - 1))
    tiled = (
        lookup_join(singletons, oversized_groups, "group", "left")
        .withColumn(
            "number", explode(tile_indices.otherwise(array(_hash_bucket(n_tiles))))
        )
        .select(*singletons.columns, xxhash64("group", "number").alias("tile"))
    )
    components = _compute_components(_build_spanning_forests(tiled, linker_factory))
    labelled = lookup_join(
        lookup_join(members, oversized_groups.select("group"), "group"),
        components,
        "doc_id",
        "left",
    )
    labelled = labelled.withColumn("root", coalesce("root", "doc_id"))
    weight = col("weight")
    unresolved_groups = materialize(
        labelled.groupBy("group", "root")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("group")
        .agg(
            max_by("root", struct(weight, "root")).alias("main"),
            count_blocks(F.max(weight)).alias("inner"),
            count_blocks(F.sum(weight) - F.max(weight)).alias("outer"),
        )
        .filter(col("outer") > 0)
    )
    if unresolved_groups.isEmpty():
        return components
    pair_tiles = _block_pairs(lookup_join(labelled, unresolved_groups, "group")).select(
        *tiled.columns
    )
    return _compute_components(
        _build_spanning_forests(pair_tiles, linker_factory).unionByName(components)
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_buckets).cast("int")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both are in its largest component."""
    inner, outer, block, other = map(col, ("inner", "outer", "block", "other"))
    is_inner = col("root") == col("main")
    n_paired_blocks = when(is_inner, outer).otherwise(outer + inner)
    return (
        members.withColumn(
            "block",
            when(is_inner, outer + _hash_bucket(inner)).otherwise(_hash_bucket(outer)),
        )
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn(
            "tile", xxhash64("group", least(block, other), greatest(block, other))
        )
        .withColumn("side", when(block == other, _ANY_SIDE).otherwise(block))
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, flattening edges per task to save distributed iterations."""
    edges = materialize(edges)
    repartitioned = edges.repartition(edges.count() // _EDGES_PER_TASK + 1)
    star_edges = repartitioned.mapInArrow(_to_star_edges, edges.schema)
    return connected_components(star_edges).withColumnRenamed("node", "doc_id")


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite edges so each document points directly to the smallest id in its local component."""
    endpoints = np.hstack(
        [np.zeros((2, 0), np.int64), *(batch.columns for batch in batches)]
    )
    ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    while np.diff(edge_roots := np.sort(roots[endpoint_indices], axis=0), axis=0).any():
        np.minimum.at(roots, edge_roots[1], edge_roots[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"doc_id": ids, "root": ids[roots]})


def _build_spanning_forests(
    members: DataFrame, linker_factory: LinkerFactory
) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for tile in _tiles(batches)
            for edge in _spanning_edges(tile, linker_factory)
        )
        for edge_batch in itertools.batched(edges, 10_000):
            yield pa.record_batch(list(zip(*edge_batch)), names=["doc_id", "root"])

    tiled = members.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return tiled.mapInArrow(generate_edges, "doc_id bigint, root bigint")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into one batch per tile."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["tile"].to_numpy()
            for start, stop in itertools.pairwise([*run_starts(keys), len(keys)]):
                yield keys[start], batch.slice(start, stop - start)

    for _, tile_runs in itertools.groupby(iter_runs(), key=lambda run: run[0]):
        parts = [part for _, part in tile_runs]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _spanning_edges(
    tile: pa.RecordBatch, linker_factory: LinkerFactory
) -> Iterator[tuple[int, int]]:
    roots = tile["root"].to_numpy().copy()
    sides = tile["side"].to_numpy()
    linker = linker_factory(tile)
    for row in range(len(tile) - 1):
        is_candidate = roots[row + 1 :] != roots[row]
        if not is_candidate.any():
            return
        if sides[row] != _ANY_SIDE:
            is_candidate &= sides[row + 1 :] != sides[row]
        for root in set(
            roots[linker(row, row + 1 + np.flatnonzero(is_candidate))].tolist()
        ):
            roots[roots == root] = roots[row]
            yield root, int(roots[row])
