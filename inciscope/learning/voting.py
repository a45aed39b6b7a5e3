"""Aggregate ingredient votes per product without creating a row per product-candidate pair."""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger blocks reduce ballot replication, but a block must fit in a task's memory.
BLOCK_LINKS = 1 << 19
# Approximate number of vote totals that a task holds in memory at a time.
TALLY_CELLS = 1 << 16

_BLOCKS_PER_CORE = 4
_NO_VOTE = np.iinfo(np.int64).min


def predict_by_vote(products: DataFrame, votes: DataFrame) -> DataFrame:
    """Replace each product's ``formula``, a list of ingredient ids, with its ``winner``.

    ``votes`` has an int ``vote`` per ``ingredient_id`` and int ``candidate``. Among the candidates
    that receive a vote, the highest total wins and ties go to the smallest id. The winner is null
    if there are no votes. ``products`` is scanned several times, so it should be materialized.

    Products are hash-partitioned into blocks of up to about `BLOCK_LINKS` links. An ingredient's
    votes are collected into one row (a ballot), which is shuffled once to each block that uses it.
    Each block outputs only the winners.
    """
    num_links = products.agg(F.sum(size("formula"))).first()[0] or 0
    num_cores = products.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(num_links / BLOCK_LINKS), _BLOCKS_PER_CORE * num_cores)
    block_id = pmod(xxhash64("product_id"), lit(num_blocks)).alias("block")
    block_ingredients = (
        products.select(block_id, "formula")
        .repartition("block")
        .select("block", explode("formula").alias("ingredient_id"))
        .distinct()
    )
    ballots = (
        votes.groupBy("ingredient_id")
        .agg(sort_array(collect_list(struct("candidate", "vote"))).alias("ballot"))
        .select("ingredient_id", "ballot.candidate", "ballot.vote")
    )
    schema = products.drop("formula").withColumn("winner", lit(None).cast("int")).schema
    return (
        products.select("*", block_id)
        .groupBy("block")
        .cogroup(
            block_ingredients.hint("merge")
            .join(ballots, "ingredient_id")
            .groupBy("block")
        )
        .applyInArrow(_predict_block, schema)
    )


def _predict_block(products: pa.Table, ballots: pa.Table) -> pa.Table:
    if len(products) and len(ballots):
        winners = _select_top_candidates(products["formula"].combine_chunks(), ballots)
    else:
        winners = pa.nulls(len(products), pa.int32())
    return products.drop_columns(["formula", "block"]).append_column("winner", winners)


def _select_top_candidates(formulas: pa.ListArray, ballots: pa.Table) -> pa.Array:
    votes = pc.list_flatten(ballots["vote"]).to_numpy().astype(np.int64)
    flat_candidates = pc.list_flatten(ballots["candidate"]).to_numpy()
    candidates, column_idx = np.unique(flat_candidates, return_inverse=True)
    lengths = pc.list_value_length(ballots["candidate"]).to_numpy()
    ends = lengths.cumsum()

    matches = pc.index_in(formulas.flatten(), ballots["ingredient_id"].combine_chunks())
    product_idx = pc.list_parent_indices(formulas).filter(matches.is_valid()).to_numpy()
    ballot_idx = matches.drop_null().to_numpy()

    num_candidates, winners = len(candidates), []
    batch_size = max(TALLY_CELLS // num_candidates, 1)
    for start in range(0, len(formulas), batch_size):
        links = slice(*np.searchsorted(product_idx, [start, start + batch_size]))
        sizes = lengths[ballot_idx[links]]
        vote_idx = (ends[ballot_idx[links]] - sizes.cumsum()).repeat(sizes) + np.arange(
            sizes.sum()
        )
        cell_idx = ((product_idx[links] - start) * num_candidates).repeat(
            sizes
        ) + column_idx[vote_idx]
        # Totals can be negative and must still rank above candidates with no votes.
        totals = np.full(
            min(batch_size, len(formulas) - start) * num_candidates, _NO_VOTE
        )
        totals[cell_idx] = 0
        np.add.at(totals, cell_idx, votes[vote_idx])
        totals = totals.reshape(-1, num_candidates)
        winners.append(
            pa.array(
                candidates[totals.argmax(axis=1)], mask=totals.max(axis=1) == _NO_VOTE
            )
        )
    return pa.concat_arrays(winners)
