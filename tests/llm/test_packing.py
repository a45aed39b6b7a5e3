import itertools
import random

import pytest

from inciscope.llm import queries
from inciscope.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_sequences,
    training_costs,
)
from tests.llm import by_hand
from tests.llm.support import column
from tests.support import assert_rows


def sizes(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, n_tokens bigint")


def assert_packed(rows, lengths, costs):
    """Assert that each token is placed once and each sequence uses the smallest capacity that fits.

    Return the fraction of total capacity used.
    """
    capacities = []
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    for _, pieces in itertools.groupby(sorted_rows, key=lambda row: row.sequence_id):
        pieces = list(pieces)
        *offsets, total_tokens = itertools.accumulate(
            (piece.n_tokens for piece in pieces), initial=0
        )
        capacities.append(min(size for size in costs if size >= total_tokens))
        assert [(p.offset, p.capacity) for p in pieces] == [
            (offset, capacities[-1]) for offset in offsets
        ]
    max_capacity = max(costs)
    assert sorted(
        (row.doc_id, row.piece, row.token_start, row.n_tokens) for row in rows
    ) == [
        (doc_id, piece, start, min(length - start, max_capacity))
        for doc_id, length in sorted(lengths.items())
        for piece, start in enumerate(range(0, length, max_capacity))
    ]
    return sum(lengths.values()) / sum(capacities)


def test_best_fit_fills_tightest_bin_and_downsizes_bins():
    bins, capacities, offsets = best_fit([12, 9, 9, 2, 9], {10: 11, 20: 20})
    assert (bins, capacities, offsets) == (
        [0, 1, 1, 1, 2],
        [20, 20, 20, 20, 10],
        [0, 0, 9, 18, 0],
    )


def test_new_bin_capacity_minimizes_cost_per_token():
    assert best_fit([6, 6, 6], {8: 8, 20: 30})[:2] == [[0, 1, 2], [8, 8, 8]]
    assert best_fit([6, 6, 6], {8: 10, 20: 20})[:2] == [[0, 0, 0], [20, 20, 20]]
    assert best_fit([9, 6], {8: 8, 20: 30})[:2] == [[0, 0], [20, 20]]


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    rng, costs = random.Random(3), training_costs()
    lengths = {doc_id: int(rng.lognormvariate(6, 1.2)) + 1 for doc_id in range(3000)}
    lengths |= {doc_id: 300 for doc_id in range(3000, 4500)} | {
        -1: 8192,
        -2: 8193,
        -3: 5_000_000,
    }
    lengths_df = sizes(spark, lengths.items())
    rows = pack_sequences(lengths_df, shard_pieces=1000).collect()
    assert assert_packed(rows, lengths, costs) > 0.99
    assert_rows(pack_sequences(lengths_df.repartition(7), shard_pieces=1000), rows)


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    lengths_df = sizes(
        spark, [(1, 3), (1, 3), (2, 1), (2, 3), (None, 4), (3, None), (4, 0), (5, -2)]
    )
    packed_df = pack_sequences(
        lengths_df.selectExpr("*", "0 piece", "0 shard", "0 total"), {4: 5, 8: 8}
    )
    unassigned_rows = [(doc_id, 0, 0, 0, None, None, None) for doc_id in (3, 4, 5)]
    assert_rows(
        packed_df, [(1, 0, 0, 3, 0, 8, 0), (2, 0, 0, 3, 0, 8, 3), *unassigned_rows]
    )
    assert pack_sequences(sizes(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        pack_sequences(lengths_df, {})


def test_sequences_are_assembled_with_padding(spark):
    encoded_df = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7]), (3, [])],
        "doc_id bigint, token_ids array<int>",
    )
    placements_df = pack_sequences(
        encoded_df.selectExpr("doc_id", "size(token_ids) n_tokens"), {4: 4}
    )
    expected = [(0, 4, [1], [0], [1, 2, 3, 4]), (1, 4, [2, 1], [0, 2], [6, 7, 5, 0])]
    assert_rows(assemble_sequences(placements_df, encoded_df, pad_id=0), expected)


def test_packing_query_places_every_token(spark, sample_dir):
    texts = column(sample_dir, "documents", "doc_id", "text")
    lengths = {
        doc_id: len(by_hand.build_reference_encoding().encode_ordinary(text))
        for doc_id, text in texts.items()
    }
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert assert_packed(rows, lengths, training_costs()) > 0.99
