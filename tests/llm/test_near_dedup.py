import random

import numpy as np
import pyarrow as pa
import pytest

from inciscope.llm import queries
from inciscope.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from inciscope.llm.sketches import SimilarityConfig
from tests.llm import by_hand
from tests.llm.support import (
    SMALL_BATCH_CONF,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    column,
    corpus,
    generate_text,
    words,
)
from tests.support import assert_rows, override_spark_conf


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}x{number}" for number in range(start, stop))


@pytest.mark.parametrize("shift, accepted", [(0, [1000]), (10, [1000]), (30, range(5))])
def test_sketches_accept_pairs_at_threshold_and_reject_low_similarity_pairs(
    shift, accepted
):
    config = SimilarityConfig(shingle_words=1)
    texts = [
        make_numbered_words(pair_id, start, start + 90)
        for pair_id in range(1000)
        for start in (0, shift)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    signatures = pa.Table.from_batches(config.sign([batch])).to_pydict()
    sketches = np.frombuffer(b"".join(signatures["sketch"]), np.uint8).reshape(
        1000, 2, -1
    )
    hamming_distances = np.bitwise_count(sketches[:, 0] ^ sketches[:, 1]).sum(axis=1)
    bands = np.array(signatures["bands"])
    has_band_match = (bands[0::2] == bands[1::2]).any(axis=1)
    assert sum(has_band_match & (hamming_distances <= config.max_odd_bits)) in accepted


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    texts = {
        doc_id: make_numbered_words("chain", 10 * doc_id, 10 * doc_id + 94)
        for doc_id in range(12)
    }
    texts |= {
        20: make_numbered_words("in", 0, 84),
        21: make_numbered_words("in", 0, 104),
    }
    texts |= {
        22: make_numbered_words("out", 0, 84),
        23: make_numbered_words("out", 0, 105),
    }
    texts |= {
        30: "Short TEXT",
        31: " short\ttext\n",
        32: "text short",
        33: "É",
        34: "é",
        35: " ",
    }
    texts |= {
        36: " ",
        40: generate_text(1, 150_000),
        41: generate_text(1, 140_000),
        42: "a " * 9,
        43: "a " * 5,
    }
    expected = by_hand.cluster_near_duplicates(texts, 5)
    assert {doc_id for doc_id, *_, is_kept in expected if not is_kept} == {
        *range(1, 12),
        21,
        31,
        41,
        43,
    }
    assert_rows(find_near_duplicates(corpus(spark, texts)), expected)


def test_finds_all_duplicates_when_buckets_exceed_tile_size(spark, monkeypatch):
    rng, base_words = random.Random(4), words(1, 150)

    def make_variant(n_edits):
        replacements = {
            pos: f"e{rng.randrange(3)}" for pos in rng.sample(range(0, 150, 5), n_edits)
        }
        return " ".join(
            replacements.get(pos, word) for pos, word in enumerate(base_words)
        )

    texts = {doc_id: make_variant(rng.randint(1, 5)) for doc_id in range(1, 160)} | {
        0: make_variant(6)
    }
    texts |= {doc_id: "the very same text again" for doc_id in range(200, 400)}
    expected = by_hand.cluster_near_duplicates(texts, 5)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    monkeypatch.setattr("inciscope.llm.corpus.BROADCAST_ROWS", 0)
    with override_spark_conf(spark, SMALL_BATCH_CONF):
        assert_rows(find_near_duplicates(corpus(spark, texts), tile_rows=16), expected)


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    extra_columns = ("kept", "root", "group", "sketch", "weight", "count", "place")
    deduplicated_df = drop_near_duplicates(
        corpus(spark, EDGE_CASE_ROWS + [(9, "Same row"), (10, None)], extra_columns)
    )
    assert_rows(
        deduplicated_df,
        [(*row, *extra_columns) for row in (EDGE_CASE_DOCUMENTS | {10: None}).items()],
    )
    assert find_near_duplicates(corpus(spark, [])).isEmpty()


def test_near_duplicates_query_matches_reference(spark, sample_dir):
    expected = by_hand.cluster_near_duplicates(
        column(sample_dir, "documents", "doc_id", "text"), 4
    )
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)
