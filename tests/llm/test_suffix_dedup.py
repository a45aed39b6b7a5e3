import random

import numpy as np
import pytest

from inciscope.llm import queries
from inciscope.llm.suffix_dedup import find_anchors, remove_repeats
from tests.llm import by_hand
from tests.llm.support import (
    SMALL_BATCH_CONF,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    column,
    corpus,
    generate_text,
    sha256,
)
from tests.support import assert_rows, override_spark_conf


def assert_matches_reference(spark, texts, min_length):
    actual = collect_by_id(remove_repeats(corpus(spark, texts), min_length))
    assert actual.keys() == texts.keys()
    for doc_id, spans in by_hand.find_repeated_spans(texts, min_length).items():
        parts = by_hand.outside(texts[doc_id], spans)
        assert list(map(tuple, actual[doc_id].removed_spans)) == spans
        assert actual[doc_id].kept_bytes == b"".join(parts)
        assert actual[doc_id].text == "".join(
            part.decode(errors="ignore") for part in parts
        )


@pytest.mark.parametrize("gap", [8, 62, 100])
def test_anchors_are_dense_and_depend_only_on_following_bytes(gap):
    data = np.frombuffer(
        (generate_text(1, 60_000) + "a" * 900 + "abc" * 400).encode(), np.uint8
    )
    offsets = find_anchors(data, gap)
    assert np.diff(offsets, prepend=-1).max() <= gap
    assert (find_anchors(data[777:], gap) + 777).tolist() == offsets[
        offsets >= 777
    ].tolist()


def test_repeat_lengths_around_threshold(spark):
    rng = random.Random(5)
    source = generate_text(0, 150)
    texts = {}
    for doc_id in range(120):
        starts = rng.choices(range(len(source)), k=rng.randint(0, 2))
        excerpts = [source[start : start + rng.randint(30, 60)] for start in starts]
        texts[doc_id] = generate_text(doc_id + 1, rng.randint(0, 12)).join(
            ["", *excerpts]
        )
    for length in range(36, 46):
        passage = (
            generate_text(1000 + length, 30).encode()[:length].decode(errors="ignore")
        )
        texts |= {1000 + length: f"<{passage}>", 2000 + length: f"[{passage}]"}
    texts |= {
        -1: "z" * 40,
        -2: "y" * 41,
        -3: "é" + "ab" * 60 + "è",
        -4: "©" + "ab" * 60 + "ê",
    }
    with override_spark_conf(spark, SMALL_BATCH_CONF):
        assert_matches_reference(spark, texts, 40)


def test_periodic_runs_with_varying_length_and_phase(spark):
    rng = random.Random(6)

    def generate_run(pattern):
        return (pattern * 400)[rng.randrange(9) :][
            : rng.choice([rng.randint(20, 60), 300])
        ]

    patterns = [generate_text(seed, 3)[: 1 + seed % 12] for seed in range(150)]
    texts = {
        doc_id: rng.choice(["", "!", generate_text(doc_id, 9)]).join(
            map(generate_run, rng.choices(patterns, k=2))
        )
        for doc_id in range(300)
    }
    assert_matches_reference(spark, texts | {-1: "a" * 300_000, -2: "b" + "a" * 40}, 40)


def test_handles_frequent_passage_long_text_and_document_boundaries(spark):
    passage = generate_text(1, 100)
    split_passage = generate_text(2, 100)
    texts = {
        doc_id: f"{generate_text(doc_id + 10, 9)}{passage}{generate_text(doc_id + 900, 9)}"
        for doc_id in range(600)
    }
    long_text = generate_text(3, 40_000)
    texts |= {
        1000: long_text + long_text[63_000:67_000],
        1001: generate_text(4, 80) + split_passage[:250],
        1002: split_passage[250:] + generate_text(5, 80),
        1003: split_passage,
    }
    with override_spark_conf(
        spark,
        SMALL_BATCH_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "250"},
    ):
        assert_matches_reference(spark, texts, 400)


def test_hot_key_passages_in_varying_contexts(spark):
    rng = random.Random(8)
    passages = [generate_text(seed, 12) for seed in range(3)]
    texts = {
        doc_id: generate_text(doc_id + 10, rng.randint(0, 2)).join(
            rng.choices(passages, k=4)
        )
        for doc_id in range(4000)
    }
    assert_matches_reference(
        spark,
        texts
        | {-1: generate_text(5, 30) + passages[0][3:43], -2: generate_text(6, 30)},
        40,
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    extra_columns = (
        "start",
        "end",
        "rank",
        "segment",
        "count",
        "row",
        "kept_bytes",
        "removed_spans",
    )
    actual = collect_by_id(
        remove_repeats(
            corpus(
                spark, EDGE_CASE_ROWS + [(9, generate_text(1, 200))] * 2, extra_columns
            )
        )
    )
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == EDGE_CASE_DOCUMENTS | {9: generate_text(1, 200)}
    assert all(
        row.removed_spans == [] and row.start == "start" for row in actual.values()
    )
    assert actual[3].kept_bytes == b""


def test_accepts_empty_input_and_rejects_threshold_below_minimum(spark):
    assert remove_repeats(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        remove_repeats(corpus(spark, []), 31)


def test_query_matches_brute_force(spark, sample_dir):
    texts = column(sample_dir, "documents", "doc_id", "text")
    shared_word_counts = {
        doc_id: sum(end - start for start, end in spans)
        for doc_id, spans in by_hand.find_shared_word_spans(texts, 51).items()
    }
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
            shared_word_counts[doc_id],
            shared_word_counts[doc_id] > 0,
        )
        for doc_id, spans in by_hand.find_repeated_spans(texts, 400).items()
        for size, kept_bytes in [
            (
                len(texts[doc_id].encode()),
                b"".join(by_hand.outside(texts[doc_id], spans)),
            )
        ]
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_query_reports_shared_passages_below_removal_threshold(spark, tmp_path):
    over_limit = generate_text(1, 51)
    at_limit = generate_text(2, 50)
    assert len(over_limit.encode()) < 398
    texts = {
        doc_id: f"{generate_text(doc_id + 10, 80)} <{doc_id} {passage} {doc_id}> {generate_text(doc_id + 20, 80)}"
        for doc_id, passage in enumerate(
            [over_limit, over_limit, at_limit, at_limit, generate_text(3, 200)]
        )
    }
    corpus(spark, texts | {9: None}).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, len(text.encode()), 0, 0, sha256(text), 51 * (doc_id < 2), doc_id < 2)
        for doc_id, text in (texts | {9: ""}).items()
    ]
    assert_rows(queries.repeated_passages(spark, str(tmp_path)), expected)
