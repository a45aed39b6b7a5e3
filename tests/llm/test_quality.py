import math
import random
import shutil
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from inciscope.llm import queries
from inciscope.llm.quality_classifier import classify_quality, fit_quality_model
from inciscope.llm.quality_rules import apply_quality_rules
from inciscope.llm.text_statistics import compute_text_statistics
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    column,
    corpus,
    generate_text,
    words,
)
from tests.support import assert_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic corruptions that turn a list of words into low-quality text.
JUNK_GENERATORS = (
    lambda clean_words: " | ".join(clean_words),
    lambda clean_words: "!! ".join(clean_words).upper(),
    lambda clean_words: " ".join(f"{word} {word}" for word in clean_words),
)


def make_mixed_corpus(n_clean, n_low_quality):
    """Generate clean texts with IDs starting at 0 and low-quality texts with negative IDs."""
    clean_texts = {
        doc_id: generate_text(doc_id, 60 + doc_id % 90) for doc_id in range(n_clean)
    }
    return clean_texts | {
        -i: JUNK_GENERATORS[i % 3](words(10_000 + i, 80))
        for i in range(1, n_low_quality + 1)
    }


def test_base_metrics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(8)
    parts = [
        "a b ",
        "a",
        "A",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x0c",
        "\x1c",
        " ",
        "\x00",
        "é😀",
    ]
    parts += ["#<", "|", "abcdefgh", "abcdefghi ", "one two three four five "]
    texts = {
        doc_id: "".join(rng.choices(parts, k=rng.randint(0, 40)))
        for doc_id in range(1500)
    }
    texts |= {
        -1: generate_text(1, 200_000) + " " + generate_text(1, 50),
        -2: "x" * 600_000,
    }
    texts |= {-3: "a " * 5, -4: "a " * 6}
    repeated_phrase = "one two three four five "
    texts |= {
        -5: repeated_phrase * 2 + generate_text(2, 40),
        -6: repeated_phrase * 2 + generate_text(2, 39),
    }
    result_df = apply_quality_rules(corpus(spark, texts), corpus(spark, []))
    metrics_by_id = {
        doc_id: by_hand.compute_base_metrics(text) for doc_id, text in texts.items()
    }
    assert (metrics_by_id[-5][-1], metrics_by_id[-6][-1]) == (False, True)
    expected = [
        (doc_id, *metrics, 0.0, not metrics[-1])
        for doc_id, metrics in metrics_by_id.items()
    ]
    assert_rows(
        result_df.select("doc_id", *BASE_METRIC_COLUMNS, "log_ratio", "kept"), expected
    )


def test_log_ratio_matches_unhashed_ngram_counts(spark):
    def extract_ngrams(text):
        return [*text.split(), *zip(text.split(), text.split()[1:])]

    texts = {1: "a b a b c", 2: "x x x y", 3: "c", 4: "a x"}
    trusted_texts = {7: "a b c a", 8: "b c"}
    raw_counts, trusted_counts = (
        Counter(sum(map(extract_ngrams, dataset.values()), []))
        for dataset in (texts, trusted_texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] + 1) / ((raw_counts[ngram] - 1) * scale + 1)
        )
        for ngram in raw_counts
    }
    expected = [
        (doc_id, sum(map(log_ratios.get, extract_ngrams(t))) / len(extract_ngrams(t)))
        for doc_id, t in texts.items()
    ]
    result_df = apply_quality_rules(corpus(spark, texts), corpus(spark, trusted_texts))
    assert_rows(result_df.select("doc_id", "log_ratio"), expected)


def test_log_ratio_rejects_low_quality_texts_that_pass_base_checks(spark):
    texts = {
        doc_id: text
        for doc_id, text in make_mixed_corpus(900, 300).items()
        if doc_id >= 0 or -doc_id % 3 < 2
    }
    docs_df = corpus(spark, texts)
    for doc_id, row in collect_by_id(
        apply_quality_rules(docs_df, docs_df.filter("doc_id >= 500"))
    ).items():
        assert not row.base_failed and row.kept == (doc_id >= 0)


def test_rules_handle_edge_case_rows_column_collisions_and_empty_input(spark):
    docs_df = corpus(spark, EDGE_CASE_ROWS, ("n_words", "kept", "log_ratio", "bucket"))
    expected = [
        (doc_id, *by_hand.compute_base_metrics(text), False)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        apply_quality_rules(docs_df, docs_df).select(
            "doc_id", *BASE_METRIC_COLUMNS, "kept"
        ),
        expected,
    )
    assert apply_quality_rules(corpus(spark, []), docs_df).isEmpty()


def test_rules_query_matches_reference_metrics_and_labels(spark, sample_dir):
    rows_by_id = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    for doc_id, text in column(sample_dir, "documents", "doc_id", "text").items():
        assert tuple(
            rows_by_id[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == by_hand.compute_base_metrics(text)
    labels = column(sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        rows_by_id[doc_id].kept == label
        for doc_id, label in labels.items()
        if not rows_by_id[doc_id].base_failed
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)


@pytest.mark.parametrize("bad", [0, 150, 1200])
def test_model_estimates_prior_and_rejects_low_quality_texts_without_negative_labels(
    spark, bad
):
    stats_df = compute_text_statistics(corpus(spark, make_mixed_corpus(800, bad)))
    model = fit_quality_model(stats_df, spark.range(200).toDF("doc_id"))
    assert model.prior == pytest.approx(800 / (800 + bad), abs=0.03)
    assert all(
        row.accepted == (row.doc_id >= 0) for row in model.score(stats_df).collect()
    )


def test_classifier_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = EDGE_CASE_ROWS + [(9, generate_text(1, 200_000))]
    docs_df = corpus(spark, rows, ("score", "accepted", "cell", "trusted", "n_words"))
    positives_df = corpus(spark, [(9, ""), (9, ""), (None, ""), (77, "")])
    scored_rows = classify_quality(docs_df, positives_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert all(0 <= score <= 1 for score in scores.values()) and scores[3] == scores[4]
    assert {
        row.score for row in classify_quality(docs_df, corpus(spark, [])).collect()
    } == {0.5}
    assert classify_quality(corpus(spark, []), positives_df).isEmpty()


def test_classifier_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = column(sample_dir, "labels", "doc_id", "quality")
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows_by_id = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert {doc_id for doc_id in labels if rows_by_id[doc_id].held_out} == held_out_ids
    assert sum(
        rows_by_id[doc_id].predicted == labels[doc_id] for doc_id in held_out_ids
    ) > 0.97 * len(held_out_ids)
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())

    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
    ]
    flipped_table = pa.table({"doc_id": list(labels), "quality": flipped_labels})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == rows_by_id
