import random

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from inciscope.llm.corpus import partition_and_sort, flag_hot_keys
from inciscope.llm.shared_passages import find_shared_passages
from tests.llm import by_hand
from tests.llm.support import (
    SMALL_BATCH_CONF,
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    words,
)
from tests.support import assert_rows, override_spark_conf


def assert_matches_reference(spark, texts, length):
    spans_by_id = by_hand.find_shared_word_spans(texts, length)
    expected = [
        (doc_id, *span) for doc_id, spans in spans_by_id.items() for span in spans
    ]
    assert expected and not all(spans_by_id.values())
    assert_rows(find_shared_passages(corpus(spark, texts), length), expected)


@pytest.mark.parametrize("layout", [{}, SMALL_BATCH_CONF], ids=["whole", "fragmented"])
@pytest.mark.parametrize("length", [8, 51])
def test_passages_near_length_threshold_match_reference(spark, length, layout):
    rng = random.Random(7)
    source_words = words(0, 6 * length)
    texts = {}
    for doc_id in range(-20, 130):
        starts = rng.choices(range(len(source_words)), k=rng.randint(0, 3))
        passages = [
            source_words[start : start + length + rng.randint(-3, 5)]
            for start in starts
        ]
        doc_words = [
            word
            for passage in passages
            for word in words(doc_id + 50, rng.randint(0, 9)) + passage
        ]
        texts[doc_id] = rng.choice([" ", "\n", " \t "]).join(doc_words)
    with override_spark_conf(spark, layout):
        assert_matches_reference(spark, texts, length)


def test_handles_frequent_passages_repetitive_texts_and_document_boundaries(spark):
    passage = generate_text(1, 60)
    split_passage = words(2, 60)
    long_doc_words = words(3, 60_000)
    texts = {
        doc_id: f"{generate_text(doc_id + 10, 9)} {passage} {generate_text(doc_id + 900, 9)}"
        for doc_id in range(600)
    }
    texts |= {
        1000: " ".join(long_doc_words),
        1001: " ".join(long_doc_words[50_000:50_051]),
        1002: " ".join(words(4, 80) + split_passage[:30]),
        1003: " ".join(split_passage[30:] + words(5, 80)),
        1004: " ".join(split_passage),
        1005: " ".join(words(6, 70) * 30),
        1006: "la " * 20_000,
        1007: "la " * 51,
        1008: "la " * 50,
        1009: "lu " * 20_000,
    }
    with override_spark_conf(spark, SMALL_BATCH_CONF):
        assert_matches_reference(spark, texts, 51)


def test_hot_key_passages_with_varying_context_match_reference(spark):
    frequent_passage = generate_text(1, 45)
    texts = {
        doc_id: f"{generate_text(doc_id % 3000, 8)} {frequent_passage} {generate_text(doc_id + 9000, 8)}"
        for doc_id in range(5000)
    }
    assert_matches_reference(spark, texts, 51)


def test_only_hot_keys_are_split_across_partitions(spark):
    def add_skewed_key(df):
        return df.selectExpr(
            "*", "0 AS start", "IF(doc_id < 8000, -1, doc_id % 50) AS key"
        )

    flagged_df = flag_hot_keys(spark.range(9000).toDF("doc_id"), add_skewed_key, "key")
    with override_spark_conf(spark, SMALL_BATCH_CONF):
        partitioned_df = partition_and_sort(flagged_df, "key").withColumn(
            "task", spark_partition_id()
        )
        key_stats_df = partitioned_df.groupBy("key").agg(
            count("*"), count_distinct("task") > 1
        )
        assert_rows(
            key_stats_df, [(-1, 8000, True), *((key, 20, False) for key in range(50))]
        )


def test_handles_edge_case_rows_and_column_collisions(spark):
    duplicate_text = generate_text(1, 60)
    shared_text = generate_text(2, 55)
    rows = EDGE_CASE_ROWS + [
        (7, duplicate_text),
        (7, duplicate_text),
        (None, duplicate_text),
        (8, shared_text),
        (9, shared_text),
        (9, ""),
    ]
    docs_df = corpus(spark, rows, ("key", "start", "end", "windows", "shared"))
    assert_rows(find_shared_passages(docs_df), [(8, 0, 55), (9, 0, 55)])


def test_handles_empty_input_and_rejects_threshold_below_minimum(spark):
    assert find_shared_passages(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_shared_passages(corpus(spark, []), 7)
