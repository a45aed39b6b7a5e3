import random

import pytest

from inciscope.llm import queries
from inciscope.llm.byte_pair import Tokenizer, count_tokens, decode, encode
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    column,
    corpus,
    generate_text,
    sha256,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def expected_round_trip_rows(texts):
    reference_encode = by_hand.build_reference_encoding().encode_ordinary
    return [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize("chunk_chars, overlap", [(5, 5), (16, 12), (64, 40)])
def test_chunked_encoding_matches_unchunked_encoding(
    spark, tokenizer, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    parts = [
        "'",
        "'ll",
        "'re",
        "s",
        "l",
        " ",
        "  ",
        "\n",
        "\n\n",
        " ",
        "\x1c",
        "\x85",
        "!",
        "7",
    ]
    parts += [
        "word",
        " the",
        "😀",
        "日本語",
        "é",
        "<|endoftext|>",
        "x" * 30,
        " " * 20,
        "\x00",
    ]
    texts = {
        doc_id: "".join(rng.choices(parts, k=rng.randint(0, 90)))
        for doc_id in range(400)
    }
    encoded_df = encode(corpus(spark, texts), tokenizer, chunk_chars, overlap)
    assert_rows(decode(encoded_df, tokenizer), expected_round_trip_rows(texts))


def test_round_trips_long_texts_and_long_pre_tokens(spark, tokenizer):
    texts = {
        1: generate_text(1, 100_000),
        2: generate_text(2, 9000) + "a" * 100_000 + generate_text(3, 9000),
    }
    newline_text = "\n" * 1_100_000 + "end"
    rows_by_id = collect_by_id(
        decode(encode(corpus(spark, texts | {3: newline_text}), tokenizer), tokenizer)
    )
    assert [tuple(rows_by_id[doc_id]) for doc_id in texts] == expected_round_trip_rows(
        texts
    )
    assert rows_by_id[3].decoded == newline_text.encode()


def test_decode_returns_raw_bytes_and_skips_invalid_token_ids(spark, tokenizer):
    partial_char_token = by_hand.build_reference_encoding().encode_ordinary("😀")[0]
    rows = [
        (1, [partial_char_token]),
        (2, None),
        (None, [64, None, -1, 50_256, 10**6, 65]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>"), tokenizer
    )
    assert_rows(
        decoded_df.drop("token_ids"), [(1, "😀".encode()[:3]), (2, b""), (None, b"ab")]
    )


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark, tokenizer):
    docs_df = corpus(spark, EDGE_CASE_ROWS, ("chunk", "piece", "token_ids", "n_tokens"))
    assert_rows(
        decode(encode(docs_df, tokenizer), tokenizer),
        expected_round_trip_rows(EDGE_CASE_DOCUMENTS),
    )
    expected_counts = [(1, 2), (1, 2), (2, 1), (2, 1), (None, 2), (3, 0), (4, 0)]
    assert_rows(count_tokens(docs_df, tokenizer), expected_counts)
    assert decode(encode(corpus(spark, []), tokenizer), tokenizer).isEmpty()


def test_round_trip_query_matches_reference(spark, sample_dir):
    expected = [
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(data))
        for doc_id, token_ids, data in expected_round_trip_rows(
            column(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert_rows(queries.token_round_trip(spark, sample_dir), expected)
