"""Byte-level BPE encoding in overlapping chunks, and decoding.

A long text is split into chunks that are pre-tokenised in parallel, each assuming that a pre-token
starts at its first character. The split pattern is stateless, so once a chunk shares a boundary
with the previous chunk in their overlap, all its later boundaries are correct. Chunks are aligned
at those boundaries, and encoding the pieces between them gives the same ids as the whole text.
"""

import base64
import functools
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    bool_and,
    col,
    collect_list,
    count_if,
    flatten,
    lag,
    lead,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
)

from inciscope.llm.arrays import (
    flatten_bytes,
    list_array,
    rebatch_by_rows,
    rebatch_by_bytes,
)
from inciscope.llm.corpus import deduplicate_by_doc_id, texts

# The pre-token pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A boundary this close to a chunk's end may depend on characters beyond the chunk.
_LOOKAHEAD = 4
_DECODE_ROWS = 256
_DECODE_BATCH_BYTES = 8 << 20


class Tokenizer:
    """A byte-level BPE tokenizer defined by merge ranks and a split pattern without lookbehind."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = dict(ranks)
        self.pattern = pattern

    @classmethod
    def load(
        cls, file: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Tokenizer":
        """Read a file of base64 tokens and ranks. The folder defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], file).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def pre_tokens(self, text: str) -> list[str]:
        return regex.findall(self.pattern, text)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._splitting.encode_to_numpy(text, disallowed_special=()).view(
                np.int32
            )
        except ValueError:
            # tiktoken's splitter fails on about a million consecutive whitespace characters.
            encoded = map(self._merging.encode_ordinary, self.pre_tokens(text))
            return np.array([token for tokens in encoded for token in tokens], np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to concatenated raw bytes, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._token_bytes) - 1
        tokens = self._token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        )
        data, offsets = flatten_bytes(tokens)
        ends = offsets[np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])]
        return pa.array(
            [data[start:end].tobytes() for start, end in zip(ends, ends[1:])], "binary"
        )

    @functools.cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(self.pattern)

    @functools.cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    @functools.cached_property
    def _token_bytes(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 2)], "large_binary"
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every document, without special tokens.

    A text that fits in one chunk is encoded directly, without a shuffle. The result does not depend
    on ``chunk_chars`` or ``overlap``: if two chunks share no boundary, for example inside a very
    long word, the rest of that text is encoded as one piece.

    A null or empty text produces no tokens. Rows with a null ``doc_id`` are dropped, and rows are
    deduplicated by ``doc_id``, keeping the lexicographically greatest text.
    """
    if not _LOOKAHEAD < overlap <= chunk_chars:
        raise ValueError(f"overlap must be above {_LOOKAHEAD} and at most chunk_chars")
    corpus = deduplicate_by_doc_id(texts(docs))
    is_long = octet_length("text") > chunk_chars + overlap
    encoded_short = _encode_pieces(
        corpus.filter(~is_long).withColumn("piece", lit(0)), tokenizer
    )
    chunks = _split_into_chunks(
        corpus.filter(is_long), chunk_chars, overlap
    ).repartition("doc_id", "chunk")
    boundaries = _find_chunk_boundaries(chunks, tokenizer, chunk_chars, overlap)
    sorted_pieces = sort_array(collect_list(struct("piece", "token_ids")))
    encoded_long = (
        _encode_pieces(_assemble_pieces(chunks, boundaries, chunk_chars), tokenizer)
        .groupBy("doc_id")
        .agg(flatten(sorted_pieces["token_ids"]).alias("token_ids"))
    )
    return encoded_short.drop("piece").unionByName(encoded_long)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded``, the concatenated raw bytes of the tokens.

    The bytes may be invalid UTF-8, as a token can hold part of a character. Each input row produces
    one output row. Null lists, null ids and out-of-vocabulary ids produce no bytes.

    Token ids take more space than their text, so this lowers the session's Arrow batch size limit.
    """
    encoded.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _DECODE_BATCH_BYTES
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(batches, _DECODE_ROWS):
            yield batch.append_column("decoded", tokenizer.decode(batch["token_ids"]))

    rows = encoded.select(
        col("doc_id").cast("bigint"), col("token_ids").cast("array<int>")
    )
    return rows.mapInArrow(
        decode_batches, "doc_id bigint, token_ids array<int>, decoded binary"
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per input row without a shuffle. Null text counts as 0."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            counts = [len(tokenizer.encode(text)) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts})

    return texts(docs).mapInArrow(count_batch_tokens, "doc_id bigint, n_tokens bigint")


def _split_into_chunks(corpus: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into chunks starting every ``chunk_chars`` characters, sharing ``overlap``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        **row,
                        "text": row["text"][start : start + chunk_chars + overlap],
                        "chunk": n,
                    }
                    for row in batch.to_pylist()
                    for n, start in enumerate(range(0, len(row["text"]), chunk_chars))
                ]
            )

    return corpus.mapInArrow(chunk_batches, "doc_id bigint, text string, chunk bigint")


def _find_chunk_boundaries(
    chunks: DataFrame, tokenizer: Tokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each chunk's aligned start offset, the next chunk's offset and its piece number."""

    def find_overlap_boundaries(text: str) -> dict[str, list[int]]:
        ends = np.cumsum(list(map(len, tokenizer.pre_tokens(text))))
        ends = ends[
            (ends <= len(text) - _LOOKAHEAD)
            & ((ends < overlap) | (ends >= chunk_chars))
        ]
        # Trailing whitespace in a piece would be split differently than in the middle of a text.
        safe_ends = [end for end in ends.tolist() if not text[end - 1].isspace()]
        return {
            "head": [end for end in safe_ends if end < overlap],
            "tail": [end - chunk_chars for end in safe_ends if end >= chunk_chars],
        }

    def pre_tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends_type = pa.struct(
            {"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}
        )
        for batch in rebatch_by_bytes(batches):
            ends = pa.array(
                list(map(find_overlap_boundaries, batch["text"].to_pylist())), ends_type
            )
            yield batch.drop_columns("text").append_column("ends", ends)

    window = Window.partitionBy("doc_id").orderBy("chunk")
    shared_boundary = array_min(
        array_intersect("ends.head", lag("ends.tail").over(window))
    )
    is_aligned = bool_and(col("shared").isNotNull()).over(window)
    schema = (
        "doc_id bigint, chunk bigint, ends struct<head: array<int>, tail: array<int>>"
    )
    return (
        chunks.mapInArrow(pre_tokenise, schema)
        .withColumn("shared", when(col("chunk") == 0, 0).otherwise(shared_boundary))
        .withColumn("in_step", is_aligned)
        .withColumn("start", when(col("in_step"), col("shared")).otherwise(0))
        .select(
            "doc_id",
            "chunk",
            "start",
            lead("start", default=0).over(window).alias("next_start"),
            count_if("in_step").over(window).cast("int").alias("piece"),
        )
    )


def _assemble_pieces(
    chunks: DataFrame, boundaries: DataFrame, chunk_chars: int
) -> DataFrame:
    start = col("start")
    length = chunk_chars + col("next_start") - col("start")
    segment = struct("chunk", substring("text", start + 1, length).alias("text"))
    return (
        chunks.join(boundaries, ["doc_id", "chunk"])
        .groupBy("doc_id", "piece")
        .agg(array_join(sort_array(collect_list(segment))["text"], "").alias("text"))
    )


def _encode_pieces(pieces: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ids = list(map(tokenizer.encode, batch["text"].to_pylist()))
            token_lists = list_array(np.concatenate(ids), map(len, ids))
            yield batch.select(["doc_id", "piece"]).append_column(
                "token_ids", token_lists
            )

    return pieces.mapInArrow(
        encode_batches, "doc_id bigint, piece int, token_ids array<int>"
    )
