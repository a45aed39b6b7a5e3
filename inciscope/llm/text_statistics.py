"""Per-document text statistics used by the quality rules and the quality classifier."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from inciscope.llm.arrays import salted_hash, rebatch_by_bytes
from inciscope.llm.corpus import texts
from inciscope.llm.words import Words

REPEAT_WINDOW = 5

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a 5-word window that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_doubled_words": "words that equal the word before",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_exclamations": "exclamation and question marks",
}
STATISTICS_DDL = ", ".join(f"{name} bigint" for name in STATISTICS)

_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "continuation_bytes": bytes(range(0x80, 0xC0)),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the `STATISTICS` for each input row; all 0 for null or empty text."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    **compute_block_statistics(Words(block["text"])),
                }
            )

    return texts(docs).mapInArrow(
        compute_statistics, f"doc_id bigint, {STATISTICS_DDL}"
    )


def text_statistics_column(text: Column) -> Column:
    """Return the `STATISTICS` of non-null text as a struct. Only ``text`` is sent to Python."""

    def compute_statistics(column: pa.Array) -> pa.Array:
        blocks = rebatch_by_bytes([pa.record_batch({"text": column})])
        counts = [
            pa.record_batch(compute_block_statistics(Words(block["text"])))
            for block in blocks
        ]
        return pa.concat_batches(counts).to_struct_array()

    return arrow_udf(compute_statistics, STATISTICS_DDL)(text)


def compute_block_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text in a block."""
    stats = _byte_counts(words) | _line_counts(words)
    word_bytes = words.per_text(np.arange(len(words.rows)), words.lengths)
    is_doubled = (words.hashes[1:] == words.hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    stats |= {
        "n_words": words.counts,
        "word_chars": word_bytes - stats["continuation_bytes"],
        "n_repeat_words": words.per_text(_repeated_window_mask(words)),
        "n_doubled_words": words.per_text(np.flatnonzero(is_doubled)),
    }
    return {name: np.asarray(stats[name], np.int64) for name in STATISTICS}


def _byte_counts(words: Words) -> dict[str, np.ndarray]:
    lookup_table = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        lookup_table[list(class_bytes)] = class_id
    classes = np.frombuffer(
        words.data.tobytes().translate(lookup_table.tobytes()), np.uint8
    )
    return {
        name: np.diff(
            np.searchsorted(np.flatnonzero(classes == class_id), words.bounds)
        )
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }


def _line_counts(words: Words) -> dict[str, list[int]]:
    counts = {"n_lines": [], "n_dup_lines": []}
    for start, stop in zip(words.bounds, words.bounds[1:]):
        lines = list(filter(bytes.strip, words.data[start:stop].tobytes().split(b"\n")))
        counts["n_lines"].append(len(lines))
        counts["n_dup_lines"].append(len(lines) - len(set(lines)))
    return counts


def _repeated_window_mask(words: Words) -> np.ndarray:
    hashes, starts = words.ngrams(REPEAT_WINDOW)
    keys = salted_hash(hashes, words.rows[starts])
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    mask = np.zeros(len(words.rows), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeat_starts + offset] = True
    return mask
