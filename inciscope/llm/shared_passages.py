"""Detection of long passages that occur in more than one document.

Each sliding window of words is identified by a 64-bit hash and keyed by its minimizer, the minimum
hash of the word n-grams it contains. Identical windows therefore get the same key. So do most
adjacent windows, which are shuffled as a single row (Roberts et al., "Reducing Storage Requirements
for Biological Sequence Comparison", 2004).

Spark sorts these rows by key and spreads hot keys, such as a passage shared by thousands of
documents, across tasks. Every window is compared with all others that have the same key, so the
result is exact, barring a hash collision.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from inciscope.llm.arrays import (
    ODD_MULTIPLIER,
    flatten_bytes,
    incomplete_run_mask,
    rebatch_by_rows,
    run_starts,
    sliding_min,
    rebatch_by_bytes,
)
from inciscope.llm.corpus import (
    partition_and_sort,
    flag_hot_keys,
    deduplicate_by_doc_id,
    run_steps,
    texts,
)
from inciscope.llm.suffix_dedup import merge_overlapping_spans
from inciscope.llm.words import Words
from inciscope.operators.joins import lookup_join
from inciscope.sources.scratch import materialize

_KEY_WORDS = 8
# Maximum number of windows per row, and number of rows a task compares per batch.
_ROW_WINDOWS = 256
_COMPARE_BATCH_ROWS = 2500

_COMPARISON_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "open_window": pa.int64(),
    }
)


def find_shared_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Find the spans covered by sequences of ``min_words`` words shared with another document.

    Returns one row per maximal span: ``doc_id``, ``start`` and ``end`` (0-based word offsets, end
    exclusive). Matching is case-sensitive and ignores whitespace between words. Repeats within a
    single document do not count.

    Null and empty texts have no words. Rows with a null ID are dropped, and rows with the same ID
    are deduplicated by keeping the maximum text.
    """
    if min_words < _KEY_WORDS:
        raise ValueError(f"min_words must be at least {_KEY_WORDS}")
    corpus = texts(deduplicate_by_doc_id(docs))
    return run_steps(docs.sparkSession, lambda: _find_shared_spans(corpus, min_words))


def _find_shared_spans(corpus: DataFrame, length: int) -> DataFrame:
    def build_keyed_windows(docs: DataFrame) -> DataFrame:
        return docs.mapInArrow(
            functools.partial(_emit_keyed_windows, length),
            "key bigint, doc_id bigint, start int, windows binary",
        )

    comparisons = materialize(
        partition_and_sort(
            flag_hot_keys(corpus, build_keyed_windows, "key"), "key"
        ).mapInArrow(
            functools.partial(_compare_windows, length),
            "doc_id bigint, start int, end int, open_window bigint",
        )
    )
    unresolved = comparisons.filter(col("open_window").isNotNull())
    shared_windows = (
        unresolved.groupBy("open_window")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
        .drop("shared")
    )
    confirmed = comparisons.filter(col("open_window").isNull())
    return merge_overlapping_spans(
        confirmed.unionByName(lookup_join(unresolved, shared_windows, "open_window"))
    )


def _emit_keyed_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of same-key windows, with its start offset and concatenated hashes."""
    for batch in rebatch_by_bytes(batches):
        words = Words(batch["text"])
        keys, window_hashes, window_starts = _hash_windows(words, length)
        rows = words.rows[window_starts]
        run_offsets = run_starts(keys, rows, window_starts // _ROW_WINDOWS)
        text_starts = np.cumsum(words.counts) - words.counts
        byte_offsets = 8 * np.append(run_offsets, len(window_hashes)).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(window_hashes)]
        yield pa.record_batch(
            {
                "key": keys[run_offsets],
                "doc_id": batch["doc_id"].take(rows[run_offsets]),
                "start": (
                    window_starts[run_offsets] - text_starts[rows[run_offsets]]
                ).astype(np.int32),
                "windows": pa.Array.from_buffers(
                    pa.binary(), len(run_offsets), buffers
                ),
            }
        )


def _hash_windows(
    words: Words, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, hash and first word index of each window that lies within a single text."""
    hashes, positions = words.ngrams(_KEY_WORDS)
    ngram_hashes = np.zeros(len(words.hashes), np.uint64)
    ngram_hashes[positions] = hashes
    n_windows = max(len(ngram_hashes) - length + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in [*range(0, length - _KEY_WORDS, _KEY_WORDS), length - _KEY_WORDS]:
        window_hashes = (
            window_hashes * ODD_MULTIPLIER + ngram_hashes[offset : offset + n_windows]
        )
    window_starts = np.flatnonzero(words.rows[:n_windows] == words.rows[length - 1 :])
    keys = sliding_min(ngram_hashes.view(np.int64), length - _KEY_WORDS + 1)
    return keys[window_starts], window_hashes[window_starts], window_starts


def _compare_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows shared by multiple documents within each run of equal keys.

    A run that may continue in another batch or task also emits ``open_window`` rows: one for each
    unresolved window, and for each shared window, one for just two of its documents.
    """
    for batch in rebatch_by_rows(batches, _COMPARE_BATCH_ROWS):
        doc_ids, starts, window_hashes, is_incomplete = _find_candidate_windows(batch)
        order = np.lexsort((doc_ids, window_hashes))
        run_offsets = run_starts(window_hashes[order])
        run_lengths = np.diff(run_offsets, append=len(order))
        min_doc_idx = order[run_offsets]
        max_doc_idx = order[run_offsets + run_lengths - 1]
        is_shared = np.empty(len(order), bool)
        is_shared[order] = (doc_ids[min_doc_idx] < doc_ids[max_doc_idx]).repeat(
            run_lengths
        )

        span_idx = run_starts(doc_ids, starts - np.arange(len(starts)), is_shared)
        ends = starts[span_idx] + np.diff(span_idx, append=len(starts)) - 1 + length
        spans = [doc_ids[span_idx], starts[span_idx], ends, pa.nulls(len(span_idx))]
        yield pa.record_batch(spans, schema=_COMPARISON_SCHEMA).filter(
            is_shared[span_idx]
        )

        should_emit = ~is_shared
        should_emit[min_doc_idx] = should_emit[max_doc_idx] = True
        idx = np.flatnonzero(should_emit & is_incomplete)
        open_windows = [
            doc_ids[idx],
            starts[idx],
            starts[idx] + length,
            window_hashes[idx],
        ]
        yield pa.record_batch(open_windows, schema=_COMPARISON_SCHEMA)


def _find_candidate_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Unpack the windows whose key may also occur in another row.

    Returns their document IDs, start offsets, hashes and incomplete-run flags.
    """
    run_offsets = run_starts(batch["key"].to_numpy())
    run_lengths = np.diff(run_offsets, append=len(batch))
    is_incomplete = incomplete_run_mask(batch, run_offsets)
    is_candidate = ((run_lengths > 1) | is_incomplete).repeat(run_lengths)
    batch = batch.filter(is_candidate)
    is_incomplete = is_incomplete.repeat(run_lengths)[is_candidate]
    data, byte_offsets = flatten_bytes(batch["windows"])
    rows = np.arange(len(batch)).repeat(np.diff(byte_offsets) // 8)
    starts = (
        batch["start"].to_numpy()[rows] + np.arange(len(rows)) - byte_offsets[rows] // 8
    )
    return (
        batch["doc_id"].to_numpy()[rows],
        starts,
        data.view(np.int64),
        is_incomplete[rows],
    )
