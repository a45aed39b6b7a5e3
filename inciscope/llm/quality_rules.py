"""Quality rules: base checks, and a likelihood ratio between trusted text and the raw corpus.

Both corpora are modelled as multinomials over hashed word unigrams and bigrams, as in Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023). Documents are compared with
a fixed threshold instead of being resampled, so the result is deterministic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from inciscope.llm.arrays import rebatch_by_bytes
from inciscope.llm.corpus import texts
from inciscope.llm.text_statistics import STATISTICS_DDL, compute_block_statistics
from inciscope.llm.words import Words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_NGRAM_SIZES = (1, 2)


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = -0.25,
    n_buckets: int = 1 << 17,
) -> DataFrame:
    """Score each row of ``docs`` against ``trusted``, a separate corpus or a subset of ``docs``.

    Returns ``doc_id``, the text statistics, and

    - ``base_failed``: fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` of them in repeats;
    - ``log_ratio``: the mean of log(trusted / raw probability) over the text's n-grams;
    - ``kept``: the base checks pass and ``log_ratio`` is at least ``min_log_ratio``.

    N-grams are counted over all texts. Only ``n_buckets`` values are collected and broadcast.

    There is one output row per input row, regardless of id, and duplicate rows are each counted.
    Null or empty text has a log ratio of 0 and fails the base checks. If there is no trusted text,
    all log ratios are 0.
    """
    corpus = texts(docs)
    ratios = log_ratios(
        ngram_counts(trusted, n_buckets), ngram_counts(corpus, n_buckets)
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(ratios)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = Words(batch["text"])
            bucket_ids, start_indices = _hash_ngrams(words, n_buckets)
            total = words.per_text(start_indices, broadcast_ratios.value[bucket_ids])
            mean = total / np.maximum(words.per_text(start_indices), 1)
            statistics = compute_block_statistics(words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **statistics, "log_ratio": mean}
            )

    scored = corpus.mapInArrow(
        score_batches, f"doc_id bigint, {STATISTICS_DDL}, log_ratio double"
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )


def ngram_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in rebatch_by_bytes(batches):
            np.add.at(counts, _hash_ngrams(Words(batch["text"]), n_buckets)[0], 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = texts(docs).mapInArrow(count_ngrams, "bucket bigint, n bigint")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def log_ratios(trusted_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Compute log(trusted / raw probability) for each bucket from the n-gram counts.

    Both models use the same additive smoothing: the probability of one trusted n-gram. The raw count
    excludes the occurrence being scored (leave-one-out); otherwise every rare word would be penalised.
    """
    expected_counts = np.maximum(raw_counts - 1, 0) * (
        trusted_counts.sum() / max(raw_counts.sum(), 1)
    )
    return np.log1p(trusted_counts) - np.log1p(expected_counts)


def _hash_ngrams(words: Words, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash bucket and the index of its first word."""
    hashes, start_indices = map(np.concatenate, zip(*map(words.ngrams, _NGRAM_SIZES)))
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64), start_indices
