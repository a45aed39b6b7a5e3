"""Whitespace tokenization of a block of texts into arrays of word hashes.

A word is a run of characters other than the space and U+0009 to U+000D. Words and n-grams are
compared by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa

from inciscope.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    flatten_bytes,
    splitmix64,
    salted_hash,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The tokenized words of a string column, in order of appearance.

    ``hashes``, ``lengths`` (in bytes) and ``rows`` have one entry per word; ``counts`` has one per
    text.
    """

    def __init__(self, column: pa.Array):
        self.data, self.bounds = flatten_bytes(column)
        is_word_byte = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        self.hashes = _hash_spans(self.data, starts, self.lengths)
        self.counts = np.diff(np.searchsorted(starts, self.bounds))
        self.rows = np.repeat(np.arange(len(column)), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of each n-gram. N-grams never span texts."""
        num_windows = max(len(self.hashes) - n + 1, 0)
        combined = self.hashes[:num_windows] + np.uint64(n)
        for offset in range(1, n):
            combined = (
                combined * ODD_MULTIPLIER + self.hashes[offset : offset + num_windows]
            )
        starts = np.flatnonzero(
            self.rows[:num_windows] == self.rows[n - 1 : n - 1 + num_windows]
        )
        return splitmix64(combined[starts]), starts

    def per_text(
        self, selection: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the selected words per text, or sum their ``weights`` if given."""
        return np.bincount(self.rows[selection], weights, len(self.counts))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty byte spans of any length, eight bytes at a time."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    chunk_counts = (lengths + 7) >> 3
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    span_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = 8 * (np.arange(len(span_ids)) - first_chunks[span_ids])
    values = sliding_uint64(data)[starts[span_ids] + offsets]
    values &= _LOW_BYTES[np.minimum(lengths[span_ids] - offsets, 8)]
    return salted_hash(
        np.add.reduceat(salted_hash(values, offsets + 1), first_chunks), lengths
    )
