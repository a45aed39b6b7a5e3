"""Shingle sets, MinHash signatures, and the LSH bands and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches", WWW 2014) flips one bit per MinHash sample. Samples shared by two documents cancel out in
the XOR of their sketches, so its popcount reflects only the few samples that differ.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from inciscope.llm.arrays import (
    list_array,
    splitmix64,
    run_starts,
    salted_hash,
    rebatch_by_bytes,
)
from inciscope.llm.words import Words

SIGNATURE_DDL = "doc_id bigint, n_shingles bigint, set_digest binary, bands array<bigint>, sketch binary"

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
_LSH_MISS_PROBABILITY = 1e-5
# Standard deviations by which such a pair's XOR popcount may exceed its mean and still pass.
_SKETCH_DEVIATIONS = 4.5
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the precision of the estimates used to prefilter pairs.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent``. ``sketch_bits`` must be a multiple of 64.
    """

    shingle_words: int = 5
    min_percent: int = 80
    samples: int = 256
    sketch_bits: int = 512

    @property
    def band_rows(self) -> int:
        """The maximum number of samples per LSH band that still finds pairs at the threshold."""
        threshold = self.min_percent / 100
        sizes = range(1, self.samples + 1)
        valid_sizes = (
            n
            for n in sizes
            if (1 - threshold**n) ** (self.samples // n) <= _LSH_MISS_PROBABILITY
        )
        return max(valid_sizes, default=1)

    @property
    def max_odd_bits(self) -> float:
        """The maximum plausible XOR popcount for a true near-duplicate pair.

        With k samples in n bits, a popcount of z gives a similarity estimate of
        1 + n / (4k) * ln(1 - 2z / n). This is the popcount at the threshold, plus a safety margin.
        """
        threshold = self.min_percent / 100
        n_differing = 2 * self.samples * (1 - threshold)
        parity_bias = math.exp(-2 * n_differing / self.sketch_bits)
        mean = self.sketch_bits * (1 - parity_bias) / 2
        sampling_var = 2 * n_differing * threshold * parity_bias**2
        collision_var = (
            self.sketch_bits * (1 - parity_bias**2) / 4 - n_differing * parity_bias**2
        )
        return mean + _SKETCH_DEVIATIONS * math.sqrt(sampling_var + collision_var)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text that has words, but fewer than ``shingle_words``, is treated as a single shingle.
        """
        words = Words(pc.ascii_lower(texts))
        hashes, shingle_starts = words.ngrams(self.shingle_words)
        text_ends = np.cumsum(words.counts)
        sets = np.split(hashes, np.searchsorted(shingle_starts, text_ends[:-1]))
        for row in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            word_hashes = words.hashes[
                text_ends[row] - words.counts[row] : text_ends[row]
            ]
            sets[row] = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
            )
        return [shingles[run_starts(shingles)] for shingles in map(np.sort, sets)]

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute signatures (`SIGNATURE_DDL`) for batches of ``doc_id`` and ``text``."""
        band_rows = self.band_rows
        n_bands = self.samples // band_rows
        multipliers = (
            splitmix64(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        for batch in rebatch_by_bytes(batches):
            sets = self.shingle_sets(batch["text"])
            minhashes = np.array(
                [_compute_minhash(shingles, multipliers) for shingles in sets],
                np.uint64,
            )
            samples = salted_hash(minhashes, np.arange(self.samples))
            band_keys = (
                samples[:, : n_bands * band_rows]
                .reshape(-1, band_rows)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "bands": list_array(band_keys, [n_bands] * len(sets)),
                    "sketch": [
                        sketch.tobytes() for sketch in self._odd_sketches(samples)
                    ],
                }
            )

    def _odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        bit_idx = (samples % np.uint64(self.sketch_bits)).view(np.int64)
        bit_idx += self.sketch_bits * np.arange(len(samples))[:, None]
        flip_counts = np.bincount(
            bit_idx.ravel(), minlength=self.sketch_bits * len(samples)
        )
        return np.packbits(flip_counts.reshape(len(samples), -1) & 1, axis=1)


def _compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under the permutation defined by each odd multiplier."""
    minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        chunk = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        np.minimum(
            minhashes, np.multiply.outer(multipliers, chunk).min(axis=1), out=minhashes
        )
    return minhashes
