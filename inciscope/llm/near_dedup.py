"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Compute each text's band keys and odd sketch in one pass, and deduplicate identical shingle sets.
2. Within each LSH bucket, verify candidates with odd sketches and group the linked documents into
   clusters. This prunes the many pairs that share only boilerplate, using 64 bytes per document.
3. Within each cluster, verify the pairs that pass the sketch check against their full shingle sets.
   Only this step shuffles text, and only for documents that have a candidate match.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    xxhash64,
)

from inciscope.llm.arrays import flatten_bytes, rebatch_by_bytes
from inciscope.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    run_steps,
    texts,
)
from inciscope.llm.group_links import find_linked_components
from inciscope.llm.sketches import SIGNATURE_DDL, SimilarityConfig
from inciscope.operators.joins import lookup_join
from inciscope.sources.scratch import materialize

# During exact verification, a document's tile weight increases by one per this many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 512


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document
    with that id. Words are compared after ASCII lowercasing. Every link is verified on the full sets
    of 64-bit shingle hashes. The false negative rate is about 1 in 100,000 for pairs at the
    threshold, and far lower for more similar pairs. ``tile_rows`` bounds per-task memory and does
    not affect the result.

    A text shorter than the shingle size yields one shingle. A text that is null or has no words
    yields none and is never linked. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the maximum text value.
    """
    corpus = deduplicate_by_doc_id(texts(docs))
    return run_steps(
        docs.sparkSession, lambda: _assign_components(corpus, similarity, tile_rows)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    return deduplicate_by_doc_id(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )


def _assign_components(
    corpus: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    signatures = materialize(corpus.mapInArrow(similarity.sign, SIGNATURE_DDL))
    representatives = materialize(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sketches = signatures.select("doc_id", "n_shingles", "sketch")

    buckets = _find_candidate_buckets(
        signatures.join(broadcast_if_small(representatives.select("doc_id")), "doc_id")
    )
    sketch_candidates = materialize(
        buckets.join(sketches, "doc_id").withColumn("weight", lit(1))
    )
    sketch_components = find_linked_components(
        sketch_candidates, functools.partial(_SketchLinker, similarity), tile_rows
    )

    cluster_members = materialize(
        sketch_components.select(
            explode(array("doc_id", "root")).alias("doc_id"),
            sketch_components.root.alias("group"),
        ).distinct()
    )
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT)
    exact_candidates = materialize(
        corpus.join(broadcast_if_small(cluster_members), "doc_id")
        .join(sketches, "doc_id")
        .withColumn("weight", least(weight, lit(tile_rows)))
    )
    exact_components = find_linked_components(
        exact_candidates, functools.partial(_ExactLinker, similarity), tile_rows
    )

    roots = representatives.join(exact_components, "doc_id", "left").select(
        "set_digest", coalesce("root", "doc_id").alias("root")
    )
    component_id = coalesce("root", "doc_id")
    return lookup_join(signatures, roots, "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``group`` and ``doc_id`` for LSH buckets with more than one document.

    ``group`` is a hash of the member ids, so identical buckets from different bands are compared
    only once.
    """
    band_entries = signatures.select("doc_id", explode("bands").alias("band"))
    shared_buckets = (
        band_entries.groupBy("band")
        .agg(count("*").alias("members"), bit_xor(xxhash64("doc_id")).alias("group"))
        .filter(col("members") > 1)
    )
    return (
        lookup_join(band_entries, shared_buckets, "band")
        .select("group", "doc_id")
        .distinct()
    )


class _SketchLinker:
    """Links rows in a tile that may meet the threshold, based on set sizes and odd sketches."""

    def __init__(self, similarity: SimilarityConfig, tile: pa.RecordBatch):
        self.similarity, self.tile = similarity, tile
        self.max_odd_bits = similarity.max_odd_bits
        self.sizes = tile["n_shingles"].to_numpy()
        self.sketches = (
            flatten_bytes(tile["sketch"])[0].view(np.uint64).reshape(len(tile), -1)
        )

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        odd_bits = np.bitwise_count(self.sketches[candidates] ^ self.sketches[row]).sum(
            axis=1
        )
        candidates = candidates[odd_bits <= self.max_odd_bits]
        row_size = self.sizes[row]
        sizes = self.sizes[candidates]
        return candidates[
            self._reaches(np.minimum(row_size, sizes), np.maximum(row_size, sizes))
        ]

    def _reaches(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.similarity.min_percent * union_size


class _ExactLinker(_SketchLinker):
    """Verifies sketch matches by exact Jaccard similarity on the full shingle sets."""

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = super().__call__(row, candidates)
        if not len(candidates):
            return candidates
        sets, shared_counts, in_row = self._numbered_sets
        max_overlap = np.minimum(shared_counts[row], shared_counts[candidates])
        candidates = candidates[
            self._reaches(
                max_overlap, self.sizes[row] + self.sizes[candidates] - max_overlap
            )
        ]
        in_row[sets[row]] = True
        overlap = np.array(
            [np.count_nonzero(in_row[sets[candidate]]) for candidate in candidates]
        )
        in_row[sets[row]] = False
        return candidates[
            self._reaches(overlap, self.sizes[row] + self.sizes[candidates] - overlap)
        ]

    @functools.cached_property
    def _numbered_sets(self) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Shingle sets encoded as zero-based ids, their sizes, and an all-false mask over the ids.

        Shingles that occur in only one set of the tile are omitted, so texts that share just a
        common template can be ruled out from their counts alone.
        """
        batches = rebatch_by_bytes([self.tile])
        sets = [
            hashes
            for batch in batches
            for hashes in self.similarity.shingle_sets(batch["text"])
        ]
        shingles = np.unique_all(np.concatenate(sets))
        encoded_sets = np.split(shingles.inverse_indices, np.cumsum(self.sizes)[:-1])
        shared_ids = [ids[shingles.counts[ids] > 1] for ids in encoded_sets]
        return (
            shared_ids,
            np.array(list(map(len, shared_ids))),
            np.zeros(len(shingles.values), bool),
        )
