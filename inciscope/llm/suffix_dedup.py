"""Exact deduplication of long byte substrings using distributed prefix doubling.

Sorting a suffix for every byte would shuffle about 20 times the corpus size per pass. Instead,
suffixes start only at content-defined anchors: identical substrings get identical anchors, and
consecutive anchors are at most a quarter of the length threshold apart (Kempa and Kociumaka,
"String Synchronizing Sets", STOC 2019). The phrase from one anchor to the next acts as one symbol.

1. Sort and rank suffixes by their first phrase. Skip the middle of a long periodic run: its
   substrings are guaranteed to repeat, and each also occurs at the start of the run.
2. Pair each rank with the rank 1, 2, 4, ... phrases ahead, then sort the pairs in Spark and rerank
   them. A suffix drops out when its rank is unique, or when its next doubling would exceed the
   threshold (Dementiev et al., "Better External Memory Suffix Array Construction", 2008).
3. A threshold-length substring consists of the ranked prefix at its first anchor plus a margin of
   bytes on either side. A final sort compares the margins of suffixes that are still tied, which
   makes the result byte-exact.

Phrases are identified by 128-bit digests. To avoid skew, all sorts split hot keys by position, so
even a substring that makes up a third of the corpus is spread across tasks.
"""

import functools
import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    greatest,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from inciscope.functions.expressions import bind
from inciscope.llm.arrays import (
    BLOCK_BYTES,
    ODD_MULTIPLIER,
    sliding_uint64,
    flatten_bytes,
    splitmix64,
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
    text_or_empty,
)
from inciscope.operators.joins import lookup_join
from inciscope.sources.scratch import materialize

_NGRAM_BYTES = 8
_SEGMENT_BYTES = 1 << 12
# Number of suffixes a task expands into substrings per batch.
_COMPARE_BATCH_ROWS = 2500

# A suffix is ranked by its bytes from ``start`` to ``end``. It is the first anchor of ``strings``
# substrings, the earliest of which starts ``lead`` bytes before it. It needs ``depth`` doubling
# rounds. If it starts a long periodic run, ``run`` is the length of that run.
_SUFFIX_DDL = (
    "doc_id bigint, start int, end int, lead int, strings int, depth int, run int"
)
_COMPARISON_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "open_string": pa.binary(),
    }
)


@dataclass(frozen=True)
class _WindowParams:
    """Byte distances derived from the threshold ``length``."""

    length: int

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive anchors."""
        return self.length // 4

    @property
    def context(self) -> int:
        """The number of lookahead bytes that determine whether a position is an anchor."""
        return self.gap + _NGRAM_BYTES

    @property
    def reach(self) -> int:
        """The minimum number of bytes from a substring's first anchor to its end."""
        return self.length - self.gap + 1


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that occurs more than once.

    Substrings are compared on the input's UTF-8 bytes. They never cross document boundaries but may
    repeat and overlap within a document. All occurrences are removed, including the first. Adds
    ``removed_spans``, the ``start`` and ``end`` of each maximal removed byte range, and
    ``kept_bytes``, the remaining bytes concatenated. ``text`` becomes the remaining text, without
    any partially removed characters.

    A null text stays null and has no bytes; texts shorter than ``min_bytes`` are unchanged. Rows
    with a null ID are dropped, and rows with the same ID are deduplicated by keeping the maximum
    text.
    """
    if min_bytes < 4 * _NGRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {4 * _NGRAM_BYTES}")
    docs = deduplicate_by_doc_id(docs.drop("removed_spans", "kept_bytes"))
    spans = run_steps(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts(docs), _WindowParams(min_bytes)),
    )
    removed = col("removed_spans")
    parts = bind(
        text_or_empty().cast("binary"), lambda data: _slice_around_spans(data, removed)
    )
    remaining_text = when(removed.isNull(), text_or_empty()).otherwise(
        concat_ws("", parts)
    )
    valid_text = concat_ws("", transform(parts, _trim_partial_utf8))
    return docs.join(spans.hint("merge"), "doc_id", "left").withColumns(
        {
            "text": when(removed.isNull(), col("text")).otherwise(valid_text),
            "removed_spans": coalesce(removed, array()),
            "kept_bytes": remaining_text.cast("binary"),
        }
    )


def _slice_around_spans(data: Column, spans: Column) -> Column:
    """Return the slices of ``data`` outside the spans, as strings that may be invalid UTF-8."""
    return zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(F.length(data))),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )


def _trim_partial_utf8(part: Column) -> Column:
    trimmed = btrim(make_valid_utf8(part), lit("\ufffd"))
    return when(is_valid_utf8(part), part).otherwise(trimmed)


def _find_repeated_spans(corpus: DataFrame, geometry: _WindowParams) -> DataFrame:
    corpus = corpus.filter(octet_length("text") >= geometry.length)
    levels = list(_prefix_doubling_rounds(corpus, geometry))
    fully_ranked = (
        ranked.filter((col("depth") == level) & (col("strings") > 0)).drop("run")
        for level, ranked in enumerate(levels)
    )
    margins = materialize(
        _extract_margins(
            corpus, functools.reduce(DataFrame.union, fully_ranked), geometry
        )
    )
    comparisons = materialize(
        _range_sort(margins, "rank", "depth").mapInArrow(
            functools.partial(_compare_margins, geometry.length),
            "doc_id bigint, start int, end int, open_string binary",
        )
    )
    unresolved = comparisons.filter(col("open_string").isNotNull())
    duplicate_digests = (
        unresolved.groupBy("open_string").count().filter(col("count") > 1).drop("count")
    )
    repeat_dfs = (
        comparisons.filter(col("open_string").isNull()),
        lookup_join(unresolved, duplicate_digests, "open_string"),
        levels[0].filter(col("run") > 0).withColumn("end", col("start") + col("run")),
    )
    span_dfs = (df.select("doc_id", "start", "end") for df in repeat_dfs)
    return _collect_merged_spans(functools.reduce(DataFrame.union, span_dfs))


def _prefix_doubling_rounds(
    corpus: DataFrame, geometry: _WindowParams
) -> Iterator[DataFrame]:
    """Yield the suffixes still tied on ``rank`` after 0, 1, 2, ... doubling rounds."""

    def build_suffixes(docs: DataFrame) -> DataFrame:
        return docs.mapInArrow(
            functools.partial(_build_initial_suffixes, geometry),
            f"{_SUFFIX_DDL}, left bigint, right bigint",
        )

    pairs = flag_hot_keys(corpus, build_suffixes, "left")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    for level in itertools.count():
        ranked = materialize(
            partition_and_sort(pairs, "left", "right").mapInArrow(
                _rerank, f"{_SUFFIX_DDL}, rank bigint"
            )
        )
        yield ranked
        needs_doubling = col("depth") > level
        if ranked.filter(needs_doubling).isEmpty():
            return
        # If an intermediate suffix was dropped as unique, lead() returns a non-adjacent suffix. The
        # doubled prefix then contains a unique substring, so it is dropped too.
        next_suffix = F.lead(struct("start", "end", "rank"), 1 << level).over(
            doc_window
        )
        is_adjacent = col("ahead.start") == col("end") - geometry.context
        pairs = (
            ranked.withColumn("ahead", next_suffix)
            .filter(needs_doubling & is_adjacent)
            .withColumns(
                {
                    "end": col("ahead.end"),
                    "left": col("rank"),
                    "right": col("ahead.rank"),
                }
            )
            # A non-negative rank covers less than one batch of rows, so it is not a hot key.
            .withColumn("crowded", greatest("left", "right") < 0)
            .drop("rank", "ahead")
        )


def _range_sort(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartitionByRange(*keys, "doc_id", "start").sortWithinPartitions(*keys)


def find_anchors(data: np.ndarray, gap: int) -> np.ndarray:
    """Return positions whose window of ``gap + 1`` 8-gram hashes has its minimum at either end."""
    anchors = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - gap - _NGRAM_BYTES + 1, BLOCK_BYTES):
        ngrams = sliding_uint64(
            data[start : start + BLOCK_BYTES + gap + _NGRAM_BYTES - 1]
        )[: 1 - _NGRAM_BYTES]
        hashes = (ngrams * ODD_MULTIPLIER >> 32).astype(np.uint32)
        minima = sliding_min(hashes, gap + 1)
        anchors.append(
            start + np.flatnonzero((hashes[:-gap] == minima) | (hashes[gap:] == minima))
        )
    return np.concatenate(anchors)


def _build_initial_suffixes(
    geometry: _WindowParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one suffix per anchor, with the halves of its first phrase's digest as the sort key."""
    for batch in rebatch_by_bytes(batches):
        data, byte_offsets = flatten_bytes(batch["text"])
        anchors = find_anchors(data, geometry.gap)
        rows = np.searchsorted(byte_offsets, anchors, "right") - 1
        in_bounds = anchors + geometry.context <= byte_offsets[rows + 1]
        anchors = anchors[in_bounds]
        rows = rows[in_bounds]
        phrase_idx = np.flatnonzero(rows[1:] == rows[:-1])
        start, end, row = (
            anchors[phrase_idx],
            anchors[phrase_idx + 1] + geometry.context,
            rows[phrase_idx],
        )
        text_start = byte_offsets[row]
        text_end = byte_offsets[row + 1]
        min_start = np.maximum(np.r_[-1, anchors][phrase_idx] + 1, text_start)
        last_anchor = np.minimum(start + geometry.reach, text_end) - geometry.context
        raw_bytes = data.tobytes()
        digests = [
            xxhash.xxh3_128_digest(raw_bytes[a:b])
            for a, b in zip(start.tolist(), end.tolist())
        ]
        digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        run_lengths, keep_mask = _find_periodic_runs(
            digest_halves, row, start, end, geometry
        )
        int_cols = {
            "start": start - text_start,
            "end": end - text_start,
            "lead": start - min_start,
            "strings": np.maximum(
                np.minimum(start, text_end - geometry.length) + 1 - min_start, 0
            ),
            "depth": np.log2(
                np.searchsorted(anchors, last_anchor, "right") - 1 - phrase_idx
            ),
            "run": run_lengths,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(row)}
            | {name: values.astype(np.int32) for name, values in int_cols.items()}
            | {"left": digest_halves[:, 0], "right": digest_halves[:, 1]}
        ).filter(keep_mask)


def _find_periodic_runs(
    digests: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    geometry: _WindowParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of any long periodic run each phrase starts, and a mask of phrases to keep.

    A periodic run has at most two anchors per period, so each phrase equals the one two positions
    ahead. If the run spans the threshold length plus two periods, all its substrings repeat. Those
    starting in the first period are kept in full as representatives of the rest, as are those that
    extend past the run.
    """
    run_lengths = np.zeros(len(rows), np.int64)
    keep_mask = np.ones(len(rows), bool)
    is_periodic = (digests[2:] == digests[:-2]).all(axis=1) & (rows[2:] == rows[:-2])
    for first, stop in np.flatnonzero(
        np.diff(is_periodic, prepend=False, append=False)
    ).reshape(-1, 2):
        start = starts[first]
        period = starts[first + 2] - starts[first]
        end = ends[stop + 1]
        if end - start >= geometry.length + 2 * period:
            run_lengths[first] = end - start
            skip_start = start + period + geometry.reach - geometry.context
            skip_range = np.searchsorted(starts, [skip_start, end - geometry.length])
            keep_mask[skip_range[0] : skip_range[1]] = False
    return run_lengths, keep_mask


def _rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank sorted pairs by the position of their run's first row, and drop unique pairs.

    A run that may continue in another batch or task is kept even if it looks unique. It gets a
    negative rank derived only from the pair, so every part of the run computes the same rank.
    """
    base_rank = TaskContext.get().partitionId() << 36
    for batch in filter(len, batches):
        left, right = (
            batch[name].to_numpy().view(np.uint64) for name in ("left", "right")
        )
        run_offsets = run_starts(left, right)
        is_incomplete = incomplete_run_mask(batch, run_offsets)
        run_lengths = np.diff(run_offsets, append=len(batch))
        ranks = base_rank + run_offsets
        incomplete_idx = run_offsets[is_incomplete]
        ranks[is_incomplete] = ~(
            splitmix64(splitmix64(left[incomplete_idx]) + right[incomplete_idx]) >> 1
        ).astype(np.int64)
        is_candidate = (run_lengths > 1) | is_incomplete
        suffixes = batch.drop_columns(["left", "right", "crowded"])
        yield suffixes.append_column(
            "rank", pa.array(ranks.repeat(run_lengths))
        ).filter(is_candidate.repeat(run_lengths))
        base_rank += len(batch)


def _extract_margins(
    corpus: DataFrame, tied_suffixes: DataFrame, geometry: _WindowParams
) -> DataFrame:
    """Return each tied suffix's earliest substring ``start`` and its substrings' unranked bytes.

    Texts are split into segments for the join, so row size does not grow with document length.
    """

    def segment_start(segment: Column) -> Column:
        return greatest(segment * _SEGMENT_BYTES - geometry.gap, lit(0))

    def split_segments(data: Column) -> Column:
        segment_ids = sequence(lit(0), (F.length(data) / _SEGMENT_BYTES).cast("int"))
        size = geometry.gap + _SEGMENT_BYTES + geometry.length
        return transform(
            segment_ids,
            lambda segment: substring(data, segment_start(segment) + 1, size),
        )

    def slice_segment(start: Column, end: Column) -> Column:
        return substring("data", start - segment_start(col("segment")) + 1, end - start)

    segments = posexplode_outer(bind(col("text").cast("binary"), split_segments)).alias(
        "segment", "data"
    )
    start, end = col("start"), col("end")
    min_start = start - col("lead")
    max_end = min_start + col("strings") - 1 + geometry.length
    return (
        tied_suffixes.withColumn("segment", (start / _SEGMENT_BYTES).cast("int"))
        .join(corpus.select("doc_id", segments).hint("merge"), ["doc_id", "segment"])
        .withColumn(
            "margin",
            concat(slice_segment(min_start, start), slice_segment(end, max_end)),
        )
        .select(
            "rank",
            "depth",
            "doc_id",
            min_start.alias("start"),
            "lead",
            "strings",
            "margin",
        )
    )


def _compare_margins(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of substrings that repeat within each run of tied suffixes.

    A run at either end of a batch may continue in another batch or task, so it also emits each
    distinct substring once as an ``open_string``. That substring is a duplicate if another part of
    the run emits it too.
    """
    for batch in rebatch_by_rows(batches, _COMPARE_BATCH_ROWS):
        ranks = batch["rank"].to_numpy()
        depths = batch["depth"].to_numpy()
        doc_ids, starts, *variant_cols = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("doc_id", "start", "lead", "strings", "margin")
        )
        variants = list(zip(*variant_cols))
        results = []
        for first, stop in itertools.pairwise(
            [*run_starts(ranks, depths).tolist(), len(batch)]
        ):
            repeat_offsets = _find_repeated_strings(Counter(variants[first:stop]))
            for row in range(first, stop):
                if offsets := repeat_offsets[variants[row]]:
                    start = starts[row] + offsets[0]
                    end = starts[row] + offsets[-1] + length
                    results.append((doc_ids[row], start, end, None))
            if first == 0 or stop == len(batch):
                row_by_variant = {variants[row]: row for row in range(first, stop)}
                locations = {
                    signature: (doc_ids[row], starts[row] + offset)
                    for variant, row in row_by_variant.items()
                    for offset, signature in enumerate(_string_signatures(*variant))
                }
                for signature, (doc_id, start) in locations.items():
                    key = b"%d %d %d %b" % (ranks[first], depths[first], *signature)
                    results.append(
                        (doc_id, start, start + length, xxhash.xxh3_128_digest(key))
                    )
        yield pa.record_batch(list(zip(*results)), schema=_COMPARISON_SCHEMA)


def _string_signatures(lead: int, count: int, margin: bytes) -> list[tuple[int, bytes]]:
    """Return the (lead, margin bytes) pairs that identify a suffix's substrings within its rank."""
    width = len(margin) - count + 1
    return [(lead - offset, margin[offset : offset + width]) for offset in range(count)]


def _find_repeated_strings(variant_counts: Counter) -> dict[tuple, range | list[int]]:
    """Map each distinct margin in a run to the offsets of its substrings that repeat in the run."""
    repeat_offsets = {
        variant: range(variant[1])
        for variant, count in variant_counts.items()
        if count > 1
    }
    if len(repeat_offsets) < len(variant_counts):
        signatures = {
            variant: _string_signatures(*variant) for variant in variant_counts
        }
        signature_counts = Counter(itertools.chain.from_iterable(signatures.values()))
        for variant in variant_counts.keys() - repeat_offsets.keys():
            repeat_offsets[variant] = [
                i
                for i, sig in enumerate(signatures[variant])
                if signature_counts[sig] > 1
            ]
    return repeat_offsets


def _collect_merged_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans and collect them into a sorted array."""
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return (
        merge_overlapping_spans(spans)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("removed_spans"))
    )


def merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document into ``doc_id``, ``start``, ``end`` rows."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    merged_start = when(coalesce(col("start") > prev_end, lit(True)), col("start"))
    return (
        spans.withColumn("opens_at", merged_start)
        .select("doc_id", F.max("opens_at").over(doc_window).alias("run"), "end")
        .groupBy("doc_id", col("run").alias("start"))
        .agg(F.max("end").alias("end"))
    )
