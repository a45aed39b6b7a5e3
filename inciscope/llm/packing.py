"""Best-fit packing of documents into training sequences of several allowed lengths.

Best-fit decreasing keeps documents whole, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). Sequence lengths are chosen as in variable-sized bin packing: a new sequence gets
the length with the lowest cost per token, and is then downsized to the cheapest length that fits.
"""

import bisect
import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from inciscope.sources.scratch import materialize

_PLACEMENT_DDL = (
    "doc_id bigint, piece int, token_start bigint, n_tokens int, "
    "sequence_id bigint, capacity int, offset int"
)


def training_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the cost of one sequence of each length, in tokens.

    The cost is the sum of a fixed ``overhead``, a linear term, and a quadratic attention term that
    equals the linear term at length ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, into sequences.

    ``costs`` maps each allowed length to its cost and defaults to `training_costs`. Only documents
    over the maximum length are split, into pieces of that length plus a remainder. Returns one row
    per piece: ``doc_id``, ``piece``, its ``token_start`` and ``n_tokens`` within the document, and
    its assigned ``sequence_id``, ``capacity`` and ``offset``.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, each packed independently.
    The result does not depend on input partitioning; ties are broken by the smaller id.

    A document with a null or non-positive count gets one row with 0 tokens and a null placement.
    Rows with a null id are dropped, and duplicate ids are merged by keeping the maximum count.
    """
    costs = dict(training_costs() if costs is None else costs)
    if min(costs, default=0) < 1:
        raise ValueError(
            "costs must name at least one sequence length, and only positive ones"
        )
    max_length = max(costs)
    total_tokens = col("total")
    documents = materialize(
        token_counts.filter(col("doc_id").isNotNull())
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(greatest(F.max("n_tokens").cast("bigint"), lit(0)).alias("total"))
    )
    last_piece = greatest(ceil(total_tokens / max_length) - 1, lit(0)).cast("int")
    token_start = col("piece").cast("bigint") * max_length
    pieces = documents.withColumn(
        "piece", explode(sequence(lit(0), last_piece))
    ).select(
        "doc_id",
        "piece",
        token_start.alias("token_start"),
        least(total_tokens - token_start, lit(max_length))
        .cast("int")
        .alias("n_tokens"),
    )
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        lengths = shard["n_tokens"].to_numpy()
        is_empty = lengths == 0
        placements = np.zeros((3, len(lengths)), np.int64)
        placements[:, ~is_empty] = best_fit(lengths[~is_empty].tolist(), costs)
        bins, capacities, offsets = placements
        return (
            shard.append_column(
                "sequence_id", pa.array(bins * n_shards + key[0].as_py(), mask=is_empty)
            )
            .append_column("capacity", pa.array(capacities, pa.int32(), mask=is_empty))
            .append_column("offset", pa.array(offsets, pa.int32(), mask=is_empty))
        )

    sharded = pieces.withColumn(
        "shard", pmod(xxhash64("doc_id", "piece"), lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_DDL)


def assemble_sequences(
    placements: DataFrame, encoded: DataFrame, pad_id: int
) -> DataFrame:
    """Build token sequences from the placements returned by `pack_sequences`.

    ``encoded`` must have ``doc_id`` and ``token_ids``, with one row per id. Returns ``sequence_id``,
    ``capacity``, the ``doc_ids`` and ``offsets`` of its pieces, and ``token_ids`` padded to capacity.
    """
    ids = F.slice("token_ids", col("token_start").cast("int") + 1, col("n_tokens"))
    part = struct("offset", "doc_id", ids.alias("ids"))
    parts = col("parts")
    tokens = flatten("parts.ids")
    padding = array_repeat(lit(pad_id), col("capacity") - F.size(tokens))
    return (
        placements.filter(col("sequence_id").isNotNull())
        .join(encoded.select("doc_id", "token_ids"), "doc_id")
        .groupBy("sequence_id", "capacity")
        .agg(sort_array(collect_list(part)).alias("parts"))
        .select(
            "sequence_id",
            "capacity",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
            concat(tokens, padding).alias("token_ids"),
        )
    )


def best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> list[list[int]]:
    """Pack items in order and return their bin indices, final bin capacities and offsets."""
    sizes_by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, -size))
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    open_bins: list[tuple[int, int]] = []
    loads, bins, offsets = [], [], []
    for length in lengths:
        best_index = bisect.bisect_left(open_bins, (length, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space, bin_id = next(
                size for size in sizes_by_unit_cost if size >= length
            ), len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_id))
    capacities = [
        next(size for size in sizes_by_cost if size >= load) for load in loads
    ]
    return [bins, [capacities[bin_id] for bin_id in bins], offsets]
