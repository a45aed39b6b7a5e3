"""Numpy views of Arrow batches, and the hashing that tasks do on them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Tasks work on this much text at a time, so that their temporary arrays stay in the CPU's cache.
BLOCK_BYTES = 1 << 18


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, as the SplitMix64 generator does."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def salted_hash(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """A hash of each value together with a small number, such as its place."""
    return splitmix64(values + salts.astype(np.uint64) * ODD_MULTIPLIER)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and the n + 1 bounds of its values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def rebatch_by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `BLOCK_BYTES` of ``text``. No row is split."""
    for batch in filter(len, batches):
        _, bounds = flatten_bytes(batch["text"])
        starts = run_starts(bounds[:-1] // BLOCK_BYTES)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal keys begins."""
    differs = np.ones(len(keys[0]), bool)
    differs[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(differs)


def incomplete_run_mask(batch: pa.RecordBatch, firsts: np.ndarray) -> np.ndarray:
    """Which runs may go on elsewhere: the ``crowded`` ones, and those at the batch's ends."""
    is_open = batch["crowded"].to_numpy(zero_copy_only=False)[firsts]
    is_open[[0, -1]] = True
    return is_open


def list_array(values: np.ndarray, sizes: Iterable[int]) -> pa.ListArray:
    """Cut the values into lists of the given sizes."""
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), values)
