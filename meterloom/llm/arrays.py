"""NumPy and Arrow helpers for processing data within a Spark task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads small differences over the high bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Bytes of text processed per chunk, small enough for the derived arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 17


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into even chunks of about ``chunk_bytes`` in ``column``, which must have no nulls."""
    for batch in batches:
        if len(batch):
            end_offsets = np.cumsum(
                pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
            )
            num_chunks = end_offsets[-1] // chunk_bytes + 1
            split_points = np.searchsorted(
                end_offsets,
                np.arange(1, num_chunks) * end_offsets[-1] // num_chunks,
                "right",
            )
            for start, end in pairwise(
                np.union1d(split_points, [0, len(batch)]).tolist()
            ):
                yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def decode_strings(values: pa.Array) -> list[str]:
    """Decode a column to strings. Invalid UTF-8 bytes, which Spark allows, become replacement characters."""
    return [
        (value or b"").decode(errors="replace")
        for value in values.cast(pa.large_binary()).to_pylist()
    ]


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``width`` symbols. Only the high bits are well mixed."""
    hashes = symbols.astype(np.uint64)
    current_width = 1
    hashes *= np.uint64(HASH_MULTIPLIER)
    while current_width < width:
        step = min(current_width, width - current_width)
        next_hashes = hashes[:-step] * np.uint64(
            pow(HASH_MULTIPLIER, current_width, 1 << 64)
        )
        next_hashes += hashes[step:]
        hashes = next_hashes
        current_width = current_width + step
    return hashes


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within its group, given the sizes of contiguous groups."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
