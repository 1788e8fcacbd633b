"""Small helpers for the numpy and Arrow arrays that tasks work on."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

# 2^64 divided by the golden ratio, the usual multiplier for scrambling bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each piece holds about `piece_bytes` of a binary column without nulls."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch[column]).to_numpy(), piece_bytes
        ):
            yield batch.slice(start, end - start)


def split_by_weight(weights: np.ndarray, capacity: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items that weigh less than `capacity` without their last item."""
    starts = np.flatnonzero(run_start_mask(offsets(weights)[:-1] // capacity)).tolist()
    return zip(starts, [*starts[1:], len(weights)], strict=False)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts if all are laid end to end, and lastly where they end."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    borders = offsets(lengths)
    return np.repeat(starts - borders[:-1], lengths) + np.arange(borders[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """For each row, whether it is the first or differs in some column from the one before."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the union of ranges, in order. Ranges that only touch stay apart."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] >= reach[:-1]
    return starts[is_first], reach[np.roll(is_first, -1)]


def iter_byte_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """The bytes of each range, one at a time."""
    return map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))


def hash_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The two halves of the 128-bit digest of each range."""
    halves = np.fromiter(
        map(xxh3_128_digest, iter_byte_slices(data, starts, ends)), "S16", len(starts)
    ).view(np.uint64)
    return halves[0::2], halves[1::2]


def remove_byte_ranges(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    gap_starts: np.ndarray,
    gap_ends: np.ndarray,
) -> list[bytes]:
    """The bytes of each range without the gaps in it. Ranges and gaps are in order, and each gap lies in a range."""
    stretches = iter_byte_slices(
        data, np.sort(np.append(starts, gap_ends)), np.sort(np.append(gap_starts, ends))
    )
    n_gaps = np.searchsorted(gap_starts, ends) - np.searchsorted(gap_starts, starts)
    return [b"".join(islice(stretches, count + 1)) for count in n_gaps.tolist()]


def hash_partition(values: np.ndarray, n_places: int | np.ndarray) -> np.ndarray:
    """Deal integers out evenly over up to 2^32 places, equal ones to the same."""
    hashes = values.astype(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(32)
    return (hashes * np.asarray(n_places, np.uint64) >> np.uint64(32)).view(np.int64)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive values, made by doubling the covered width."""
    hashes, covered = values.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        left = hashes[:-step] * GOLDEN_RATIO_64
        left ^= left >> np.uint64(29)
        left += hashes[step:]
        left *= GOLDEN_RATIO_64
        hashes, covered = left, covered + step
    return hashes


def to_binary_array(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The bytes of `data` between consecutive `borders`, which count its elements."""
    byte_borders = pa.array(borders * np.int64(data.itemsize)).cast(pa.int32())
    buffers = [None, byte_borders.buffers()[1], pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(borders) - 1, buffers)
