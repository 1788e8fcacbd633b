"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

This follows SA-IS (Nong, Zhang and Chan 2009) and its external-memory variant (Bingmann, Fischer and Osipov
2013). A suffix is *S-type* if it is smaller than the next one and *L-type* otherwise; an *LMS* (leftmost S)
suffix is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, a forward pass places
all L-type suffixes and a backward pass all S-type ones. The LMS suffixes are sorted recursively, using a
reduced text of at most half the length.

Each pass pops suffixes from a priority queue and pushes their predecessors in the text, each with its LCP
with the adjacent suffix in rank order. To allow large batches, suffixes are bucketed by their first symbol
and its run length, and a whole run is pushed at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from indexloom.llm.arrays import expand_ranges, run_start_mask
from indexloom.llm.spill import RankQueue, SpillSpace

# Each queue entry packs a position into its high bits and an LCP length into its low bits.
_PREFIX_BITS = 15
MAX_PREFIX = (1 << _PREFIX_BITS) - 1
_BATCH_BITS = 24


def build_suffix_array(
    text: np.ndarray, max_lcp: int, space: SpillSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the previous one, capped at `max_lcp`.

    The text must end with a zero sentinel and contain no other zeros.
    """
    n_symbols = int(text.max()) + 1
    if (
        n_symbols == len(text)
        and (order := _order_if_distinct(text, space)) is not None
    ):
        return order, space.zeros(len(text), np.uint16)
    level = _Level.of(text, n_symbols, space)
    substring_order, _ = _induced_sort(level, level.valleys, None, 0)
    order, reduced_lcp = build_suffix_array(
        _rank_lms_substrings(level, substring_order), max_lcp, space
    )
    del substring_order
    lms_lcp = _compute_lms_lcp(level, order, reduced_lcp, max_lcp)
    for chunk in space.steps(len(order)):
        order[chunk] = level.valleys[order[chunk]]
    return _induced_sort(level, order, lms_lcp, max_lcp)


@dataclass(frozen=True)
class _Level:
    """One SA-IS recursion level: the text, its LMS positions (`valleys`), and run and bucket metadata."""

    text: np.ndarray
    space: SpillSpace
    valleys: np.ndarray
    bucket: np.ndarray
    # At the start of each run of equal symbols, the previous run's length: positive if S-type, negative if L-type.
    run_before: np.ndarray
    # Per bucket: the first symbol, its run length (negative for L-type suffixes), and the number of suffixes.
    symbol: np.ndarray
    repeats: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, n_symbols: int, space: SpillSpace) -> "_Level":
        # The buckets of symbol s start at offsets[2s] for L-type runs and at offsets[2s + 1] for S-type runs.
        offsets = space.zeros(2 * n_symbols + 1, np.int64)
        for _, lengths, run_codes in _runs(text, space):
            np.maximum.at(offsets, run_codes + 1, lengths)
        np.cumsum(offsets, out=offsets)
        bucket, run_before = (space.zeros(len(text) + 1, np.int64) for _ in range(2))
        symbol, repeats, size = (
            space.zeros(int(offsets[-1]), np.int64) for _ in range(3)
        )
        lms_positions = space.zeros(len(text) // 2 + 1, np.int64)
        n_lms = 0
        for starts, lengths, run_codes in _runs(text, space):
            ends = starts + lengths
            signs = 2 * (run_codes & 1) - 1
            run_before[ends] = signs * lengths
            batch_lms = starts[(signs > 0) & (run_before[starts] < 0)]
            lms_positions[n_lms : n_lms + len(batch_lms)] = batch_lms
            n_lms += len(batch_lms)
            run_ids = np.repeat(np.arange(len(starts)), lengths)
            remaining = (ends[run_ids] - np.arange(starts[0], ends[-1])) * signs[
                run_ids
            ]
            codes = run_codes[run_ids]
            # L-type suffixes sort by ascending run length, S-type suffixes by descending run length.
            buckets = offsets[(codes + 1) & ~1] - remaining - (remaining < 0)
            bucket[starts[0] : ends[-1]], symbol[buckets], repeats[buckets] = (
                buckets,
                codes >> 1,
                remaining,
            )
            np.add.at(size, buckets, 1)
        return cls(
            text,
            space,
            lms_positions[:n_lms],
            bucket,
            run_before,
            symbol,
            repeats,
            size,
        )


def _runs(
    text: np.ndarray, space: SpillSpace
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the starts, lengths and codes of equal-symbol runs. A code is twice the symbol, plus one if S-type."""
    start = 0
    for chunk in space.steps(len(text) - 1):
        ends = (
            np.flatnonzero(text[chunk] != text[chunk.start + 1 : chunk.stop + 1])
            + chunk.start
            + 1
        )
        if len(ends):
            starts = np.append(start, ends[:-1])
            symbols = text[starts].astype(np.int64)
            yield starts, ends - starts, 2 * symbols + (symbols < text[ends])
            start = ends[-1]
    yield np.array([start]), np.array([1]), np.array([1])


def _order_if_distinct(text: np.ndarray, space: SpillSpace) -> np.ndarray | None:
    order = space.zeros(len(text), np.int64)
    for chunk in space.steps(len(text)):
        order[text[chunk]] = np.arange(chunk.start, chunk.stop)
    is_inverse = (
        (text[order[chunk]] == np.arange(chunk.start, chunk.stop)).all()
        for chunk in space.steps(len(text))
    )
    return order if all(is_inverse) else None


def _induced_sort(
    level: _Level, lms_positions: np.ndarray, lcp: np.ndarray | None, max_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Induce the order of all suffixes from the sorted LMS suffixes and their LCP values.

    With unsorted LMS positions and `max_lcp` of 0, suffixes are sorted only up to their next LMS position.
    """
    ascending, lcp = _induction_pass(level, lms_positions, lcp, max_lcp, falling=True)
    descending, lcp = _induction_pass(
        level, ascending[::-1], lcp[:0:-1], max_lcp, falling=False
    )
    return descending[::-1], lcp[:0:-1]


def _induction_pass(
    level: _Level,
    seeds: np.ndarray,
    seed_lcp: np.ndarray | None,
    max_lcp: int,
    *,
    falling: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Induce L-type suffixes in a forward pass if `falling`, otherwise S-type suffixes in a backward pass.

    Returns them in scan order, merged with the seeds of the opposite type, and their LCP array, which has
    an extra trailing zero.
    """
    space, sign = level.space, -1 if falling else 1
    allocator = _BucketRankAllocator(level, falling)
    queue = RankQueue(allocator.total, space)
    for chunk in space.steps(len(seeds)):
        buckets = level.bucket[seeds[chunk]]
        # The sentinel in bucket 0 is never induced, so it seeds both passes.
        seed_indices = np.flatnonzero(
            (level.repeats[buckets] * sign < 0) | (buckets == 0)
        )
        _, seed_order, _, ranks = allocator.assign(buckets[seed_indices], seed_indices)
        queue.push(
            ranks,
            seeds[chunk][seed_order] << _PREFIX_BITS
            | (seed_lcp[chunk][seed_order] if max_lcp else 0),
        )
    order = space.zeros(allocator.total, np.int64)
    lcp = space.zeros(allocator.total + 1, np.uint16)
    lcp_tracker = _LcpTracker(level, max_lcp) if max_lcp else None
    for first_rank, entries in queue.drain():
        positions = order[first_rank : first_rank + len(entries)] = (
            entries >> _PREFIX_BITS
        )
        if lcp_tracker:
            lcp[first_rank : first_rank + len(entries)] = lcp_tracker.pop(
                first_rank, positions, entries & MAX_PREFIX
            )
        lengths = level.run_before[positions]
        sources = (lengths < 0 if falling else lengths > 0).nonzero()[0]
        if not len(sources):
            continue
        induced = positions[sources] - 1
        lengths = np.abs(lengths[sources])
        if len(long_runs := (lengths > 1).nonzero()[0]):
            remaining = lengths[long_runs] - 1
            induced = np.concatenate(
                (induced, expand_ranges(induced[long_runs] - remaining, remaining))
            )
            sources = np.concatenate((sources, sources[long_runs].repeat(remaining)))
        buckets, sources, is_first, ranks = allocator.assign(
            level.bucket[induced], sources
        )
        entries = positions[sources] - np.abs(level.repeats[buckets]) << _PREFIX_BITS
        queue.push(
            ranks,
            (
                entries | lcp_tracker.induce(buckets, sources, is_first)
                if lcp_tracker
                else entries
            ),
        )
    return order, lcp


class _BucketRankAllocator:
    """Allocates the ranks for one induction pass, in FIFO order within each bucket."""

    def __init__(self, level: _Level, falling: bool):
        space = level.space
        self._next = space.zeros(len(level.size) + 1, np.int64)
        if falling:
            for chunk in space.steps(len(level.size)):
                self._next[1:][chunk] = level.size[chunk] * (level.repeats[chunk] < 0)
            for chunk in space.steps(len(level.valleys)):
                np.add.at(self._next, level.bucket[level.valleys[chunk]] + 1, 1)
            self.total = int(np.cumsum(self._next, out=self._next)[-1])
        else:
            self.total = len(level.text)
            np.subtract(
                self.total,
                np.cumsum(level.size, out=self._next[:-1]),
                out=self._next[:-1],
            )

    def assign(
        self, buckets: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort a batch by bucket and index. Return both, a mask of bucket starts in the batch, and the ranks."""
        keys = buckets << _BATCH_BITS | indices
        keys.sort()
        buckets = keys >> _BATCH_BITS
        offsets = np.arange(len(keys))
        is_first = run_start_mask(buckets)
        ranks = (
            self._next[buckets] + offsets - np.maximum.accumulate(offsets * is_first)
        )
        np.add.at(self._next, buckets, 1)
        return buckets, keys & (1 << _BATCH_BITS) - 1, is_first, ranks


class _LcpTracker:
    """Tracks LCP values during one induction pass.

    The LCP of two adjacent suffixes in a bucket is the bucket's run length plus the minimum LCP between
    the two suffixes that induced them. For these range minimum queries, values from earlier batches are
    kept only if smaller than every later one, giving a monotonic stack of at most `max_lcp` + 1 entries.
    """

    def __init__(self, level: _Level, max_lcp: int):
        self._level, self._limit = level, max_lcp
        self._after_last_source = level.space.zeros(len(level.size), np.int64)
        self._ranks = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.uint16)
        self._last_bucket = np.zeros(1, np.int64)
        self._first = self._n_earlier = 0

    def pop(
        self, first_rank: int, positions: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Record and return the next batch's queued LCP values, recomputing those at bucket boundaries."""
        level = self._level
        buckets = np.concatenate((self._last_bucket, level.bucket[positions]))
        starts = (buckets[1:] != buckets[:-1]).nonzero()[0]
        before = buckets[starts]
        after = buckets[starts + 1]
        run_lengths = np.minimum(
            np.abs(level.repeats[before]), np.abs(level.repeats[after])
        )
        lcp[starts] = np.minimum(run_lengths, self._limit) * (
            level.symbol[before] == level.symbol[after]
        )
        running_min = np.minimum.accumulate(self._values[::-1])
        stack_indices = (
            len(running_min) - 1 - run_start_mask(running_min).nonzero()[0][::-1]
        )
        self._ranks = np.concatenate(
            (self._ranks[stack_indices], np.arange(first_rank, first_rank + len(lcp)))
        )
        self._values = np.concatenate(
            (self._values[stack_indices], lcp.astype(np.uint16))
        )
        self._first, self._n_earlier, self._last_bucket = (
            first_rank,
            len(stack_indices),
            buckets[-1:],
        )
        return lcp

    def induce(
        self, buckets: np.ndarray, sources: np.ndarray, is_first: np.ndarray
    ) -> np.ndarray:
        """Return the LCP values of the suffixes induced by the current batch. Inputs must be sorted by bucket."""
        end_ranks = sources + (self._first + 1)
        start_ranks = self._after_last_source[buckets]
        np.copyto(start_ranks[1:], end_ranks[:-1], where=~is_first[1:])
        np.maximum.at(self._after_last_source, buckets, end_ranks)
        range_starts = start_ranks + (self._n_earlier - self._first)
        before_batch = (start_ranks < self._first).nonzero()[0]
        range_starts[before_batch] = self._ranks[: self._n_earlier].searchsorted(
            start_ranks[before_batch]
        )
        source_lcp = _range_minima(
            self._values, range_starts, sources + (self._n_earlier + 1)
        )
        return np.minimum(
            np.abs(self._level.repeats[buckets]) + source_lcp, self._limit
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using a sparse table."""
    powers = ((ends - starts).astype(np.float64).view(np.int64) >> 52) - 1023
    table = np.empty((powers.max() + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(len(table) - 1):
        width = 1 << power
        np.minimum(
            table[power, :-width], table[power, width:], out=table[power + 1, :-width]
        )
    row_offsets = powers * len(values)
    flat = table.ravel()
    return np.minimum(
        flat[row_offsets + starts], flat[row_offsets + ends - (1 << powers)]
    )


def _rank_lms_substrings(level: _Level, substring_order: np.ndarray) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its dense rank among all LMS substrings."""
    space, lms_positions = level.space, level.valleys
    lms_ids = space.zeros(len(level.text), np.int64)
    ranks = space.zeros(len(lms_positions), np.int64)
    for chunk in space.steps(len(lms_positions) - 1):
        lms_ids[lms_positions[chunk]] = np.arange(chunk.start, chunk.stop) + 1
    # The last LMS position is the sentinel, which keeps rank zero.
    prev_index, last_rank = len(lms_positions) - 1, 0
    for chunk in space.steps(len(substring_order)):
        indices = lms_ids[substring_order[chunk]]
        indices = np.append(prev_index, indices[indices > 0] - 1)
        starts = lms_positions[indices]
        lengths = (
            lms_positions[np.minimum(indices + 1, len(lms_positions) - 1)] - starts + 1
        )
        compare_lengths = lengths[1:] * (lengths[1:] == lengths[:-1])
        is_new = (
            _common_prefix_lengths(level.text, starts[:-1], starts[1:], compare_lengths)
            < lengths[1:]
        )
        ranks[indices[1:]] = last_rank + np.cumsum(is_new)
        prev_index = indices[-1]
        last_rank = last_rank + int(is_new.sum())
    return ranks


def _compute_lms_lcp(
    level: _Level, order: np.ndarray, reduced_lcp: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Compute the sorted LMS suffixes' LCPs: the length of their shared LMS substrings plus any further match."""
    lms = level.valleys
    lcp = level.space.zeros(len(order), np.uint16)
    for chunk in level.space.steps(len(order) - 1):
        left = order[chunk]
        right = order[1:][chunk]
        n_shared = reduced_lcp[1:][chunk]
        tails = lms[right + n_shared]
        base_lcp = np.minimum(tails - lms[right], max_lcp)
        lcp[1:][chunk] = base_lcp + _common_prefix_lengths(
            level.text, lms[left + n_shared], tails, max_lcp - base_lcp
        )
    return lcp


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions, capped at that pair's limit."""
    lengths = np.zeros(len(left), np.int64)
    active, n_matched = (limits > 0).nonzero()[0], 0
    while len(active):
        shifted = text[n_matched:]
        active = active[shifted[left[active]] == shifted[right[active]]]
        n_matched += 1
        lengths[active] = n_matched
        active = active[limits[active] > n_matched]
    return lengths
