"""Substring deduplication: keep only the first occurrence of each passage that is repeated in the corpus.

Most word windows are unique. A count-min sketch filters those out at a cost of four shuffled bytes per
window, and only the remaining candidates are grouped. The sketch never underestimates, so no duplicate is missed.

1. Each block builds a sketch of its windows. A corpus-wide sketch would not fit on one machine, so it
   is hash-partitioned into slices, and each block's contribution to a slice is shuffled in sparse form.
2. Each slice merges the partial sketches and assigns a group to every window with an estimated count of two
   or more. Adjacent windows of a duplicated passage share a group, so they are shuffled as one run of text.
3. Each group compares its windows exactly, and every occurrence after the first is removed.

A block sends each distinct window to its group only once, and the windows of a passage found in many blocks
are spread across all groups. This avoids skew even when a passage appears in a third of all documents.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from indexloom.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_byte_slices,
    remove_byte_ranges,
    expand_ranges,
    merge_ranges,
    offsets,
    run_start_mask,
    hash_partition,
    split_by_weight,
    rolling_hashes,
)
from indexloom.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    RESOLVED,
    Block,
    Blocks,
    to_routing_keys,
    match_responses,
    pack_messages,
    to_records,
    unpack_messages,
)

# These settings give a false positive rate of about 1 in 400 unique windows.
_SKETCH_DEPTH = 4
_COUNTERS_PER_WINDOW = 4
_WINDOWS_PER_BATCH = 1 << 20

_ROUTE_DTYPE = np.dtype([("key", "<u4"), ("group", "<u4")])
_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("n_windows", "<u4")])
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text binary"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    *,
    block_bytes: int = BLOCK_BYTES,
    copies_per_group: int = 128
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Duplicates are detected on the original input,
    before any removal. Returns `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by
    spaces. A group receives at most `copies_per_group` copies of a whole passage; neither that limit nor
    `block_bytes` affects the result.

    Null text is treated as empty, and text shorter than a window keeps all its words. Repeated rows are
    treated as ordinary duplicates. Null ids sort last, and ties on id are broken in an arbitrary but
    deterministic order. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = Blocks.of(docs, block_bytes)
    sketches = blocks.send(partial(_build_sketch, window=window, n_slices=blocks.count))
    routes = blocks.answer(
        sketches,
        partial(_merge_sketches, n_groups=blocks.count, most_copies=copies_per_group),
    )
    candidates = blocks.receive(
        routes,
        partial(_emit_candidates, window=window, n_slices=blocks.count),
        MESSAGE_SCHEMA,
    )
    duplicates = blocks.answer(
        candidates, partial(_find_duplicate_windows, window=window)
    )
    cleaned = blocks.finish(
        duplicates, partial(_remove_windows, window=window), _RESULT_SCHEMA
    )
    return cleaned.withColumn("text", cleaned.text.cast("string"))


def estimate_counts(keys: np.ndarray, width: int) -> np.ndarray:
    """Estimate the count of each key using a count-min sketch with `width` counters per row."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    state = keys.astype(np.uint64)
    for _ in range(_SKETCH_DEPTH):
        state = (state ^ state >> np.uint64(31)) * GOLDEN_RATIO_64
        buckets = hash_partition(state, width)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


@dataclass(frozen=True)
class _Words:
    """The words of multiple texts, indexed consecutively. In `text`, each word is followed by a single space."""

    text: bytes
    word_offsets: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Words":
        return cls.of_spaced([b" ".join([*text.split(), b""]) for text in block.texts])

    @classmethod
    def of_spaced(cls, texts: list[bytes]) -> "_Words":
        joined = b"".join(texts)
        word_offsets = np.append(
            0, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1
        )
        return cls(
            joined,
            word_offsets,
            np.searchsorted(word_offsets, offsets(list(map(len, texts)))),
        )

    def were_seen(
        self,
        starts: np.ndarray,
        window: int,
        seen: dict[bytes, int],
        base_index: int = 0,
    ) -> np.ndarray:
        """Return a mask of windows already in `seen`, adding new ones in order with their index from `base_index`."""
        windows = iter_byte_slices(
            self.text, self.word_offsets[starts], self.word_offsets[starts + window]
        )
        first_seen = np.fromiter(
            map(seen.setdefault, windows, count(base_index)), np.int64, len(starts)
        )
        return first_seen < base_index + np.arange(len(starts))


def _hash_block_windows(
    block: Block, window: int, n_slices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and sketch routing key of each window in a block."""
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in block.texts
    ]
    n_words = np.array(list(map(len, word_hashes)))
    starts = expand_ranges(offsets(n_words)[:-1], np.maximum(n_words - window + 1, 0))
    return starts, to_routing_keys(
        rolling_hashes(np.concatenate(word_hashes), window)[starts], n_slices
    )


def _build_sketch(block: Block, window: int, n_slices: int) -> pa.Table:
    """Build a block's sparse sketch, emitting each window key once, or twice if it repeats within the block."""
    keys = np.sort(_hash_block_windows(block, window, n_slices)[1])
    keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
    return pack_messages(keys.astype(np.uint32), keys >> np.uint64(32), block.number)


def _merge_sketches(
    sketches: pa.Table, slice_number: int, n_groups: int, most_copies: int
) -> pa.Table:
    """Assign each candidate duplicate key to a group by hashing its first and last block, or the key itself if it is hot."""
    keys, senders = unpack_messages(sketches, np.uint32)
    is_candidate = estimate_counts(keys, _COUNTERS_PER_WINDOW * len(keys)) > 1
    key_block_pairs = np.sort(
        keys[is_candidate].astype(np.int64) << 31 | senders[is_candidate]
    )
    keys, senders = np.divmod(key_block_pairs[run_start_mask(key_block_pairs)], 1 << 31)
    key_bounds = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
    first_idx = key_bounds[:-1]
    last_idx = key_bounds[1:] - 1
    n_blocks = np.diff(key_bounds)
    groups = hash_partition(
        np.where(
            n_blocks > most_copies,
            keys[first_idx],
            senders[first_idx] << 31 | senders[last_idx],
        ),
        n_groups,
    )
    return pack_messages(
        to_records(_ROUTE_DTYPE, keys, np.repeat(groups, n_blocks)),
        senders,
        slice_number,
    )


def _emit_candidates(
    block: Block, answers: pa.Table, window: int, n_slices: int
) -> pa.Table:
    """Send the block's first occurrence of each candidate window to its group; resolve later ones locally as duplicates."""
    starts, keys = _hash_block_windows(block, window, n_slices)
    is_candidate, routes = match_responses(keys, answers, _ROUTE_DTYPE)
    words = _Words.of(block)
    starts = starts[is_candidate]
    groups = np.where(
        words.were_seen(starts, window, {}), RESOLVED, routes["group"].astype(np.int64)
    )
    doc_idx = np.searchsorted(words.first_words, starts, "right") - 1
    run_starts, n_windows = _runs(starts, doc_idx, groups)
    doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    runs = to_records(
        _RUN_DTYPE, doc_ids[doc_idx[run_starts]], starts[run_starts], n_windows
    )
    is_unresolved = groups[run_starts] != RESOLVED
    unresolved = runs[is_unresolved]
    resolved = runs[~is_unresolved]
    texts = iter_byte_slices(
        words.text,
        *(
            words.word_offsets[word_idx]
            for word_idx in _covered_word_ranges(unresolved, window)
        )
    )
    return pa.concat_tables(
        [
            pack_messages(
                unresolved, groups[run_starts][is_unresolved], block.number, list(texts)
            ),
            pack_messages(resolved, np.full(len(resolved), block.number), RESOLVED),
        ]
    )


def _find_duplicate_windows(
    parcels: pa.Table, group_number: int, window: int
) -> pa.Table:
    runs, senders = unpack_messages(parcels, _RUN_DTYPE)
    words = _Words.of_spaced(parcels["texts"].to_pylist())
    n_windows = runs["n_windows"].astype(np.int64)
    run_offsets = offsets(n_windows + window - 1)
    corpus_order = np.lexsort((runs["start"], senders, runs["doc_id"]))
    duplicates = [runs[:0]]
    source_blocks = [senders[:0]]
    seen = {}
    n_processed = 0
    for batch_start, batch_end in split_by_weight(
        n_windows[corpus_order], _WINDOWS_PER_BATCH
    ):
        batch = corpus_order[batch_start:batch_end]
        starts = expand_ranges(run_offsets[batch], n_windows[batch])
        run_idx = np.repeat(batch, n_windows[batch])
        is_duplicate = words.were_seen(starts, window, seen, n_processed)
        n_processed = n_processed + len(starts)
        run_starts, lengths = _runs(starts[is_duplicate], run_idx[is_duplicate])
        starts = starts[is_duplicate][run_starts]
        run_idx = run_idx[is_duplicate][run_starts]
        duplicates.append(
            to_records(
                _RUN_DTYPE,
                runs["doc_id"][run_idx],
                runs["start"][run_idx] + starts - run_offsets[run_idx],
                lengths,
            )
        )
        source_blocks.append(senders[run_idx])
    return pack_messages(
        np.concatenate(duplicates), np.concatenate(source_blocks), group_number
    )


def _runs(starts: np.ndarray, *labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into `starts` and the length of each run of consecutive windows with the same labels."""
    run_starts = np.flatnonzero(
        run_start_mask(starts - np.arange(len(starts)), *labels)
    )
    return run_starts, np.diff(run_starts, append=len(starts))


def _covered_word_ranges(
    runs: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = runs["start"].astype(np.int64)
    return starts, starts + runs["n_windows"] + window - 1


def _remove_windows(block: Block, repeats: pa.Table, window: int) -> pa.Table:
    words = _Words.of(block)
    span_starts, span_ends = merge_ranges(
        *_covered_word_ranges(unpack_messages(repeats, _RUN_DTYPE)[0], window)
    )
    doc_span_offsets = np.searchsorted(span_starts, words.first_words)
    doc_bounds = words.word_offsets[words.first_words]
    cleaned = remove_byte_ranges(
        words.text,
        doc_bounds[:-1],
        doc_bounds[1:],
        words.word_offsets[span_starts],
        words.word_offsets[span_ends],
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": np.diff(words.first_words),
            "n_removed": np.diff(offsets(span_ends - span_starts)[doc_span_offsets]),
            "text": [text[:-1] for text in cleaned],
        }
    )
