"""Suffix-array deduplication: remove all occurrences of any long byte sequence that is repeated in the corpus.

A suffix array of the whole corpus does not fit on one machine, so windows of `min_length` bytes are
partitioned into shards that co-locate identical windows, and a suffix array is built per shard.

1. Each window selects an *anchor*, a long substring, based only on its content. Anchors are counted across
   the corpus. A window whose anchor is unique cannot be a duplicate and is not sent to any shard.
2. An anchor's first occurrence determines its shard. Adjacent windows of a duplicated passage
   are therefore routed to the same shard and shuffled as a single text *segment*.
3. Each shard sorts the suffixes of its segments (`induced_sort`). A window is a duplicate if its suffix
   shares a `min_length`-byte prefix with an adjacent suffix, or if its segment occurs more than once.
4. Windows of a hot anchor are salted across several shards. Each of these emits 128-bit digests of the
   distinct windows in its suffix array, and the lists are merged to find cross-shard duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct
from xxhash import xxh3_64_intdigest

from indexloom.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_byte_slices,
    remove_byte_ranges,
    hash_ranges,
    expand_ranges,
    merge_ranges,
    offsets,
    run_start_mask,
    hash_partition,
    split_by_weight,
)
from indexloom.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    RESOLVED,
    Block,
    Blocks,
    to_routing_keys,
    repartition_by_group_id,
    match_responses,
    pack_messages,
    to_records,
    unpack_messages,
)
from indexloom.llm.induced_sort import MAX_PREFIX, build_suffix_array
from indexloom.llm.spill import SpillSpace
from indexloom.storage.files import Folder
from indexloom.storage.scratch import get_checkpoint_dir

# Anchors are selected by the hash of their first eight bytes.
_NGRAM_BYTES = 8
# Anchors that first occur in the same 4 KB chunk share a shard. The chunk size also caps the windows per segment.
_PIECE_BITS = 12
_WINDOWS_PER_BATCH = 1 << 15
# In a shard's text, symbol 0 is the end sentinel and byte values are offset to sort after the separator.
_SEPARATOR, _FIRST_BYTE = 1, 2
_EQUALS_PREVIOUS = np.uint8(1)
_EQUALS_NEXT = np.uint8(2)

_ANCHOR_DTYPE = np.dtype([("key", "<u4"), ("piece", "<u2"), ("count", "<u2")])
_ROUTE_DTYPE = np.dtype([("key", "<u4"), ("shard", "<u4"), ("spread_bits", "u1")])
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("n_windows", "<u4")])
_WINDOW_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("block", "<u4"), ("start", "<u4")]
)
_SEGMENT_SCHEMA = (
    "shard bigint, is_spread boolean, block bigint, start bigint, text binary"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    *,
    block_bytes: int = BLOCK_BYTES,
    copies_per_shard: int = 512,
    memory_symbols: int = 1 << 21,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_length`-byte sequence that also occurs at another position.

    Matches are computed on the original input. They may overlap or fall within one document, but never span
    documents. Returns `doc_id`, `n_bytes`, `removed` (maximal ranges, as `start` and exclusive `end`) and
    `kept`, the remaining bytes, which may contain partial characters.

    A shard receives at most about `copies_per_shard` occurrences of a passage. Shards larger than
    `memory_symbols` bytes are sorted on disk in `spill_dir`, which must be mounted on the executors. It
    defaults to `spark.checkpoint.dir`; if that is not a mounted path, these shards stay in memory.

    Null text is treated as empty, and text shorter than `min_length` is unchanged. Duplicate rows count as
    ordinary repeats. IDs are passed through, so they may be null or non-unique. Empty input returns no rows.
    """
    if not _NGRAM_BYTES <= min_length <= MAX_PREFIX:
        raise ValueError(f"min_length must be from {_NGRAM_BYTES} to {MAX_PREFIX}")
    spill_space = SpillSpace(spill_dir or _get_shared_spill_dir(docs), memory_symbols)
    blocks = Blocks.of(docs, block_bytes)
    shard_kwargs = {"length": min_length, "n_shards": blocks.count}

    def sort_shard(segments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for messages in _find_repeats(segments, spill_space, **shard_kwargs):
            yield from messages.to_batches()

    anchors = blocks.send(partial(_emit_anchors, **shard_kwargs))
    routes = blocks.answer(
        anchors,
        partial(
            _route_anchors, n_shards=blocks.count, copies_per_shard=copies_per_shard
        ),
    )
    segments = repartition_by_group_id(
        blocks.receive(
            routes, partial(_extract_segments, **shard_kwargs), _SEGMENT_SCHEMA
        ),
        "shard",
        blocks.n_tasks,
    )
    locations = sort_array(collect_list(struct("block", "start"))).alias("places")
    shards = (
        segments.groupBy("shard", "is_spread", "text").agg(locations).groupBy("shard")
    )
    spans = blocks.answer(
        shards.applyInArrow(sort_shard, MESSAGE_SCHEMA), _merge_window_lists
    )
    return blocks.finish(
        spans, partial(_remove_spans, length=min_length), _RESULT_SCHEMA
    )


def _get_shared_spill_dir(docs: DataFrame) -> str | None:
    checkpoint_dir = Folder(docs.sparkSession, get_checkpoint_dir(docs.sparkSession))
    if urlparse(checkpoint_dir.uri).scheme != "file":
        return None
    return checkpoint_dir.uri_of(
        checkpoint_dir.claim_for_session("indexloom-spill")
    ).removeprefix("file:")


def _concat_block_texts(block: Block) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a block's texts joined by a one-byte separator, with the start and end offset of each."""
    boundaries = offsets([len(text) + 1 for text in block.texts])
    return b" ".join(block.texts), boundaries[:-1], boundaries[1:] - 1


@dataclass(frozen=True)
class _Runs:
    """A block's windows, grouped into consecutive runs that share an anchor."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    anchor_keys: np.ndarray

    @classmethod
    def of(cls, block: Block, length: int, n_slices: int) -> "_Runs":
        data, doc_starts, doc_ends = _concat_block_texts(block)
        anchor_length = max(_NGRAM_BYTES, length - length // 3)
        anchors = _find_minimizers(data, length, length - anchor_length + 1)
        invalid_starts = np.maximum(doc_starts, doc_ends - length + 1)
        anchors[expand_ranges(invalid_starts, doc_ends + 1 - invalid_starts)] = -1
        boundaries = np.flatnonzero(run_start_mask(anchors))
        is_window = anchors[boundaries[:-1]] >= 0
        starts = boundaries[:-1][is_window]
        ends = boundaries[1:][is_window]
        anchor_texts = iter_byte_slices(
            data, anchors[starts], anchors[starts] + anchor_length
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, anchor_texts), np.uint64, len(starts)
        )
        return cls(data, starts, ends, to_routing_keys(hashes, n_slices))


def _find_minimizers(data: bytes, length: int, n_candidates: int) -> np.ndarray:
    """Return the offset of the leftmost minimum-hash n-gram among each window's first `n_candidates` positions."""
    minimizers = np.full(len(data) + 1, -1, np.int32)
    n_windows = len(data) - length + 1
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        n_grams = min(_WINDOWS_PER_BATCH, n_windows - start) + n_candidates - 1
        keys = np.ndarray(n_grams, "<u8", data, start, (1,)) * GOLDEN_RATIO_64
        keys &= np.uint64(0xFFFFFFFF00000000)
        keys |= np.arange(start, start + n_grams, dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        minimizers[start : start + len(keys)] = keys.astype(np.uint32)
    return minimizers


def _emit_anchors(block: Block, length: int, n_shards: int) -> pa.Table:
    runs = _Runs.of(block, length, n_shards)
    keys, first_indices, counts = np.unique(
        runs.anchor_keys, return_index=True, return_counts=True
    )
    anchors = to_records(
        _ANCHOR_DTYPE,
        keys,
        runs.starts[first_indices] >> _PIECE_BITS,
        np.minimum(counts, 0xFFFF),
    )
    return pack_messages(anchors, keys >> np.uint64(32), block.number)


def _route_anchors(
    parcels: pa.Table, slice_number: int, n_shards: int, copies_per_shard: int
) -> pa.Table:
    """Send each repeated anchor's base shard and number of salt bits to the blocks that contain it."""
    anchors, senders = unpack_messages(parcels, _ANCHOR_DTYPE)
    order = np.lexsort((senders, anchors["key"]))
    anchors, senders = anchors[order], senders[order]
    is_first = run_start_mask(anchors["key"])
    group_ids = np.cumsum(is_first) - 1
    counts = np.bincount(group_ids, anchors["count"])[group_ids]
    shards = hash_partition(
        senders[is_first] << 16 | anchors["piece"][is_first], n_shards
    )[group_ids]
    spread_bits = np.ceil(np.log2(np.maximum(counts / copies_per_shard, 1)))
    return pack_messages(
        to_records(_ROUTE_DTYPE, anchors["key"], shards, spread_bits)[counts > 1],
        senders[counts > 1],
        slice_number,
    )


def _extract_segments(
    block: Block, parcels: pa.Table, length: int, n_shards: int
) -> pa.Table:
    runs = _Runs.of(block, length, n_shards)
    is_routed, routes = match_responses(runs.anchor_keys, parcels, _ROUTE_DTYPE)
    starts = runs.starts[is_routed]
    ends = runs.ends[is_routed]
    is_first = run_start_mask(routes["shard"], routes["spread_bits"]) | (
        starts != np.roll(ends, 1)
    )
    routes = routes[is_first]
    starts = starts[is_first]
    ends = ends[np.roll(is_first, -1)]
    n_chunks = (ends - starts - 1 >> _PIECE_BITS) + 1
    run_ids = np.repeat(np.arange(len(starts)), n_chunks)
    starts = starts[run_ids] + (
        expand_ranges(np.zeros_like(n_chunks), n_chunks) << _PIECE_BITS
    )
    routes = routes[run_ids]
    ends = np.minimum(ends[run_ids], starts + (1 << _PIECE_BITS))
    salts = hash_partition(
        starts + (block.number << 32), 1 << routes["spread_bits"].astype(np.int64)
    )
    return pa.table(
        {
            "shard": (routes["shard"] + salts) % n_shards,
            "is_spread": routes["spread_bits"] > 0,
            "block": np.full(len(starts), block.number),
            "start": starts,
            "text": pa.array(
                iter_byte_slices(runs.data, starts, ends + length - 1), pa.binary()
            ),
        }
    )


def _find_repeats(
    batches: Iterator[pa.RecordBatch],
    spill_space: SpillSpace,
    length: int,
    n_shards: int,
) -> Iterator[pa.Table]:
    """Yield messages with a shard's duplicate spans and the distinct windows of its salted segments."""
    text, segments = _read_shard(batches, spill_space)
    suffix_array, lcp = build_suffix_array(text, length, spill_space)
    match_flags = spill_space.zeros(len(text), np.uint8)
    for chunk in spill_space.steps(len(text)):
        ranks = np.flatnonzero(lcp[chunk] == length) + chunk.start
        match_flags[suffix_array[ranks]] |= _EQUALS_PREVIOUS
        match_flags[suffix_array[ranks - 1]] |= _EQUALS_NEXT
    del suffix_array, lcp
    boundaries = offsets(segments["n_bytes"].to_numpy() + 1)
    for start, end in split_by_weight(
        np.diff(boundaries), max(1, spill_space.capacity // 2)
    ):
        batch = segments.slice(start, end - start)
        text_slice = slice(boundaries[start], boundaries[end])
        yield from _emit_matches(
            batch, text[text_slice], match_flags[text_slice], length, n_shards
        )


def _read_shard(
    batches: Iterator[pa.RecordBatch], spill_space: SpillSpace
) -> tuple[np.ndarray, pa.Table]:
    """Return the segments as one symbol array for suffix sorting, along with their metadata."""
    metadata = []

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in batches:
            n_bytes = pc.binary_length(batch["text"])
            metadata.append(
                batch.select(["is_spread", "places"]).append_column("n_bytes", n_bytes)
            )
            symbols = np.frombuffer(
                b" ".join([*batch["text"].to_pylist(), b""]), np.uint8
            ) + np.uint16(_FIRST_BYTE)
            symbols[np.cumsum(n_bytes.to_numpy() + 1) - 1] = _SEPARATOR
            yield symbols
        yield np.zeros(1, np.uint16)

    return spill_space.concatenate(iter_symbols()), pa.Table.from_batches(metadata)


def _emit_matches(
    segments: pa.Table,
    text: np.ndarray,
    match_flags: np.ndarray,
    length: int,
    n_shards: int,
) -> Iterator[pa.Table]:
    n_bytes = segments["n_bytes"].to_numpy()
    n_locations = pc.list_value_length(segments["places"]).to_numpy()
    block_ids, block_offsets = (
        field.to_numpy() for field in pc.list_flatten(segments["places"]).flatten()
    )
    first_locations = offsets(n_locations)
    segment_starts = offsets(n_bytes + 1)[:-1]
    windows = expand_ranges(segment_starts, n_bytes - length + 1)
    segment_ids = np.repeat(np.arange(len(n_bytes)), n_bytes - length + 1)

    is_repeated = (match_flags[windows] > 0) | (n_locations[segment_ids] > 1)
    boundaries = np.append(
        np.flatnonzero(run_start_mask(segment_ids, is_repeated)), len(windows)
    )
    runs = np.flatnonzero(is_repeated[boundaries[:-1]])
    run_segments = segment_ids[boundaries[runs]]
    locations = expand_ranges(first_locations[run_segments], n_locations[run_segments])
    runs = np.repeat(runs, n_locations[run_segments])
    starts = (
        block_offsets[locations]
        + windows[boundaries[runs]]
        - segment_starts[segment_ids[boundaries[runs]]]
    )
    yield pack_messages(
        to_records(_SPAN_DTYPE, starts, np.diff(boundaries)[runs]),
        block_ids[locations],
        RESOLVED,
    )

    needs_digest = segments["is_spread"].to_numpy()[segment_ids] & (
        match_flags[windows] & _EQUALS_PREVIOUS == 0
    )
    windows = windows[needs_digest]
    segment_ids = segment_ids[needs_digest]
    high, low = hash_ranges(
        (text - np.uint16(_FIRST_BYTE)).astype(np.uint8).tobytes(),
        windows,
        windows + length,
    )
    locations = first_locations[segment_ids]
    starts = block_offsets[locations] + windows - segment_starts[segment_ids]
    yield pack_messages(
        to_records(_WINDOW_DTYPE, high, low, block_ids[locations], starts),
        high % np.uint64(n_shards),
        0,
    )


def _merge_window_lists(parcels: pa.Table, group_number: int) -> pa.Table:
    """Find windows reported by more than one shard and send them to their source blocks as spans."""
    windows = unpack_messages(parcels, _WINDOW_DTYPE)[0]
    windows = windows[np.lexsort((windows["low"], windows["high"]))]
    is_first = run_start_mask(windows["high"], windows["low"])
    duplicates = windows[~(is_first & np.roll(is_first, -1))]
    return pack_messages(
        to_records(_SPAN_DTYPE, duplicates["start"], np.ones(len(duplicates))),
        duplicates["block"],
        group_number,
    )


def _remove_spans(block: Block, parcels: pa.Table, length: int) -> pa.Table:
    data, doc_starts, doc_ends = _concat_block_texts(block)
    spans = unpack_messages(parcels, _SPAN_DTYPE)[0]
    starts = spans["start"].astype(np.int64)
    # Extend spans by one byte so adjacent ones merge; the separator byte prevents merging across documents.
    starts, ends = merge_ranges(starts, starts + spans["n_windows"] + length)
    ends -= 1
    span_offsets = np.append(np.searchsorted(starts, doc_starts), len(starts))
    doc_offsets = np.repeat(doc_starts, np.diff(span_offsets))
    removed = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": doc_ends - doc_starts,
            "removed": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), removed
            ),
            "kept": remove_byte_ranges(data, doc_starts, doc_ends, starts, ends),
        }
    )
