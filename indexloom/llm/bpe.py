"""Vectorized byte-level BPE in NumPy that produces the same output as tiktoken.

A regex pre-tokenizes each text into pieces, and each distinct piece in a batch is encoded once. Pieces of
similar length form the rows of a padded matrix. Each iteration merges the leftmost lowest-ranked pair in
every row, shrinks the matrix by one column and removes the finished rows.
"""

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from indexloom.llm.arrays import GOLDEN_RATIO_64, expand_ranges, offsets

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for both matrix padding and the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
# Length buckets. A matrix needs up to one iteration per column, so longer pieces use an equivalent heap-based merge.
_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 256, 1024)
_SLOTS_PER_PAIR = 4


class Vocabulary:
    """A BPE vocabulary in which a token's rank is also its id. All 256 single bytes must be tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._pairs = _MergeRankTable(ranks)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids. Requires at least one text."""
        splits = [pa.array(self._pattern.findall(text), pa.binary()) for text in texts]
        pieces = pa.concat_arrays(splits).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(offsets(list(map(len, splits)))), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. A null list decodes to empty bytes."""
        flat = ids.flatten().to_numpy()
        if ((flat < 0) | (flat >= len(self._tokens))).any() or (
            tokens := self._tokens.take(flat)
        ).null_count:
            raise ValueError("an id is not in the vocabulary")
        list_offsets = pa.array(
            offsets(pc.list_value_length(ids).fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(pa.ListArray.from_arrays(list_offsets, tokens), b"")

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode distinct pieces, overwriting each piece's single-byte ids in place with its merged token ids."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = offsets(lengths)[:-1]
        n_ids = np.ones_like(lengths)
        (joined,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pieces)], pieces), b""
        ).to_pylist()
        ids = self._byte_ids[np.frombuffer(joined, np.uint8)]
        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        )
        is_token = exact_match_ids != _NO_RANK
        ids[starts[is_token]] = exact_match_ids[is_token]
        buckets = np.where(is_token, -1, np.searchsorted(_WIDTHS, lengths))
        for bucket in range(len(_WIDTHS)):
            if len(piece_indices := np.flatnonzero(buckets == bucket)):
                matrix = np.full(
                    (len(piece_indices), lengths[piece_indices].max() + 1),
                    _NO_RANK,
                    np.int32,
                )
                is_byte = np.arange(matrix.shape[1]) < lengths[piece_indices, None]
                matrix[is_byte] = ids[
                    expand_ranges(starts[piece_indices], lengths[piece_indices])
                ]
                for rows, merged in self._merge_rows(matrix):
                    finished = piece_indices[rows]
                    is_id = merged != _NO_RANK
                    n_ids[finished] = is_id.sum(axis=1)
                    ids[expand_ranges(starts[finished], n_ids[finished])] = merged[
                        is_id
                    ]
        for index in np.flatnonzero(buckets == len(_WIDTHS)):
            merged = self._merge_long(pieces[index].as_py())
            ids[starts[index] : starts[index] + len(merged)], n_ids[index] = (
                merged,
                len(merged),
            )
        return pa.ListArray.from_arrays(
            pa.array(offsets(n_ids), pa.int32()), ids[expand_ranges(starts, n_ids)]
        )

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to a matrix whose last column is padding. Yield the indices and ids of finished rows."""
        indices = np.arange(len(ids))
        ranks = self._pairs.ranks(
            ids.ravel(), np.roll(ids, -1, axis=1).ravel()
        ).reshape(ids.shape)
        while len(indices):
            best = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(indices)), best]
            can_merge = merged != _NO_RANK
            if not can_merge.all():
                yield indices[~can_merge], ids[~can_merge]
                indices, ids, ranks, best, merged = (
                    array[can_merge] for array in (indices, ids, ranks, best, merged)
                )
            in_prefix = np.arange(ids.shape[1] - 1) <= best[:, None]
            ids, ranks = (
                np.where(in_prefix, matrix[:, :-1], matrix[:, 1:])
                for matrix in (ids, ranks)
            )
            rows = np.arange(len(indices))
            ids[rows, best] = merged
            ranks[rows, best] = self._pairs.ranks(merged, ids[rows, best + 1])
            # When `best` is 0, the index wraps around to the trailing padding, which never merges.
            ranks[rows, best - 1] = self._pairs.ranks(ids[rows, best - 1], merged)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode one piece using a heap. Tokens are indexed by start offset, and an end of 0 marks a removed token."""
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < len(piece):
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(prev_starts[start])
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class _MergeRankTable:
    """A linear-probing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self._bits = (_SLOTS_PER_PAIR * len(pairs) + 1).bit_length()
        self._keys, self._merged = np.full(1 << self._bits, -1), np.full(
            1 << self._bits, _NO_RANK, np.int32
        )
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._merged[slots[is_inserted]] = merged[is_inserted]
            keys = keys[~is_inserted]
            merged = merged[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._first_slots(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._merged[slots]

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)
