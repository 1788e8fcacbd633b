"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import chain
from typing import BinaryIO

import numpy as np

from indexloom.llm.arrays import run_start_mask


@dataclass(frozen=True)
class SpillSpace:
    """Keeps arrays of up to `capacity` elements in memory and spills larger ones to anonymous temp files in `folder`.

    The files are task-local and deleted automatically. If `folder` is not set, everything stays in memory.
    """

    folder: str | None
    capacity: int

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder) if self.folder else BytesIO()

    def zeros(self, length: int, dtype: np.dtype) -> np.ndarray:
        if length <= self.capacity or not self.folder:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.memmap(file, dtype, "w+", shape=length).view(np.ndarray)

    def concatenate(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate one or more arrays, buffering at most `capacity` elements plus one chunk in memory."""
        chunks, buffered, length = iter(chunks), [], 0
        for chunk in chunks:
            buffered.append(chunk)
            length += len(chunk)
            if length > self.capacity and self.folder:
                with self.file() as file:
                    file.writelines(
                        chunk.tobytes() for chunk in chain(buffered, chunks)
                    )
                    return np.memmap(file, chunk.dtype, "r+").view(np.ndarray)
        return np.concatenate(buffered)

    @property
    def step(self) -> int:
        """Batch size in elements, leaving headroom for the temporary arrays that each batch allocates."""
        return max(1, self.capacity // 64)

    def steps(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.step, length))
            for start in range(0, length, self.step)
        )


class RankQueue:
    """A monotone priority queue of 64-bit values in which each priority in `range(size)` is used exactly once.

    Priorities are range-partitioned into pages. Only the page being drained is in memory; values for later
    pages are buffered, spilled to disk in sorted runs, and read back when their page is loaded.
    """

    def __init__(self, size: int, space: SpillSpace):
        self._size, self._space = size, space
        self._file: BinaryIO | None = None
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._buffer: list[np.ndarray] = []
        self._n_buffered = 0
        self._load(0)

    def push(self, ranks: np.ndarray, values: np.ndarray) -> None:
        if self._end < self._size:
            in_later_page = ranks >= self._end
            self._buffer.append(np.stack([ranks[in_later_page], values[in_later_page]]))
            self._n_buffered += self._buffer[-1].shape[1] + 16
            if self._n_buffered > self._space.capacity // 4:
                self._spill()
            ranks = ranks[~in_later_page]
            values = values[~in_later_page]
        slots = ranks - self._start if self._start else ranks
        self._values[slots] = values
        self._is_filled[slots] = True

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop all values as (first priority, values) batches. A batch stops before any priority not yet pushed."""
        rank = 0
        while rank < self._size:
            if rank == self._end:
                self._spill()
                self._load(rank)
            slot = rank - self._start
            filled_mask = self._is_filled[slot : slot + self._space.step]
            count = int(filled_mask.argmin()) or len(filled_mask)
            yield rank, self._values[slot : slot + count]
            rank += count
        if self._file:
            self._file.close()

    def _spill(self) -> None:
        if not self._buffer:
            return
        pairs = np.concatenate(self._buffer, axis=1)
        self._buffer, self._n_buffered = [], 0
        self._file = self._file or self._space.file()
        pairs = pairs[:, np.argsort(pairs[0])]
        pages = pairs[0] // self._space.capacity
        run_starts = np.flatnonzero(run_start_mask(pages))
        for page, run in zip(
            pages[run_starts].tolist(),
            np.split(pairs, run_starts[1:], axis=1),
            strict=False,
        ):
            self._runs[page].append(
                (self._file.seek(0, 2), self._file.write(run.tobytes()))
            )

    def _load(self, start: int) -> None:
        self._start, self._end = start, min(start + self._space.capacity, self._size)
        self._values = np.empty(self._end - start, np.int64)
        self._is_filled = np.zeros(self._end - start, bool)
        for offset, length in self._runs.pop(start // self._space.capacity, []):
            self._file.seek(offset)
            ranks, values = np.frombuffer(self._file.read(length), np.int64).reshape(
                2, -1
            )
            self._values[ranks - start] = values
            self._is_filled[ranks - start] = True
