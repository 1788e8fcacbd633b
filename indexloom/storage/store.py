"""A store of named indexes and aliases under one root directory.

    data/<index>.<table>-<random>/    immutable Parquet data
    names/<name>/<generation>.json    pointer files for a name; the highest generation is current

Data is visible only once a pointer file references it, and pointer files are created atomically.
Readers therefore always see a consistent snapshot, and one of two concurrent writers fails with a conflict.
"""

import json
import logging
import re
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from enum import StrEnum
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from indexloom.spec import IndexMapping
from indexloom.storage.files import Folder
from indexloom.storage.snapshot import DOCUMENTS, Snapshot

logger = logging.getLogger(__name__)

_VALID_NAME = re.compile(r"[^\W_][\w.+-]*")
# Retain recent pointer files so that a reader that has just listed them can still open one.
_RETAINED_POINTERS = 8
_MAX_RETRIES = 4

Result = TypeVar("Result")


class Kind(StrEnum):
    """The type of entry that a name refers to."""

    ABSENT = "absent"
    INDEX = "index"
    ALIAS = "alias"


class IndexNotFoundError(LookupError):
    """Raised when a name does not resolve to an index."""


class IndexExistsError(ValueError):
    """Raised when creating an index with a name that is already in use."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed to the same name first. Nothing was changed; retry the job."""


@dataclass(frozen=True)
class Cutover:
    """The result of an alias switch: the name's previous kind, the new target and the retired index.

    `stayed` lists the retired index's directories that were retained for active readers or belong to another run.
    """

    alias: str
    kind_before: Kind
    target: str
    retired: str | None
    stayed: tuple[str, ...] = ()


class IndexStore:
    """Manages the indexes and aliases under `root`.

    Replaced data is deleted only if this process wrote it; `leftovers` lists the rest. Data replaced by
    each table's last `keep_replaced` alias switches or compactions is retained for active readers.
    """

    def __init__(self, spark: SparkSession, root: str, keep_replaced: int = 1):
        self.spark = spark
        self.root = Folder(spark, root)
        self._keep_replaced = keep_replaced
        self._replaced: dict[str, deque[set[str]]] = defaultdict(deque)

    def kind(self, name: str) -> Kind:
        return Kind(self._pointer(name)["kind"])

    def names(self) -> dict[str, Kind]:
        """Return the name and kind of every index and alias."""
        kinds = {name: self.kind(name) for name in self.root.names_in("names")}
        return {name: kind for name, kind in kinds.items() if kind != Kind.ABSENT}

    def resolve(self, name: str) -> Snapshot:
        """Resolve an index name or alias to the index's current snapshot."""
        return Snapshot.from_dict(self.spark, self.root, self._index_pointer(name))

    def read(self, name: str, table: str = DOCUMENTS) -> DataFrame:
        """Read the documents or a report table from the current snapshot of an index or alias."""
        return self.resolve(name).read(table)

    @contextmanager
    def create(
        self, name: str, mapping: IndexMapping | None = None, buckets: int | None = None
    ) -> Iterator[Snapshot]:
        """Yield an empty snapshot for a new index, committed only if the block succeeds."""
        pointer = self._pointer(name)
        if pointer["kind"] != Kind.ABSENT:
            raise IndexExistsError(f"{name} already exists")
        with self._committing(
            Snapshot(self.spark, self.root, name, mapping, buckets), pointer
        ) as snapshot:
            yield snapshot

    @contextmanager
    def edit(self, name: str, *, fold: bool = True) -> Iterator[Snapshot]:
        """Yield the next snapshot of an index. All writes in the block are committed atomically.

        A job that commits many snapshots in a row can pass `fold=False` to defer compaction until the last one.
        """
        pointer = self._index_pointer(name)
        with self._committing(
            Snapshot.from_dict(self.spark, self.root, pointer), pointer
        ) as snapshot:
            yield snapshot
            if fold:
                snapshot.fold_layers()

    def create_or_edit(self, name: str) -> AbstractContextManager[Snapshot]:
        """Edit an index, or create it if the name is not in use."""
        return self.create(name) if self.kind(name) == Kind.ABSENT else self.edit(name)

    def publish(
        self, alias: str, index: str, *, made_from: Snapshot | None = None
    ) -> Cutover:
        """Atomically point `alias` at `index`, then retire the index it previously resolved to.

        The new index inherits the old one's feed state, so feeds resume where they left off. If `made_from`
        is the snapshot it was built from, the switch fails if the old index's documents have changed since.
        """
        if alias == index:
            raise ValueError(f"{alias} cannot be an alias of itself")
        if self.kind(index) != Kind.INDEX:
            raise IndexNotFoundError(f"{index} is not an index")
        if made_from:
            return self._switch(alias, index, made_from)
        return retry_on_conflict(lambda: self._switch(alias, index, None))

    def discard(self, index: str) -> None:
        """Retire an index that no alias points to, such as a rebuild that failed validation."""
        pointer = self._pointer(index)
        if pointer["kind"] != Kind.INDEX:
            raise IndexNotFoundError(f"{index} is not an index")
        if self._has_alias(index):
            raise ValueError(f"{index} is published; point its alias elsewhere instead")
        self._advance(pointer, {"kind": Kind.ABSENT})
        discarded = Snapshot.from_dict(self.spark, self.root, pointer)
        # After a failed alias switch, this index may still reference tables of the live index.
        self._retire(
            discarded,
            {
                path
                for path in discarded.paths()
                if not path.startswith(f"data/{index}.")
            },
        )

    def leftovers(self) -> list[str]:
        """List unreferenced data directories: replaced or orphaned by other runs, or still being written."""
        indexes = [name for name, kind in self.names().items() if kind == Kind.INDEX]
        referenced_paths = {
            "/".join(path.split("/")[:2])
            for name in indexes
            for path in self.resolve(name).paths()
        }
        folders = (f"data/{name}" for name in self.root.names_in("data"))
        return [
            self.root.uri_of(folder)
            for folder in folders
            if folder not in referenced_paths
        ]

    def _switch(self, alias: str, index: str, made_from: Snapshot | None) -> Cutover:
        alias_pointer = self._pointer(alias)
        new_pointer = {"kind": Kind.ALIAS, "target": index}
        index_pointer = (
            self._index_pointer(alias)
            if alias_pointer["kind"] == Kind.ALIAS
            else alias_pointer
        )
        if index_pointer["kind"] == Kind.ABSENT or index_pointer["name"] == index:
            self._advance(alias_pointer, new_pointer)
            return Cutover(alias, Kind(alias_pointer["kind"]), index, retired=None)
        previous = Snapshot.from_dict(self.spark, self.root, index_pointer)
        if made_from and previous.tables[DOCUMENTS] != made_from.tables[DOCUMENTS]:
            raise ConcurrentWriteError(
                f"{alias} was changed while {index} was being made from it"
            )
        if previous.kept_with_alias:
            with self.edit(index, fold=False) as snapshot:
                snapshot.take_over(previous)
        if self._has_alias(previous.name, besides=alias):
            self._advance(alias_pointer, new_pointer)
            if previous.kept_with_alias and previous.name != alias:
                retry_on_conflict(lambda: self._drop_feeds(previous.name))
            return Cutover(alias, Kind(alias_pointer["kind"]), index, retired=None)
        # Commit the switch on the old index's pointer, so a concurrent write to it either commits first or fails.
        self._advance(index_pointer, new_pointer)
        if previous.name != alias:
            self._advance(alias_pointer, new_pointer)
            self._advance(self._pointer(previous.name), {"kind": Kind.ABSENT})
        logger.info(
            "%s is now an alias of %s, and %s is retired", alias, index, previous.name
        )
        live_paths = self.resolve(index).paths()
        self._retire(previous, live_paths)
        retained = sorted(
            self.root.uri_of(path)
            for path in previous.paths() - live_paths
            if self.root.exists(path)
        )
        return Cutover(
            alias, Kind(alias_pointer["kind"]), index, previous.name, tuple(retained)
        )

    def _drop_feeds(self, index: str) -> None:
        """Drop references to feed state inherited by another index, without deleting the data."""
        pointer = self._pointer(index)
        names = pointer["kept_with_alias"]
        for section in ("tables", "progress"):
            pointer[section] = {
                name: value
                for name, value in pointer[section].items()
                if name not in names
            }
        self._advance(pointer, pointer | {"kept_with_alias": []})

    @contextmanager
    def _committing(self, snapshot: Snapshot, pointer: dict) -> Iterator[Snapshot]:
        previous = Snapshot(self.spark, self.root, snapshot.name, None, None)
        previous.tables |= snapshot.tables
        try:
            yield snapshot
        except Exception:
            self._remove(snapshot.written)
            raise
        # Roll back only on a conflict. After any other failure the pointer may exist, so the data must be kept.
        try:
            self._advance(pointer, {"kind": Kind.INDEX} | snapshot.to_dict())
        except ConcurrentWriteError:
            self._remove(snapshot.written)
            raise
        logger.info(
            "stored snapshot %d of %s", pointer["generation"] + 1, snapshot.name
        )
        self._remove(snapshot.written - snapshot.paths())
        self._retire(previous, snapshot.paths())

    def _pointer(self, name: str) -> dict:
        if not _VALID_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid index name")
        files = self.root.names_in(f"names/{name}")
        if not files:
            return {"name": name, "generation": 0, "kind": Kind.ABSENT}
        return json.loads(self.root.read_text(f"names/{name}/{files[-1]}"))

    def _index_pointer(self, name: str) -> dict:
        pointer = initial_pointer = self._pointer(name)
        while pointer["kind"] == Kind.ALIAS:
            pointer = self._pointer(pointer["target"])
        if pointer["kind"] == Kind.INDEX:
            return pointer
        if self._pointer(name) == initial_pointer:
            raise IndexNotFoundError(f"there is no index or alias named {name}")
        # The alias was switched and its index retired during resolution, so retry.
        return self._index_pointer(name)

    def _has_alias(self, index: str, besides: str | None = None) -> bool:
        names = (name for name in self.root.names_in("names") if name != besides)
        return any(self._pointer(name).get("target") == index for name in names)

    def _advance(self, pointer: dict, content: dict) -> None:
        name = pointer["name"]
        generation = pointer["generation"] + 1
        conflict = ConcurrentWriteError(f"{name} was changed by another writer")
        if self._pointer(name)["generation"] != pointer["generation"]:
            raise conflict
        text = json.dumps(
            content | {"name": name, "generation": generation}, ensure_ascii=False
        )
        try:
            self.root.create_text(_pointer_path(name, generation), text)
        except FileExistsError as error:
            raise conflict from error
        self.root.remove_own(_pointer_path(name, generation - _RETAINED_POINTERS))

    def _retire(self, snapshot: Snapshot, live_paths: set[str]) -> None:
        for table in snapshot.tables:
            pending_deletes = self._replaced[table]
            if paths := snapshot.paths(table) - live_paths:
                pending_deletes.append(paths)
            while len(pending_deletes) > self._keep_replaced:
                self._remove(pending_deletes.popleft())

    def _remove(self, paths: set[str]) -> None:
        for path in paths:
            self.root.remove_own(path)


def retry_on_conflict(write: Callable[[], Result]) -> Result:
    """Run an idempotent write, retrying up to `_MAX_RETRIES` times on a concurrent write conflict."""
    for _ in range(_MAX_RETRIES):
        try:
            return write()
        except ConcurrentWriteError as conflict:
            logger.warning("%s; trying again", conflict)
    return write()


def _pointer_path(name: str, generation: int) -> str:
    return f"names/{name}/{generation:012d}.json"
