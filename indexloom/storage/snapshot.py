"""A snapshot of an index: its documents, report tables and job progress."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indexloom.sizing import is_broadcastable
from indexloom.spec import IndexMapping, MappingError
from indexloom.storage.buckets import estimate_bucket_count, write_bucketed
from indexloom.storage.files import Folder
from indexloom.storage.tables import REMOVED, Layer, StoredTable

DOCUMENTS = "documents"
# Up to this many layers are cheaper to merge on read than to compact.
_MAX_UNCOMPACTED_LAYERS = 4
# The base layer of a large keyed table is bucketed. Other layers are bucketed once they reach this size per bucket.
_MIN_BUCKET_BYTES = 16 << 20


class StagedWrite(NamedTuple):
    """Rows written but not yet added to a table, with their layers keyed by partition value."""

    rows: DataFrame
    layers: dict[str, Layer]


class Snapshot:
    """Tables and progress markers that are committed atomically.

    Writes go to new directories and are not visible until the `IndexStore.create` or `IndexStore.edit` block exits.
    If `buckets` is not set, each table's bucket count is estimated from its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        name: str,
        mapping: IndexMapping | None,
        buckets: int | None,
    ):
        self.spark = spark
        self.name = name
        self.mapping = mapping
        self.buckets = buckets
        self.tables: dict[str, StoredTable] = {}
        self.progress: dict = {}
        self.generation = 0
        self.kept_with_alias: set[str] = set()
        self.written: set[str] = set()
        self._root = root

    def required_mapping(self) -> IndexMapping:
        """Return the mapping, or raise MappingError if the index has none."""
        if self.mapping is None:
            raise MappingError(f"{self.name} has no mapping")
        return self.mapping

    def read(
        self, table: str = DOCUMENTS, *, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a table. If `near` is given, rows whose key is not in it may be pruned to reduce a later shuffle."""
        return self.tables[table].read(self.spark, self._root, near)

    def paths(self, *tables: str) -> set[str]:
        """Return the store-managed data paths of the given tables (default: all), excluding attached tables."""
        layers = [
            layer
            for table in tables or self.tables
            for layer in self.tables[table].layers
        ]
        return {layer.path for layer in layers if layer.path.startswith("data/")}

    def keep_with_alias(self, *names: str) -> None:
        """Flag tables and progress markers as feed state, which is inherited by an index that replaces this one."""
        self.kept_with_alias.update(names)

    def take_over(self, previous: "Snapshot") -> None:
        """Inherit the feed state of the index being replaced. No data is copied."""
        names = previous.kept_with_alias
        self.kept_with_alias |= names
        self.tables |= {
            name: table for name, table in previous.tables.items() if name in names
        }
        self.progress |= {
            name: marker for name, marker in previous.progress.items() if name in names
        }

    def declare(self, table: str, schema: StructType, key: str | None = None) -> None:
        """Create the table if needed and add any missing columns. New columns are null in existing rows."""
        stored = self.tables.get(table, StoredTable(StructType(), key))
        new_columns = [
            column
            for column in schema.toNullable()
            if column.name not in (*stored.schema.names, REMOVED)
        ]
        self.tables[table] = replace(
            stored, schema=StructType([*stored.schema, *new_columns])
        )

    def attach(self, table: str, path: str) -> None:
        """Register an existing Parquet table as the newest layer of a declared table, without copying it."""
        folder = Folder(self.spark, path)
        self._append(table, Layer(folder.uri, folder.size_of()))

    def write(self, table: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Append rows to a table and return a DataFrame that reads them back.

        If the table has a key, the rows are upserted. Key values must be unique and non-null.
        """
        self.declare(table, df.schema, key)
        stored = self.tables[table]
        layer = (
            self._write_layer(table, df)
            if stored.layers
            else self._write_base(table, df, stored.key)
        )
        self._append(table, layer)
        return self.spark.read.schema(df.schema).parquet(self._root.uri_of(layer.path))

    def overwrite(self, table: str, df: DataFrame, key: str | None = None) -> None:
        """Replace the entire contents of a table."""
        layer = self._write_base(table, df, key)
        self.tables[table] = StoredTable(df.schema.toNullable(), key, (layer,))

    def stage(self, table: str, df: DataFrame, partition_column: str) -> StagedWrite:
        """Write one layer per value of `partition_column` in a single job, to be added to later snapshots."""
        path = self._root.claim(f"data/{self.name}.{table}")
        df.write.partitionBy(partition_column).parquet(self._root.uri_of(path))
        partition_paths = self._root.claim_parts(path)
        staged_df = self.spark.read.schema(df.schema).parquet(self._root.uri_of(path))
        if not partition_paths:
            self._root.remove_own(path)
        return StagedWrite(
            staged_df,
            {
                p.rpartition("=")[2]: Layer(p, self._root.size_of(p))
                for p in partition_paths
            },
        )

    def add_staged(self, table: str, layer: Layer) -> None:
        """Append a layer written by `stage` to a declared table."""
        self.written.add(layer.path)
        self._append(table, layer)

    def fold_layers(self) -> None:
        """Compact the newest layers of each table that has too many, and bucket base layers where needed."""
        for table, stored in list(self.tables.items()):
            if len(stored.layers) > _MAX_UNCOMPACTED_LAYERS:
                self._fold(table, stored.layers_worth_folding())
            self._bucket_base(table)

    def to_dict(self) -> dict:
        return {
            "progress": self.progress,
            "kept_with_alias": sorted(self.kept_with_alias),
            "buckets": self.buckets,
            "tables": {name: table.to_dict() for name, table in self.tables.items()},
            "mapping": self.mapping.to_dict() if self.mapping else None,
        }

    @classmethod
    def from_dict(cls, spark: SparkSession, root: Folder, data: dict) -> "Snapshot":
        mapping = IndexMapping.from_dict(data["mapping"]) if data["mapping"] else None
        snapshot = cls(spark, root, data["name"], mapping, data["buckets"])
        snapshot.tables = {
            name: StoredTable.from_dict(table) for name, table in data["tables"].items()
        }
        snapshot.progress = dict(data["progress"])
        snapshot.generation, snapshot.kept_with_alias = data["generation"], set(
            data.get("kept_with_alias", ())
        )
        return snapshot

    def _append(self, table: str, layer: Layer) -> None:
        stored = self.tables[table]
        self.tables[table] = replace(stored, layers=(*stored.layers, layer))

    def _fold(self, table: str, n_layers: int) -> None:
        if n_layers < 2:
            return
        stored = self.tables[table]
        older_layers = stored.layers[:-n_layers]
        if not older_layers:
            self.overwrite(table, self.read(table), stored.key)
            return
        df = stored.read_newest(self.spark, self._root, n_layers)
        buckets = older_layers[0].buckets
        is_large = (
            sum(layer.size for layer in stored.layers[-n_layers:])
            >= (buckets or 0) * _MIN_BUCKET_BYTES
        )
        compacted_layer = self._write_layer(
            table, df, stored.key, buckets if is_large else None
        )
        self.tables[table] = replace(stored, layers=(*older_layers, compacted_layer))

    def _bucket_base(self, table: str) -> None:
        """Bucket an attached or initially small base layer if every read would otherwise shuffle it."""
        stored = self.tables[table]
        if stored.key is None or len(stored.layers) < 2 or stored.layers[0].buckets:
            return
        deltas = stored.layers[1:]
        if not is_broadcastable(
            replace(stored, key=None, layers=deltas)
            .read(self.spark, self._root)
            .select(stored.key)
        ):
            base_df = replace(stored, layers=stored.layers[:1]).read(
                self.spark, self._root
            )
            if buckets := self.buckets or estimate_bucket_count(base_df):
                bucketed_layer = self._write_layer(table, base_df, stored.key, buckets)
                self.tables[table] = replace(stored, layers=(bucketed_layer, *deltas))

    def _write_base(self, table: str, df: DataFrame, key: str | None) -> Layer:
        return self._write_layer(
            table, df, key, (self.buckets or estimate_bucket_count(df)) if key else None
        )

    def _write_layer(
        self,
        table: str,
        df: DataFrame,
        key: str | None = None,
        buckets: int | None = None,
    ) -> Layer:
        path = self._root.claim(f"data/{self.name}.{table}")
        self.written.add(path)
        if buckets:
            write_bucketed(df, self._root.uri_of(path), key, buckets)
        else:
            df.write.parquet(self._root.uri_of(path))
        return Layer(path, self._root.size_of(path), buckets)
