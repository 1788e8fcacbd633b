"""Merge-on-read tables, stored as a list of immutable Parquet directories (layers), oldest first.

Each write appends a layer, so its cost scales with the batch size rather than the table size.
In a keyed table, a row supersedes rows with the same key in older layers.
"""

from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, struct
from pyspark.sql.types import StructType

from indexloom.sizing import is_broadcastable
from indexloom.storage.buckets import read_bucketed
from indexloom.storage.files import Folder

# Tombstone column: true if the row marks its key as deleted.
REMOVED = "_removed"
# Maximum number of keys to push down into a scan for bucket pruning and row group skipping.
MAX_PUSHED_KEYS = 1000
# The oldest layers are the largest, so they are anti-joined against newer keys instead of being aggregated.
_MAX_JOINED_LAYERS = 3


@dataclass(frozen=True)
class Layer:
    """A Parquet directory with its size in bytes and its bucket count, if bucketed."""

    path: str
    size: int
    buckets: int | None = None


@dataclass(frozen=True)
class StoredTable:
    """The schema, key and layers of a table. Without a key, layers are unioned with no deduplication."""

    schema: StructType
    key: str | None = None
    layers: tuple[Layer, ...] = ()

    @property
    def size(self) -> int:
        return sum(layer.size for layer in self.layers)

    def read(
        self, spark: SparkSession, root: Folder, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. If `near` is given, rows whose key is not in it may be pruned."""
        df = self.read_newest(spark, root, len(self.layers), near)
        return df.filter(~col(REMOVED).eqNullSafe(True)).drop(REMOVED)

    def read_newest(
        self,
        spark: SparkSession,
        root: Folder,
        n_layers: int,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read and merge the newest `n_layers` layers, including tombstones."""
        schema = StructType(list(self.schema)).add(REMOVED, "boolean")
        layers = self.layers[len(self.layers) - n_layers :]
        key_filter = None if near is None else _KeyFilter(near, self.key)

        def scan(*selected_layers: Layer) -> DataFrame:
            uris = [root.uri_of(layer.path) for layer in selected_layers]
            buckets = selected_layers[0].buckets if len(selected_layers) == 1 else None
            if buckets:
                df = read_bucketed(spark, uris[0], schema, self.key, buckets)
            else:
                df = spark.read.schema(schema).parquet(*uris)
            return (
                key_filter.narrow(df, is_bucketed=bool(buckets)) if key_filter else df
            )

        if not layers:
            return (
                spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        if self.key is None:
            return scan(*layers)
        n_joined = min(len(layers) - 1, _MAX_JOINED_LAYERS)
        older_dfs = [
            scan(layer).join(
                scan(*layers[i + 1 :]).select(self.key), self.key, "left_anti"
            )
            for i, layer in enumerate(layers[:n_joined])
        ]
        latest_df = _get_latest_per_key(
            [scan(layer) for layer in layers[n_joined:]], self.key
        )
        return reduce(DataFrame.unionByName, older_dfs, latest_df)

    def layers_worth_folding(self) -> int:
        """Return how many of the newest layers to compact into one.

        A layer is included once the combined size of all newer layers reaches its own. Sizes then at
        least double towards the oldest layer, which keeps the layer count and write amplification low.
        """
        n_layers = newer_size = 0
        for depth, layer in enumerate(reversed(self.layers), start=1):
            if layer.size <= newer_size:
                n_layers = depth
            newer_size += layer.size
        return n_layers

    def to_dict(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "layers": [asdict(layer) for layer in self.layers],
        }

    @classmethod
    def from_dict(cls, data: dict) -> "StoredTable":
        layers = tuple(Layer(**layer) for layer in data["layers"])
        return cls(StructType.fromJson(data["schema"]), data["key"], layers)


class _KeyFilter:
    """Prunes scans of large layers using the keys in a batch."""

    def __init__(self, batch_df: DataFrame, key: str):
        self._key = key
        self._keys = batch_df.select(key)

    def narrow(self, df: DataFrame, *, is_bucketed: bool) -> DataFrame:
        """Filter a large layer to the batch's keys when that does not require shuffling the layer."""
        if is_broadcastable(df.select(self._key)):
            return df
        if not is_broadcastable(self._keys):
            return (
                df.join(self._keys.distinct(), self._key, "left_semi")
                if is_bucketed
                else df
            )
        if len(self._first_keys) <= MAX_PUSHED_KEYS:
            return df.filter(col(self._key).isin(self._first_keys))
        return df.join(broadcast(self._keys), self._key, "left_semi")

    @cached_property
    def _first_keys(self) -> list:
        return [key for (key,) in self._keys.take(MAX_PUSHED_KEYS + 1)]


def _get_latest_per_key(layer_dfs: list[DataFrame], key: str) -> DataFrame:
    if len(layer_dfs) == 1:
        return layer_dfs[0]
    numbered_dfs = [df.withColumn("_layer", lit(i)) for i, df in enumerate(layer_dfs)]
    latest_row = max_by(struct(*layer_dfs[0].columns), "_layer").alias("row")
    return (
        reduce(DataFrame.unionByName, numbered_dfs)
        .groupBy(key)
        .agg(latest_row)
        .select("row.*")
    )
