"""Read and write bucketed Parquet directories, which can be joined on the bucket key without a shuffle.

Spark stores bucketing metadata in the catalog. Here it is stored in the pointer file, so a directory
is registered in the catalog only long enough to write it or plan its scan.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indexloom.sizing import (
    broadcast_threshold_bytes,
    largest_input_bytes,
    shuffle_partitions,
)

_BUCKET_BYTES = 256 << 20
# Approximate ratio of in-memory size (decompressed, as both JSON and mapped fields) to source file size.
_MAPPING_EXPANSION_FACTOR = 32
_MAX_BUCKETS = 1 << 16
# The optimizer's size estimate for a source with no size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_bucket_count(df: DataFrame, expansion_factor: int = 1) -> int | None:
    """Estimate buckets for the largest input times `expansion_factor`, at least one per core; None if broadcastable."""
    size = largest_input_bytes(df)
    if size <= broadcast_threshold_bytes(df):
        return None
    buckets = (
        shuffle_partitions(df)
        if size >= _UNKNOWN_BYTES
        else -(-size * expansion_factor // _BUCKET_BYTES)
    )
    return min(
        max(buckets, df.sparkSession.sparkContext.defaultParallelism), _MAX_BUCKETS
    )


def estimate_load_bucket_count(*source_dfs: DataFrame) -> int | None:
    """Estimate buckets for the documents built from these sources, so that a task can sort a bucket in memory."""
    return estimate_bucket_count(
        max(source_dfs, key=largest_input_bytes), _MAPPING_EXPANSION_FACTOR
    )


def write_bucketed(df: DataFrame, uri: str, key: str, buckets: int) -> None:
    """Write one sorted file per bucket."""
    with _temporary_table_name(df.sparkSession) as name:
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(
            key
        ).saveAsTable(name, "parquet", path=uri)


def read_bucketed(
    spark: SparkSession, uri: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    location = uri.replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"indexloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
