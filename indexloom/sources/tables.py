"""Helpers for batch and streaming reads of Parquet tables, and schemas for the service's input feeds."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indexloom.storage.files import Folder

CHANGE_LOG_SCHEMA = "seq bigint, arrived_at timestamp_ntz, op string, record_id string, version_ms bigint, payload string"
SYNC_CALLS_SCHEMA = (
    "call_id bigint, called_at timestamp_ntz, call_type string, "
    "lookup_id bigint, record_id string, record_ids array<string>"
)
SEARCH_RESPONSES_SCHEMA = (
    "response_id bigint, searched_at timestamp_ntz, highlight_fields array<string>, "
    "hits array<struct<doc_id string, version_ms bigint, source_json string, highlight map<string, array<string>>>>"
)

# Limit micro-batches to about one file split per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or a landing directory of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source requires a directory or glob, so pass a single file as a glob matching only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
    )


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
