"""Daily change log files in JSON Lines format, partitioned by arrival date as `day=YYYY-MM-DD`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from indexloom.sources.tables import CHANGE_LOG_SCHEMA
from indexloom.storage.files import Folder

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def write_daily_files(change_log: DataFrame, path: str) -> None:
    dated_changes = change_log.withColumn("day", col("arrived_at").cast("date"))
    dated_changes.write.partitionBy("day").option(
        "timestampNTZFormat", _TIMESTAMP_MICROS_FORMAT
    ).json(path)


def list_partition_days(spark: SparkSession, path: str) -> list[str]:
    """List the partition dates in ascending order."""
    return [
        name.removeprefix("day=")
        for name in Folder(spark, path).names_in()
        if name.startswith("day=")
    ]


def list_daily_files(spark: SparkSession, path: str, days: list[str]) -> DataFrame:
    """List `day`, `file_name` and `length` for files in the given partitions without reading their contents."""
    reader = (
        spark.read.format("binaryFile")
        .schema(f"{_BINARY_FILE_SCHEMA}, day date")
        .option("basePath", path)
    )
    files = reader.load([f"{path}/day={day}" for day in days])
    return files.select("day", "_metadata.file_name", "length")


def read_daily_files(spark: SparkSession, path: str, days: list[str]) -> DataFrame:
    """Read changes from the given partitions, including `day`. Corrupt records are kept in `unreadable_line`."""
    reader = spark.read.schema(f"{CHANGE_LOG_SCHEMA}, unreadable_line string, day date")
    reader = reader.option("basePath", path).option(
        "columnNameOfCorruptRecord", "unreadable_line"
    )
    return reader.json([f"{path}/day={day}" for day in days])
