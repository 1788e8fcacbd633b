"""Shared test helpers."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indexloom.sources.tables import create_small_dataframe

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted so that their order does not depend on the query plan."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def evaluate(spark: SparkSession, column_fn, texts: Iterable[str | None]) -> list:
    """Apply a column function to each input string and return the results."""
    df = table(spark, "text string", [(text,) for text in texts])
    results = df.select(column_fn(df.text).alias("result")).collect()
    return [row.asDict(recursive=True)["result"] for row in results]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in a plan that has not been executed yet."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def get_table_folder(df: DataFrame) -> Path:
    """Return the local directory that a table is read from."""
    return Path(urlparse(df.inputFiles()[0]).path).parent


def create_in_memory_database(rows: DataFrame, table_name: str) -> str:
    """Create a single-table database in Spark's embedded Derby, with logging disabled, and return its JDBC URL."""
    rows.sparkSession._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    rows.toDF(*map(str.upper, rows.columns)).write.jdbc(
        f"{url};create=true", table_name
    )
    return url
