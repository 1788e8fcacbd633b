"""Exact and approximate statistics for planning a rebuild or sizing the sync service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from indexloom.functions.epoch import epoch_millis
from indexloom.functions.ids import doc_id
from indexloom.operators import sketches
from indexloom.operators.changes import get_valid_changes, get_valid_writes
from indexloom.operators.profiling import find_missing_characters, profile_fields
from indexloom.queries.listings import CONTENT_FIELDS, LISTING, ListingsContext

# A document with 0.5% of all changes is hot and one with 0.4% is not. The sketch error is less than half that gap.
HOT_DOCUMENT_THRESHOLD = 0.0045


def profile_mapped_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and validity of each text column in the source.

    All statistics are exact. Run this before a rebuild to see how many rows will be rejected and for
    which field.
    """
    return profile_fields(
        ListingsContext(spark, sf_dir).table("source_records"),
        LISTING,
        ["record_id", *CONTENT_FIELDS],
    )


def dictionary_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Han characters in transliterated fields that are missing from the dictionary.

    Phonetic search cannot find a name with such a character. The counts show which characters to add
    first, and `first_pos` points to an example record.
    """
    listings = ListingsContext(spark, sf_dir)
    text_cols = [col(path) for path in LISTING.transliterated_paths()]
    return find_missing_characters(
        listings.table("source_records"), text_cols, listings.table("char_readings")
    )


def approx_field_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct raw values in each keyword-like field.

    The memory a backend needs to sort and group by a field grows with its cardinality. The estimate
    has a standard error of under 1%; `n_values` is exact.
    """
    scalar_paths = [
        "record_id",
        "item_name",
        "title",
        "brand",
        "category",
        "shop.address.zip",
    ]
    fields = {path: array(path) for path in scalar_paths} | {"tags": col("tags")}
    return sketches.estimate_cardinalities(
        ListingsContext(spark, sf_dir).table("source_records"), fields
    )


def approx_hot_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequently changed documents. Invalid and duplicate changes count, as they also add load.

    Every document with at least 0.5% of all changes is listed, and none with less than 0.4%. `n_changes`
    is an estimate; `n_total` is exact.
    """
    changed_ids = (
        ListingsContext(spark, sf_dir)
        .table("change_log")
        .select(doc_id(col("record_id")).alias("doc_id"))
    )
    return sketches.estimate_frequent_values(
        changed_ids, "doc_id", HOT_DOCUMENT_THRESHOLD
    ).withColumnRenamed("n", "n_changes")


def approx_change_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 lag between a write's version timestamp and its arrival time.

    This shows how far the index lags behind its writers. The lag is negative when a writer's clock runs
    ahead.
    """
    lag_ms = epoch_millis(col("arrived_at")) - col("version_ms")
    writes = get_valid_writes(ListingsContext(spark, sf_dir).table("change_log"))
    lags = writes.select(
        "seq", col("arrived_at").cast("date").alias("day"), lag_ms.alias("lag_ms")
    ).distinct()
    percentiles = sketches.estimate_percentiles(lags, "day", "lag_ms", [50, 90, 99])
    return percentiles.select("day", "pct", col("n").alias("n_changes"), "lag_ms")


def approx_touched_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative distinct counts of changed documents.

    The counts help decide between a merge and a rebuild. All three are derived from one sketch per day.
    """
    changes = get_valid_changes(ListingsContext(spark, sf_dir).table("change_log"))
    return sketches.estimate_daily_distinct_counts(
        changes.withColumn("day", col("arrived_at").cast("date")), "record_id"
    )
