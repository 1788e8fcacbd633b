"""Deduplicate source rows by document id.

The source is ordered by its unique `pos` column and sent in pages. Each page sends the first row per
id, sent rows with invalid values are rejected, and the accepted row from the latest page is indexed.
Selecting that row shuffles only ids and positions, never the full records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from indexloom.functions.epoch import floor_div
from indexloom.functions.ids import doc_id
from indexloom.operators.mapping import rejection
from indexloom.operators.skew import MAX_HOT_KEYS, lookup_join, ensure_parallelism
from indexloom.sizing import is_broadcastable
from indexloom.spec import IndexMapping, MappingError

# Rows per bulk request, and rows per page range processed by a single loader.
PAGE_SIZE = 500
RANGE_SIZE = 150_000


def page_number(pos: Column) -> Column:
    """Return a source row's page number. Since `pos` is unique, a page has at most `PAGE_SIZE` rows."""
    return floor_div(pos, PAGE_SIZE)


def with_doc_ids(
    source: DataFrame, mapping: IndexMapping, id_rule: Column | None = None
) -> DataFrame:
    """Validate the source schema against the mapping and add `doc_id` from `id_rule`, defaulting to the id field."""
    if id_rule is None and mapping.id_field is None:
        raise MappingError("the mapping has no id field, and no id rule was given")
    mapping.check_source(source.schema)
    return source.withColumn(
        "doc_id", doc_id(col(mapping.id_field) if id_rule is None else id_rule)
    )


def is_first_in_page() -> Column:
    """Flag the first row by `pos` for each `page` and `doc_id`. Page size bounds the window, even for hot keys."""
    return row_number().over(Window.partitionBy("page", "doc_id").orderBy("pos")) == 1


def find_excluded_rows(records: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Return `pos`, `page`, `doc_id`, `reason` and `winner_pos` for each record excluded from the index."""
    return find_excluded_rows_from_validated(records, rejection(mapping))


def find_excluded_rows_from_validated(
    records: DataFrame, validation_error: Column
) -> DataFrame:
    """Like `find_excluded_rows`, but take each record's invalid-value reason, if any, from `validation_error`."""
    # A non-nullable join key stops Spark from adding a null filter to one side, so both reuse the same shuffle.
    join_key = coalesce("doc_id", lit("")).alias("key")
    row_metadata = records.select(
        "pos",
        page_number(col("pos")).alias("page"),
        "doc_id",
        join_key,
        validation_error.alias("reason"),
    )
    reason = when(col("doc_id").isNull(), "null_id").when(
        ~is_first_in_page(), "duplicate_in_page"
    )
    classified = row_metadata.withColumn("reason", reason.otherwise(col("reason")))
    # Only duplicate ids need a lookup: an id that occurs once is either selected or has no accepted row.
    duplicate_ids = (
        classified.groupBy("key")
        .agg(
            F.max(when(col("reason").isNull(), col("pos"))).alias("winner_pos"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
        .drop("n")
    )
    return (
        lookup_join(
            classified,
            duplicate_ids,
            "key",
            "left",
            spread_by="pos",
            keys_like=row_metadata,
        )
        .withColumn("winner_pos", when(col("doc_id").isNotNull(), col("winner_pos")))
        .filter(col("reason").isNotNull() | (col("pos") != col("winner_pos")))
        .select(
            "pos",
            "page",
            "doc_id",
            coalesce("reason", lit("superseded")).alias("reason"),
            "winner_pos",
        )
    )


def select_indexable_records(
    records: DataFrame, excluded_rows: DataFrame, buckets: int | None
) -> DataFrame:
    """Drop `excluded_rows` and partition the remaining records by `doc_id` into `buckets`, in at most one shuffle.

    If the excluded rows are too large to broadcast, the anti join reuses that shuffle.
    Rows with a null id and excluded rows of the hottest ids are dropped before it.
    """
    if not buckets or is_broadcastable(excluded_rows.select("pos")):
        selected = join_by_pos(records, excluded_rows.select("pos"), "left_anti")
        return (
            selected.repartition(buckets, "doc_id")
            if buckets
            else ensure_parallelism(selected, "doc_id", like=records)
        )
    exclusions_by_id = excluded_rows.groupBy(col("doc_id").alias("_contested")).agg(
        F.max("winner_pos").alias("_winner"), count("*").alias("_n_losers")
    )
    is_excluded = (col("doc_id") == col("_contested")) & ~col("pos").eqNullSafe(
        col("_winner")
    )
    hot_key_exclusions = exclusions_by_id.orderBy(
        desc("_n_losers"), "_contested"
    ).limit(MAX_HOT_KEYS)
    prefiltered = records.filter(col("doc_id").isNotNull()).join(
        broadcast(hot_key_exclusions), is_excluded, "left_anti"
    )
    partitioned_exclusions = exclusions_by_id.repartition(buckets, "_contested").hint(
        "shuffle_hash"
    )
    return prefiltered.repartition(buckets, "doc_id").join(
        partitioned_exclusions, is_excluded, "left_anti"
    )


def rejection_reason(mapping: IndexMapping) -> Column:
    """Return the reason a record fails row-level validation, or null if it is valid."""
    return when(col("doc_id").isNull(), "null_id").otherwise(rejection(mapping))


def is_rejected(reason: Column) -> Column:
    """Return whether a row was excluded by validation rather than deduplication."""
    return ~reason.isin("duplicate_in_page", "superseded")


def summarize_failures_by_range(excluded_rows: DataFrame) -> DataFrame:
    """Return the row count, page count and first position for each source range and exclusion reason."""
    return excluded_rows.groupBy(
        floor_div(col("pos"), RANGE_SIZE).alias("range_no"), "reason"
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("page").alias("n_pages"),
        F.min("pos").alias("first_pos"),
    )


def get_selected_positions(records: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Return each `doc_id` with the `pos` of its selected row; `pos` is null if none of its rows is accepted."""
    first_valid_pos = F.min(when(rejection(mapping).isNull(), col("pos")))
    return (
        records.filter(col("doc_id").isNotNull())
        .groupBy("doc_id", page_number(col("pos")))
        .agg(when(first_valid_pos == F.min("pos"), first_valid_pos).alias("accepted"))
        .groupBy("doc_id")
        .agg(F.max("accepted").alias("pos"))
    )


def join_by_pos(records: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join wide records to a narrow lookup table on `pos`, using a hash join to avoid sorting the records."""
    return records.join(
        (
            broadcast(lookup_df)
            if is_broadcastable(lookup_df)
            else lookup_df.hint("shuffle_hash")
        ),
        "pos",
        how,
    )


def build_page_manifest(source: DataFrame, id_field: str) -> DataFrame:
    """Return each page's range number, position bounds, and counts of total, sent, duplicate and null-id rows."""
    n_rows = count("*")
    n_ids = count(id_field)
    n_sent = count_distinct(id_field)
    return source.groupBy(page_number(col("pos")).alias("page")).agg(
        floor_div(F.min("pos"), RANGE_SIZE).alias("range_no"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        n_rows.alias("n_rows"),
        (n_rows - n_ids).alias("n_null_ids"),
        n_sent.alias("n_sent"),
        (n_ids - n_sent).alias("n_repeats"),
    )
