"""Conflict resolution for writes and deletes, using aggregations instead of replaying the change log.

In arrival order, a write is applied if the document is absent or the write's version is strictly higher,
and a delete removes the document and resets its version. Only two changes per document therefore matter:
the last delete and the highest-precedence write after it. This pair is the document's *net change*, a row
with `doc_id`, `last_delete` and the write's columns, where either part may be null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from indexloom.functions.ids import doc_id
from indexloom.operators.ordering import with_preceding_max
from indexloom.operators.skew import has_hot_key
from indexloom.sizing import is_broadcastable
from indexloom.storage.scratch import materialize
from indexloom.storage.tables import REMOVED

WRITE, DELETE = "index", "delete"


def is_valid_write() -> Column:
    """Return whether a change log row is a valid write."""
    is_complete = col("version_ms").isNotNull() & col("payload").isNotNull()
    return (col("op") == WRITE) & col("record_id").isNotNull() & is_complete


def is_valid_delete() -> Column:
    """Return whether a change log row is a valid delete."""
    return (col("op") == DELETE) & col("record_id").isNotNull()


def invalid_change_reason() -> Column:
    """Return the reason a change log row is invalid, or null if it is valid."""
    return (
        when(col("record_id").isNull(), "null_id")
        .when(is_valid_write() | is_valid_delete(), None)
        .when(col("op") == WRITE, "incomplete")
        .otherwise("unknown_op")
    )


def get_valid_changes(change_log: DataFrame) -> DataFrame:
    """Return the valid change log rows with `doc_id` added. Redelivered rows are not deduplicated."""
    return change_log.filter(is_valid_write() | is_valid_delete()).withColumn(
        "doc_id", doc_id(col("record_id"))
    )


def get_valid_writes(change_log: DataFrame) -> DataFrame:
    """Return the same rows as `get_valid_changes`, excluding deletes."""
    return change_log.filter(is_valid_write()).withColumn(
        "doc_id", doc_id(col("record_id"))
    )


def get_affected_ids(change_log: DataFrame) -> DataFrame:
    """Return the `doc_id` of every change log row. Invalid rows are included to avoid reading payloads."""
    return change_log.select(doc_id(col("record_id")).alias("doc_id"))


def get_invalid_changes(change_log: DataFrame) -> DataFrame:
    """Return the distinct invalid change log rows with their rejection `reason`."""
    return (
        change_log.withColumn("reason", invalid_change_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )


def reverse_sort_key(column: str) -> Column:
    """Return a sort key that reverses integer order. Unlike negation, bitwise NOT cannot overflow."""
    return bitwise_not(column).alias("rank")


def write_precedence(order_column: str) -> Column:
    """Return a struct of `version_ms` and `order_column`, greatest for the earliest write with the highest version."""
    return struct("version_ms", reverse_sort_key(order_column), order_column)


def compute_net_changes(change_log: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the net change per document, optionally within each group defined by `group_columns`.

    The write columns are `version_ms`, `seq` and `source_json`. When the deletes can be broadcast, partial
    aggregation shuffles only one write per document from each task. The few hot keys always take this path.
    Otherwise, the remaining keys share one shuffle between the join and the aggregation.
    """
    changes = change_log.withColumn("doc_id", doc_id(col("record_id")))
    keys = ["doc_id", *group_columns]
    last_deletes = (
        changes.filter(is_valid_delete())
        .groupBy(*keys)
        .agg(F.max("seq").alias("last_delete"))
    )
    if not is_broadcastable(last_deletes):
        # The size estimate reflects the whole log. Materialize the deletes to get their actual size.
        last_deletes = materialize(last_deletes)
    if is_broadcastable(last_deletes):
        return _aggregate_net_changes(changes, broadcast(last_deletes), keys)
    is_hot = has_hot_key(changes, "doc_id")
    hot_net_changes = _aggregate_net_changes(
        changes.filter(is_hot), broadcast(last_deletes.filter(is_hot)), keys
    )
    return _aggregate_net_changes(changes.filter(~is_hot), last_deletes, keys).union(
        hot_net_changes
    )


def compute_net_writes(change_log: DataFrame) -> DataFrame:
    """Like `compute_net_changes`, but ignore deletes, which requires only a single aggregation."""
    net_writes = (
        get_valid_writes(change_log)
        .groupBy("doc_id")
        .agg(_max_write_by_rank(write_precedence("seq")))
    )
    return net_writes.select(
        "doc_id", lit(None).cast("long").alias("last_delete"), "write.*"
    )


def compact(change_log: DataFrame) -> DataFrame:
    """Compact a change log to at most two rows per document, preserving its effect on any index.

    The output `record_id` is the document ID, which ID hashing leaves unchanged.
    """

    def build_change(
        seq_column: str, op: str, version: Column, payload: Column
    ) -> Column:
        fields = (
            lit(op).alias("op"),
            version.alias("version_ms"),
            payload.alias("payload"),
        )
        return struct(
            col(seq_column).alias("seq"), col("doc_id").alias("record_id"), *fields
        )

    delete = build_change("last_delete", DELETE, lit(None), lit(None))
    write = build_change("seq", WRITE, col("version_ms"), col("source_json"))
    return (
        compute_net_changes(change_log)
        .select(inline(array(delete, write)))
        .filter(col("seq").isNotNull())
    )


def find_non_superseded_changes(change_log: DataFrame) -> DataFrame:
    """Return the `seq` of each valid change that could still determine its document's state if more changes arrive.

    Any change is superseded by a later delete, and a write also by a later write with a higher version. A write
    outranked only by an earlier one must be kept, because a late-arriving delete could fall between the two.
    """
    version = when(is_valid_write(), col("version_ms")).alias("version_ms")
    changes = get_valid_changes(change_log).select("seq", "doc_id", version).distinct()
    lookahead = {
        "deleted_after": col("version_ms").isNull(),
        "version_after": col("version_ms"),
    }
    is_superseded = col("deleted_after") | (col("version_after") > col("version_ms"))
    return (
        with_preceding_max(changes, "doc_id", [desc("seq")], **lookahead)
        .filter(~is_superseded.eqNullSafe(True))
        .select("seq")
    )


def merge_net_changes(net_changes: DataFrame, batch_column: str) -> DataFrame:
    """Merge consecutive batches, such as days, into one net change per document. Each window has one row per batch."""
    doc_window = Window.partitionBy("doc_id")
    last_delete_batch = F.max(
        when(col("last_delete").isNotNull(), col(batch_column))
    ).over(doc_window)
    candidates = net_changes.withColumn(
        "_counts", coalesce(col(batch_column) >= last_delete_batch, lit(True))
    ).filter("_counts")
    row_number = F.row_number().over(
        doc_window.orderBy(desc_nulls_last("version_ms"), batch_column)
    )
    ranked = candidates.withColumns(
        {"_place": row_number, "last_delete": F.max("last_delete").over(doc_window)}
    )
    return ranked.filter("_place = 1").drop("_counts", "_place", batch_column)


def resolve_edits(
    net_changes: DataFrame, stored_docs: DataFrame, *, ties_by: str | None = None
) -> DataFrame:
    """Resolve net changes against stored documents, returning the upserts and tombstones to apply.

    A write with the same version as the stored document is dropped because it arrived later. For out-of-order
    changes, `ties_by` names a tie-breaker column, present on both sides, that gives the original order.
    """
    incoming_version = col("version_ms")
    stored_version = col("stored.version_ms")
    should_upsert = (
        col("last_delete").isNotNull()
        | stored_version.isNull()
        | (incoming_version > stored_version)
    )
    comparison_columns = ["version_ms"]
    if ties_by:
        should_upsert |= (incoming_version == stored_version) & (
            col(ties_by) < col(f"stored.{ties_by}")
        )
        comparison_columns.append(ties_by)
    is_delete_only = incoming_version.isNull()
    return (
        net_changes.join(
            stored_docs.select("doc_id", struct(*comparison_columns).alias("stored")),
            "doc_id",
            "left",
        )
        .filter(
            when(is_delete_only, col("stored").isNotNull()).otherwise(should_upsert)
        )
        .withColumn(REMOVED, is_delete_only)
        .drop("stored", "last_delete")
    )


def apply_net_changes(stored_docs: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Apply net changes and return a full document snapshot, for jobs that already rewrite the entire index."""
    data_columns = [
        name for name in net_changes.columns if name not in ("doc_id", "last_delete")
    ]
    stored_struct = struct(
        *[
            col(name) if name in stored_docs.columns else lit(None).alias(name)
            for name in data_columns
        ]
    )
    is_newer = col("version_ms") > col("kept.version_ms")
    is_replaced = col("last_delete").isNotNull() | col("kept").isNull() | is_newer
    return (
        net_changes.join(
            stored_docs.select("doc_id", stored_struct.alias("kept")), "doc_id", "full"
        )
        .select(
            "doc_id",
            when(is_replaced, struct(*data_columns))
            .otherwise(col("kept"))
            .alias("document"),
        )
        .select("doc_id", "document.*")
        .filter(col("version_ms").isNotNull())
    )


def _max_write_by_rank(rank: Column) -> Column:
    """Aggregate the highest-ranked row into a `write` struct, or null if all ranks are null."""
    return max_by(
        struct("version_ms", "seq", col("payload").alias("source_json")), rank
    ).alias("write")


def _aggregate_net_changes(
    change_log: DataFrame, last_deletes: DataFrame, keys: list[str]
) -> DataFrame:
    is_after_deletes = col("last_delete").isNull() | (col("seq") > col("last_delete"))
    return (
        change_log.filter(is_valid_write() | is_valid_delete())
        .join(last_deletes, keys, "left")
        .groupBy(*keys)
        .agg(
            F.max("last_delete").alias("last_delete"),
            _max_write_by_rank(when(is_after_deletes, write_precedence("seq"))),
        )
        .select(*keys, "last_delete", "write.*")
    )
