"""Streaming merges of changes and sync calls into a stored index.

The index itself holds the state. There is no watermark, so late changes are never dropped.
Journals and counts are scoped to the alias, so a stream continues across a rebuild, reindex or rollback.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from indexloom.concurrency import run_concurrently
from indexloom.functions.ids import doc_id
from indexloom.operators.changes import (
    compute_net_changes,
    compute_net_writes,
    get_affected_ids,
    get_invalid_changes,
    get_valid_changes,
)
from indexloom.operators.parsing import parse_document_fields
from indexloom.operators.skew import ensure_parallelism
from indexloom.plans.calls import serve_calls
from indexloom.plans.changes import INVALID_CHANGES, merge_net_changes
from indexloom.plans.documents import create_index
from indexloom.plans.journal import (
    CALL_JOURNAL,
    CHANGE_JOURNAL,
    prune_dead_changes,
    record_delivery,
)
from indexloom.storage.snapshot import Snapshot
from indexloom.storage.store import IndexStore, Kind
from indexloom.storage.tables import REMOVED
from indexloom.streaming.runner import StreamOptions, start_snapshot_stream

# Tables that these streams store alongside the index, in addition to their journals.
CHANGE_COUNTS = "change_counts"
FACET_COUNTS = "facet_counts"

# Progress key for the field and snapshot generation that the facet counts were last updated for.
_FACETS_COUNTED_MARKER = "facets_counted"
_CHANGE_COUNTS_SCHEMA = (
    StructType()
    .add("doc_id", "string")
    .add("n_changes", "long")
    .add("last_seq", "long")
)


def stream_upserts(
    store: IndexStore, alias: str, log: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Upsert the highest version of each document, creating the index if needed. Deletes are ignored.

    Without deletes the result is independent of delivery order, so no journal is needed.
    """

    def merge_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        merge_net_changes(snapshot, compute_net_writes(batch), batch, ties_by="seq")

    if store.kind(alias) == Kind.ABSENT:
        create_index(store, alias)
    return start_snapshot_stream(store, alias, log, options, merge_batch)


def stream_changes(
    store: IndexStore,
    alias: str,
    log: DataFrame,
    options: StreamOptions,
    *,
    count_changes: bool = False,
    count_by: str | None = None,
) -> StreamingQuery:
    """Merge a change stream into an index as if all delivered writes and deletes were applied in `seq` order.

    Metrics can be published with each batch: `count_changes` writes the number of changes per
    document to `CHANGE_COUNTS`, and `count_by` writes the document count per value of that field to
    `FACET_COUNTS`. Facet counts are recomputed by the first batch after an alias switch or another writer's commit.
    """

    def merge_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        delivery = record_delivery(snapshot, CHANGE_JOURNAL, batch, "seq")
        new_changes = delivery.new

        def merge_documents() -> None:
            if count_by:
                _count_facets_if_stale(snapshot, count_by)
            documents_before = (
                snapshot.read(near=get_affected_ids(new_changes)) if count_by else None
            )
            changes_to_apply = new_changes.unionByName(
                delivery.overtakers(doc_id(col("record_id")))
            )
            written_documents = merge_net_changes(
                snapshot,
                compute_net_changes(changes_to_apply),
                new_changes,
                ties_by="seq",
            )
            if count_by:
                _update_facet_counts(
                    snapshot, count_by, documents_before, written_documents
                )

        jobs = [
            merge_documents,
            lambda: _quarantine_and_prune_journal(snapshot, new_changes, options),
        ]
        if count_changes:
            jobs.append(lambda: _add_change_counts(snapshot, new_changes))
        run_concurrently(store.spark, *jobs)

    if count_changes or count_by:
        with store.edit(alias) as snapshot:
            snapshot.keep_with_alias(CHANGE_COUNTS, FACET_COUNTS)
            if count_changes:
                snapshot.declare(CHANGE_COUNTS, _CHANGE_COUNTS_SCHEMA, key="doc_id")
            if count_by:
                _count_facets_if_stale(snapshot, count_by)
    return start_snapshot_stream(store, alias, log, options, merge_batch)


def stream_journal(
    store: IndexStore, name: str, log: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Maintain only a pruned `CHANGE_JOURNAL`. Applying it to any index is equivalent to applying the full log."""

    def merge_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        _quarantine_and_prune_journal(
            snapshot,
            record_delivery(snapshot, CHANGE_JOURNAL, batch, "seq").new,
            options,
        )

    with store.create_or_edit(name) as snapshot:
        snapshot.declare(CHANGE_JOURNAL, log.schema)
    return start_snapshot_stream(store, name, log, options, merge_batch)


def get_change_activity(store: IndexStore, alias: str) -> DataFrame:
    """Return the `present` flag, version, change count and last `seq` of each document in `CHANGE_COUNTS`."""
    snapshot = store.resolve(alias)
    activity = snapshot.read(CHANGE_COUNTS).join(
        snapshot.read().select("doc_id", "version_ms"), "doc_id", "left"
    )
    is_present = col("version_ms").isNotNull()
    return activity.select(
        "doc_id", is_present.alias("present"), "version_ms", "n_changes", "last_seq"
    )


def stream_calls(
    store: IndexStore,
    alias: str,
    calls: DataFrame,
    load_source: Callable[[], DataFrame],
    options: StreamOptions,
    id_rule: Column | None = None,
) -> StreamingQuery:
    """Merge a stream of sync calls into an index as if all delivered calls were applied in `call_id` order.

    `load_source` is called for each batch so that lookups see the current source records.
    """

    def merge_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        delivery = record_delivery(snapshot, CALL_JOURNAL, batch, "call_id")
        serve_calls(
            snapshot, delivery.new, load_source(), id_rule, overtakers=delivery.later
        )

    return start_snapshot_stream(store, alias, calls, options, merge_batch)


def _quarantine_and_prune_journal(
    snapshot: Snapshot, new_changes: DataFrame, options: StreamOptions
) -> None:
    """Quarantine the invalid new changes and prune the journal if it has reached its size threshold."""
    snapshot.write(INVALID_CHANGES, get_invalid_changes(new_changes))
    prune_dead_changes(snapshot, options.journal_slack_bytes)


def _add_change_counts(snapshot: Snapshot, new_changes: DataFrame) -> None:
    """Add changes not seen in an earlier batch to the per-document counts."""
    changes = get_valid_changes(new_changes).select("seq", "doc_id").distinct()
    totals = (
        changes.withColumns(
            {"n_changes": lit(1), "last_seq": col("seq"), "is_new": lit(True)}
        )
        .unionByName(
            snapshot.read(CHANGE_COUNTS, near=get_affected_ids(new_changes)),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(F.sum("n_changes"), F.max("last_seq"), F.max("is_new"))
        .toDF("doc_id", "n_changes", "last_seq", "is_new")
    )
    snapshot.write(CHANGE_COUNTS, totals.filter("is_new").drop("is_new"))


def _count_facets_if_stale(snapshot: Snapshot, field: str) -> None:
    """Recompute facet counts over all documents unless they are up to date as of the parent snapshot."""
    if snapshot.progress.get(_FACETS_COUNTED_MARKER) != [field, snapshot.generation]:
        facet_values = _get_weighted_facet_values(
            ensure_parallelism(snapshot.read(), "doc_id"), field, 1
        )
        snapshot.overwrite(FACET_COUNTS, _sum_facet_counts(facet_values, field))
    snapshot.progress[_FACETS_COUNTED_MARKER] = [field, snapshot.generation + 1]


def _update_facet_counts(
    snapshot: Snapshot,
    field: str,
    documents_before: DataFrame,
    written_documents: DataFrame,
) -> None:
    """Decrement counts for replaced or deleted documents and increment them for upserts, parsing only those documents."""
    decrements = _get_weighted_facet_values(
        documents_before.join(
            written_documents.select("doc_id"), "doc_id", "left_semi"
        ),
        field,
        -1,
    )
    increments = _get_weighted_facet_values(
        written_documents.filter(~col(REMOVED)), field, 1
    )
    counts_with_deltas = (
        snapshot.read(FACET_COUNTS).unionByName(decrements).unionByName(increments)
    )
    snapshot.overwrite(FACET_COUNTS, _sum_facet_counts(counts_with_deltas, field))


def _get_weighted_facet_values(
    documents: DataFrame, field: str, weight: int
) -> DataFrame:
    values = parse_document_fields(
        documents.select("source_json"), StructType().add(field, "string")
    )
    return values.withColumn("n_docs", lit(weight))


def _sum_facet_counts(counts: DataFrame, field: str) -> DataFrame:
    return (
        counts.groupBy(field)
        .agg(F.sum("n_docs").alias("n_docs"))
        .filter(col("n_docs") != 0)
    )
