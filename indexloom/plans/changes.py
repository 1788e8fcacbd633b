"""Applies change logs to a stored index.

A change log has `seq` (arrival order), `op` (`index` or `delete`), `record_id`, and for writes
`version_ms` and `payload`. Payloads are stored unmodified.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from indexloom.concurrency import run_concurrently
from indexloom.functions.ids import doc_id
from indexloom.operators.changes import (
    resolve_edits,
    compute_net_changes,
    compute_net_writes,
    get_affected_ids,
    get_invalid_changes,
    get_valid_writes,
)
from indexloom.operators.skew import lookup_join, ensure_parallelism
from indexloom.plans.documents import write_documents
from indexloom.storage.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from indexloom.storage.snapshot import Snapshot
from indexloom.storage.store import IndexStore

# Report tables stored with the index, for invalid changes and superseded writes.
INVALID_CHANGES = "unusable_changes"
STALE_WRITES = "stale_writes"
_CAUGHT_UP = "caught_up"


@scratch_scope()
def apply_change_log(store: IndexStore, alias: str, log: DataFrame) -> None:
    """Apply writes and deletes in `seq` order and commit them atomically. The operation is idempotent."""
    with store.edit(alias) as snapshot:
        run_concurrently(
            store.spark,
            lambda: merge_net_changes(snapshot, compute_net_changes(log), log),
            lambda: append_new_report_rows(
                snapshot, INVALID_CHANGES, get_invalid_changes(log)
            ),
        )


@scratch_scope()
def catch_up_with(snapshot: Snapshot, log: DataFrame) -> None:
    """Incrementally apply a growing log to a snapshot. Earlier calls may have processed any part of the log.

    The index tracks every processed `seq`. When a document has a new change, even a late one with a
    lower `seq`, all of its changes are replayed.
    """
    new_changes = replay_log = log
    if _CAUGHT_UP in snapshot.tables:
        keyed_log = log.withColumn("doc_id", doc_id(col("record_id")))
        unprocessed = (
            keyed_log.select("seq", "doc_id")
            .distinct()
            .join(snapshot.read(_CAUGHT_UP), "seq", "left_anti")
        )
        unprocessed, n_unprocessed = materialize_with_metric(unprocessed, count("*"))
        if not n_unprocessed:
            return
        new_changes = log.join(unprocessed, "seq", "left_semi")
        affected_ids = unprocessed.select("doc_id").distinct()
        replay_log = materialize(
            lookup_join(keyed_log, affected_ids, "doc_id", "left_semi", spread_by="seq")
        )
    run_concurrently(
        snapshot.spark,
        lambda: merge_net_changes(
            snapshot, compute_net_changes(replay_log), replay_log, ties_by="seq"
        ),
        lambda: append_new_report_rows(
            snapshot, INVALID_CHANGES, get_invalid_changes(new_changes)
        ),
        lambda: snapshot.write(_CAUGHT_UP, new_changes.select("seq").distinct()),
    )


def merge_upserts(store: IndexStore, alias: str, log: DataFrame) -> None:
    """Upsert the log's writes, keeping the highest version per document, and report each other write once as stale."""
    with store.edit(alias) as snapshot:
        merge_net_changes(snapshot, compute_net_writes(log), log)
        current_docs = snapshot.read(near=get_affected_ids(log)).select(
            "seq", "doc_id", "version_ms"
        )
        incoming = get_valid_writes(log).select(current_docs.columns).distinct()
        append_new_report_rows(
            snapshot,
            STALE_WRITES,
            incoming.join(current_docs, current_docs.columns, "left_anti"),
        )


def append_new_report_rows(snapshot: Snapshot, table: str, df: DataFrame) -> None:
    """Append the rows that are not already in a report table. The input must be deduplicated."""
    snapshot.declare(table, df.schema)
    has_rows = bool(snapshot.tables[table].layers)
    snapshot.write(
        table, df.subtract(snapshot.read(table).select(df.columns)) if has_rows else df
    )


def merge_net_changes(
    snapshot: Snapshot,
    net_changes: DataFrame,
    log: DataFrame,
    *,
    ties_by: str | None = None
) -> DataFrame:
    """Merge the net changes of `log` into a snapshot's documents and return the edits as written."""
    edits = resolve_edits(
        net_changes, snapshot.read(near=get_affected_ids(log)), ties_by=ties_by
    )
    return write_documents(
        snapshot,
        ensure_parallelism(edits, "doc_id", like=log) if snapshot.mapping else edits,
    )
