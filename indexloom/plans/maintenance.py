"""Index maintenance jobs: drift repair, reindexing, restore from a dump, and point-in-time rollback."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, desc, lit, struct, when

from indexloom.concurrency import run_concurrently
from indexloom.operators.changes import compute_net_changes, apply_net_changes
from indexloom.operators.drift import plan_repair_actions, compute_rollback_diff
from indexloom.operators.mapping import first_invalid_field, mapped_fields
from indexloom.operators.ordering import top_per_group
from indexloom.operators.paging import find_excluded_rows, with_doc_ids
from indexloom.operators.parsing import with_raw_fields
from indexloom.operators.skew import lookup_join, ensure_parallelism
from indexloom.plans.calls import write_records
from indexloom.plans.documents import DOCUMENT_SCHEMA, write_documents
from indexloom.plans.journal import CHANGE_JOURNAL, keep_only
from indexloom.plans.rebuild import LEFT_OUT
from indexloom.sources.dumps import read_dump
from indexloom.spec import Field, IndexMapping
from indexloom.storage.buckets import estimate_bucket_count
from indexloom.storage.scratch import materialize, scratch_scope
from indexloom.storage.snapshot import DOCUMENTS, Snapshot
from indexloom.storage.store import Cutover, IndexStore, retry_on_conflict
from indexloom.storage.tables import REMOVED

# Report tables that these jobs store with the index.
REPAIR_ACTIONS = "repair_actions"
REJECTED_DOCUMENTS = "rejected_documents"
CORRUPT_LINES = "unreadable_lines"
ROLLED_BACK_CHANGES = "undone_changes"


def sync_with_source(
    store: IndexStore,
    alias: str,
    source: DataFrame,
    version: Column,
    id_expr: Column | None = None,
) -> DataFrame:
    """Incrementally sync an index with its source and return the action taken for each document.

    Upserts records that are new or have a higher `version` than the stored document, and deletes
    documents that are no longer in the source. Only this diff is mapped and written.
    """
    with store.edit(alias) as snapshot:
        mapping = snapshot.required_mapping()
        records = with_doc_ids(source, mapping, id_expr)
        snapshot.overwrite(LEFT_OUT, find_excluded_rows(records, mapping))
        snapshot.overwrite(
            REPAIR_ACTIONS,
            plan_repair_actions(
                records, snapshot.read(LEFT_OUT), snapshot.read(), version
            ),
        )
        changes = snapshot.read(REPAIR_ACTIONS).filter(col("action") != "kept")
        write_records(
            snapshot,
            records,
            changes.withColumn(REMOVED, col("action") == "deleted").drop("action"),
        )
    return snapshot.read(REPAIR_ACTIONS)


@scratch_scope()
def reindex(
    store: IndexStore,
    alias: str,
    mapping: IndexMapping,
    suffix: str,
    buckets: int | None = None,
) -> Cutover:
    """Copy documents into a new index with a different mapping, preserving their source JSON, ids and versions.

    A document is rejected if it is not a JSON object or has an invalid value in a field whose declaration
    changed. Unchanged fields were already accepted by the index, so they are not revalidated.

    Concurrent writes are copied too. The cutover fails if they still conflict once retries are exhausted.
    """
    source_snapshot, target_name = store.resolve(alias), alias + suffix
    existing_fields = source_snapshot.mapping.fields if source_snapshot.mapping else ()
    changed_fields = tuple(
        field for field in mapping.fields if field not in existing_fields
    )
    documents = source_snapshot.read().select(DOCUMENT_SCHEMA.names)
    buckets = buckets or estimate_bucket_count(documents)
    with store.create(target_name, mapping, buckets) as snapshot:
        repartitioned = (
            documents.repartition(buckets, "doc_id")
            if buckets
            else ensure_parallelism(documents, "doc_id")
        )
        _reindex_documents(snapshot, repartitioned, changed_fields)

    def catch_up_and_publish() -> Cutover:
        nonlocal source_snapshot
        live_snapshot = store.resolve(alias)
        if live_snapshot.tables[DOCUMENTS] != source_snapshot.tables[DOCUMENTS]:
            with store.edit(target_name) as snapshot:
                _reindex_changed_documents(snapshot, live_snapshot, changed_fields)
            source_snapshot = live_snapshot
        return store.publish(alias, target_name, made_from=source_snapshot)

    return retry_on_conflict(catch_up_and_publish)


def restore_dump(
    store: IndexStore,
    path: str,
    mapping: IndexMapping,
    alias: str,
    suffix: str,
    buckets: int | None = None,
) -> Cutover:
    """Load dump files into a new index, preserving document ids and versions.

    Corrupt lines are quarantined with their raw text. Documents are deduplicated by id, keeping the highest version.
    """
    lines = read_dump(store.spark, path, mapping.record)
    is_valid = col("record").isNotNull()
    fields = mapped_fields(lines, "record", mapping)
    documents = lines.filter(is_valid).select(
        "doc_id", "version_ms", "source_json", fields
    )
    with store.create(alias + suffix, mapping, buckets) as snapshot:
        written, _ = run_concurrently(
            store.spark,
            lambda: write_documents(snapshot, documents),
            lambda: snapshot.write(
                CORRUPT_LINES, lines.filter(~is_valid).select("line")
            ),
        )
        _resolve_duplicate_ids(snapshot, written)
    return store.publish(alias, snapshot.name)


@scratch_scope()
def roll_back(
    store: IndexStore,
    alias: str,
    moment: datetime,
    baseline: DataFrame,
    log: DataFrame,
    suffix: str,
) -> DataFrame:
    """Publish the index as of `moment` and return the changes that were rolled back.

    The state is rebuilt by replaying changes that arrived before `moment` onto `baseline`, the documents
    at the start of `log`. A naive `moment` is treated as UTC. Rolled-back changes are pruned from the change
    stream's journal so that neither redeliveries nor other late-arriving changes reapply them.
    """
    cutoff_utc = (
        moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment
    )
    is_before_cutoff = col("arrived_at") < lit(cutoff_utc.isoformat()).cast(
        "timestamp_ntz"
    )
    current = store.resolve(alias)
    with store.create(alias + suffix, current.mapping, current.buckets) as snapshot:
        write_documents(
            snapshot,
            apply_net_changes(
                baseline, compute_net_changes(log.filter(is_before_cutoff))
            ),
        )
        rollback_diff = snapshot.write(
            ROLLED_BACK_CHANGES, compute_rollback_diff(current.read(), snapshot.read())
        )
    store.publish(alias, snapshot.name)

    def prune_journal() -> None:
        with store.edit(alias) as restored:
            retained_changes = restored.read(CHANGE_JOURNAL).filter(is_before_cutoff)
            keep_only(
                restored, CHANGE_JOURNAL, retained_changes.select("seq").distinct()
            )

    if CHANGE_JOURNAL in current.tables:
        retry_on_conflict(prune_journal)
    return rollback_diff


def _reindex_documents(
    snapshot: Snapshot, documents: DataFrame, changed_fields: tuple[Field, ...]
) -> None:
    """Write documents with the snapshot's mapping. Rejected ones are tombstoned, and only those are read back."""
    validated = _validate_documents(documents, snapshot.mapping, changed_fields)
    is_rejected = col("reason").isNotNull().alias(REMOVED)
    fields = mapped_fields(validated, "members", snapshot.mapping)
    rejected = write_documents(
        snapshot, validated.select(*documents.columns, fields, is_rejected)
    ).filter(REMOVED)
    validation_mapping = snapshot.mapping.only(
        *[field.name for field in changed_fields]
    )
    rejection_report = _validate_documents(
        rejected.select(documents.columns), validation_mapping, changed_fields
    )
    snapshot.write(REJECTED_DOCUMENTS, rejection_report.drop("members"), key="doc_id")


def _reindex_changed_documents(
    snapshot: Snapshot, live_snapshot: Snapshot, changed_fields: tuple[Field, ...]
) -> None:
    """Sync the reindex target with the live index. Compares write metadata to avoid reading unchanged source JSON."""
    metadata = struct("version_ms", "pos", "seq", "call_id")
    processed = snapshot.read().unionByName(
        snapshot.read(REJECTED_DOCUMENTS), allowMissingColumns=True
    )
    previous = processed.select("doc_id", metadata.alias("then"))
    current = live_snapshot.read().select("doc_id", metadata.alias("now"))
    changes = materialize(
        previous.join(current, "doc_id", "full").filter(
            ~col("then").eqNullSafe(col("now"))
        )
    )
    deleted_ids = changes.filter(col("now").isNull()).select("doc_id").distinct()
    snapshot.write(DOCUMENTS, deleted_ids.withColumn(REMOVED, lit(True)))
    upserts = live_snapshot.read(near=changes).join(changes, "doc_id", "left_semi")
    _reindex_documents(snapshot, upserts.select(DOCUMENT_SCHEMA.names), changed_fields)


def _validate_documents(
    documents: DataFrame, mapping: IndexMapping, fields: tuple[Field, ...]
) -> DataFrame:
    """Add the raw fields as `members`, and a `reason` if the document is malformed or any of `fields` is invalid."""
    parsed = with_raw_fields(documents, "source_json", mapping.record)
    invalid_field = first_invalid_field(
        col("members"), parsed.schema["members"].dataType, fields
    )
    reason = when(col("members").isNull(), "malformed").otherwise(
        concat(lit("bad_value:"), invalid_field)
    )
    return parsed.withColumn("reason", reason)


def _resolve_duplicate_ids(snapshot: Snapshot, written: DataFrame) -> None:
    """Deduplicate ids by rewriting their highest version. Duplicates are rare, so a full shuffle would cost more."""
    duplicate_ids = (
        written.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.isEmpty():
        duplicates = lookup_join(
            written, duplicate_ids, "doc_id", "left_semi", spread_by="version_ms"
        )
        latest = top_per_group(
            duplicates, ["doc_id"], [desc("version_ms"), "source_json"], 1
        )
        write_documents(snapshot, latest.drop("place"))
