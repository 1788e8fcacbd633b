"""Batch jobs that apply sync calls and change logs to the live index and report their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from indexloom.concurrency import run_concurrently
from indexloom.operators import replay
from indexloom.operators.calls import DELETE, look_up
from indexloom.operators.changes import compact, get_invalid_changes
from indexloom.operators.identity import find_lookup_groups
from indexloom.plans import calls, changes
from indexloom.queries.listings import ALIAS, LISTING, ListingsContext
from indexloom.sources.bulk import (
    read_bulk_deletes,
    read_bulk_files,
    write_bulk_changes,
)

# Output columns for index documents after applying sync calls and changes, respectively.
CALL_LINEAGE_COLUMNS = ["doc_id", "version_ms", "call_id", "pos"]
CHANGE_LINEAGE_COLUMNS = ["doc_id", "version_ms", "seq", "source_json"]


def lookup_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source records for each id requested by an index call, including unmatched ids.

    Records are not validated. An unmatched id yields one row with `found` set to false. `n_calls` is
    the number of calls that requested the id.
    """
    listings = ListingsContext(spark, sf_dir)
    source = listings.table("source_records").select(
        "lookup_id", "pos", "record_id", "title"
    )
    return look_up(listings.table("sync_calls"), source).select(
        *source.columns, "found", "n_calls"
    )


def upsert_by_lookup(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all index calls and return the resulting index.

    Each call upserts the valid source records for its lookup id, using the call timestamp as their
    version. `call_id` and `pos` identify the winning write. Unknown ids and rejected records are written
    to the index's `failed_lookups` table.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index(listings.mapping)
    calls.upsert_by_lookup(
        store, ALIAS, listings.table("sync_calls"), listings.source()
    )
    return store.read(ALIAS).select(CALL_LINEAGE_COLUMNS)


def delete_by_id(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all single-record deletes and return the resulting index.

    Deletes ignore versions. Null and unknown ids are no-ops and are written to the index's
    `failed_deletes` table.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index()
    calls.delete_documents(
        store, ALIAS, listings.table("sync_calls").filter(col("call_type") == DELETE)
    )
    return store.read(ALIAS).select("doc_id", "version_ms", "source_json")


def batch_delete(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all batch deletes and return per-call counts of null, deleted and not-found ids.

    A deletion is attributed only to the first call that references the document, so `n_deleted` sums to
    the number of documents removed.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    return calls.batch_delete(
        listings.publish_live_index(), ALIAS, listings.table("sync_calls")
    )


def apply_sync_calls(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply sync calls of all types in order and return the resulting index.

    Order matters because any index call after a delete can recreate the document. `call_id` and
    `pos` identify the winning write, and are null for documents that no call has overwritten.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index(listings.mapping)
    calls.apply_calls(store, ALIAS, listings.table("sync_calls"), listings.source())
    return store.read(ALIAS).select(CALL_LINEAGE_COLUMNS)


def call_outcome_report(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all calls and return each call's `status` and item counts by outcome.

    `status` is `ok`, `failed` (an item was rejected or stale), `unknown_id` or `no_op`. The report is stored
    in the index's `call_outcomes` table. Unknown ids and failed items go to `failed_items` with a reason.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    with listings.publish_live_index(listings.mapping).edit(
        ALIAS, fold=False
    ) as snapshot:
        outcomes = calls.answer_calls(
            snapshot, listings.table("sync_calls"), listings.source()
        )
    return outcomes.drop("lookup_id", "record_id")


def merge_versioned_upserts(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change log's writes, keeping the highest version, and return the resulting index.

    Deletes are ignored. Ties go to the existing document (with a null `seq`), then to the earliest
    write. Stale writes are recorded in the index's `stale_writes` table.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index()
    changes.merge_upserts(store, ALIAS, listings.table("change_log"))
    return store.read(ALIAS).select(CHANGE_LINEAGE_COLUMNS)


def apply_change_log(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the full change log and return the resulting index.

    `seq` identifies the winning write, and is null if the existing document is retained. Rows with a null
    id, an unknown operation or missing fields go to the index's `unusable_changes` table.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index()
    changes.apply_change_log(store, ALIAS, listings.table("change_log"))
    return store.read(ALIAS).select(CHANGE_LINEAGE_COLUMNS)


def change_outcome_report(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the outcome of each change and the document's previous version.

    Useful for diagnosing why a change had no effect. Outcomes are `created`, `updated` or
    `stale_version` for writes, `deleted` or `not_found` for deletes, and `null_id`, `unknown_op` or
    `incomplete` for invalid rows. The report is saved as `change_outcomes`.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    outcomes = replay.compute_change_outcomes(
        listings.table("change_log"), listings.table("index_docs")
    )
    return listings.save("change_outcomes", outcomes)


def document_history(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every version of each document with its validity interval (SCD Type 2).

    Shows what a search could have returned at any point in time. `valid_from` is null for documents that
    predate the log, and `valid_to` is null for current versions. The table is saved as
    `document_history`.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    history = replay.build_document_history(
        listings.table("change_log"), listings.table("index_docs")
    )
    return listings.save("document_history", history)


def compact_change_log(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the minimal log with the same effect on any index, saving invalid changes separately.

    Keeps each document's last delete and the winning write after it. The `compacted_log` table can
    be applied in place of the original at a fraction of the cost.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    change_log = listings.table("change_log")
    compacted, _ = run_concurrently(
        spark,
        lambda: listings.save("compacted_log", compact(change_log)),
        lambda: listings.save(changes.INVALID_CHANGES, get_invalid_changes(change_log)),
    )
    return compacted.withColumnRenamed("record_id", "doc_id")


def export_change_requests(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the change log as bulk requests for a search backend and read them back.

    Each document has a `delete` action, an `index` action or both. Sending them with the deletes first
    is equivalent to applying the full log.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    path = f"{listings.out_dir}/bulk_changes"
    write_bulk_changes(listings.table("change_log"), ALIAS, path)
    writes = read_bulk_files(spark, path).withColumn("action", lit("index"))
    deletes = read_bulk_deletes(spark, path).withColumn("action", lit("delete"))
    return writes.unionByName(deletes, allowMissingColumns=True).select(
        "doc_id", "action", "version_ms", "source_json"
    )


def linked_lookup_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of lookup ids that overwrite each other's documents and should be reindexed together.

    Two lookup ids are linked if they share a record id. Each group is a connected component of
    these links, identified by its lowest lookup id.
    """
    return find_lookup_groups(
        ListingsContext(spark, sf_dir).table("source_records"), LISTING.id_field
    )
