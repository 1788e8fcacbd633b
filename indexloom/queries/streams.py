"""Streaming jobs that process all available input and stop. Reruns with the same `out_dir` resume from the checkpoint."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from indexloom.operators.changes import is_valid_write, get_valid_changes
from indexloom.plans.journal import CHANGE_JOURNAL, prune_dead_changes
from indexloom.queries.listings import ALIAS, LISTING, ListingsContext
from indexloom.queries.syncing import CALL_LINEAGE_COLUMNS, CHANGE_LINEAGE_COLUMNS
from indexloom.streaming import index, monitors, records
from indexloom.streaming.runner import StreamOptions


def stream_upserts(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of writes and return the latest version of each document.

    Starts from an empty index and ignores deletes. The highest version wins, with ties broken by the
    lowest `seq`. Writes are never dropped for arriving late.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.store
    change_log = listings.stream("change_log")
    index.stream_upserts(
        store, ALIAS, change_log, _run_to_completion_options(listings)
    ).awaitTermination()
    return store.read(ALIAS).select(CHANGE_LINEAGE_COLUMNS)


def stream_apply_changes(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the stream of writes and deletes and return the live index.

    Each micro-batch is published atomically. The result matches `syncing.apply_change_log` regardless
    of batch boundaries and batch order.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index()
    change_log = listings.stream("change_log")
    index.stream_changes(
        store, ALIAS, change_log, _run_to_completion_options(listings)
    ).awaitTermination()
    return store.read(ALIAS).select(CHANGE_LINEAGE_COLUMNS)


def stream_sync_calls(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the stream of sync calls and return the live index.

    Source records are looked up for each micro-batch. The result matches
    `syncing.apply_sync_calls`.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index(listings.mapping)
    calls = listings.stream("sync_calls")
    index.stream_calls(
        store, ALIAS, calls, listings.source, _run_to_completion_options(listings)
    ).awaitTermination()
    return store.read(ALIAS).select(CALL_LINEAGE_COLUMNS)


def stream_facet_counts(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return document counts per category as of the last micro-batch of the change stream.

    Each batch decrements the counts for replaced documents and increments them for written ones, so
    facets stay up to date without a full index scan.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index()
    change_log = listings.stream("change_log")
    index.stream_changes(
        store,
        ALIAS,
        change_log,
        _run_to_completion_options(listings),
        count_by="category",
    ).awaitTermination()
    return store.read(ALIAS, index.FACET_COUNTS)


def prune_stream_journal(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the change stream's journal with permanently superseded changes pruned.

    A later delete supersedes any change, and a later, higher version supersedes a write; nothing expires
    by age. The journal is pruned whenever it doubles in size, and again after all input is processed.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.store
    options = replace(_run_to_completion_options(listings), journal_slack_bytes=0)
    index.stream_journal(
        store, "journal", listings.stream("change_log"), options
    ).awaitTermination()
    with store.edit("journal") as snapshot:
        prune_dead_changes(snapshot)
    write_columns = [
        when(is_valid_write(), col(name)).alias(name)
        for name in ("version_ms", "payload")
    ]
    return get_valid_changes(snapshot.read(CHANGE_JOURNAL)).select(
        "seq", "doc_id", "op", *write_columns
    )


def stream_late_changes(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of late writes and of writes made stale by an earlier write's version.

    A write is late if it arrives more than one refresh interval after its version timestamp. `n_late_kept`
    counts late writes that were still applied, which a watermark would have dropped.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.store
    change_log = listings.stream("change_log")
    monitors.watch_late_writes(
        store, "monitor", change_log, _run_to_completion_options(listings)
    ).awaitTermination()
    return store.read("monitor", monitors.LATE_WRITES)


def stream_refresh_intervals(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the changes made visible by each one-second refresh.

    For each non-empty interval, counts the changes, the affected records and the records that ended up
    deleted. Useful for estimating the savings from a longer refresh interval.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.store
    change_log = listings.stream("change_log")
    monitors.watch_refreshes(
        store, "monitor", change_log, _run_to_completion_options(listings)
    ).awaitTermination()
    return store.read("monitor", monitors.REFRESHES)


def stream_validate_payloads(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validation status of each streamed document, with typed values for valid ones.

    `status` is `ok`, `malformed` or `bad_value:<field>`. Valid rows are appended to the `accepted` table,
    and invalid rows to `quarantined` along with their payload.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.store
    change_log = listings.stream("change_log")
    records.validate_payloads(
        store, "checked", change_log, LISTING, _run_to_completion_options(listings)
    ).awaitTermination()
    snapshot = store.resolve("checked")
    results = snapshot.read(records.ACCEPTED).unionByName(
        snapshot.read(records.QUARANTINED), allowMissingColumns=True
    )
    return results.select(
        "seq", "doc_id", "status", "listed", "active", "stock", "price"
    )


def stream_hydrate_hits(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hydrate the stream of search responses into highlighted listings.

    Follows the same rules as `hits.hydrate_hits_highlighted`. Records and dropped hits are appended to
    the `hits` table exactly once, even across restarts.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    responses = listings.stream("search_responses")
    path = f"{listings.out_dir}/hits"
    records.stream_hydration(
        responses, LISTING.record, path, _run_to_completion_options(listings)
    ).awaitTermination()
    hydrated = records.read_hydrated(spark, path, LISTING.record).records
    return hydrated.select(
        "response_id",
        "hit_no",
        "searched_at",
        "doc_id",
        "record.item_name",
        "record.title",
    )


def _run_to_completion_options(listings: ListingsContext) -> StreamOptions:
    return StreamOptions(f"{listings.out_dir}/progress", until_done=True)
