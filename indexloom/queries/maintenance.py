"""Auditing, repairing, remapping and rolling back the live index."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit

from indexloom.functions.epoch import epoch_millis
from indexloom.operators.drift import audit_drift
from indexloom.plans.changes import apply_change_log
from indexloom.plans.maintenance import reindex, roll_back, sync_with_source
from indexloom.queries.listings import ALIAS, CONTENT_FIELDS, LISTING, ListingsContext
from indexloom.spec import Analyzer, Field, FieldType

END_OF_FIRST_WEEK = datetime(2024, 3, 8)


def audit_index_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents that are missing, orphaned or stale compared with a full rebuild.

    The audit is read-only and helps decide between a repair and a rebuild. For a stale document,
    `changed_fields` lists the fields whose text differs.
    """
    listings = ListingsContext(spark, sf_dir)
    return audit_drift(
        listings.table("source_records"),
        listings.table("index_docs"),
        LISTING,
        CONTENT_FIELDS,
    )


def sync_changed_records(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally sync the index using the source's `updated_at`, and return the action taken per document.

    The `action` is `inserted`, `updated`, `deleted` or `kept`. Only differences are written, so this is
    far cheaper than a rebuild, but it misses edits that leave `updated_at` unchanged.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    updated_at_ms = coalesce(epoch_millis(col("updated_at")), lit(0))
    return sync_with_source(
        listings.publish_live_index(listings.mapping),
        ALIAS,
        listings.source(),
        updated_at_ms,
    )


def reindex_changed_mapping(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reindex with a mapping in which `sort_no` is an integer and `title` uses the pinyin analyzer.

    The source is not needed: documents keep their text, id and version. Those that are invalid under
    the changed field mappings go to the new index's `rejected_documents` table.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index(listings.mapping)
    new_mapping = listings.mapping.with_fields(
        Field("sort_no", FieldType.INTEGER, sort_default=True),
        Field("title", FieldType.TEXT, Analyzer.PINYIN),
    )
    reindex(store, ALIAS, new_mapping, "_remapped")
    title_pinyin = array_join("fields.title.pinyin", " ").alias("title_pinyin")
    return store.read(ALIAS).select(
        "doc_id", "version_ms", "fields.sort_no", title_pinyin
    )


def roll_back_index(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    as_of: datetime = END_OF_FIRST_WEEK,
) -> DataFrame:
    """Roll the up-to-date index back to a point in time, and return the affected documents.

    Use this to recover from a faulty writer. The restored state becomes a new index behind the alias, and
    each document that differs is reported as `removed`, `revived` or `reverted`.
    """
    listings = ListingsContext(spark, sf_dir, out_dir)
    store = listings.publish_live_index()
    change_log = listings.table("change_log")
    apply_change_log(store, ALIAS, change_log)
    return roll_back(
        store, ALIAS, as_of, listings.table("index_docs"), change_log, "_restored"
    )
