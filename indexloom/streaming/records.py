"""Streams that parse JSON into typed rows and quarantine invalid records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from indexloom.concurrency import run_concurrently
from indexloom.functions.values import PARSERS
from indexloom.operators.changes import get_valid_writes
from indexloom.operators.hydration import HydrationResult, overlay_highlights
from indexloom.operators.mapping import mapped_fields, rejection
from indexloom.operators.parsing import with_parsed_record
from indexloom.operators.skew import ensure_parallelism
from indexloom.plans.journal import record_delivery
from indexloom.sources.tables import SEARCH_RESPONSES_SCHEMA, create_small_dataframe
from indexloom.spec import IndexMapping
from indexloom.storage.snapshot import Snapshot
from indexloom.storage.store import IndexStore
from indexloom.streaming.runner import StreamOptions, start_snapshot_stream

# The tables that `validate_payloads` appends to.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
CHECK_JOURNAL = "check_journal"


def check_payloads(writes: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Assign each write a `status`: `ok` with typed fields, or `malformed` or `bad_value:<field>` with the raw payload."""
    typed_mapping = mapping.only(
        *[field.name for field in mapping.fields if field.type in PARSERS]
    )
    status = coalesce(
        when(col("record").isNull(), "malformed"),
        rejection(mapping, "record"),
        lit("ok"),
    )
    checked_writes = with_parsed_record(writes, "payload", mapping.record).withColumn(
        "status", status
    )
    is_ok = col("status") == "ok"
    fields = mapped_fields(checked_writes, "record", typed_mapping)
    typed_columns = [
        when(is_ok, fields[name]).alias(name) for name in typed_mapping.record.names
    ]
    return checked_writes.select(
        "seq",
        "doc_id",
        "status",
        *typed_columns,
        when(~is_ok, col("payload")).alias("payload")
    )


def validate_payloads(
    store: IndexStore,
    name: str,
    log: DataFrame,
    mapping: IndexMapping,
    options: StreamOptions,
) -> StreamingQuery:
    """Append each write in a change stream to either `ACCEPTED` or `QUARANTINED`, exactly once.

    Payloads are validated before deduplication, so only the few invalid payloads in a large batch are shuffled.
    """

    def merge_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        checked_writes = check_payloads(
            ensure_parallelism(batch, "seq"), mapping
        ).distinct()
        delivery = record_delivery(snapshot, CHECK_JOURNAL, checked_writes, "seq")
        tables = _split_by_status(delivery.new)
        run_concurrently(
            store.spark,
            *[partial(snapshot.write, table, df) for table, df in tables.items()]
        )

    writes = get_valid_writes(log).select("seq", "doc_id", "payload")
    with store.create_or_edit(name) as initial_snapshot:
        for table, df in _split_by_status(check_payloads(writes, mapping)).items():
            initial_snapshot.declare(table, df.schema)
    return start_snapshot_stream(store, name, writes, options, merge_batch)


def stream_hydration(
    responses: DataFrame, schema: StructType, path: str, options: StreamOptions
) -> StreamingQuery:
    """Append the highlighted records and dropped hits from a stream of search responses to a Parquet table.

    Both are partitions of a single file sink, whose metadata log guarantees exactly-once output for each batch.
    """
    is_dropped = col("reason").isNotNull()
    hits = overlay_highlights(responses, schema)
    hits = hits.withColumns(
        {"is_dropped": is_dropped, "source_json": when(is_dropped, col("source_json"))}
    )
    return (
        options.configure(hits.writeStream)
        .partitionBy("is_dropped")
        .format("parquet")
        .start(path)
    )


def read_hydrated(
    spark: SparkSession, path: str, schema: StructType
) -> HydrationResult:
    """Read the records and dropped hits that `stream_hydration` has written so far."""
    hit_schema = overlay_highlights(
        create_small_dataframe(spark, [], SEARCH_RESPONSES_SCHEMA), schema
    ).schema
    hits = spark.read.schema(hit_schema.add("is_dropped", "boolean")).parquet(path)
    records = hits.filter(~col("is_dropped")).drop(
        "is_dropped", "source_json", "reason", "field_name"
    )
    return HydrationResult(
        records, hits.filter("is_dropped").drop("is_dropped", "record")
    )


def _split_by_status(checked_writes: DataFrame) -> dict[str, DataFrame]:
    is_ok = col("status") == "ok"
    return {
        ACCEPTED: checked_writes.filter(is_ok).drop("payload"),
        QUARANTINED: checked_writes.filter(~is_ok).select(
            "seq", "doc_id", "status", "payload"
        ),
    }
