"""Change stream metrics. Late rows update the metrics they affect, no matter how old those metrics are."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from indexloom.concurrency import run_concurrently
from indexloom.functions.epoch import (
    HOUR_MS,
    from_epoch_millis_unchecked,
    epoch_millis,
    floor_div,
    interval_start,
)
from indexloom.operators.changes import (
    is_valid_delete,
    write_precedence,
    get_valid_changes,
    get_valid_writes,
)
from indexloom.operators.ordering import with_preceding_max
from indexloom.operators.skew import lookup_join
from indexloom.plans.journal import Delivery, record_delivery
from indexloom.storage.snapshot import Snapshot
from indexloom.storage.store import IndexStore
from indexloom.streaming.runner import StreamOptions, start_snapshot_stream

# Output tables for the metrics.
LATE_WRITES = "late_writes"
REFRESHES = "refreshes"

_LATE_WRITES_SCHEMA = "hour_start timestamp_ntz, n_changes long, n_late long, n_overtaken long, n_late_kept long"
_REFRESHES_SCHEMA = (
    "visible_at timestamp_ntz, n_changes long, n_docs long, n_deleted long"
)
# State tables. They store each change's id and a few numeric fields, never its payload.
_SEEN_WRITES = "seen_writes"
_SEEN_CHANGES = "seen_changes"
_HIGHEST_WRITES = "highest_writes"


def watch_late_writes(
    store: IndexStore, name: str, log: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Count writes per arrival hour in `LATE_WRITES`.

    A write is late if it arrives more than one refresh interval after its version timestamp. It is superseded
    (`n_overtaken`) if a write to the same record with a lower `seq` has an equal or higher version.
    """
    writes = get_valid_writes(log).select(
        "seq",
        "record_id",
        "version_ms",
        interval_start(col("arrived_at"), HOUR_MS).alias("hour_start"),
        (
            epoch_millis(col("arrived_at")) - options.refresh_interval_ms
            > col("version_ms")
        ).alias("is_late"),
    )
    with store.create_or_edit(name) as snapshot:
        snapshot.declare(LATE_WRITES, StructType.fromDDL(_LATE_WRITES_SCHEMA))
        snapshot.declare(_SEEN_WRITES, writes.schema)
        snapshot.declare(
            _HIGHEST_WRITES,
            writes.select("record_id", "version_ms", "seq").schema,
            key="record_id",
        )
    return start_snapshot_stream(store, name, writes, options, _count_late_writes)


def watch_refreshes(
    store: IndexStore, name: str, log: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Record in `REFRESHES` how many changes, documents and deletions each refresh makes visible."""
    interval_ms = options.refresh_interval_ms
    visible_ms = (
        floor_div(epoch_millis(col("arrived_at")), interval_ms) + 1
    ) * interval_ms
    refresh_columns = [
        is_valid_delete().alias("is_delete"),
        visible_ms.alias("visible_ms"),
    ]
    with store.create_or_edit(name) as snapshot:
        snapshot.declare(
            REFRESHES, StructType.fromDDL(_REFRESHES_SCHEMA), key="visible_at"
        )
    return start_snapshot_stream(
        store,
        name,
        get_valid_changes(log).select("seq", "record_id", *refresh_columns),
        options,
        _count_refreshes,
    )


def _count_late_writes(snapshot: Snapshot, batch: DataFrame) -> None:
    history = snapshot.read(_SEEN_WRITES)
    delivery = record_delivery(snapshot, _SEEN_WRITES, batch.distinct(), "seq")
    first_new_seqs = delivery.new.groupBy("record_id").agg(F.min("seq").alias("first"))
    highest_writes = snapshot.read(_HIGHEST_WRITES, near=first_new_seqs).join(
        first_new_seqs, "record_id"
    )
    candidates = delivery.new.unionByName(highest_writes, allowMissingColumns=True)
    updated_highest_writes = candidates.groupBy("record_id").agg(
        F.max(write_precedence("seq")).alias("best")
    )
    run_concurrently(
        snapshot.spark,
        lambda: _update_late_counts(
            snapshot, _build_write_timeline(delivery, highest_writes, history)
        ),
        lambda: snapshot.write(
            _HIGHEST_WRITES,
            updated_highest_writes.select("record_id", "best.version_ms", "best.seq"),
        ),
    )


def _update_late_counts(snapshot: Snapshot, timeline: DataFrame) -> None:
    """Update the hourly counts for new writes and for the previously seen writes they supersede."""
    version = col("version_ms")
    is_new = col("is_new")
    is_late = col("is_late")
    with_max_versions = with_preceding_max(
        timeline,
        "record_id",
        ["seq"],
        highest=version,
        highest_known=when(~is_new, version),
    )
    is_superseded = (col("highest") >= version).eqNullSafe(True)
    was_superseded = ~is_new & (col("highest_known") >= version).eqNullSafe(True)
    is_newly_superseded = is_superseded & ~was_superseded
    delta_columns = {
        "n_changes": _indicator(is_new),
        "n_late": _indicator(is_new & is_late),
        "n_overtaken": _indicator(is_newly_superseded),
        "n_late_kept": _indicator(is_new & is_late)
        - _indicator(is_late & is_newly_superseded),
    }
    deltas = (
        with_max_versions.filter(col("seq").isNotNull())
        .withColumns(delta_columns)
        .select("hour_start", *delta_columns)
    )
    by_hour = snapshot.read(LATE_WRITES).unionByName(deltas).groupBy("hour_start")
    snapshot.overwrite(
        LATE_WRITES,
        by_hour.agg(*[F.sum(metric).alias(metric) for metric in delta_columns]),
    )


def _build_write_timeline(
    delivery: Delivery, highest_writes: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the writes whose status a batch can affect, plus one summary row per record for earlier writes.

    The summary row holds their highest version and has a null `seq`. The history is read only for an out-of-order
    batch, and is used only for records whose `first` new write precedes their row in `highest_writes`.
    """
    precedes_new_writes = col("seq") < col("first")
    seen_writes = highest_writes.filter(precedes_new_writes).select(
        "record_id", "version_ms"
    )
    if delivery.later is not None:
        out_of_order_records = highest_writes.filter(~precedes_new_writes).select(
            "record_id", "first"
        )
        earlier_writes = lookup_join(
            history, out_of_order_records, "record_id", "inner", spread_by="seq"
        ).filter(precedes_new_writes)
        seen_writes = seen_writes.union(
            earlier_writes.groupBy("record_id").agg(F.max("version_ms"))
        )
        seen_writes = seen_writes.unionByName(
            delivery.overtakers(col("record_id")), allowMissingColumns=True
        )
    new_writes = delivery.new.withColumn("is_new", lit(True))
    return new_writes.unionByName(
        seen_writes.withColumn("is_new", lit(False)), allowMissingColumns=True
    )


def _count_refreshes(snapshot: Snapshot, batch: DataFrame) -> None:
    """Recompute the counts for the refresh intervals affected by a batch."""
    delivery = record_delivery(snapshot, _SEEN_CHANGES, batch, "visible_ms")
    changes = delivery.batch
    if delivery.later is not None:
        affected_refreshes = changes.select("visible_ms").distinct()
        changes = changes.unionByName(
            lookup_join(
                delivery.later,
                affected_refreshes,
                "visible_ms",
                "left_semi",
                spread_by="seq",
            )
        )
    last_change_is_delete = F.max("seq") == F.max(when(col("is_delete"), col("seq")))
    refreshes = (
        changes.groupBy("visible_ms", "record_id")
        .agg(
            count_distinct("seq").alias("n"),
            last_change_is_delete.alias("ends_deleted"),
        )
        .groupBy(from_epoch_millis_unchecked(col("visible_ms")).alias("visible_at"))
        .agg(
            F.sum("n").alias("n_changes"),
            count("*").alias("n_docs"),
            count_if("ends_deleted").alias("n_deleted"),
        )
    )
    snapshot.write(REFRESHES, refreshes)


def _indicator(condition: Column) -> Column:
    return condition.cast("long")
