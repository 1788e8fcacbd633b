"""Change log replay: per-change outcomes, document version history and stale hit detection.

A document's version never decreases between two deletes. Its state before a change is therefore a running
maximum of (last delete, version), which window functions can compute without iterating over the changes.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    struct,
    when,
)

from indexloom.functions.epoch import epoch_micros
from indexloom.functions.ids import doc_id
from indexloom.operators.changes import (
    DELETE,
    WRITE,
    invalid_change_reason,
    is_valid_delete,
    is_valid_write,
    get_valid_changes,
)
from indexloom.operators.ordering import (
    PARTITION_ID_COL,
    Slices,
    preceding_frame,
    with_preceding_max,
    cumulative_frame,
)
from indexloom.storage.tables import REMOVED


def compute_edits_by_step(
    net_changes: DataFrame, stored_docs: DataFrame, step_col: str
) -> DataFrame:
    """Compute the edits for consecutive steps, such as days, from their net changes and a single index read.

    `was_absent` indicates whether a write is an insert. Each window partition has at most one row per step.
    """
    timeline = net_changes.unionByName(
        stored_docs.select("doc_id", "version_ms"), allowMissingColumns=True
    )
    step_window = Window.partitionBy("doc_id").orderBy(asc_nulls_first(step_col))
    has_delete = col("last_delete").isNotNull()
    is_delete_only = col("version_ms").isNull()
    states = _with_version_state(
        timeline, step_window, when(has_delete, col(step_col)), col("version_ms")
    )
    was_absent = col("version_before").isNull()
    is_write_applied = (
        has_delete | was_absent | (col("version_ms") > col("version_before"))
    )
    return (
        states.withColumn(
            "version_before",
            F.max("state").over(preceding_frame(step_window))["version"],
        )
        .filter(
            col(step_col).isNotNull()
            & when(is_delete_only, ~was_absent).otherwise(is_write_applied)
        )
        .withColumns({REMOVED: is_delete_only, "was_absent": was_absent})
        .drop("state", "version_before", "last_delete")
    )


def compute_change_outcomes(log: DataFrame, stored_docs: DataFrame) -> DataFrame:
    """Replay the log on the stored documents and return `seq`, `doc_id`, `outcome` and `version_before` per change."""
    return with_replay_outcomes(
        _select_change_metadata(log).drop("arrived_at").distinct(),
        stored_docs,
        stale="stale_version",
    ).select(
        "seq",
        "doc_id",
        coalesce("defect", "outcome").alias("outcome"),
        when(col("defect").isNull(), col("version_before")).alias("version_before"),
    )


def with_replay_outcomes(
    changes: DataFrame, stored_docs: DataFrame, *, stale: str
) -> DataFrame:
    """Add `version_before` and `outcome` to changes that have `doc_id`, a unique `seq`, `is_delete` and `version_ms`.

    The outcome is `created`, `updated` or the `stale` label for a write, and `deleted` or `not_found` for a delete.
    """
    was_absent = col("version_before").isNull()
    outcome = (
        when(col("is_delete"), when(was_absent, "not_found").otherwise("deleted"))
        .when(was_absent, "created")
        .when(col("version_ms") > col("version_before"), "updated")
        .otherwise(stale)
    )
    return (
        _replay_changes(changes, stored_docs)
        .rows.filter(col("seq").isNotNull())
        .withColumn("outcome", outcome)
    )


def build_document_history(log: DataFrame, stored_docs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one numbered row per document version, with its opening and closing changes."""
    slices = _replay_changes(
        _select_change_metadata(log)
        .filter(col("defect").isNull())
        .drop("defect")
        .distinct(),
        stored_docs,
    )
    was_present = col("version_before").isNotNull()
    is_write_applied = ~was_present | (col("version_ms") > col("version_before"))
    is_applied = when(col("is_delete"), was_present).otherwise(is_write_applied)
    event = struct(
        "seq", "arrived_at", when(col("is_delete"), DELETE).otherwise(WRITE).alias("op")
    )
    slices = replace(
        slices, rows=slices.rows.filter(is_applied).withColumn("event", event)
    )
    slices = slices.carry(
        slices.summarize(
            count("version_ms").alias("n_states"), F.min("event").alias("first_event")
        ),
        earlier_states=F.sum("n_states").over(preceding_frame(slices.across)),
        later_event=lead("first_event").over(slices.across),
    )
    state_no = coalesce("earlier_states", lit(0)) + count("version_ms").over(
        cumulative_frame(slices.window)
    )
    end_event = coalesce(lead("event").over(slices.window), "later_event")
    return (
        slices.rows.withColumns({"state_no": state_no, "end": end_event})
        .filter(col("version_ms").isNotNull())
        .select(
            "doc_id",
            "state_no",
            "version_ms",
            col("event.seq").alias("from_seq"),
            col("event.arrived_at").alias("valid_from"),
            col("end.seq").alias("to_seq"),
            col("end.arrived_at").alias("valid_to"),
            col("end.op").alias("ended_by"),
        )
    )


def detect_stale_hits(hits: DataFrame, log: DataFrame, refresh_ms: int) -> DataFrame:
    """Return the hits whose document was deleted or replaced at least `refresh_ms` before the search."""
    change_events = get_valid_changes(log).select(
        "doc_id",
        (epoch_micros(col("arrived_at")) + refresh_ms * 1000).alias("moment"),
        struct("seq", is_valid_delete().alias("is_delete"), "version_ms").alias(
            "change"
        ),
    )
    hit_events = hits.filter(col("doc_id").isNotNull()).select(
        "doc_id",
        epoch_micros(col("searched_at")).alias("moment"),
        "response_id",
        "hit_no",
        "version_ms",
    )
    # Changes have a null response id and nulls sort first, so a hit sees changes with the same timestamp.
    timeline = change_events.distinct().unionByName(
        hit_events, allowMissingColumns=True
    )
    with_latest = with_preceding_max(
        timeline,
        "doc_id",
        ["moment", "response_id", "change.seq"],
        latest=col("change"),
    )
    is_outdated = col("latest.version_ms") > col("version_ms")
    reason = when(col("latest.is_delete"), "deleted").when(is_outdated, "outdated")
    classified = with_latest.select(
        "response_id", "hit_no", "doc_id", reason.alias("reason"), "latest.seq"
    )
    return classified.filter(col("response_id").isNotNull() & col("reason").isNotNull())


def _select_change_metadata(log: DataFrame) -> DataFrame:
    return log.select(
        doc_id(col("record_id")).alias("doc_id"),
        "seq",
        "arrived_at",
        is_valid_delete().eqNullSafe(True).alias("is_delete"),
        when(is_valid_write(), col("version_ms")).alias("version_ms"),
        invalid_change_reason().alias("defect"),
    )


def _replay_changes(changes: DataFrame, stored_docs: DataFrame) -> Slices:
    """Add `version_before` to each change, including the stored documents as initial writes with a null `seq`."""
    initial_writes = stored_docs.select(
        "doc_id", "version_ms", lit(False).alias("is_delete")
    )
    slices = Slices.of(
        changes.unionByName(initial_writes, allowMissingColumns=True), "doc_id", ["seq"]
    )

    def with_slice_state(df: DataFrame) -> DataFrame:
        return _with_version_state(
            df, slices.window, when(col("is_delete"), col("seq")), col("version_ms")
        )

    # A slice's final state is equivalent to a single change, so the same running maximum applies across slices.
    end_states = (
        with_slice_state(slices.border_rows())
        .groupBy(PARTITION_ID_COL, "doc_id")
        .agg(F.max("state").alias("end"))
    )
    summaries = _with_version_state(
        end_states, slices.across, col("end.deleted_at"), col("end.version")
    )
    slices = slices.carry(
        summaries,
        carried=F.max("state").over(preceding_frame(slices.across))["version"],
    )
    states = with_slice_state(slices.rows).withColumn(
        "state", F.max("state").over(preceding_frame(slices.window))
    )
    # The version carried forward from earlier slices applies only until the first delete in this slice.
    carried_version = when(col("state.deleted_at").isNull(), col("carried"))
    return replace(
        slices,
        rows=states.withColumn(
            "version_before", greatest("state.version", carried_version)
        ),
    )


def _with_version_state(
    df: DataFrame, window: WindowSpec, delete_marker: Column, version: Column
) -> DataFrame:
    """Add a `state` struct whose running maximum over `window` gives the document's `version` as of each row.

    `delete_marker` must be null except on deletes, where it must increase in window order.
    """
    deleted_at = F.max(delete_marker).over(cumulative_frame(window))
    return df.withColumn(
        "state", struct(deleted_at.alias("deleted_at"), version.alias("version"))
    )
