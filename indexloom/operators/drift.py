"""Detect drift between an index and its source, or between two snapshots of an index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from indexloom.operators.paging import join_by_pos, get_selected_positions, with_doc_ids
from indexloom.operators.parsing import with_raw_fields
from indexloom.operators.skew import ensure_parallelism
from indexloom.spec import IndexMapping


def audit_drift(
    source: DataFrame,
    documents: DataFrame,
    mapping: IndexMapping,
    compare_cols: list[str],
    id_rule: Column | None = None,
) -> DataFrame:
    """Return the documents that a rebuild would add (`missing`), delete (`orphan`) or update (`changed`).

    `compare_cols` names the text fields to compare, and `changed_fields` lists those that differ. Each field
    is reduced to a 64-bit hash before the joins, so no text is shuffled.
    """

    def hash_fields(record: Column) -> Column:
        return struct(
            *[
                xxhash64(record[name].cast("string")).alias(name)
                for name in compare_cols
            ]
        )

    records = with_doc_ids(source, mapping, id_rule)
    source_hashes = records.select(
        "doc_id", "pos", hash_fields(struct(*compare_cols)).alias("wanted")
    )
    # Use an inner join: a semi join would be pushed below the projection and shuffle the full text.
    expected_hashes = join_by_pos(
        source_hashes, get_selected_positions(records, mapping).select("pos"), "inner"
    )
    parsed = with_raw_fields(
        ensure_parallelism(documents, "doc_id"),
        "source_json",
        mapping.only(*compare_cols).record,
    )
    stored_hashes = parsed.select(
        "doc_id", "version_ms", hash_fields(col("members")).alias("held")
    )
    field_diffs = [
        when(col("wanted")[name] != col("held")[name], name) for name in compare_cols
    ]
    status = (
        when(col("version_ms").isNull(), "missing")
        .when(col("pos").isNull(), "orphan")
        .otherwise("changed")
    )
    changed_fields = when(status == "changed", concat_ws(",", *field_diffs))
    return (
        expected_hashes.join(stored_hashes, "doc_id", "full")
        .select(
            "doc_id",
            status.alias("status"),
            "pos",
            "version_ms",
            changed_fields.alias("changed_fields"),
        )
        .filter(~col("changed_fields").eqNullSafe(""))
    )


def plan_repair_actions(
    records: DataFrame, excluded: DataFrame, documents: DataFrame, version: Column
) -> DataFrame:
    """Return the `doc_id`, `action`, `version_ms` and `pos` needed to sync each document with the source.

    A document is deleted only if no source row has its id. It is kept if all of its source rows are rejected.
    """
    versioned = records.select("doc_id", "pos", version.alias("version"))
    with_reasons = join_by_pos(versioned, excluded.select("pos", "reason"), "left")
    is_selected = col("reason").isNull()
    expected = (
        with_reasons.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max(when(is_selected, col("pos"))).alias("pos"),
            F.max(when(is_selected, col("version"))).alias("version"),
            lit(True).alias("in_source"),
        )
    )
    action = (
        when(col("in_source").isNull(), "deleted")
        .when(col("version_ms").isNull(), "inserted")
        .when(col("version") > col("version_ms"), "updated")
        .otherwise("kept")
    )
    return (
        expected.join(documents.select("doc_id", "version_ms"), "doc_id", "full")
        .filter(col("pos").isNotNull() | col("version_ms").isNotNull())
        .select(
            "doc_id",
            action.alias("action"),
            when(col("in_source"), greatest("version", "version_ms")).alias(
                "version_ms"
            ),
            when(action.isin("inserted", "updated"), col("pos")).alias("pos"),
        )
    )


def compute_rollback_diff(current: DataFrame, restored: DataFrame) -> DataFrame:
    """Return the documents that are `removed`, `revived` or `reverted` when `restored` replaces `current`."""

    def compute_fingerprints(documents: DataFrame, output_col: str) -> DataFrame:
        digest = unhex(sha2("source_json", 256))
        return documents.select(
            "doc_id", struct("version_ms", digest.alias("digest")).alias(output_col)
        )

    current_state = col("current")
    restored_state = col("restored")
    effect = (
        when(restored_state.isNull(), "removed")
        .when(current_state.isNull(), "revived")
        .otherwise("reverted")
    )
    return (
        compute_fingerprints(current, "current")
        .join(compute_fingerprints(restored, "restored"), "doc_id", "full")
        .filter(~current_state.eqNullSafe(restored_state))
        .select(
            "doc_id",
            effect.alias("effect"),
            current_state["version_ms"].alias("current_version"),
            restored_state["version_ms"].alias("restored_version"),
        )
    )
