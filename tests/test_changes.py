"""Test change logs and sync calls against the sequential in-memory reference model."""

import json
import shutil
from datetime import timedelta, timezone

import pytest

from indexloom.operators.changes import compact
from indexloom.operators.replay import compute_change_outcomes, build_document_history
from indexloom.plans.changes import (
    STALE_WRITES,
    INVALID_CHANGES,
    apply_change_log,
    merge_upserts,
)
from indexloom.plans.documents import attach_index, create_index
from indexloom.plans.maintenance import roll_back
from indexloom.queries.syncing import CHANGE_LINEAGE_COLUMNS
from indexloom.sources.tables import CHANGE_LOG_SCHEMA
from tests.awkward import hash_long_id
from tests.helpers import sort_rows, collect_sorted, shuffled_columns, table
from tests.model import (
    DOCUMENTS_SCHEMA,
    EPOCH,
    STOCK_MAPPING,
    STORED_DOCUMENTS,
    replay_changes,
    random_log,
    get_valid_changes,
)


@pytest.fixture(autouse=True)
def live_index(spark, store):
    create_index(
        store, "live", table(spark, DOCUMENTS_SCHEMA, STORED_DOCUMENTS), STOCK_MAPPING
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("seed", range(2))
def test_apply_change_log_matches_replay_and_is_idempotent(spark, store, seed):
    log = random_log(seed)
    apply_change_log(store, "live", table(spark, CHANGE_LOG_SCHEMA, log))
    assert collect_sorted(
        store.read("live"), *CHANGE_LINEAGE_COLUMNS
    ) == replay_changes(STORED_DOCUMENTS, log)
    assert store.read("live", INVALID_CHANGES).count() == len(set(log)) - len(
        get_valid_changes(log)
    )
    apply_change_log(store, "live", table(spark, CHANGE_LOG_SCHEMA, log))
    assert collect_sorted(
        store.read("live"), *CHANGE_LINEAGE_COLUMNS
    ) == replay_changes(STORED_DOCUMENTS, log)
    assert store.read("live", INVALID_CHANGES).count() == len(set(log)) - len(
        get_valid_changes(log)
    )
    mapped_rows = collect_sorted(store.read("live"), "fields.stock", "source_json")
    assert all(
        stock == int(json.loads(source_json)["stock"])
        for stock, source_json in mapped_rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_reading_attached_index_after_large_merge_shuffles_only_doc_ids(
    spark, store, tmp_path
):
    table(spark, DOCUMENTS_SCHEMA, STORED_DOCUMENTS).write.parquet(
        str(tmp_path / "given")
    )
    attach_index(store, "attached", str(tmp_path / "given"))
    apply_change_log(store, "attached", table(spark, CHANGE_LOG_SCHEMA, random_log(0)))
    assert shuffled_columns(store.read("attached")) == [{"doc_id"}]
    assert collect_sorted(
        store.read("attached"), *CHANGE_LINEAGE_COLUMNS
    ) == replay_changes(STORED_DOCUMENTS, random_log(0))


@pytest.mark.usefixtures("either_plan")
def test_outcomes_and_history_match_sequential_replay(spark):
    log, outcomes = random_log(4), []
    states_by_id = {
        doc_id: [[version, None, None]] for doc_id, version, _ in STORED_DOCUMENTS
    }
    for seq, _, op, record_id, version, _ in get_valid_changes(log):
        states = states_by_id.setdefault(hash_long_id(record_id), [])
        version_before = states[-1][0] if states and states[-1][2] is None else None
        if op == "delete":
            outcome = "not_found" if version_before is None else "deleted"
        else:
            outcome = (
                "created"
                if version_before is None
                else "updated" if version > version_before else "stale_version"
            )
        outcomes.append((seq, outcome, version_before))
        if outcome in ("deleted", "updated"):
            states[-1][2] = seq
        if outcome in ("created", "updated"):
            states.append([version, seq, None])
    inputs = table(spark, CHANGE_LOG_SCHEMA, log), table(
        spark, DOCUMENTS_SCHEMA, STORED_DOCUMENTS
    )
    valid_outcomes = compute_change_outcomes(*inputs).filter(
        "outcome NOT IN ('null_id', 'incomplete', 'unknown_op')"
    )
    assert collect_sorted(
        valid_outcomes, "seq", "outcome", "version_before"
    ) == sort_rows(outcomes)
    history = [
        (doc_id, state_no, *state)
        for doc_id, states in states_by_id.items()
        for state_no, state in enumerate(states, 1)
    ]
    actual = collect_sorted(
        build_document_history(*inputs),
        "doc_id",
        "state_no",
        "version_ms",
        "from_seq",
        "to_seq",
    )
    assert actual == sort_rows(history)


def test_log_application_order_takes_precedence_over_sequence_numbers(spark, store):
    logs = [random_log(seed, 20) for seed in range(3)] + [[]]
    for log in logs:
        apply_change_log(store, "live", table(spark, CHANGE_LOG_SCHEMA, log))
    assert collect_sorted(
        store.read("live"), *CHANGE_LINEAGE_COLUMNS
    ) == replay_changes(STORED_DOCUMENTS, *logs)


def test_log_compaction_preserves_final_state_and_is_idempotent(spark, store):
    compacted = compact(table(spark, CHANGE_LOG_SCHEMA, random_log(5)))
    assert collect_sorted(compact(compacted)) == collect_sorted(compacted)
    apply_change_log(store, "live", compacted)
    assert collect_sorted(
        store.read("live"), *CHANGE_LINEAGE_COLUMNS
    ) == replay_changes(STORED_DOCUMENTS, random_log(5))


def test_each_upsert_is_stored_or_reported_stale(spark, store):
    upserts = [
        change for change in get_valid_changes(random_log(6)) if change[2] == "index"
    ]
    for _ in range(2):
        merge_upserts(store, "live", table(spark, CHANGE_LOG_SCHEMA, random_log(6)))
    assert collect_sorted(
        store.read("live"), *CHANGE_LINEAGE_COLUMNS
    ) == replay_changes(STORED_DOCUMENTS, upserts)
    stored = store.read("live").dropna(subset="seq")
    stale = store.read("live", STALE_WRITES)
    recorded_seqs = collect_sorted(stored, "seq") + collect_sorted(stale, "seq")
    assert sorted(recorded_seqs) == [change[:1] for change in upserts]


def test_rollback_publishes_earlier_state(spark, store):
    log = random_log(8)
    cutoff = EPOCH + timedelta(days=2)
    changes = table(spark, CHANGE_LOG_SCHEMA, log)
    apply_change_log(store, "live", changes)
    non_utc_cutoff = (cutoff + timedelta(hours=8)).replace(
        tzinfo=timezone(timedelta(hours=8))
    )
    roll_back(
        store,
        "live",
        non_utc_cutoff,
        table(spark, DOCUMENTS_SCHEMA, STORED_DOCUMENTS),
        changes,
        "_back",
    )
    assert store.resolve("live").name == "live_back"
    earlier_changes = [change for change in log if change[1] < cutoff]
    assert collect_sorted(
        store.read("live"), *CHANGE_LINEAGE_COLUMNS
    ) == replay_changes(STORED_DOCUMENTS, earlier_changes)
