"""Tests for multi-batch streams with out-of-order and duplicate records, restarts and crash recovery."""

import json
import os
import time
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from indexloom.operators.changes import compute_net_changes
from indexloom.plans.changes import INVALID_CHANGES, merge_net_changes
from indexloom.plans.documents import create_index
from indexloom.plans.maintenance import roll_back
from indexloom.queries import hits_sql, streams_sql
from indexloom.queries.listings import LISTING
from indexloom.queries.syncing import CALL_LINEAGE_COLUMNS, CHANGE_LINEAGE_COLUMNS
from indexloom.sources.tables import (
    CHANGE_LOG_SCHEMA,
    SEARCH_RESPONSES_SCHEMA,
    SYNC_CALLS_SCHEMA,
    read_stream,
)
from indexloom.storage.scratch import materialize
from indexloom.streaming import index, monitors, records
from indexloom.streaming.runner import StreamOptions, start_snapshot_stream
from tests.awkward import hash_long_id
from tests.comparing import assert_matches_sql
from tests.helpers import get_table_folder, collect_sorted, table
from tests.model import (
    DOCUMENTS_SCHEMA,
    EPOCH,
    SOURCE_SCHEMA,
    STOCK_MAPPING,
    STORED_DOCUMENTS,
    replay_calls,
    replay_changes,
    random_calls,
    random_log,
    get_valid_changes,
)


class FileStreamSource:
    """A streaming source backed by a directory with one Parquet file per batch."""

    def __init__(self, spark, base_dir: Path, schema: str):
        self._spark = spark
        self._schema = schema
        self._inbox = base_dir / "inbox"
        self._inbox.mkdir()
        self.checkpoint = base_dir / "checkpoint"

    def drop(self, rows: list[tuple] | pa.Table) -> None:
        batch_id = len(list(self._inbox.iterdir()))
        staged = self._inbox / "_arriving"
        pq.write_table(
            (
                rows
                if isinstance(rows, pa.Table)
                else table(self._spark, self._schema, rows).toArrow()
            ),
            staged,
        )
        os.utime(staged, (batch_id + 1, batch_id + 1))
        staged.rename(self._inbox / f"{batch_id}.parquet")

    def deal_out(self, path: str, n_batches: int = 3) -> None:
        rows = pq.read_table(path)
        for start in range(n_batches):
            self.drop(rows.take(list(range(start, len(rows), n_batches))))

    def stream(self):
        return read_stream(
            self._spark, str(self._inbox), self._schema, max_files_per_batch=1
        )

    def options(self, **overrides) -> StreamOptions:
        return StreamOptions(str(self.checkpoint), **{"until_done": True} | overrides)

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash right after the last batch's writes."""
        last_commit = max((self.checkpoint / "commits").glob("[0-9]*"))
        for path in last_commit.parent.glob(f"*{last_commit.name}*"):
            path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, CHANGE_LOG_SCHEMA)


@pytest.fixture
def live_index(spark, store):
    create_index(
        store, "live", table(spark, DOCUMENTS_SCHEMA, STORED_DOCUMENTS), STOCK_MAPPING
    )


def run_counting_stream(
    store, feed, initial_docs: list[tuple], changes: list[tuple], **options
) -> None:
    """Run the stream, then check the index, facet counts and change counts against the reference model."""
    count_args = {"count_changes": True, "count_by": "stock"}
    index.stream_changes(
        store, "live", feed.stream(), feed.options(**options), **count_args
    ).awaitTermination()
    expected = replay_changes(initial_docs, changes)
    stock_counts = Counter(json.loads(row[3])["stock"] for row in expected)
    change_counts = Counter(hash_long_id(row[3]) for row in get_valid_changes(changes))
    assert collect_sorted(store.read("live"), *CHANGE_LINEAGE_COLUMNS) == expected
    assert dict(collect_sorted(store.read("live", index.FACET_COUNTS))) == stock_counts
    assert (
        dict(
            collect_sorted(
                index.get_change_activity(store, "live"), "doc_id", "n_changes"
            )
        )
        == change_counts
    )


@pytest.mark.usefixtures("live_index", "either_plan")
def test_index_and_counts_match_model_across_restarts_and_crashes(store, feed):
    log = random_log(11, 100)

    def run_and_check(changes: list[tuple], **options) -> None:
        run_counting_stream(
            store, feed, STORED_DOCUMENTS, changes, journal_slack_bytes=0, **options
        )
        assert store.read("live", INVALID_CHANGES).count() == len(set(changes)) - len(
            get_valid_changes(changes)
        )

    for start in range(0, 120, 30):
        feed.drop(log[start : start + 30])
    run_and_check(log[:60], max_batches=2)
    run_and_check(log)
    feed.forget_last_commit()
    feed.drop(log[:30])
    feed.drop([])
    run_and_check(log)
    assert store.leftovers() == []


@pytest.mark.usefixtures("live_index")
def test_duplicate_and_late_changes_do_not_restore_rolled_back_writes(
    spark, store, feed
):
    bad_changes = [(9, EPOCH + timedelta(days=2), "index", "a", 99, '{"stock":"1"}')]
    late_changes = [(1, EPOCH, "index", "a", 6, '{"stock":"2"}')]
    feed.drop(bad_changes)
    index.stream_changes(
        store, "live", feed.stream(), feed.options()
    ).awaitTermination()
    input_dfs = table(spark, DOCUMENTS_SCHEMA, STORED_DOCUMENTS), table(
        spark, CHANGE_LOG_SCHEMA, bad_changes
    )
    roll_back(store, "live", EPOCH + timedelta(days=1), *input_dfs, "_back")
    feed.drop(bad_changes + late_changes)
    index.stream_changes(
        store, "live", feed.stream(), feed.options()
    ).awaitTermination()
    assert collect_sorted(
        store.read("live"), *CHANGE_LINEAGE_COLUMNS
    ) == replay_changes(STORED_DOCUMENTS, late_changes)


@pytest.mark.usefixtures("live_index")
@pytest.mark.parametrize(
    ("start", "history"),
    [
        (index.stream_changes, "change_journal"),
        (monitors.watch_late_writes, "seen_writes"),
    ],
)
def test_in_order_batch_does_not_read_change_history(store, feed, start, history):
    feed.drop([(1, EPOCH, "index", "x", 2, "{}")])
    start(store, "live", feed.stream(), feed.options()).awaitTermination()
    for path in get_table_folder(store.read("live", history)).glob("*.parquet"):
        path.write_bytes(b"spoiled on purpose, so that reading this file fails")
    feed.drop([(2, EPOCH, "index", "x", 1, "{}")])
    start(store, "live", feed.stream(), feed.options()).awaitTermination()
    assert store.resolve("live").progress[f"highest:{history}"] == 2


@pytest.mark.usefixtures("live_index")
def test_late_delete_restores_write_previously_rejected_as_stale(store, feed):
    feed.drop([(1, EPOCH, "index", "a", 9, "high"), (3, EPOCH, "index", "a", 1, "low")])
    feed.drop([(2, EPOCH, "delete", "a", None, None)])
    index.stream_changes(
        store, "live", feed.stream(), feed.options()
    ).awaitTermination()
    assert collect_sorted(
        store.read("live").filter("doc_id = 'a'"), *CHANGE_LINEAGE_COLUMNS
    ) == [("a", 1, 3, "low")]


def test_batch_is_written_to_new_index_after_concurrent_alias_cutover(store, feed):
    def merge_and_cut_over(snapshot, batch_df):
        merge_net_changes(snapshot, compute_net_changes(batch_df), batch_df)
        store.publish("live", "v2")

    for name in ("v1", "v2"):
        create_index(store, name)
    store.publish("live", "v1")
    feed.drop([(1, EPOCH, "index", "a", 1, "{}")])
    start_snapshot_stream(
        store, "live", feed.stream(), feed.options(), merge_and_cut_over
    ).awaitTermination()
    assert (collect_sorted(store.read("v2"), "doc_id"), store.leftovers()) == (
        [("a",)],
        [],
    )


def test_running_stream_publishes_incoming_upserts(store, feed):
    writes = [change for change in random_log(12, 60) if change[2] != "delete"]
    query = index.stream_upserts(
        store,
        "fresh",
        feed.stream(),
        feed.options(until_done=False, refresh_interval_ms=100),
    )
    try:
        assert store.read("fresh").count() == 0
        for end in (20, 40, len(writes)):
            feed.drop(writes[max(0, end - 40) : end])
            deadline = time.monotonic() + 60
            while collect_sorted(
                store.read("fresh"), *CHANGE_LINEAGE_COLUMNS
            ) != replay_changes([], writes[:end]):
                assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()


@pytest.mark.usefixtures("live_index")
def test_batches_from_new_checkpoint_are_not_skipped_as_already_committed(
    store, feed, tmp_path
):
    log = random_log(13, 40)
    feed.drop(log[:20])
    index.stream_changes(
        store, "live", feed.stream(), feed.options()
    ).awaitTermination()
    feed.drop(log[20:])
    replay_df = read_stream(store.spark, str(tmp_path / "inbox"), CHANGE_LOG_SCHEMA)
    new_checkpoint_options = StreamOptions(str(tmp_path / "other"), until_done=True)
    index.stream_changes(
        store, "live", replay_df, new_checkpoint_options
    ).awaitTermination()
    assert collect_sorted(
        store.read("live"), *CHANGE_LINEAGE_COLUMNS
    ) == replay_changes(STORED_DOCUMENTS, log)


@pytest.mark.usefixtures("live_index")
def test_out_of_order_sync_calls_match_model(spark, store, tmp_path):
    calls, source_rows = random_calls(14)
    feed = FileStreamSource(spark, tmp_path, SYNC_CALLS_SCHEMA)
    for start in range(3):
        feed.drop(calls[start::3])
    read_source = partial(table, spark, SOURCE_SCHEMA, source_rows)
    index.stream_calls(
        store, "live", feed.stream(), read_source, feed.options()
    ).awaitTermination()
    assert collect_sorted(store.read("live"), *CALL_LINEAGE_COLUMNS) == replay_calls(
        STORED_DOCUMENTS, calls, source_rows
    )


@pytest.mark.usefixtures("live_index")
def test_each_sync_call_batch_rereads_source_and_cleans_up_scratch_tables(
    spark, store, tmp_path
):
    scratch_dir = get_table_folder(materialize(spark.range(1))).parent
    tables_before = set(scratch_dir.iterdir())
    stock_values = iter("12")

    def read_changing_source():
        stock = next(stock_values)
        return table(spark, SOURCE_SCHEMA, [(0, 0, "x", stock), (1, 1, "y", stock)])

    feed = FileStreamSource(spark, tmp_path, SYNC_CALLS_SCHEMA)
    for i in range(2):
        feed.drop([(i, EPOCH, "index", i, None, None)])
    index.stream_calls(
        store, "live", feed.stream(), read_changing_source, feed.options()
    ).awaitTermination()
    assert collect_sorted(
        store.read("live").dropna(subset="pos"), "doc_id", "fields.stock"
    ) == [("x", 1), ("y", 2)]
    assert set(scratch_dir.iterdir()) == tables_before


@pytest.mark.parametrize(
    ("watch", "figures", "statement"),
    [
        (
            monitors.watch_late_writes,
            monitors.LATE_WRITES,
            streams_sql.LATE_WRITES_PER_HOUR,
        ),
        (monitors.watch_refreshes, monitors.REFRESHES, streams_sql.REFRESHES),
    ],
    ids=["late_writes", "refreshes"],
)
def test_monitors_update_metrics_for_late_rows(
    store, feed, awkward_dir, watch, figures, statement
):
    feed.deal_out(f"{awkward_dir}/change_log.parquet")
    for _ in range(2):
        watch(store, "monitor", feed.stream(), feed.options()).awaitTermination()
        feed.forget_last_commit()
    assert_matches_sql(store.read("monitor", figures), statement, awkward_dir)


def test_each_payload_is_written_exactly_once(store, feed, awkward_dir):
    feed.deal_out(f"{awkward_dir}/change_log.parquet")
    for _ in range(2):
        records.validate_payloads(
            store, "checked", feed.stream(), LISTING, feed.options()
        ).awaitTermination()
        feed.forget_last_commit()
    results_sql = f"FROM ({streams_sql.PAYLOAD_VALIDATION_RESULTS})"
    accepted_sql = f"{results_sql} WHERE status = 'ok'"
    quarantined_sql = f"SELECT DISTINCT seq, doc_id, status, payload {results_sql} JOIN change_log USING (seq) WHERE status <> 'ok'"
    assert_matches_sql(
        store.read("checked", records.ACCEPTED).drop("rating"),
        accepted_sql,
        awkward_dir,
    )
    assert_matches_sql(
        store.read("checked", records.QUARANTINED), quarantined_sql, awkward_dir
    )


def test_each_hit_is_written_exactly_once(spark, tmp_path, awkward_dir):
    feed = FileStreamSource(spark, tmp_path, SEARCH_RESPONSES_SCHEMA)
    path = str(tmp_path / "hits")
    feed.deal_out(f"{awkward_dir}/search_responses.parquet")
    for _ in range(2):
        records.stream_hydration(
            feed.stream(), LISTING.record, path, feed.options()
        ).awaitTermination()
        feed.forget_last_commit()
    hydrated_df, dropped_df = records.read_hydrated(spark, path, LISTING.record)
    for actual_df, column, statement in (
        (
            hydrated_df.select("*", "record.title"),
            "title",
            streams_sql.STREAMED_RECORDS,
        ),
        (dropped_df, "reason", hits_sql.FAILED_HITS),
    ):
        expected_sql = f"SELECT response_id, hit_no, {column} FROM ({statement})"
        assert_matches_sql(
            actual_df.select("response_id", "hit_no", column), expected_sql, awkward_dir
        )
