"""Writes a stream to a stored index, applying each micro-batch exactly once."""

import json
import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from indexloom.spec import REFRESH_INTERVAL_MS
from indexloom.storage.files import Folder
from indexloom.storage.scratch import scratch_scope
from indexloom.storage.snapshot import Snapshot
from indexloom.storage.store import IndexStore, retry_on_conflict

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location, trigger and stop conditions for a stream.

    By default the stream runs until stopped and publishes every `refresh_interval_ms`. With `until_done` it
    stops once the backlog is processed, and with `max_batches` after that many batches. A change
    journal is pruned whenever it has grown to twice its size plus `journal_slack_bytes`.
    """

    checkpoint: str
    until_done: bool = False
    refresh_interval_ms: int = REFRESH_INTERVAL_MS
    max_batches: int | None = None
    journal_slack_bytes: int = 64 << 20

    def configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Set the checkpoint location and the trigger."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.until_done:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.refresh_interval_ms} milliseconds")


def start_snapshot_stream(
    store: IndexStore,
    name: str,
    stream: DataFrame,
    options: StreamOptions,
    merge_batch: Callable[[Snapshot, DataFrame], None],
) -> StreamingQuery:
    """Start a query that calls `merge_batch` to write each micro-batch to the next snapshot of `name`.

    The batch id is committed with the batch's output, so a batch that Spark replays after a
    failure is detected and skipped. A batch that conflicts with another writer or an alias switch
    is retried. The batch id is scoped to the alias, like any state `merge_batch` marks with `keep_with_alias`.
    """
    completed_batches = 0

    def merge_if_uncommitted(
        batch: DataFrame, batch_id: int, progress_key: str
    ) -> None:
        if batch_id <= store.resolve(name).progress.get(progress_key, -1):
            logger.info("%s already has batch %d", name, batch_id)
            return
        with scratch_scope(), store.edit(name) as snapshot:
            merge_batch(snapshot, batch)
            snapshot.progress[progress_key] = batch_id
            snapshot.keep_with_alias(progress_key)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal completed_batches
        # Batch ids restart with each checkpoint directory, so the progress key includes the checkpoint's query id.
        query_id = json.loads(
            Folder(store.spark, options.checkpoint).read_text("metadata")
        )["id"]
        retry_on_conflict(
            lambda: merge_if_uncommitted(batch, batch_id, f"last_batch:{query_id}")
        )
        completed_batches += 1
        if completed_batches == options.max_batches:
            _stop_query_from_batch(store.spark.streams.get(query_id))

    return options.configure(stream.writeStream).foreachBatch(process_batch).start()


def _stop_query_from_batch(query: StreamingQuery) -> None:
    # `stop` waits for the running batch, so it has to be called from another thread.
    threading.Thread(target=query.stop, daemon=True).start()
    while query.isActive:
        time.sleep(0.01)
