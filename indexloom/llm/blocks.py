"""Block-based message passing for comparing every position of every text across a corpus.

One Spark row per word or byte would be many times larger than the corpus. Instead, documents are hash
partitioned into blocks of a few megabytes, and each block sends one message per destination: a row with
a packed NumPy array in `records` and any associated text concatenated in `texts`. Messages are shuffled
and grouped like ordinary rows, and responses are routed back to their block in the same way. All steps
are deterministic, so Spark can recompute any of them after losing an executor.

Hash partitioning cannot separate rows with the same id and text. Duplicates that would exceed the block
size are collapsed into two rows: one for the first occurrence and one for the rest. The result for the
second row is replicated at the end.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from indexloom.llm.arrays import to_binary_array, offsets, run_start_mask
from indexloom.llm.rows import replicate_rows
from indexloom.llm.text import text_or_empty
from indexloom.operators.skew import lookup_join
from indexloom.sizing import shuffle_partitions, max_partition_bytes
from indexloom.storage.scratch import materialize

BLOCK_BYTES = 4 << 20
MESSAGE_SCHEMA = "to bigint, sender bigint, records binary, texts binary"
# Sentinel sender for records that need no comparison. They are addressed to their block, and `answer` forwards them.
RESOLVED = -1
_BLOCKS_PER_CORE = 4
# Per-row overhead added to the text size, so that empty texts still count towards the block size.
_ROW_BYTES = 32


@dataclass(frozen=True)
class Block:
    """A task's view of the documents in one block, sorted deterministically by id and then by text."""

    number: int
    doc_ids: pa.ChunkedArray
    texts: list[bytes]
    n_rows: pa.ChunkedArray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        ordered = table.sort_by(
            [("doc_id", "ascending"), ("text", "ascending"), ("n_rows", "ascending")]
        )
        return cls(
            table["block"][0].as_py(),
            ordered["doc_id"],
            ordered["text"].to_pylist(),
            ordered["n_rows"],
        )


@dataclass(frozen=True)
class Blocks:
    """A corpus partitioned into `count` blocks. All passes within a query reuse the same shuffle of the texts."""

    rows: DataFrame
    count: int
    n_tasks: int
    most_folded: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        texts = docs.select(
            col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        texts = texts.withColumns(
            {"row_hash": xxhash64("doc_id", "text"), "n_rows": lit(1).cast("long")}
        )
        size_bytes = F.sum(octet_length("text") + _ROW_BYTES)
        hash_stats = texts.groupBy("row_hash").agg(
            size_bytes.alias("weight"), F.count("*").alias("n_rows")
        )
        is_skewed = (col("n_rows") > 2) & (col("weight") > block_bytes)
        totals = hash_stats.agg(
            zeroifnull(F.sum("weight")), F.max(when(is_skewed, col("n_rows")))
        )
        total_bytes, max_collapsed_rows = totals.first()
        if max_collapsed_rows:
            texts = _fold(
                texts, materialize(hash_stats.filter(is_skewed).select("row_hash"))
            )
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(total_bytes / block_bytes), _BLOCKS_PER_CORE * n_cores)
        n_tasks = max(
            total_bytes // max_partition_bytes(docs), shuffle_partitions(docs)
        )
        block_rows = texts.withColumn("block", pmod("row_hash", lit(n_blocks))).drop(
            "row_hash"
        )
        return cls(
            repartition_by_group_id(block_rows, "block", n_tasks),
            n_blocks,
            n_tasks,
            max_collapsed_rows or 1,
        )

    def send(self, build_messages: Callable[[Block], pa.Table]) -> DataFrame:
        """Apply `build_messages` to each block and return the resulting messages."""
        return self.rows.groupBy("block").applyInArrow(
            lambda table: build_messages(Block.of(table)), MESSAGE_SCHEMA
        )

    def answer(
        self, messages: DataFrame, compare: Callable[[pa.Table, int], pa.Table]
    ) -> DataFrame:
        """Group messages by destination and return the responses from `compare(group, destination_id)`."""

        def answer_group(group: pa.Table) -> pa.Table:
            is_resolved = group["sender"].to_numpy() == RESOLVED
            responses = compare(group.filter(~is_resolved), group["to"][0].as_py())
            return pa.concat_tables(
                [responses, group.filter(is_resolved).cast(responses.schema)]
            )

        return (
            repartition_by_group_id(messages, "to", self.n_tasks)
            .groupBy("to")
            .applyInArrow(answer_group, MESSAGE_SCHEMA)
        )

    def receive(
        self,
        messages: DataFrame,
        handler: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its incoming messages, if any, and return the rows produced by `handler`."""
        cogrouped = self.rows.groupBy("block").cogroup(
            repartition_by_group_id(messages, "to", self.n_tasks).groupBy("to")
        )
        return cogrouped.applyInArrow(
            lambda table, incoming: handler(Block.of(table), incoming), schema
        )

    def finish(
        self,
        messages: DataFrame,
        handler: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run `receive` with a `handler` that returns one row per document, then expand collapsed duplicates."""

        def handle_with_counts(block: Block, incoming: pa.Table) -> pa.Table:
            return handler(block, incoming).append_column("n_rows", block.n_rows)

        results = self.receive(messages, handle_with_counts, f"{schema}, n_rows bigint")
        return replicate_rows(results, "n_rows", self.most_folded, spread_by="*").drop(
            "n_rows", "copy"
        )


def _fold(texts: DataFrame, row_hashes: DataFrame) -> DataFrame:
    """Collapse each group of duplicates matching `row_hashes` into two rows, with `n_rows` of 1 and count - 1."""
    skewed, non_skewed = (
        lookup_join(texts, row_hashes, "row_hash", how, spread_by="doc_id")
        for how in ("left_semi", "left_anti")
    )
    counts = skewed.groupBy("row_hash", "doc_id", "text").agg(
        F.count("*").alias("n_rows")
    )
    collapsed = counts.withColumn("n_rows", explode(array(lit(1), col("n_rows") - 1)))
    return non_skewed.unionByName(collapsed.filter("n_rows > 0"))


def repartition_by_group_id(df: DataFrame, id_column: str, n_tasks: int) -> DataFrame:
    """Assign groups to partitions round-robin by id. Hash partitioning would leave some tasks heavily skewed."""
    return df.withColumn(id_column, col(id_column).cast("int")).repartitionById(
        n_tasks, id_column
    )


def pack_messages(
    records: np.ndarray,
    dest_ids: np.ndarray,
    sender: int,
    texts: list[bytes] | None = None,
) -> pa.Table:
    """Pack records and their optional texts into one message per destination, preserving their relative order."""
    order = np.sort(dest_ids.astype(np.int64) << 32 | np.arange(len(dest_ids)))
    dest_ids, order = order >> 32, order & 0xFFFFFFFF
    boundaries = np.append(np.flatnonzero(run_start_mask(dest_ids)), len(dest_ids))
    sorted_texts = [texts[index] for index in order] if texts else []
    text_offsets = (
        offsets(list(map(len, sorted_texts)))[boundaries]
        if texts
        else np.zeros_like(boundaries)
    )
    return pa.table(
        {
            "to": dest_ids[boundaries[:-1]],
            "sender": np.full(len(boundaries) - 1, sender, np.int64),
            "records": to_binary_array(records.take(order), boundaries),
            "texts": to_binary_array(
                np.frombuffer(b"".join(sorted_texts), np.uint8), text_offsets
            ),
        }
    )


def unpack_messages(
    messages: pa.Table, record_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages and return all records along with the sender of each."""
    payloads = messages["records"].to_pylist()
    records = np.frombuffer(b"".join(payloads), record_type)
    counts = (
        np.fromiter(map(len, payloads), np.int64, len(payloads)) // records.itemsize
    )
    return records, np.repeat(messages["sender"].to_numpy(), counts)


def to_records(record_type: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from columns given in field order."""
    records = np.empty(len(columns[0]), record_type)
    for name, column in zip(record_type.names, columns, strict=True):
        records[name] = column
    return records


def to_routing_keys(hashes: np.ndarray, n_destinations: int) -> np.ndarray:
    """Map the upper 32 bits of each hash to a destination id, so only the lower 32 bits need to be shuffled."""
    upper = hashes >> np.uint64(32)
    return (upper * np.uint64(n_destinations) >> np.uint64(32) << np.uint64(32)) | (
        hashes ^ upper
    ).astype(np.uint32)


def match_responses(
    keys: np.ndarray, responses: pa.Table, record_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `keys` that received a response, and the matching records.

    Keys come from `to_routing_keys`: the upper 32 bits match a record's sender and the lower 32 its `key`.
    """
    records, senders = unpack_messages(responses, record_type)
    indices = pc.index_in(
        keys, pa.array(senders.astype(np.uint64) << np.uint64(32) | records["key"])
    )
    return indices.is_valid().to_numpy(zero_copy_only=False), records.take(
        indices.drop_null().to_numpy()
    )
