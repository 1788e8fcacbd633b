"""Exact deduplication by deterministic labelling (the naming technique of Karp, Miller and Rosenberg 1972).

Texts are split into fixed-size blocks. The blocks are sorted, and each run of equal blocks gets an
integer label, stored in the `name` column. Adjacent labels are then paired and relabelled in the same
way until each document has a single label. Labels are assigned by comparing contents, so unlike hashes
they cannot collide, and no row ever holds more than one block of a long text.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from indexloom.llm.rows import replicate_rows, row_key, select_rows_by_key
from indexloom.llm.text import collapse_whitespace, eval_once, text_or_empty
from indexloom.operators.skew import lookup_join, ensure_parallelism
from indexloom.sizing import is_broadcastable
from indexloom.sources.tables import create_small_dataframe
from indexloom.storage.scratch import materialize, materialize_with_metric

# A label holds the partition id in its high bits and a per-partition counter of distinct values in these low bits.
_COUNT_BITS = 36
_NO_LABEL = -1


def find_exact_duplicates(docs: DataFrame, *, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of whitespace to a single space.

    Returns `doc_id`, `keep_id` (the smallest id in the group), `group_size` and `kept`, which is true
    for exactly one row per group.

    Null and empty texts are treated as equal. Repeated rows count as duplicates and are kept at most once.
    A row with a null id is kept only if all ids in its group are null. Empty input returns no rows.
    """
    return group_exact_duplicates(docs, block_bytes=block_bytes).drop("row_key")


def drop_exact_duplicates(docs: DataFrame, *, block_bytes: int = 1024) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all input columns."""
    deduplicated = group_exact_duplicates(docs, block_bytes=block_bytes).filter("kept")
    return select_rows_by_key(
        docs, row_key("text"), deduplicated.select("row_key", lit(1).alias("copies"))
    )


def group_exact_duplicates(docs: DataFrame, *, block_bytes: int = 1024) -> DataFrame:
    """Return the output of `find_exact_duplicates` plus `row_key`, the join key back to the input."""
    content_ids = (
        _compute_content_ids(docs, block_bytes)
        .groupBy("row_key", "identity")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    content_ids, max_rows = materialize_with_metric(content_ids, F.max("n_rows"))
    groups = content_ids.groupBy("identity").agg(
        F.min("row_key").alias("first"), F.sum("n_rows").alias("size")
    )
    joined = lookup_join(
        content_ids,
        materialize(groups.filter("size > 1")),
        "identity",
        "left",
        spread_by="row_key",
    )
    canonical_key = coalesce("first", "row_key")
    return replicate_rows(joined, "n_rows", max_rows or 0, spread_by="row_key").select(
        "row_key",
        "row_key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        ((col("row_key") == canonical_key) & (col("copy") == 1)).alias("kept"),
    )


def normalised_text() -> Column:
    """Return the text used for comparison, with nulls replaced by empty strings and whitespace collapsed."""
    return collapse_whitespace(text_or_empty())


def _compute_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Compute each text's `identity`: the number of pairing rounds needed to reach a single label, and that label."""
    blocks = eval_once(
        normalised_text().cast("binary"),
        partial(_split_into_blocks, block_bytes=block_bytes),
    )
    texts = ensure_parallelism(docs.select("doc_id", "text"), "doc_id")
    pending = texts.select(
        row_key("text"), lit(1).cast("long").alias("n_rows"), inline(blocks)
    )
    values = ["block"]
    finished = []
    while True:
        labelled, n_unfinished = _assign_labels(pending, values)
        content_id = struct(lit(len(finished)).alias("level"), "name").alias("identity")
        finished.append(
            labelled.filter("last_place = 0").select("row_key", "n_rows", content_id)
        )
        if not n_unfinished:
            return reduce(DataFrame.union, finished)
        pending = _pair_adjacent_blocks(labelled.filter("last_place > 0"))
        values = ["left", "right"]


def _split_into_blocks(data: Column, block_bytes: int) -> Column:
    """Split a text into an array of blocks with their indices. An empty text produces one empty block."""
    last_index = floor(greatest(octet_length(data) - 1, lit(0)) / block_bytes).cast(
        "int"
    )

    def build_block(index: Column) -> Column:
        content = substring(data, index * block_bytes + 1, block_bytes)
        return struct(
            index.alias("place"), last_index.alias("last_place"), content.alias("block")
        )

    return transform(sequence(lit(0), last_index), build_block)


def _pair_adjacent_blocks(labelled: DataFrame) -> DataFrame:
    is_left = col("place") % 2 == 0
    pair_indices = [
        shiftright(column, 1).alias(column) for column in ("place", "last_place")
    ]
    return labelled.groupBy("row_key", *pair_indices).agg(
        F.sum(when(is_left, col("n_rows"))).alias("n_rows"),
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(is_left, _NO_LABEL).otherwise(col("name"))).alias("right"),
    )


def _assign_labels(df: DataFrame, values: list[str]) -> tuple[DataFrame, int]:
    """Replace the `values` columns with a `name` label, and count the rows of documents with multiple labels.

    Rows are sorted by hash first, only to keep the range bounds small. A very frequent value can span
    several range partitions. It gets a label in each, and those are then replaced with their minimum.
    Inputs small enough to broadcast, as in the final pairing rounds, use a single partition.
    """
    hashed = df.withColumn("hash", xxhash64(*values))
    is_small = is_broadcastable(df)
    partitioned = (
        hashed.coalesce(1)
        if is_small
        else hashed.repartitionByRange("hash", "row_key", "place")
    )
    schema = df.withColumn("name", lit(0).cast("long")).schema.toNullable()
    labelled = partitioned.sortWithinPartitions("hash", *values).mapInArrow(
        partial(_label_runs, values=values), schema
    )
    labelled, n_unfinished = materialize_with_metric(
        labelled, count_if(col("last_place") > 0)
    )
    return (
        labelled if is_small else _merge_labels_across_partitions(labelled, values)
    ).drop(*values), n_unfinished


def _merge_labels_across_partitions(
    labelled: DataFrame, values: list[str]
) -> DataFrame:
    boundary_rows = labelled.filter(col(values[0]).isNotNull())
    min_labels = boundary_rows.select(
        "name", F.min("name").over(Window.partitionBy(*values)).alias("least")
    )
    # Only values continuing from the previous partition are relabelled, so this collects about one row per partition.
    remapped = [row.asDict() for row in min_labels.filter("name != least").collect()]
    lookup = broadcast(
        create_small_dataframe(
            labelled.sparkSession, remapped, "name bigint, least bigint"
        )
    )
    return (
        labelled.join(lookup, "name", "left")
        .withColumn("name", coalesce("least", "name"))
        .drop("least")
    )


def _label_runs(
    batches: Iterator[pa.RecordBatch], values: list[str]
) -> Iterator[pa.RecordBatch]:
    """Label each run of equal values in a sorted partition.

    The `values` columns are set to null except on the first row of runs that may span partitions.
    """
    last_label = TaskContext.get().partitionId() << _COUNT_BITS
    last_value = None
    for batch in batches:
        contents = batch.select(values)
        differs = reduce(
            pc.or_,
            (pc.not_equal(column[1:], column[:-1]) for column in contents.columns),
        )
        is_new = np.append(
            contents.slice(0, 1).to_pylist() != last_value,
            differs.to_numpy(zero_copy_only=False),
        )
        labels = last_label + np.cumsum(is_new)
        last_label = labels[-1]
        last_value = contents.slice(len(batch) - 1).to_pylist()
        hashes = batch["hash"].to_numpy()
        is_boundary = is_new & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        columns = {name: batch[name] for name in batch.column_names if name != "hash"}
        columns |= {name: pc.if_else(is_boundary, batch[name], None) for name in values}
        yield pa.record_batch(columns | {"name": labels})
