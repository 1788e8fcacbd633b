"""Helpers for joining decisions computed on narrow projections back to the full document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from indexloom.operators.ordering import top_per_group
from indexloom.sizing import shuffle_partitions
from indexloom.storage.scratch import materialize_with_metric

_COPIES_PER_STEP = 1 << 12


def row_key(*content_cols: str) -> Column:
    """Build a composite key from `doc_id` and a hash of `content_cols`, which disambiguates null or duplicate ids.

    Keys sort by id, with nulls last.
    """
    doc_id = col("doc_id").cast("long")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    content_hash = xxhash64(*content_cols, *map(isnull, content_cols))
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        content_hash.alias("content"),
    ).alias("row_key")


def select_rows_by_key(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Return each full document row as many times as the sum of `copies` for its `row_key` in `decisions`.

    Rows are first deduplicated by key, keeping the one whose non-text columns sort first as JSON.
    """
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    tiebreak_cols = [
        alias
        for alias, name in zip(aliases, docs.columns, strict=True)
        if name != "text"
    ]
    keyed = docs.select(key, "*").toDF("row_key", *aliases)
    deduplicated = top_per_group(
        keyed, ["row_key"], [to_json(struct(*tiebreak_cols))], 1
    )
    copy_counts = (
        decisions.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    copy_counts, max_copies = materialize_with_metric(copy_counts, F.max("copies"))
    replicated = replicate_rows(
        deduplicated.join(copy_counts, "row_key"),
        "copies",
        max_copies or 0,
        spread_by="row_key",
    )
    return replicated.select(aliases).toDF(*docs.columns)


def replicate_rows(
    rows: DataFrame, count_col: str, max_copies: int, *, spread_by: str
) -> DataFrame:
    """Replicate each row by its `count_col` value (1 to `max_copies`), adding a 1-based `copy` index.

    Large counts are exploded in stages. Before the last explode, rows are repartitioned by `copy` and the
    `spread_by` column (`*` for all columns), so no single array or task holds every copy of a hot row.
    """
    strides = []
    while _COPIES_PER_STEP ** len(strides) < max_copies:
        strides.append(_COPIES_PER_STEP ** len(strides))
    rows = rows.withColumn("copy", lit(1).cast("long"))
    for stride in reversed(strides):
        last_copy = least(count_col, col("copy") + (stride * _COPIES_PER_STEP - 1))
        rows = rows.withColumn(
            "copy", explode(sequence("copy", last_copy, lit(stride)))
        )
        if stride == _COPIES_PER_STEP:
            rows = rows.repartition(
                shuffle_partitions(rows),
                F.hash(*rows.select(spread_by).columns),
                "copy",
            )
    return rows
