"""Ordered window operations for skewed data, where a single key may be too large for one task.

A standard window sends all rows of a key to one task. Here the rows are range-partitioned by key and
sort order into evenly sized partitions (slices), so a hot key spans many of them. Windows run within
each partition, and per-partition summaries propagate state across the boundaries. An input small
enough to broadcast cannot overload a task, so it is treated as a single slice.

Sampling the range bounds evaluates the input an extra time, so materialize inputs that are
expensive to compute first.
"""

import json
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from indexloom.operators.skew import lookup_join
from indexloom.sizing import is_broadcastable
from indexloom.storage.scratch import materialize

SortOrder = list[Column | str]

PARTITION_ID_COL = "_slice"
_PARTITION_ROW_COL = "_row_in_slice"
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Slices:
    """Range-partitioned rows and the keys that may span a partition boundary (at most one per partition)."""

    rows: DataFrame
    key: str
    order: SortOrder
    border_keys: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str, order: SortOrder) -> "Slices":
        if is_broadcastable(rows):
            partitioned = rows.withColumn(PARTITION_ID_COL, lit(0))
            first_rows = rows.limit(0)
        else:
            partitioned = _range_partition_and_sort(rows, [key, *order])
            first_rows = partitioned.filter(col(_PARTITION_ROW_COL) == 0)
        return cls(
            partitioned, key, order, first_rows.select(col(key).alias("_border_key"))
        )

    @property
    def window(self) -> WindowSpec:
        """Ordered window over a key's rows within one partition."""
        return Window.partitionBy(PARTITION_ID_COL, self.key).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """Window over a key's partition summaries, ordered by partition id."""
        return Window.partitionBy(self.key).orderBy(PARTITION_ID_COL)

    def border_rows(self) -> DataFrame:
        """Return all rows whose key may span multiple partitions."""
        is_boundary_key = col(self.key).eqNullSafe(col("_border_key"))
        return self.rows.join(broadcast(self.border_keys), is_boundary_key, "left_semi")

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Aggregate `border_rows` by partition and key, producing at most two rows per partition."""
        return self.border_rows().groupBy(PARTITION_ID_COL, self.key).agg(*aggregates)

    def carry(self, summaries: DataFrame, **values: Column) -> "Slices":
        """Compute `values` on the summaries and join them back by partition and key. Unmatched rows get nulls."""
        partition_state = summaries.select(
            col(PARTITION_ID_COL).alias("_to_slice"),
            col(self.key).alias("_to_key"),
            *[value.alias(name) for name, value in values.items()],
        )
        join_condition = (col(PARTITION_ID_COL) == col("_to_slice")) & col(
            self.key
        ).eqNullSafe(col("_to_key"))
        joined = self.rows.join(broadcast(partition_state), join_condition, "left")
        return replace(self, rows=joined.drop("_to_slice", "_to_key"))


def number_rows(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a global 1-based row number by `order`, using one shuffle and collecting only per-partition counts."""
    partitioned = _range_partition_and_sort(rows, order)
    partition_sizes = dict(partitioned.groupBy(PARTITION_ID_COL).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), col(PARTITION_ID_COL)
    )
    return partitioned.select(
        *rows.columns, (offset + col(_PARTITION_ROW_COL)).alias(name)
    )


def number_rows_within(
    rows: DataFrame, key: str, order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each key, in the given order. Null keys form their own group.

    Large inputs are numbered globally, then each number is made relative to the first row of its key.
    """
    if is_broadcastable(rows):
        return rows.withColumn(
            name,
            row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long"),
        )
    # Wrap the key in a struct to make the join null-safe.
    numbered = number_rows(rows, [key, *order], name).withColumn("_key", struct(key))
    min_row_numbers = materialize(
        numbered.groupBy("_key").agg(F.min(name).alias("_first"))
    )
    joined = lookup_join(numbered, min_row_numbers, "_key", "inner", spread_by=name)
    return joined.select(*rows.columns, (col(name) - col("_first") + 1).alias(name))


def with_preceding_max(
    rows: DataFrame, key: str, order: SortOrder, **values: Column
) -> DataFrame:
    """Add a column for each named expression in `values` with its maximum over preceding rows of the same key.

    Applied to the union of two tables, this performs an as-of join without generating row pairs.
    """
    slices = Slices.of(rows, key, order)
    summaries = slices.summarize(
        *[F.max(value).alias(name) for name, value in values.items()]
    )
    prior_partition_maxima = {
        f"_carried_{name}": F.max(name).over(preceding_frame(slices.across))
        for name in values
    }
    local_window = preceding_frame(slices.window)
    maxima = [
        greatest(f"_carried_{name}", F.max(value).over(local_window)).alias(name)
        for name, value in values.items()
    ]
    return slices.carry(summaries, **prior_partition_maxima).rows.select(
        *rows.columns, *maxima
    )


def top_per_group(
    rows: DataFrame, group_cols: list[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number in `place`.

    Spark applies the limit to each input partition before the shuffle, so groups can be arbitrarily large.
    """
    ranked = rows.withColumn(
        "place", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(col("place") <= limit)


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give all readers the same partitions.
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns(
            {PARTITION_ID_COL: spark_partition_id(), _PARTITION_ROW_COL: row_index}
        )
    )
