"""Approximate aggregations using mergeable sketches. Each scans once and shuffles a few kilobytes per task."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from indexloom.operators.profiling import field_numbers

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000
# The error in a frequent item's count is less than 2 / _MAX_TRACKED_ITEMS of the total row count.
_MAX_TRACKED_ITEMS = 4_000
# Sketches are pre-aggregated into this many groups so that no task has to read the sketches of every input file.
_NUM_MERGE_GROUPS = 256


def estimate_cardinalities(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Return `field_name`, exact `n_values` and approximate `n_distinct` per string array field, ignoring nulls."""
    field_arrays = df.select(
        posexplode(array(*fields.values())).alias("field_no", "values")
    )
    values = field_arrays.select("field_no", explode("values").alias("value")).dropna()
    grouped = values.groupBy("field_no", _merge_group())
    sketches = grouped.agg(
        count("*").alias("n"), _distinct_sketch("value").alias("sketch")
    )
    zero_counts = field_numbers(df, len(fields)).withColumn("n", lit(0))
    return (
        sketches.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(get(lit(list(fields)), "field_no").alias("field_name"))
        .agg(
            F.sum("n").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_fraction: float
) -> DataFrame:
    """Return the non-null values whose estimated count `n` is at least `min_fraction` of the exact `n_total`."""
    if min_fraction < 4 / _MAX_TRACKED_ITEMS:
        raise ValueError(
            f"shares below {4 / _MAX_TRACKED_ITEMS} drown in the error of the sketch"
        )
    sketch_agg = call_function(
        "approx_top_k_accumulate", col(column), lit(_MAX_TRACKED_ITEMS)
    )
    grouped = df.dropna(subset=[column]).groupBy(_merge_group())
    sketches = grouped.agg(count("*").alias("n"), sketch_agg.alias("sketch"))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(_MAX_TRACKED_ITEMS)
    )
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / min_fraction))
    )
    # Without a grouping key, an empty partition yields an untyped sketch, which Spark cannot merge.
    summary = sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("n_total"), top_k.alias("top")
    )
    frequent_items = summary.select("n_total", inline("top")).filter(
        col("count") >= min_fraction * col("n_total")
    )
    return frequent_items.select(
        col("item").alias(column), col("count").alias("n"), "n_total"
    )


def estimate_percentiles(
    df: DataFrame, group_col: str, column: str, percentiles: list[int]
) -> DataFrame:
    """Return, per group and `pct`, the exact group size `n` and an observed value approximating that percentile."""
    estimates = percentile_approx(
        column, [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    summary = df.groupBy(group_col).agg(
        count("*").alias("n"),
        map_from_arrays(lit(percentiles), estimates).alias("found"),
    )
    return summary.select(group_col, "n", explode("found").alias("pct", column))


def estimate_daily_distinct_counts(df: DataFrame, column: str) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative distinct counts for each `day` in the input.

    The windows process only one sketch per day, so their input is bounded by the number of days.
    """
    sketches = df.groupBy("day", _merge_group()).agg(
        _distinct_sketch(column).alias("sketch")
    )
    daily_sketches = sketches.groupBy("day").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    day_window = Window.orderBy(unix_date("day"))

    def estimate_distinct_since(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(
                day_window.rangeBetween(start_offset, Window.currentRow)
            )
        )

    return daily_sketches.select(
        "day",
        hll_sketch_estimate("sketch").alias("n_day"),
        estimate_distinct_since(-6).alias("n_week"),
        estimate_distinct_since(Window.unboundedPreceding).alias("n_so_far"),
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, since the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(xxhash64(column), _HLL_PRECISION)


def _merge_group() -> Column:
    return (spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")
