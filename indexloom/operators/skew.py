"""Skew-aware joins that keep partitions balanced when hot keys account for a large fraction of the rows."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from indexloom.sizing import (
    estimated_bytes,
    is_broadcastable,
    largest_input_bytes,
    shuffle_partitions,
    max_partition_bytes,
)

# Maximum number of keys to salt, most frequent first. The rest are small enough for adaptive query execution.
MAX_HOT_KEYS = 1024
_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.0001
_SALT_COL = "_salt"
# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 192 << 10


def ensure_parallelism(
    df: DataFrame, partition_col: str, *, like: DataFrame | None = None
) -> DataFrame:
    """Repartition before expensive per-row work if the input would otherwise leave most cores idle.

    An input that is large or has many files already has enough splits and is not shuffled.
    For a join result, pass the join's main input as `like` to base the size estimate on it.
    """
    sizing_df = df if like is None else like
    input_bytes = largest_input_bytes(sizing_df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, input_bytes // _MIN_TASK_BYTES)
    has_enough_splits = (
        input_bytes > max_partition_bytes(df) * n_cores / 4
        or len(sizing_df.inputFiles()) >= n_tasks
    )
    return (
        df
        if n_tasks < 2 or has_enough_splits
        else df.repartition(n_tasks, partition_col)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str,
    *,
    spread_by: str,
    bounded_by: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table. `how` is inner, left, left_semi or left_anti.

    A small lookup table is broadcast. Otherwise hot keys are salted with a hash of the `spread_by`
    column (`*` for all columns), and only their lookup rows are replicated. If the lookup table
    is known to have no more rows than `bounded_by`, that table's size is checked instead.
    Hot keys are detected by sampling `df`, or `keys_like` if `df` is expensive to compute.

    Salts are deterministic, so a retried task sends its rows to the same partitions. Duplicate rows
    get the same salt and cannot be spread out, so deduplicate them first.
    """
    join_keys = [on] if isinstance(on, str) else on
    if is_broadcastable(lookup if bounded_by is None else bounded_by):
        return df.join(broadcast(lookup), join_keys, how)
    # Cast to string so that equal keys hash identically even if their types differ between the two sides.
    key_hash = xxhash64(*[col(key).cast("string") for key in join_keys])
    hot_key_fractions = _estimate_hot_key_fractions(
        df if keys_like is None else keys_like, key_hash
    )
    if not hot_key_fractions:
        return df.join(lookup, join_keys, how)
    n_salts = _salt_counts(key_hash, hot_key_fractions, shuffle_partitions(df))
    salted = df.withColumn(_SALT_COL, pmod(F.hash(spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        _SALT_COL, explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, _SALT_COL], how).drop(_SALT_COL)


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching rows with a hot key. At most `MAX_HOT_KEYS` keys are considered hot."""
    key_hash = xxhash64(key)
    return key_hash.isin(list(_estimate_hot_key_fractions(df, key_hash)))


def _estimate_hot_key_fractions(df: DataFrame, key_hash: Column) -> dict[int, float]:
    """Estimate from a sample the row fraction of each key that would fill more than half a shuffle partition."""
    keys = df.select(key_hash.alias("key"))
    sample_fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(1, estimated_bytes(keys)))
    )
    counts = keys.sample(sample_fraction, seed=0).rollup("key").count()
    top_key_counts = dict(counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    # The hash is never null, so the null key is the rollup's grand total.
    n_sampled = top_key_counts.pop(None, 0)
    hot_key_threshold = n_sampled / shuffle_partitions(df) / 2
    return {
        key: count / n_sampled
        for key, count in top_key_counts.items()
        if count > hot_key_threshold
    }


def _salt_counts(
    key_hash: Column, hot_key_fractions: dict[int, float], n_partitions: int
) -> Column:
    """Return the number of salts per key so that each salted key fills at most a quarter of a shuffle partition."""
    keys_by_salt_count = defaultdict(list)
    for key, fraction in hot_key_fractions.items():
        keys_by_salt_count[
            2 ** math.ceil(math.log2(4 * fraction * n_partitions))
        ].append(key)
    return coalesce(
        *[
            when(key_hash.isin(keys), n_salts)
            for n_salts, keys in keys_by_salt_count.items()
        ],
        lit(1),
    )
