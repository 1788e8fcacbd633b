"""Tests for data skew handling: hot keys must be distributed across tasks without changing results."""

import random
from itertools import accumulate, groupby
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from indexloom.operators.changes import resolve_edits, compute_net_changes
from indexloom.operators.ordering import (
    PARTITION_ID_COL,
    Slices,
    with_preceding_max,
    number_rows,
    number_rows_within,
    top_per_group,
)
from indexloom.operators.skew import lookup_join, ensure_parallelism
from indexloom.queries.listings import ListingsContext
from indexloom.storage.scratch import materialize, write_table
from tests.helpers import sort_rows, physical_plan, collect_sorted, settings, table

pytestmark = pytest.mark.usefixtures("as_if_large")

_RNG = random.Random(2)
ROWS = [
    (
        row_id,
        _RNG.choice([7, None, _RNG.randrange(500)]),
        _RNG.choice([None, _RNG.randrange(10**6)]),
    )
    for row_id in range(6000)
]


@pytest.fixture
def skewed(spark):
    return table(spark, "number int, key int, value int", ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_rows = [
        (7, "hot"),
        (7, "again"),
        (None, "null"),
        (8, "cold"),
        (-1, "unused"),
    ]
    lookup = table(spark, "key bigint, name string", lookup_rows)
    salted = lookup_join(skewed, lookup, "key", how, spread_by="number")
    assert collect_sorted(salted) == collect_sorted(skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_and_null_keys(spark, skewed):
    joined = lookup_join(
        skewed, spark.range(500).toDF("key"), "key", "left", spread_by="number"
    )
    partition_sizes = (
        joined.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < len(ROWS) / 4
    assert "Broadcast" not in physical_plan(joined)


def test_ensure_parallelism_repartitions_only_large_underpartitioned_inputs(
    spark, tmp_path
):
    def is_repartitioned(name, n_rows, n_files):
        df = write_table(
            spark.range(n_rows, numPartitions=n_files), str(tmp_path / name)
        )
        return "Exchange" in physical_plan(ensure_parallelism(df, "id"))

    cores = spark.sparkContext.defaultParallelism
    assert is_repartitioned("one_file", 500_000, 1) == (cores > 1)
    assert not is_repartitioned("tiny", 10, 1)
    assert not is_repartitioned("many_files", 500_000, cores)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16kb"}):
        assert not is_repartitioned("many_splits", 500_000, 1)


def test_slices_split_hot_keys_across_partitions(skewed):
    group_sizes = (
        Slices.of(skewed, "key", ["number"])
        .rows.groupBy(PARTITION_ID_COL, "key")
        .count()
    )
    assert max(row["count"] for row in group_sizes.collect()) < len(ROWS) / 5


def test_row_numbers_and_running_max_continue_across_partitions(skewed):
    expected_ranks, expected_maxima = [], []
    for _, group in groupby(
        sorted(ROWS, key=lambda row: repr(row[1])), key=lambda row: row[1]
    ):
        row_ids, _, values = zip(*group, strict=True)
        expected_ranks += [
            (row_id, rank) for rank, row_id in enumerate(row_ids, start=1)
        ]
        running_max = accumulate(
            [None, *values], lambda acc, value: max({acc, value} - {None}, default=None)
        )
        expected_maxima += zip(row_ids, running_max, strict=False)
    assert collect_sorted(
        number_rows_within(skewed, "key", ["number"], "place"), "number", "place"
    ) == sort_rows(expected_ranks)
    assert collect_sorted(
        with_preceding_max(skewed, "key", ["number"], top=col("value")), "number", "top"
    ) == sort_rows(expected_maxima)


def test_global_row_numbering_avoids_single_partition(skewed):
    numbered = number_rows(skewed, [desc("number")], "place")
    assert collect_sorted(numbered, "number", "place") == sort_rows(
        (row_id, len(ROWS) - row_id) for row_id, _, _ in ROWS
    )
    assert "SinglePartition" not in physical_plan(numbered)
    assert number_rows(skewed.limit(0), ["number"], "place").count() == 0


def test_top_per_group_limits_rows_before_shuffle(skewed):
    assert (
        "Partial"
        in physical_plan(top_per_group(skewed, ["key"], ["number"], 3)).split(
            "Exchange"
        )[1]
    )


def test_broadcasts_only_deletes_for_hot_keys(spark, sample_dir):
    listings = ListingsContext(spark, sample_dir)
    with patch(
        "indexloom.operators.changes.materialize", wraps=materialize
    ) as materialize_spy:
        plan = physical_plan(
            resolve_edits(
                compute_net_changes(listings.table("change_log")),
                listings.table("index_docs"),
            )
        )
    assert plan.count("BroadcastExchange") == 1
    assert "xxhash64(doc_id" in plan.partition("BroadcastExchange")[2].splitlines()[1]
    assert "EqualTo(op,delete)" in physical_plan(materialize_spy.call_args.args[0])
