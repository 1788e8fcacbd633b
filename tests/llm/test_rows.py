from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from indexloom.llm import rows
from indexloom.llm.exact_dedup import find_exact_duplicates
from indexloom.llm.rows import replicate_rows, row_key, select_rows_by_key
from tests.helpers import sort_rows, collect_sorted, table


def test_row_key_distinguishes_null_positions(spark):
    docs_df = table(
        spark,
        "doc_id bigint, text string, source string",
        [(None, "a", None), (None, None, "a")],
    )
    key = row_key("text", "source")
    assert collect_sorted(
        select_rows_by_key(docs_df, key, docs_df.select(key, lit(1).alias("copies")))
    ) == collect_sorted(docs_df)


@pytest.mark.parametrize("most", [1, 3, 4, 28])
def test_replicate_rows_emits_each_copy_exactly_once(spark, monkeypatch, most):
    monkeypatch.setattr(rows, "_COPIES_PER_STEP", 3)
    replicated_df = replicate_rows(spark.range(1, most + 1), "id", most, spread_by="*")
    assert collect_sorted(replicated_df) == sort_rows(
        (n_copies, i + 1) for n_copies in range(most + 1) for i in range(n_copies)
    )


def test_hot_row_replication_is_spread_across_partitions(spark):
    replicated_df = replicate_rows(
        spark.range(400_000, 400_001), "id", 400_000, spread_by="id"
    )
    partition_sizes = [
        size
        for _, size in replicated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 100_000


def test_large_duplicate_group_keeps_one_row(spark):
    docs_df = spark.range(9000).select(
        lit(7).alias("doc_id"), lit("same").alias("text")
    )
    assert Counter(collect_sorted(find_exact_duplicates(docs_df))) == {
        (7, 7, 9000, True): 1,
        (7, 7, 9000, False): 8999,
    }
