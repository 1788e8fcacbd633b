from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from indexloom.llm.mixing import apply_mix, plan_mix
from tests.helpers import sort_rows, collect_sorted, table
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_docs


def make_two_word_docs(spark, counts):
    sources = Counter(counts).elements()
    return table(
        spark,
        "doc_id bigint, source string, text string",
        [(*row, "a b") for row in enumerate(sources)],
    )


def collect_totals_by_source(plan_df):
    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    return {source: tuple(metrics) for source, *metrics in totals_df.collect()}


def test_redistributes_excess_budget_and_allocates_full_epochs_first(
    spark, either_plan
):
    # With a 1,500-word budget, Z is capped immediately and null (sorted last, so weight 5) only after
    # redistribution. The remaining 900 words are split 2:1.
    docs_df = make_two_word_docs(spark, {"Z": 5, "a": 170, "é": 180, None: 145})
    plan_df = plan_mix(docs_df, (5, 2, 1), budget_share=1.5)
    assert collect_totals_by_source(plan_df) == {
        "Z": (20, 20, 2, 2),
        "a": (600, 600, 1, 2),
        "é": (300, 300, 0, 1),
        None: (580, 580, 2, 2),
    }


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = make_two_word_docs(spark, {"a": 2000, "b": 5})
    quality = when(col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    first_run, second_run = (
        collect_sorted(
            plan_mix(df, {"a": 1}, budget_share=0.1, quality=quality).filter(
                "copies > 0"
            ),
            "doc_id",
            "source",
        )
        for df in (docs_df, docs_df.repartition(7))
    )
    assert first_run == second_run
    assert {source for _, source in first_run} == {"a"}
    assert sum(doc_id % 2 == 0 for doc_id, _ in first_run) / len(
        first_run
    ) == pytest.approx(0.89, abs=0.06)


def test_edge_cases_with_budget_exceeding_all_caps(spark):
    docs_df = documents(spark, make_edge_case_docs())
    plan_df = plan_mix(docs_df, {None: 1}, budget_share=9, max_epochs=3)
    assert collect_sorted(plan_df, "doc_id", "taken") == sort_rows(
        (doc_id, 3 * len(plain.split_words(text)))
        for doc_id, text in make_edge_case_docs()
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_sorted(mixed_df, "doc_id", "text") == sort_rows(
        3 * make_edge_case_docs()
    )


def test_empty_table_and_null_text(spark):
    assert plan_mix(documents(spark, []), (1,)).collect() == []
    assert collect_sorted(
        plan_mix(documents(spark, [(1, None)]), (1,)), "target", "copies"
    ) == [(0.0, 0)]


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents(spark, []), weights)
