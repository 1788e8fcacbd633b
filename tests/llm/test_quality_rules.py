import random

from indexloom.llm.quality_rules import evaluate_quality_rules, compute_text_stats
from tests.helpers import sort_rows, physical_plan, collect_sorted, table
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_docs, prose

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "b ", "\n", "a\n", " \n", "#|", "😀 ", "\r\n"]
    docs = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(90))))
        for doc_id in range(400)
    ]
    stats_df = compute_text_stats(documents(spark, docs))
    assert collect_sorted(stats_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc_id, *plain.quality_counts(text)) for doc_id, text in docs
    )
    assert "Python" not in physical_plan(stats_df)


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, either_plan):
    def make_symbol_heavy_text(seed):
        return prose(seed, 60).replace(" ", "# ")

    rows = [(seed, prose(seed, 60), "en", "news") for seed in range(400)]
    rows += [
        (seed, make_symbol_heavy_text(seed), None, "code") for seed in range(400, 460)
    ]
    cases = {
        (1000, make_symbol_heavy_text(0), "en", "news"): False,
        (1001, make_symbol_heavy_text(0), None, "code"): True,
        (1002, make_symbol_heavy_text(0), "en", "rare"): False,
        (1003, make_symbol_heavy_text(0), None, None): True,
        (1004, make_symbol_heavy_text(0), "xx", "code"): False,
    }
    docs_df = table(
        spark,
        "doc_id bigint, text string, lang string, source string",
        rows + list(cases),
    )
    dropped = collect_sorted(
        evaluate_quality_rules(docs_df).filter("not kept"), "doc_id", "outliers"
    )
    assert dropped == [
        (row[0], ["symbols"]) for row, is_kept in cases.items() if not is_kept
    ]


def test_edge_cases(spark):
    result_df = evaluate_quality_rules(documents(spark, make_edge_case_docs()))
    reference_counts = [
        (doc_id, plain.quality_counts(text)) for doc_id, text in make_edge_case_docs()
    ]
    expected = [
        (doc_id, *counts, counts[0] < 20 or counts[4] > 0.3 * counts[0])
        for doc_id, counts in reference_counts
    ]
    assert collect_sorted(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    assert result_df.filter("kept is null or kept and base_failed").isEmpty()


def test_empty_table(spark):
    assert evaluate_quality_rules(documents(spark, [])).collect() == []
