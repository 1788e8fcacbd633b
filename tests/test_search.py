"""Tests for each search type, using a Python reference implementation or hand-computed expected results."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from indexloom import Readings
from indexloom.functions.text import MARK_END, MARK_START, tokens
from indexloom.operators import search
from indexloom.operators.highlighting import highlight_matches
from indexloom.operators.rehearsal import summarize_match_diffs, diff_search_matches
from tests.helpers import sort_rows, collect_sorted, table

READINGS = Readings(
    {"银": ["yin"], "行": ["xing", "hang"], "航": ["hang"], "音": ["yin"]}
)


def searches(spark, *queries):
    return table(spark, "search_id int, query_text string", enumerate(queries))


def make_titled_docs(spark, *titles):
    return table(
        spark, "doc_id string, title string", zip("abcdefgh", titles, strict=False)
    )


def test_ranking_matches_reference_bm25(spark):
    rng = random.Random(0)
    queries = ["tea", "red tea tea", "pot unknown", "", None]
    doc_tokens = {
        f"d{i}": rng.choices(["tea", "red", "pot", "cup"], k=rng.randrange(7))
        for i in range(40)
    }
    counts_by_doc = {
        doc_id: Counter(words) for doc_id, words in doc_tokens.items() if words
    }
    avg_doc_length = sum(counts.total() for counts in counts_by_doc.values()) / len(
        counts_by_doc
    )

    def score_term(term, counts):
        doc_freq = sum(term in doc_counts for doc_counts in counts_by_doc.values())
        idf = math.log(1 + (len(counts_by_doc) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * counts[term]
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length))
        )

    expected = []
    for search_id, terms in enumerate(set((query or "").split()) for query in queries):
        scores = [
            (-round(sum(score_term(term, counts) for term in terms), 6), doc_id)
            for doc_id, counts in counts_by_doc.items()
        ]
        top_hits = enumerate(sorted(scores)[:5], start=1)
        expected += [
            (search_id, rank, doc_id, -score)
            for rank, (score, doc_id) in top_hits
            if score
        ]
    documents = table(spark, "doc_id string, words array<string>", doc_tokens.items())
    ranked = search.rank_documents(
        searches(spark, *queries), documents, col("words"), 5
    )
    assert collect_sorted(ranked.withColumn("score", F.round("score", 6))) == sort_rows(
        expected
    )


def test_phrase_matches_can_overlap_but_do_not_span_fields(spark):
    rows = [
        ("a", "Tea, tea TEA", "tea tea"),
        ("b", "green", "tea"),
        ("c", None, "a green tea"),
    ]
    documents = table(spark, "doc_id string, title string, summary string", rows)
    fields = [tokens(col("title")), tokens(col("summary"))]
    matches = search.match_phrases(
        searches(spark, "tea tea", "Green tea", "tea green", None), documents, fields
    )
    assert collect_sorted(matches) == [(0, "a", 3), (1, "c", 1)]


def test_facets_count_each_matching_document_once_per_value(spark):
    rows = [
        ("a", "red tea", ["x", "x", "y"]),
        ("b", "tea", ["y", "z", None]),
        ("c", "cup", ["z"]),
        ("d", "red", None),
    ]
    documents = table(spark, "doc_id string, title string, tags array<string>", rows)
    facets = {"tag": col("tags")}
    facet_counts = search.count_facets(
        searches(spark, "red tea"), documents, tokens(col("title")), facets, 2
    )
    assert collect_sorted(facet_counts) == [
        (0, "tag", 1, "y", 2),
        (0, "tag", 2, "x", 1),
    ]


def test_suggests_most_frequent_names_by_phonetic_prefix(spark):
    names = make_titled_docs(spark, "银行", "音行", "音行", "银航", "行", None)
    suggestions = search.suggest_by_prefix(
        searches(spark, "YINX", "音", "hang", ""), names, "title", READINGS, 2
    )
    assert collect_sorted(suggestions) == [
        (0, 1, "音行", 2),
        (0, 2, "银行", 1),
        (1, 1, "音行", 2),
        (1, 2, "银航", 1),
    ]


def test_phonetic_search_matches_any_reading_of_a_character(spark):
    names = make_titled_docs(spark, "银行", "航音", "银", None)
    matches = search.match_phonetic(
        searches(spark, "yin hang", "银行", "xing"),
        names,
        tokens(col("title")),
        READINGS,
    )
    expected = [
        (0, "a", False),
        (0, "b", False),
        (1, "a", True),
        (1, "b", False),
        (2, "a", False),
    ]
    assert collect_sorted(matches, "search_id", "doc_id", "same_spelling") == expected


def test_whole_value_match_ignores_case_but_not_whitespace(spark):
    brands = make_titled_docs(spark, "Acme", "ACME", "Acme ", "Acme Co", None)
    matches = search.match_whole_value(
        searches(spark, "Acme", None), brands, col("title")
    )
    assert collect_sorted(matches, "search_id", "doc_id", "same_case") == [
        (0, "a", True),
        (0, "b", False),
    ]


def test_highlight_matches_requires_all_terms_and_preserves_case(spark):
    highlights = highlight_matches(
        searches(spark, "tea red"),
        make_titled_docs(spark, "RED teapot, red Tea!", "red", None),
        "title",
    )
    assert collect_sorted(highlights) == [
        (
            0,
            "a",
            "<RED> teapot, <red> <Tea>!".replace("<", MARK_START).replace(
                ">", MARK_END
            ),
        )
    ]


def test_search_diff_reports_reason_for_each_lost_match(spark):
    live = [
        ("same", ["tea"]),
        ("edited", ["tea"]),
        ("spoiled", ["tea"]),
        ("gone", ["tea"]),
        ("mended", None),
    ]
    candidate = [
        ("same", ["red"]),
        ("edited", []),
        ("mended", ["tea"]),
        ("new", ["red", "tea"]),
    ]
    indexes = [
        table(spark, "doc_id string, tokens array<string>", rows)
        for rows in (live, candidate)
    ]
    rejected_ids = table(spark, "doc_id string", zip(["spoiled", "edited", None]))
    searches_df = searches(spark, "red tea", None)
    diffs = diff_search_matches(searches_df, *indexes, rejected_ids)
    assert dict(collect_sorted(diffs.dropna(), "doc_id", "effect")) == {
        "edited": "lost_changed",
        "spoiled": "lost_rejected",
        "gone": "lost_removed",
        "mended": "gained",
        "new": "gained",
    }
    assert collect_sorted(summarize_match_diffs(searches_df, diffs)) == [
        (0, 4, 3, 2, 1, 1, 1),
        (1, 0, 0, 0, 0, 0, 0),
    ]
