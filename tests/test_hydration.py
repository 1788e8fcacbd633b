import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from indexloom.functions.text import MARK_END, MARK_START
from indexloom.operators.highlighting import format_highlights, select_top_fragments
from indexloom.operators.hydration import hydrate, hydrate_highlighted
from indexloom.queries.hits import find_stale_hits
from indexloom.queries.listings import LISTING, ListingsContext
from indexloom.queries.listings_sql import DOCUMENTS, is_malformed
from indexloom.queries.searches import highlight_best_fragments, search_result_pages
from indexloom.queries.searches_sql import TOP_RANKED_DOCUMENTS
from indexloom.sources.tables import SEARCH_RESPONSES_SCHEMA
from tests.comparing import connect
from tests.helpers import sort_rows, physical_plan, collect_sorted, table
from tests.model import EPOCH
from tests.test_analyzers import simple_tokens

TEA_JSON = '{"title":"tea","brand":"b"}'
# Intentionally truncated to test malformed JSON handling.
TRUNCATED_JSON = '{"title":"te'


def responses(spark, highlight_fields, *hit_lists):
    def build_hits(entries):
        return entries and [
            entry and {"source_json": entry[0], "highlight": entry[1]}
            for entry in entries
        ]

    rows = [
        (response_id, EPOCH, highlight_fields, build_hits(entries))
        for response_id, entries in enumerate(hit_lists)
    ]
    return table(spark, SEARCH_RESPONSES_SCHEMA, rows)


def test_malformed_document_rejects_response_or_raises_with_fail_fast(spark):
    responses_df = responses(
        spark,
        None,
        [(TEA_JSON, None)],
        [(TEA_JSON, None), (TRUNCATED_JSON, None), None],
        [],
        None,
    )
    records, failures = hydrate(responses_df, LISTING.record)
    assert collect_sorted(records, "response_id", "hit_no", "record.title") == [
        (0, 1, "tea")
    ]
    assert collect_sorted(
        failures, "response_id", "n_hits", "hit_no", "source_json"
    ) == [(1, 3, 2, TRUNCATED_JSON)]
    assert (
        hydrate(
            responses_df.filter("response_id <> 1"), LISTING.record, fail_fast=True
        ).records.count()
        == 1
    )
    with pytest.raises(
        PySparkException, match="response 1 has a malformed document at hit 2"
    ):
        hydrate(responses_df, LISTING.record, fail_fast=True).records.collect()


def test_highlights_replace_requested_fields_and_failures_are_isolated_per_hit(spark):
    highlights = [
        {
            "title": ["first", "second"],
            "brand": ["not asked for"],
            "unknown": ["ignored"],
        },
        None,
        {"title": []},
        {"sort_no": ["1"], "unknown": None},
    ]
    hits = [(TEA_JSON, highlight) for highlight in highlights] + [
        (TRUNCATED_JSON, None)
    ]
    responses_df = responses(spark, [None, "title", "sort_no", "unknown"], hits)
    records, failures = hydrate_highlighted(responses_df, LISTING.record)
    assert collect_sorted(records, "hit_no", "record.title", "record.brand") == [
        (1, "first", "b"),
        (2, "tea", "b"),
    ]
    reasons = collect_sorted(failures, "hit_no", "reason", "field_name")
    assert reasons == [
        (3, "no_fragment", "title"),
        (4, "not_text", "sort_no"),
        (5, "malformed", None),
    ]
    assert "Exchange" not in physical_plan(records)


@pytest.mark.parametrize("policy", [hydrate, hydrate_highlighted])
def test_materialized_records_and_failures_do_not_reparse_json(spark, tmp_path, policy):
    responses_df = responses(
        spark,
        None,
        [(TEA_JSON, None)],
        [(TEA_JSON, None), (TRUNCATED_JSON, None)],
        None,
    )
    materialized = policy(responses_df, LISTING.record, path=str(tmp_path / "hits"))
    for materialized_df, expected_df in zip(
        materialized, policy(responses_df, LISTING.record), strict=True
    ):
        assert collect_sorted(materialized_df) == collect_sorted(expected_df) != []
        assert "from_json" not in physical_plan(materialized_df)


def test_find_stale_hits_prunes_document_bodies_from_scan(spark, sample_dir):
    plan = physical_plan(find_stale_hits(spark, sample_dir))
    assert "hits:array<struct<doc_id:string,version_ms:bigint>>" in plan


def test_finds_top_fragment_at_end_of_long_text(spark):
    text = (
        "Green leaves. "
        + "filler " * 20_000
        + "tea tea tea tea. "
        + "filler " * 50
        + "GREEN tea"
    )
    documents = table(spark, "doc_id string, body string", [("d", text), ("e", None)])
    searches = table(spark, "search_id int, query_text string", [(1, "green tea")])
    fragments = select_top_fragments(
        searches, documents, "body", fragment_size=40, max_fragments=2
    )
    ((best, second),) = (
        format_highlights(fragments, "body").select(col("highlight")["body"]).first()
    )
    assert (
        best.endswith(f"{MARK_START}GREEN{MARK_END} {MARK_START}tea{MARK_END}")
        and len(best) < 60
    )
    assert second.count(MARK_START) > 1


def test_highlights_fragments_for_every_matching_summary(spark, awkward_dir):
    listings = ListingsContext(spark, awkward_dir)
    summaries = dict(
        collect_sorted(listings.documents("summary").dropna(), "doc_id", "summary")
    )
    query_terms = {
        search_id: set(simple_tokens(text or ""))
        for search_id, text in collect_sorted(
            listings.searches("text"), "search_id", "query_text"
        )
    }
    doc_terms = {
        doc_id: set(simple_tokens(summary)) for doc_id, summary in summaries.items()
    }
    fragments = highlight_best_fragments(spark, awkward_dir).collect()
    expected = {
        (search_id, doc_id)
        for search_id in query_terms
        for doc_id in doc_terms
        if query_terms[search_id] & doc_terms[doc_id]
    }
    assert {
        (row.search_id, row.doc_id) for row in fragments if row.place == 1
    } == expected
    for row in fragments:
        plain_text = row.fragment.replace(MARK_START, "").replace(MARK_END, "")
        matched_tokens = [
            token
            for token in simple_tokens(plain_text)
            if token in query_terms[row.search_id]
        ]
        assert plain_text in summaries[row.doc_id] and row.fragment.count(
            MARK_START
        ) == len(matched_tokens)
        assert int(row.score) == len(set(matched_tokens))


def test_result_pages_return_top_valid_documents_with_best_fragment(spark, awkward_dir):
    top_docs = connect(awkward_dir).sql(
        f"""
        WITH {DOCUMENTS} SELECT search_id, place, doc_id, title, summary
        FROM ({TOP_RANKED_DOCUMENTS}) JOIN documents USING (doc_id) WHERE NOT {is_malformed("body")}"""
    )
    fragments = (
        highlight_best_fragments(spark, awkward_dir).filter("place = 1").collect()
    )
    fragment_by_hit = {(row.search_id, row.doc_id): row.fragment for row in fragments}
    expected = [
        (*row[:4], fragment_by_hit.get((row[0], row[2]), row[4]))
        for row in top_docs.fetchall()
    ]
    pages = search_result_pages(spark, awkward_dir)
    assert collect_sorted(
        pages.filter("reason IS NULL"), *top_docs.columns
    ) == sort_rows(expected)
    ranked = (
        connect(awkward_dir)
        .sql(f"SELECT search_id, place, doc_id FROM ({TOP_RANKED_DOCUMENTS})")
        .fetchall()
    )
    assert collect_sorted(pages, "search_id", "place", "doc_id") == sort_rows(
        ranked
    ) and len(ranked) > len(expected)
