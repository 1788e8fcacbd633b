"""Highlight matched search terms in whole fields or in the top-scoring passages of long fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    array_sort,
    arrays_overlap,
    col,
    collect_list,
    create_map,
    desc,
    lit,
    posexplode,
    rtrim,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from indexloom.functions.text import highlight_terms, split_passages, tokens
from indexloom.operators.ordering import top_per_group
from indexloom.operators.parsing import parse_document_fields, evaluate_once
from indexloom.operators.search import match_all, match_any, query_terms
from indexloom.operators.skew import lookup_join
from indexloom.storage.scratch import materialize

FRAGMENT_SIZE, MAX_FRAGMENTS = 100, 5


def highlight_matches(
    searches: DataFrame, documents: DataFrame, field: str
) -> DataFrame:
    """Return `search_id` and each document whose `field` contains all search terms, with the terms highlighted."""
    matches = match_all(searches, documents, tokens(col(field)))
    return matches.withColumn(field, highlight_terms(col(field), col("terms"))).select(
        "search_id", *documents.columns
    )


def select_top_fragments(
    searches: DataFrame,
    documents: DataFrame,
    field: str,
    fragment_size: int = FRAGMENT_SIZE,
    max_fragments: int = MAX_FRAGMENTS,
) -> DataFrame:
    """Return `search_id`, `doc_id`, `place`, `score` and highlighted `fragment` for the top matching passages.

    A passage scores one point per distinct term, plus less than one point for repeats. Ties go to
    the earlier passage. Text is split into passages before the join with the searches, so a long
    text is read in full but never duplicated per search.
    """
    passages = _split_into_passages(documents, field, fragment_size)
    matches = match_any(
        searches, passages, col("tokens"), unique_by=("doc_id", "passage_no")
    )
    return _highlight_top_passages(matches, max_fragments)


def format_highlights(fragments: DataFrame, field: str) -> DataFrame:
    """Aggregate `select_top_fragments` output by `search_id` and `doc_id` into the `highlight` map used in hits."""
    sorted_fragments = sort_array(collect_list(struct("place", "fragment")))["fragment"]
    return fragments.groupBy("search_id", "doc_id").agg(
        create_map(lit(field), sorted_fragments).alias("highlight")
    )


def build_search_responses(
    searches: DataFrame, ranking: DataFrame, documents: DataFrame, field: str
) -> DataFrame:
    """Build one response per search in the backend's format, with highlights for `field`.

    `ranking` has a bounded number of (`search_id`, `place`, `doc_id`) rows per search. Only the
    ranked `documents` are parsed and split into passages, and each is highlighted
    only for the searches that return it.
    """
    ranked_docs = materialize(documents.join(ranking, "doc_id", "left_semi"))
    texts = parse_document_fields(ranked_docs, StructType().add(field, "string"))
    hit_terms = ranking.select("search_id", "doc_id").join(
        query_terms(searches), "search_id"
    )
    candidates = lookup_join(
        hit_terms,
        _split_into_passages(texts, field, FRAGMENT_SIZE),
        "doc_id",
        "inner",
        spread_by="search_id",
    )
    highlights = format_highlights(
        _highlight_top_passages(
            candidates.filter(arrays_overlap("terms", "tokens")), MAX_FRAGMENTS
        ),
        field,
    )
    hit = struct("doc_id", "version_ms", "source_json", "highlight").alias("hit")
    return (
        ranking.join(ranked_docs, "doc_id")
        .join(highlights, ["search_id", "doc_id"], "left")
        .groupBy(col("search_id").alias("response_id"))
        .agg(
            array_sort(
                collect_list(struct("place", hit)), lambda a, b: a["place"] - b["place"]
            ).alias("placed")
        )
        .select(
            "response_id",
            lit([field]).alias("highlight_fields"),
            col("placed.hit").alias("hits"),
        )
    )


def _split_into_passages(
    documents: DataFrame, field: str, fragment_size: int
) -> DataFrame:
    passage = posexplode(split_passages(col(field), fragment_size)).alias(
        "passage_no", "passage"
    )
    return evaluate_once(
        documents.select("doc_id", passage), "tokens", tokens(col("passage"))
    )


def _highlight_top_passages(matches: DataFrame, max_fragments: int) -> DataFrame:
    n_terms = array_size(array_intersect("terms", "tokens"))
    n_occurrences = array_size(
        F.filter("tokens", lambda token: array_contains("terms", token))
    )
    scored = matches.withColumn("score", n_terms + 1 - n_terms / n_occurrences)
    top_passages = top_per_group(
        scored, ["search_id", "doc_id"], [desc("score"), "passage_no"], max_fragments
    )
    fragment = highlight_terms(rtrim("passage"), col("terms"))
    return top_passages.select(
        "search_id", "doc_id", "place", "score", fragment.alias("fragment")
    )
