"""Queries that run the saved searches against the live index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from indexloom.functions.text import tokens, tokenize_all
from indexloom.operators import highlighting, search
from indexloom.operators.hydration import overlay_highlights
from indexloom.queries.listings import LISTING, ListingsContext
from indexloom.storage.scratch import materialize

RESULTS_PER_SEARCH = 10

_CATCH_ALL_SOURCES = LISTING.copied_to("all_text")


def search_ranked_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top documents for each text search, ranked by BM25 on the catch-all field.

    A document only needs to match one query term. Rare terms score higher, term frequency saturates, and
    ties are broken by `doc_id`.
    """
    listings = ListingsContext(spark, sf_dir)
    documents = listings.documents(*_CATCH_ALL_SOURCES)
    return search.rank_documents(
        listings.searches("text"), documents, _catch_all_tokens(), RESULTS_PER_SEARCH
    )


def search_phrase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents whose title or summary contains a saved phrase, with the match count.

    Case and punctuation are ignored. Matches may overlap, but never span both the title and the
    summary.
    """
    listings = ListingsContext(spark, sf_dir)
    token_cols = [tokens(col(name)) for name in _CATCH_ALL_SOURCES]
    return search.match_phrases(
        listings.searches("phrase"), listings.documents(*_CATCH_ALL_SOURCES), token_cols
    )


def search_exact_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents that match each saved brand search, ignoring case.

    The whole value must match, including spaces. `same_case` indicates whether a case-sensitive filter
    would also match the document.
    """
    listings = ListingsContext(spark, sf_dir)
    brands = listings.documents("brand").drop("version_ms")
    return search.match_whole_value(listings.searches("brand"), brands, col("brand"))


def search_pinyin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents whose name phonetically matches a saved query in pinyin or Chinese characters.

    Every query token must share a reading with some token of the name, and all readings of a character
    are considered. `same_spelling` flags names that contain all query tokens verbatim.
    """
    listings = ListingsContext(spark, sf_dir)
    item_names = listings.documents("item_name").drop("version_ms")
    return search.match_phonetic(
        listings.searches("pinyin"),
        item_names,
        tokens(col("item_name")),
        listings.readings,
    )


def suggest_by_pinyin_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent names whose pinyin starts with the query prefix.

    These are autocomplete suggestions for a search box. The query is also transliterated, so it may
    contain Chinese characters.
    """
    listings = ListingsContext(spark, sf_dir)
    prefix_searches = listings.searches("prefix")
    item_names = listings.documents("item_name")
    return search.suggest_by_prefix(
        prefix_searches, item_names, "item_name", listings.readings, RESULTS_PER_SEARCH
    )


def search_and_highlight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents whose title contains all terms of a text search, with those terms highlighted.

    The title keeps its case and punctuation. The highlight markers are zero-width characters for the
    front end to replace.
    """
    listings = ListingsContext(spark, sf_dir)
    documents = listings.documents("item_name", "title").drop("version_ms")
    return highlighting.highlight_matches(listings.searches("text"), documents, "title")


def search_facets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return facet counts for each text search: the top categories, tags, colours and postcodes of its matches.

    A document matches if it contains any query term, and is counted once per distinct facet value.
    """
    listings = ListingsContext(spark, sf_dir)
    documents = listings.documents(
        *_CATCH_ALL_SOURCES, "category", "tags", "variants", "shop"
    )
    facets = {
        "category": array("category"),
        "tags": col("tags"),
        "variants.color": col("variants.color"),
        "shop.address.zip": array("shop.address.zip"),
    }
    return search.count_facets(
        listings.searches("text"),
        documents,
        _catch_all_tokens(),
        facets,
        RESULTS_PER_SEARCH,
    )


def highlight_best_fragments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top highlighted fragments of each summary that matches a text search.

    A hit's highlight consists of up to five fragments of about 100 characters. Fragments with the most
    distinct query terms come first.
    """
    listings = ListingsContext(spark, sf_dir)
    return highlighting.select_top_fragments(
        listings.searches("text"), listings.documents("summary"), "summary"
    )


def search_result_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first result page of each text search, using each hit's top highlighted fragment as its summary.

    This runs the full search pipeline: ranking, highlighting and hydration. A malformed document keeps
    its rank (`place`), with a `reason` instead of its fields.
    """
    listings = ListingsContext(spark, sf_dir)
    ranking = materialize(search_ranked_text(spark, sf_dir))
    responses = highlighting.build_search_responses(
        listings.searches("text"), ranking, listings.table("index_docs"), "summary"
    )
    return overlay_highlights(responses, LISTING.record).select(
        col("response_id").alias("search_id"),
        col("hit_no").alias("place"),
        "doc_id",
        *[f"record.{name}" for name in ("item_name", "title", "summary", "price")],
        "reason",
    )


def _catch_all_tokens() -> Column:
    return tokenize_all(*map(col, _CATCH_ALL_SOURCES))
