"""Runs a batch of searches against a table of documents in one pass.

Searches have `search_id` and `query_text`. They are joined to the documents on single terms, and
any remaining match conditions are evaluated on the joined row, so matching needs no shuffle
as long as the searches are small enough to broadcast. Analyzed text is passed as a column, which may
be a stored variant such as `fields.title.main` or be computed on the fly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    array_size,
    arrays_overlap,
    broadcast,
    col,
    count,
    desc,
    explode,
    flatten,
    forall,
    get,
    least,
    left,
    length,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from indexloom.functions.pinyin import to_pinyin_key, get_token_readings
from indexloom.functions.text import tokens
from indexloom.operators.ordering import top_per_group
from indexloom.operators.parsing import evaluate_once
from indexloom.operators.skew import lookup_join
from indexloom.readings import Readings
from indexloom.sizing import is_broadcastable
from indexloom.storage.scratch import materialize

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1, BM25_B = 1.2, 0.75
# Sentinel term added to each document for corpus statistics. Tokens are never empty, so it cannot collide.
_ALL_DOCUMENTS_TERM = ""


def query_terms(searches: DataFrame) -> DataFrame:
    """Return `search_id` and the distinct query tokens as `terms`, dropping searches with no tokens."""
    tokenized = searches.select(
        "search_id", array_distinct(tokens(col("query_text"))).alias("terms")
    )
    return tokenized.filter(array_size("terms") > 0)


def match_any(
    searches: DataFrame,
    documents: DataFrame,
    doc_tokens: Column,
    unique_by: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Join each search and its `terms` to the documents that contain at least one of those terms."""
    return _join_on_any_term(
        query_terms(searches), col("terms"), documents, doc_tokens, unique_by
    ).drop("_doc_terms")


def match_all(
    searches: DataFrame, documents: DataFrame, doc_tokens: Column
) -> DataFrame:
    """Join each search and its `terms` to the documents that contain all of those terms."""
    # Long terms tend to be rare, so the longest is likely the most selective join key.
    longest_term = array_max(
        transform("terms", lambda term: struct(octet_length(term), term.alias("term")))
    )["term"]
    candidates = _join_on_any_term(
        query_terms(searches), array(longest_term), documents, doc_tokens
    )
    return candidates.filter(array_size(array_except("terms", "_doc_terms")) == 0).drop(
        "_doc_terms"
    )


def match_phonetic(
    searches: DataFrame, documents: DataFrame, doc_tokens: Column, readings: Readings
) -> DataFrame:
    """Join each search to the documents in which every query term shares a pinyin reading with some token.

    `same_spelling` indicates whether the document also contains the exact terms.
    """
    queries = query_terms(searches).withColumn(
        "term_sounds",
        transform("terms", lambda term: get_token_readings(term, readings)),
    )
    tokenized_docs = evaluate_once(documents, "_tokens", doc_tokens)
    doc_readings = flatten(
        transform("_tokens", lambda token: get_token_readings(token, readings))
    )
    candidates = _join_on_any_term(
        queries, get("term_sounds", 0), tokenized_docs, doc_readings
    )
    all_terms_match = forall(
        "term_sounds", lambda term_readings: arrays_overlap(term_readings, "_doc_terms")
    )
    flagged = evaluate_once(candidates, "_is_match", all_terms_match)
    same_spelling = array_size(array_except("terms", "_tokens")) == 0
    return flagged.filter("_is_match").select(
        "search_id", *documents.columns, same_spelling.alias("same_spelling")
    )


def match_whole_value(
    searches: DataFrame, documents: DataFrame, value: Column
) -> DataFrame:
    """Match documents whose `value` equals the query text, ignoring case. `same_case` flags exact matches."""
    queries = searches.select(
        "search_id", "query_text", lower("query_text").alias("_lowered")
    )
    normalized_docs = documents.withColumn("_lowered", lower(value))
    matches = lookup_join(
        normalized_docs, queries, "_lowered", "inner", spread_by="doc_id"
    )
    return matches.select(
        "search_id", *documents.columns, (value == col("query_text")).alias("same_case")
    )


def match_phrases(
    searches: DataFrame, documents: DataFrame, analyzed_fields: list[Column]
) -> DataFrame:
    """Count exact phrase matches as `n_matches` per `search_id` and `doc_id`. A match cannot span fields."""
    phrase = tokens(col("query_text"))
    phrases = searches.select(
        "search_id", phrase.alias("phrase"), get(phrase, 0).alias("term")
    )
    max_phrase_length = phrases.agg(F.max(array_size("phrase"))).first()[0] or 0
    ngrams = (
        documents.select("doc_id", explode(array(*analyzed_fields)).alias("tokens"))
        .select("*", posexplode("tokens").alias("index", "term"))
        .select(
            "doc_id",
            "term",
            F.slice("tokens", col("index") + 1, max_phrase_length).alias("following"),
        )
    )
    return (
        lookup_join(ngrams, phrases, "term", "inner", spread_by="doc_id")
        .filter(F.slice("following", 1, array_size("phrase")) == col("phrase"))
        .groupBy("search_id", "doc_id")
        .agg(count("*").alias("n_matches"))
    )


def rank_documents(
    searches: DataFrame, documents: DataFrame, doc_tokens: Column, limit: int
) -> DataFrame:
    """Return `search_id`, `place`, `doc_id` and BM25 `score` for the top `limit` documents per search."""
    terms = query_terms(searches).select("search_id", explode("terms").alias("term"))
    postings = materialize(_build_postings(documents, doc_tokens, terms))
    length_counts = postings.filter(col("term") == _ALL_DOCUMENTS_TERM)
    n_docs, n_tokens = length_counts.agg(
        F.sum("frequency"), F.sum(col("frequency") * col("length"))
    ).first()
    doc_freq = count("*")
    term_idf = postings.groupBy("term").agg(
        log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    avg_doc_length = n_tokens / n_docs if n_docs else 1.0
    saturation = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / avg_doc_length)
    scores = (
        lookup_join(
            postings,
            terms.join(term_idf, "term"),
            "term",
            "inner",
            spread_by="doc_id",
            bounded_by=terms,
        )
        .groupBy("search_id", "doc_id")
        .agg(
            F.sum(
                col("idf") * col("frequency") / (col("frequency") + saturation)
            ).alias("score")
        )
    )
    # Round scores so that floating-point summation order does not affect tie-breaking.
    top_docs = top_per_group(
        scores, ["search_id"], [F.round("score", 6).desc(), "doc_id"], limit
    )
    return top_docs.select("search_id", "place", "doc_id", "score")


def suggest_by_prefix(
    searches: DataFrame,
    documents: DataFrame,
    field: str,
    readings: Readings,
    limit: int,
) -> DataFrame:
    """Return the most frequent `field` values whose pinyin key starts with the query's, with `place` and `n_docs`."""
    prefix = to_pinyin_key(col("query_text"), readings)
    query_prefixes = searches.filter(col("query_text") != "").select(
        "search_id", prefix.alias("prefix")
    )
    max_prefix_length = query_prefixes.agg(F.max(length("prefix"))).first()[0] or 0
    value_counts = (
        documents.filter(col(field).isNotNull())
        .groupBy(field)
        .agg(count("*").alias("n_docs"))
    )
    value_prefixes = (
        evaluate_once(value_counts, "form", to_pinyin_key(col(field), readings))
        .withColumn(
            "length",
            explode(sequence(lit(0), least(length("form"), lit(max_prefix_length)))),
        )
        .select(field, "n_docs", left("form", "length").alias("prefix"))
    )
    candidates = lookup_join(
        value_prefixes, query_prefixes, "prefix", "inner", spread_by=field
    )
    top_values = top_per_group(
        candidates, ["search_id"], [desc("n_docs"), field], limit
    )
    return top_values.select("search_id", "place", field, "n_docs")


def count_facets(
    searches: DataFrame,
    documents: DataFrame,
    doc_tokens: Column,
    facets: dict[str, Column],
    limit: int,
) -> DataFrame:
    """Return the most frequent values per facet among documents matching any term. Each facet is a string array."""
    with_facets = evaluate_once(
        documents,
        "_facets",
        array(*[array_distinct(values) for values in facets.values()]),
    )
    counts = (
        match_any(searches, with_facets, doc_tokens)
        .select("search_id", posexplode("_facets").alias("facet_no", "values"))
        .select("search_id", "facet_no", explode("values").alias("facet_value"))
        .filter(col("facet_value").isNotNull())
        .groupBy("search_id", "facet_no", "facet_value")
        .agg(count("*").alias("n_docs"))
    )
    top_values = top_per_group(
        counts, ["search_id", "facet_no"], [desc("n_docs"), "facet_value"], limit
    )
    facet_name = get(lit(list(facets)), "facet_no")
    return top_values.select(
        "search_id", facet_name.alias("facet"), "place", "facet_value", "n_docs"
    )


def _build_postings(
    documents: DataFrame, doc_tokens: Column, terms: DataFrame
) -> DataFrame:
    """Build postings for the given terms: `doc_id`, document `length`, `term` and `frequency`.

    Rows for `_ALL_DOCUMENTS_TERM` have a null `doc_id` and hold the number of documents of each length.
    """
    vocabulary = terms.select("term").union(
        terms.sparkSession.range(1, numPartitions=1).select(lit(_ALL_DOCUMENTS_TERM))
    )
    occurrences = (
        evaluate_once(documents, "tokens", doc_tokens)
        .withColumn("length", array_size("tokens"))
        .filter(col("length") > 0)
        .select(
            "doc_id",
            "length",
            explode(array_append("tokens", _ALL_DOCUMENTS_TERM)).alias("term"),
        )
    )
    return (
        lookup_join(occurrences, vocabulary, "term", "left_semi", spread_by="doc_id")
        .groupBy(
            when(col("term") != _ALL_DOCUMENTS_TERM, col("doc_id")).alias("doc_id"),
            "length",
            "term",
        )
        .agg(count("*").alias("frequency"))
    )


def _join_on_any_term(
    queries: DataFrame,
    join_keys: Column,
    documents: DataFrame,
    doc_terms: Column,
    unique_by: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return one row per query and document whose `_doc_terms` contain any of the query's distinct `join_keys`."""
    query_keys = queries.select("*", posexplode(join_keys).alias("_index", "_term"))
    analyzed_docs = evaluate_once(documents, "_doc_terms", array_distinct(doc_terms))
    if is_broadcastable(query_keys):
        # Deduplicate pairs by keeping only the first matching key, which avoids the shuffle of a `distinct`.
        query_keys = query_keys.withColumn(
            "_earlier_keys", F.slice(join_keys, 1, col("_index"))
        )
        joined = analyzed_docs.withColumn("_term", explode("_doc_terms")).join(
            broadcast(query_keys), "_term"
        )
        return joined.filter(~arrays_overlap("_earlier_keys", "_doc_terms")).drop(
            "_term", "_index", "_earlier_keys"
        )
    # Select only ids and terms for the join to avoid shuffling a full copy of each document per term.
    analyzed_docs = materialize(analyzed_docs)
    postings = analyzed_docs.select(*unique_by, explode("_doc_terms").alias("_term"))
    pairs = lookup_join(
        postings,
        query_keys.select("search_id", "_term"),
        "_term",
        "inner",
        spread_by="doc_id",
    )
    matched_docs = analyzed_docs.join(pairs.drop("_term").distinct(), list(unique_by))
    return lookup_join(matched_docs, queries, "search_id", "inner", spread_by="doc_id")
