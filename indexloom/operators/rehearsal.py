"""Compare saved search results between the live index and a rebuilt candidate before cutover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    lit,
    when,
)

from indexloom.operators.search import match_any

KEPT, GAINED = "kept", "gained"
LOSS_EFFECTS = ("lost_changed", "lost_rejected", "lost_removed")


def diff_search_matches(
    searches: DataFrame, live: DataFrame, candidate: DataFrame, excluded_rows: DataFrame
) -> DataFrame:
    """Diff the search matches of two indexes, each with `doc_id` and `tokens` columns.

    Returns `search_id`, `effect`, `doc_id` and `n_docs`. A match is either `gained`, or lost because the
    document `changed` in the candidate, had all its rows `rejected` (see `excluded_rows`), or was `removed`
    from the source. Documents that match in both indexes are only counted, in one row per search.
    The indexes are joined first so that each search runs only once.
    """

    def select_distinct_tokens(documents: DataFrame, name: str) -> DataFrame:
        return documents.select("doc_id", array_distinct("tokens").alias(name))

    excluded_ids = excluded_rows.select(
        "doc_id", lit(True).alias("in_source")
    ).distinct()
    joined = (
        select_distinct_tokens(live, "live")
        .join(select_distinct_tokens(candidate, "candidate"), "doc_id", "full")
        .join(excluded_ids, "doc_id", "left")
    )
    live_terms, candidate_terms = (
        coalesce(name, array()) for name in ("live", "candidate")
    )
    changed, rejected, removed = LOSS_EFFECTS
    effect = (
        when(~arrays_overlap("terms", live_terms), GAINED)
        .when(arrays_overlap("terms", candidate_terms), KEPT)
        .when(col("candidate").isNotNull(), changed)
        .when(col("in_source"), rejected)
        .otherwise(removed)
    )
    matches = match_any(
        searches, joined, concat(live_terms, candidate_terms)
    ).withColumn("effect", effect)
    affected_doc_id = when(col("effect") != KEPT, col("doc_id")).alias("doc_id")
    return matches.groupBy("search_id", "effect", affected_doc_id).agg(
        count("*").alias("n_docs")
    )


def summarize_match_diffs(searches: DataFrame, match_diffs: DataFrame) -> DataFrame:
    """Aggregate `diff_search_matches` output into match counts per index and per effect for every search."""

    def count_docs(name: str, *effects: str) -> Column:
        return F.sum(
            when(col("effect").isin(*effects), col("n_docs")).otherwise(0)
        ).alias(name)

    all_search_diffs = match_diffs.unionByName(
        searches.select("search_id"), allowMissingColumns=True
    )
    match_counts = count_docs("n_live", KEPT, *LOSS_EFFECTS), count_docs(
        "n_candidate", KEPT, GAINED
    )
    return all_search_diffs.groupBy("search_id").agg(
        *match_counts,
        *[count_docs(f"n_{effect}", effect) for effect in (GAINED, *LOSS_EFFECTS)],
    )
