"""Disambiguate polyphonic characters from their context, using editor annotations and search queries.

An annotation votes for a reading in the character's left and right contexts, and with a much higher weight in
its two-sided context. Votes are normalized per context, so they reflect consistency rather than frequency.

Two consecutive syllables in a query are assumed to refer to a character bigram with those readings.
Each syllable bigram contributes one vote, split among the matching character bigrams by frequency. Bigrams
that need an alternate reading are down-weighted, so they are chosen only when nothing else explains the query.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    signum,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
    zeroifnull,
)

from indexloom.functions.pinyin import get_token_readings
from indexloom.functions.text import tokens
from indexloom.operators.parsing import evaluate_once
from indexloom.operators.skew import lookup_join
from indexloom.readings import Readings
from indexloom.storage.scratch import materialize

# Prior odds of an alternate reading relative to the main reading.
_OTHER_READING_ODDS = 0.2
# Prior votes added to the main reading's score.
_MAIN_READING_VOTES = 0.5
# Maximum votes per context type, approached when many annotations agree.
_ANNOTATION_WEIGHTS = {"after": 4.0, "before": 4.0, "between": 100.0}
_EVIDENCE_COLUMNS = ("votes", "n_searches", "n_checks")


def learn_votes(
    corpus: DataFrame, text: Column, searches: DataFrame, readings: Readings
) -> DataFrame:
    """Derive `votes` for the `reading` of a `token` in a `context` from pinyin queries, counted in `n_searches`."""
    query_bigrams = _explode_tokens_with_context(searches, col("query_text")).filter(
        col("next").isNotNull()
    )
    query_bigrams = query_bigrams.groupBy(
        concat_ws(" ", "token", "next").alias("syllables")
    ).agg(count("*").alias("n_typed"))
    n_other_readings = signum("first_no") + signum("second_no")
    char_bigrams = (
        _explode_tokens_with_context(corpus, text)
        .filter((length("token") == 1) & (length("next") == 1))
        .groupBy(col("token").alias("first"), col("next").alias("second"))
        .count()
        .select(
            "*",
            posexplode(get_token_readings(col("first"), readings)).alias(
                "first_no", "first_reading"
            ),
        )
        .select(
            "*",
            posexplode(get_token_readings(col("second"), readings)).alias(
                "second_no", "second_reading"
            ),
        )
        .withColumn("syllables", concat_ws(" ", "first_reading", "second_reading"))
        .withColumn(
            "weight", col("count") * F.pow(lit(_OTHER_READING_ODDS), n_other_readings)
        )
    )
    matched_bigrams = materialize(
        lookup_join(
            char_bigrams, query_bigrams, "syllables", "inner", spread_by="first"
        )
    )
    total_weights = matched_bigrams.groupBy("syllables").agg(
        F.sum("weight").alias("total")
    )
    votes = F.round(col("n_typed") * col("weight") / col("total"), 6)
    bigrams_with_totals = lookup_join(
        matched_bigrams, total_weights, "syllables", "inner", spread_by="first"
    )
    evidence_cols = (
        votes.alias("votes"),
        col("n_typed").alias("n_searches"),
        lit(0).cast("long").alias("n_checks"),
    )
    contexts = _build_context_keys(col("first"), col("second"))
    token_structs = [
        struct(
            col(token_col).alias("token"),
            contexts[context_type].alias("context"),
            col(f"{token_col}_reading").alias("reading"),
        )
        for token_col, context_type in (("first", "before"), ("second", "after"))
    ]
    return materialize(
        bigrams_with_totals.select(inline(array(*token_structs)), *evidence_cols)
    )


def get_valid_annotations(
    corpus: DataFrame,
    key: str,
    text: Column,
    annotations: DataFrame,
    readings: Readings,
) -> DataFrame:
    """Return `key`, `token_no`, `previous`, `token`, `next` and the `checked` reading for valid editor annotations.

    Annotations have `check_id`, `key`, `char_no` (1-based) and `reading`. An annotation is valid if it matches one
    of a polyphonic character's readings, ignoring case. Only the latest valid annotation per position is kept.
    """
    normalized = annotations.select(
        key, "char_no", "check_id", lower(trim("reading")).alias("reading")
    ).filter("char_no > 0")
    with_text = lookup_join(
        normalized,
        corpus.select(key, text.alias("text")),
        key,
        "inner",
        spread_by="check_id",
    )
    candidate_readings = get_token_readings(
        substring("text", col("char_no"), lit(1)), readings
    )
    valid = evaluate_once(with_text, "options", candidate_readings).filter(
        "size(options) > 1 AND array_contains(options, reading)"
    )
    latest = valid.groupBy(key, "char_no", "text").agg(
        max_by("reading", "check_id").alias("checked")
    )
    token_no = size(tokens(left("text", "char_no")))
    tokenized = evaluate_once(latest, "tokens", tokens(col("text"))).withColumn(
        "token_no", token_no
    )
    col_names = ("previous", "token", "next")
    context_cols = [
        get("tokens", col("token_no") + offset).alias(name)
        for offset, name in enumerate(col_names, start=-2)
    ]
    return tokenized.select(key, "token_no", *context_cols, "checked")


def compute_annotation_votes(annotations: DataFrame) -> DataFrame:
    """Convert the output of `get_valid_annotations` to votes, with the same columns as `learn_votes`."""
    contexts = _build_context_keys(col("previous"), col("next"))
    weighted_contexts = [
        struct(contexts[context_type].alias("context"), lit(weight).alias("most"))
        for context_type, weight in _ANNOTATION_WEIGHTS.items()
    ]
    exploded = annotations.select(
        "token", inline(array(*weighted_contexts)), col("checked").alias("reading")
    ).dropna()
    counts = exploded.groupBy(exploded.columns).agg(
        lit(0).alias("n_searches"), count("*").alias("n_checks")
    )
    # Each window partition is bounded by the number of readings of one character.
    vote_share = col("n_checks") / (
        F.sum("n_checks").over(Window.partitionBy("token", "context")) + 0.5
    )
    return counts.withColumn("votes", F.round(col("most") * vote_share, 6)).drop("most")


def choose_readings(
    corpus: DataFrame, key: str, text: Column, votes: DataFrame, readings: Readings
) -> DataFrame:
    """Return `key`, `token_no`, `ch`, `main_reading` and the top-scoring `reading` for each ambiguous character.

    Also includes the reading's total `votes`, and its maximum `n_searches` and `n_checks` across contexts.
    """
    characters = evaluate_once(
        _explode_tokens_with_context(corpus, text, key),
        "sounds",
        get_token_readings(col("token"), readings),
    )
    ambiguous = characters.filter(size("sounds") > 1)
    # Group size is bounded by the dictionary: each group holds the combinations of two characters' readings.
    votes_by_context = materialize(
        votes.groupBy("token", "context").agg(
            collect_list(struct("reading", *_EVIDENCE_COLUMNS))
        )
    )
    for context_type, context in _build_context_keys(
        col("previous"), col("next")
    ).items():
        lookup_df = votes_by_context.toDF("token", "context", context_type)
        with_context = ambiguous.withColumn("context", context)
        ambiguous = lookup_join(
            with_context, lookup_df, ["token", "context"], "left", spread_by=key
        )
    return evaluate_once(
        ambiguous, "best", array_max(transform("sounds", _score_reading))
    ).select(
        key,
        "token_no",
        col("token").alias("ch"),
        get("sounds", 0).alias("main_reading"),
        "best.reading",
        *[f"best.{name}" for name in _EVIDENCE_COLUMNS],
    )


def _build_context_keys(
    previous_token: Column, next_token: Column
) -> dict[str, Column]:
    """Build a string key per context type. The character's placeholder is `|`, which never occurs in a token."""
    placeholder = lit("|")
    return {
        "after": concat(previous_token, placeholder),
        "before": concat(placeholder, next_token),
        "between": concat(previous_token, placeholder, next_token),
    }


def _score_reading(reading: Column, index: Column) -> Column:
    """Sum the `votes` for a `reading` across contexts, returning a struct that sorts highest for the best reading."""
    context_votes = concat(
        *[coalesce(context_type, array()) for context_type in _ANNOTATION_WEIGHTS]
    )
    matching_votes = F.filter(context_votes, lambda vote: vote["reading"] == reading)
    total_votes = F.round(
        aggregate(matching_votes, lit(0.0), lambda acc, vote: acc + vote["votes"]), 6
    )
    prior_votes = when(index == 0, _MAIN_READING_VOTES).otherwise(0)
    counts = [
        zeroifnull(array_max(matching_votes[name])).alias(name)
        for name in ("n_searches", "n_checks")
    ]
    return struct(
        total_votes + prior_votes,
        -index,
        reading.alias("reading"),
        total_votes.alias("votes"),
        *counts,
    )


def _explode_tokens_with_context(
    df: DataFrame, text: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode text into one row per `token`, with its 1-based `token_no` and the `previous` and `next` tokens."""
    tokenized = evaluate_once(df, "tokens", tokens(text))
    exploded = tokenized.select(
        *passthrough_cols, "tokens", posexplode("tokens").alias("index", "token")
    )
    index = col("index")
    context_cols = [
        get("tokens", index - 1).alias("previous"),
        get("tokens", index + 1).alias("next"),
    ]
    return exploded.select(
        *passthrough_cols, (index + 1).alias("token_no"), "token", *context_cols
    )
