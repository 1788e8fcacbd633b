"""Quality rules with thresholds that adapt to each language and source. Built-in functions only.

German words are longer than English ones, and a forum has more symbols than an encyclopedia, so a single
fixed threshold does not work. Each document is instead compared with its own group: mergeable quantile
sketches estimate the quartiles of each signal per language and source, and outliers are dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    count_if,
    get,
    greatest,
    grouping_id,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from indexloom.llm.text import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    count_ascii,
    eval_once,
    text_or_empty,
    extract_words,
)
from indexloom.operators.skew import lookup_join, ensure_parallelism
from indexloom.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# A KLL sketch is exact up to this many values; beyond that, its rank error is about 0.3%.
_SKETCH_SIZE = 1000
# Pre-merge the per-task sketches into this many partial aggregates, so no task receives all sketches of a hot key.
_MERGE_PARTITIONS = 64
_CELL, _LANGUAGE, _CORPUS = 0, 1, 3


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two counts from `compute_text_stats`.

    `least_spread` is a lower bound on the interquartile range (IQR). Without it, a group in which most
    documents have no symbols would drop every document that has one.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.01),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.06),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.09),
)


def evaluate_quality_rules(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    *,
    tolerance: float = 3.0,
    min_group_size: int = 50
) -> DataFrame:
    """Return the columns of `compute_text_stats` plus the rule results for each document.

    - `base_failed`: the document has fewer than 20 words, or over 30% of them are in repeated 8-grams;
    - `outliers`: the signals outside the limits from `compute_adaptive_thresholds` for its language and source;
    - `kept`: the document passes the base rules and has no outliers. Limits are inclusive.

    A null, empty or blank text has no words and fails. A null language or source forms a regular group.
    Duplicate rows and rows with null ids are counted and evaluated. Empty input returns no rows.
    """
    stats = materialize(compute_text_stats(docs))
    limits = compute_adaptive_thresholds(
        stats, signals, tolerance=tolerance, min_group_size=min_group_size
    )
    join_key = struct("lang", "source").alias("group")
    lookup = materialize(limits.select(join_key, "limits"))
    joined = lookup_join(
        stats.select("*", join_key), lookup, "group", "left", spread_by="*"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    outliers = [
        when(~signal.value.between(limit["low"], limit["high"]), signal.name)
        for signal, limit in (
            (signal, F.col("limits")[signal.name]) for signal in signals
        )
    ]
    evaluated = joined.withColumns(
        {"base_failed": base_failed, "outliers": array_compact(array(*outliers))}
    )
    passes_rules = ~F.col("base_failed") & (size("outliers") == 0)
    return evaluated.select(
        *stats.columns, "base_failed", "outliers", passes_rules.alias("kept")
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and the following counts over each full text.

    - `n_words`: words;
    - `word_chars`: code points in those words;
    - `n_symbols`: characters in `#*$%&|<>`;
    - `n_capitals`: characters from A to Z;
    - `n_lines`: lines containing a word;
    - `n_dup_lines`: those lines that duplicate an earlier one;
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text.
    """
    texts = ensure_parallelism(
        docs.select("doc_id", "lang", "source", text_or_empty().alias("text")), "doc_id"
    )
    text = F.col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_ascii(text, SYMBOL_PATTERN),
        "n_capitals": count_ascii(text, "[A-Z]"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    tokenized = texts.withColumns({"words": extract_words(text), "lines": lines})
    return tokenized.select(
        "doc_id",
        "lang",
        "source",
        *[col.cast("long").alias(name) for name, col in counts.items()]
    )


def compute_adaptive_thresholds(
    stats: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    *,
    tolerance: float = 3.0,
    min_group_size: int = 50
) -> DataFrame:
    """Return `lang`, `source` and `limits`: each signal's `low` and `high`, `tolerance` IQRs beyond the quartiles.

    The sketches cover all documents with at least one word. A group with fewer than `min_group_size` such
    documents falls back to its language's limits, or to the corpus limits if the language is also too small.
    The sketches are randomized, so the limits of a large group may vary slightly between runs.
    """
    key_sets = [["part", "lang", "source"], ["part", "lang"], ["part"]]
    grouped = stats.withColumn(
        "part", spark_partition_id() % _MERGE_PARTITIONS
    ).groupingSets(key_sets, *key_sets[0])
    sketches = [
        kll_sketch_agg_double(signal.value, _SKETCH_SIZE).alias(signal.name)
        for signal in signals
    ]
    partial_aggs = grouped.agg(
        grouping_id().alias("level"),
        count_if(F.col("n_words") > 0).alias("n"),
        *sketches
    )

    def compute_iqr_bounds(signal: QualitySignal) -> Column:
        merged = kll_merge_agg_double(signal.name, _SKETCH_SIZE)
        q1, q3 = (
            kll_sketch_get_quantile_double(merged, lit(rank)) for rank in (0.25, 0.75)
        )
        margin = tolerance * greatest(q3 - q1, lit(signal.least_spread))
        low = q1 - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    has_enough_docs = F.sum("n") >= when(F.col("level") == _CORPUS, 1).otherwise(
        max(1, min_group_size)
    )
    limits = when(has_enough_docs, struct(*map(compute_iqr_bounds, signals))).alias(
        "limits"
    )
    by_level = materialize(partial_aggs.groupBy("lang", "source", "level").agg(limits))
    groups = by_level.filter(F.col("level") == _CELL).drop("level")
    # Wrap the language in a struct to make the join null-safe.
    for level, key in (
        (_LANGUAGE, struct("lang")),
        (_CORPUS, struct(nullif("lang", "lang").alias("lang"))),
    ):
        fallback = by_level.filter(F.col("level") == level).select(
            key.alias("scope"), F.col("limits").alias("wider")
        )
        joined = lookup_join(
            groups.withColumn("scope", key),
            materialize(fallback),
            "scope",
            "left",
            spread_by="source",
        )
        groups = joined.select(
            "lang", "source", coalesce("limits", "wider").alias("limits")
        )
    return groups


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check skips the many texts with no repeats. In the remaining texts, n-grams are compared exactly.
    """
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    def build_ngram(start: Column) -> Column:
        joined = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(joined.alias("words"), start.alias("start"))

    def find_dup_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, index - 1)["words"], get(ngrams, index + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered(dup_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(dup_starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(dup_starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    hashes = eval_once(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            eval_once(
                eval_once(sort_array(transform(starts, build_ngram)), find_dup_starts),
                count_covered,
            )
        )
    )
