"""Mix sources to target weights by weighted sampling (Efraimidis and Spirakis 2006). Built-in functions only.

Each source gets a word budget, which is first filled with as many full epochs as fit. The remainder
goes to the documents with the smallest sampling keys. A key is an exponential random variate divided
by the document's quality weight, so higher-quality documents are more likely to get an extra copy.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    octet_length,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from indexloom.llm.rows import row_key, select_rows_by_key
from indexloom.llm.text import SYMBOL_PATTERN, count_ascii, text_or_empty, extract_words
from indexloom.operators.ordering import SortOrder, Slices, preceding_frame, number_rows
from indexloom.operators.skew import lookup_join, ensure_parallelism
from indexloom.sources.tables import create_small_dataframe
from indexloom.storage.scratch import materialize, materialize_with_metric

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix. Deterministic for the same rows and seed.

    `weights` is either a mapping by source, where missing sources get weight 0, or a sequence cycled over
    the sources in code point order. The budget, `budget_share` times the total word count, is split by
    weight. Each target is capped at `max_epochs` times its source's size; the excess is redistributed by
    weight among the other sources. `quality` is a document's sampling weight within its source; the
    default penalizes repetition and symbols.

    Returns `doc_id`, `source`, `size` (in words), `source_size`, `target` (per source), `copies`, `taken`
    (size times copies) and `row_key`. A source's sampled word count is within half a document of its target.

    A null text has size 0, and a source with no words gets no budget. A null source is a regular source
    that sorts last. Documents with null or non-positive quality are sampled last. Duplicate rows and rows
    with null ids are treated like any others. Empty input returns no rows.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
        or budget_share < 0
    ):
        raise ValueError("give at least one weight, and no negative weight or budget")
    doc_sizes = materialize(_compute_sizes_and_sampling_keys(docs, quality, seed))
    targets = _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
    cumulative = _add_exclusive_prefix_sums(
        doc_sizes, "scope", ["draw", "row_key"], words_ahead=col("size")
    )
    joined = lookup_join(cumulative, targets, "scope", "inner", spread_by="row_key")
    size = col("size")
    source_size = col("source_size")
    target = col("target")
    epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    is_sampled = col("words_ahead") + size / 2 < target - epochs * source_size
    copies = epochs + is_sampled.cast("long")
    counts = [
        size,
        source_size,
        target,
        copies.alias("copies"),
        (copies * size).alias("taken"),
    ]
    return joined.select("row_key.doc_id", "scope.source", *counts, "row_key")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document, with all its columns, as many times as the plan from `plan_mix` specifies."""
    return select_rows_by_key(docs, row_key("text", "source"), plan)


def _compute_sizes_and_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Return `row_key`, `size`, the sampling key `draw`, and `scope` (the source in a struct, for null-safe joins)."""
    extra = [] if quality is None else [quality.cast("double").alias("quality")]
    columns = [
        row_key("text", "source"),
        struct("source").alias("scope"),
        text_or_empty().alias("text"),
        *extra,
    ]
    tokenized = (
        ensure_parallelism(docs, "doc_id")
        .select(columns)
        .withColumn("words", extract_words(col("text")))
    )
    weight = (
        _lexical_quality(col("text"), col("words"))
        if quality is None
        else nanvl("quality", lit(0.0))
    )
    uniform = (shiftrightunsigned(xxhash64("row_key", lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    sampling_key = -log(uniform) / greatest(weight, lit(_MIN_QUALITY))
    return tokenized.select(
        "row_key",
        "scope",
        F.size("words").cast("long").alias("size"),
        sampling_key.alias("draw"),
    )


def _lexical_quality(text: Column, words: Column) -> Column:
    """Score text from 0 to 1 by lexical diversity, penalizing symbols. Log scaling limits the effect of length."""
    diversity = try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words)))
    return F.pow(
        diversity
        * (1 - try_divide(count_ascii(text, SYMBOL_PATTERN), octet_length(text))),
        2,
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return `scope`, `source_size` and `target`. Stays distributed because the number of sources is unbounded.

    All uncapped sources get the same number of words per unit of weight. Sources reach their caps in
    order of cap-to-weight ratio. Assuming the first k are capped gives a lower bound on that rate, and
    the maximum of these bounds is the actual rate.
    """
    by_source = doc_sizes.groupBy("scope").agg(F.sum("size").alias("source_size"))
    sources, total_size = materialize_with_metric(by_source, F.sum("source_size"))
    cap = max_epochs * col("source_size")
    weight = col("weight")
    weighted = _add_source_weights(sources, weights)
    eligible = weighted.filter(weight > 0).withColumns(
        {"corpus": lit(0), "full_at": cap / weight}
    )
    total_weight = eligible.agg(F.sum(weight)).first()[0] or 0.0
    sums = _add_exclusive_prefix_sums(
        eligible, "corpus", ["full_at", "scope"], capped_words=cap, capped_weight=weight
    )
    remaining_words = budget_share * (total_size or 0) - col("capped_words")
    remaining_weight = greatest(total_weight - col("capped_weight"), weight)
    rate = sums.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return materialize(
        weighted.select(
            "scope", "source_size", least(cap, rate * weight).alias("target")
        )
    )


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, Mapping):
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        numbered = number_rows(sources, [asc_nulls_last("scope.source")], "place")
        return numbered.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        )
    rows = [
        {"scope": {"source": source}, "weight": float(weight)}
        for source, weight in weights.items()
    ]
    lookup = create_small_dataframe(
        sources.sparkSession, rows, "scope struct<source string>, weight double"
    )
    return sources.join(broadcast(lookup), "scope", "left").fillna(0.0, "weight")


def _add_exclusive_prefix_sums(
    df: DataFrame, key: str, order: SortOrder, **values: Column
) -> DataFrame:
    """Add the sum of each of `values` over the preceding rows with the same key. A key may span many tasks."""
    slices = Slices.of(df, key, order)
    slice_totals = slices.summarize(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offsets = {
        f"carried_{name}": F.sum(name).over(preceding_frame(slices.across))
        for name in values
    }
    prefix_sums = [
        (
            zeroifnull(f"carried_{name}")
            + zeroifnull(F.sum(value).over(preceding_frame(slices.window)))
        ).alias(name)
        for name, value in values.items()
    ]
    return slices.carry(slice_totals, **offsets).rows.select(*df.columns, *prefix_sums)
