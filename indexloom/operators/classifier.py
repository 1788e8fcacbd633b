"""A naive Bayes text classifier. The model is a DataFrame, so there is no limit on labels or vocabulary size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    struct,
    when,
)

from indexloom.operators.skew import lookup_join
from indexloom.sizing import estimated_bytes, shuffle_partitions
from indexloom.storage.scratch import materialize

# Jelinek-Mercer smoothing: the weight of corpus-wide term frequencies when interpolated with a label's own.
_BACKGROUND_SHARE = 0.7
# Pseudo-count added to each label's term total, so labels with few documents do not get inflated weights.
_DAMPING_TERMS = 200
# Fixed-point resolution for weights. Integer sums are exact, so identical texts get identical labels.
_WEIGHT_UNIT = 1e-6
# Sentinel term for counting the examples per label. Tokens are never empty, so it cannot collide with one.
_ALL_DOCUMENTS_KEY = ""
# Target compressed input size per task, allowing for each term to join with every label.
_BYTES_PER_TASK = 64 << 10


@dataclass(frozen=True)
class TextClassifier:
    """`weights` holds `term`, `label`, `weight` and the label's `prior` per observed pair; others have zero weight."""

    weights: DataFrame
    commonest_label: str | None

    @classmethod
    def train(
        cls, examples: DataFrame, tokens: Column, label: Column
    ) -> "TextClassifier":
        """Train on `examples` using the array column `tokens`. Each token is counted once per example."""
        term = explode(array_append(array_distinct(tokens), _ALL_DOCUMENTS_KEY))
        occurrences = examples.select(term.alias("term"), label.alias("label"))
        counts = materialize(
            occurrences.groupBy("term", "label").agg(count("*").alias("n"))
        )
        is_doc_count = col("term") == _ALL_DOCUMENTS_KEY
        n_docs = F.sum(when(is_doc_count, col("n")))
        label_counts = counts.groupBy("label").agg(
            n_docs.alias("n_docs"), F.sum("n").alias("n_label")
        )
        term_counts = (
            counts.filter(~is_doc_count).groupBy("term").agg(F.sum("n").alias("n_term"))
        )
        n_total, majority_label = label_counts.agg(
            F.sum("n_label"), F.min(struct(-col("n_docs"), "label"))["label"]
        ).first()

        pairs = lookup_join(counts, label_counts, "label", "inner", spread_by="term")
        pairs = lookup_join(pairs, term_counts, "term", "inner", spread_by="label")
        lift = (col("n") / (col("n_label") + _DAMPING_TERMS)) / (
            col("n_term") / lit(n_total)
        )
        weight = _to_fixed_point(
            log1p(lift * (1 - _BACKGROUND_SHARE) / _BACKGROUND_SHARE)
        )
        prior = _to_fixed_point(log("n_docs"))
        return cls(
            materialize(
                pairs.select(
                    "term", "label", weight.alias("weight"), prior.alias("prior")
                )
            ),
            majority_label,
        )

    def predict(self, documents: DataFrame, tokens: Column) -> DataFrame:
        """Add `predicted`: the most likely label sharing a term with the document, defaulting to the most frequent."""
        # With a broadcast model this is the only shuffle, which avoids shuffling a row per document and label.
        # Set the partition count explicitly, because AQE would size partitions without accounting for join fan-out.
        n_partitions = min(
            shuffle_partitions(documents),
            estimated_bytes(documents) // _BYTES_PER_TASK + 1,
        )
        partitioned_docs = documents.repartition(n_partitions, "doc_id")
        terms = partitioned_docs.select(
            "doc_id", explode(array_distinct(tokens)).alias("term")
        )
        predictions = (
            lookup_join(terms, self.weights, "term", "inner", spread_by="doc_id")
            .groupBy("doc_id", "label")
            .agg((F.sum("weight") + F.max("prior")).alias("score"))
            .groupBy("doc_id")
            .agg(F.max(struct("score", "label"))["label"].alias("predicted"))
        )
        predicted = coalesce("predicted", lit(self.commonest_label))
        return documents.join(predictions, "doc_id", "left").withColumn(
            "predicted", predicted
        )


def _to_fixed_point(weight: Column) -> Column:
    return F.round(weight / _WEIGHT_UNIT).cast("long")
