"""Convert raw documents to token ids: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory of the input tables.
Every stage except the last preserves the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from indexloom.llm.exact_dedup import drop_exact_duplicates
from indexloom.llm.mixing import apply_mix
from indexloom.llm.quality_classifier import drop_low_quality
from indexloom.llm.queries import (
    train_quality_network,
    read_documents,
    plan_standard_mix,
    load_standard_vocabulary,
)
from indexloom.llm.simhash import drop_near_duplicates
from indexloom.llm.tokenization import encode_documents
from indexloom.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, train_quality_network(docs, sf_dir))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    return apply_mix(docs, plan_standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `round_trips` (whether the ids decode to the text) for each row."""
    return encode_documents(
        docs, load_standard_vocabulary(), ["token_ids", "round_trips"]
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_first_copies),
    ("simhash_near_dedup", keep_first_near_copies),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
