"""Predefined jobs that run one operator over a full table. Each takes a SparkSession and a directory of Parquet tables.

Text and list outputs are reported as SHA-256 digests so that runs are cheap to compare.
"""

import os
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from indexloom.llm.bpe import Vocabulary
from indexloom.llm.byte_network import ByteNetwork
from indexloom.llm.exact_dedup import group_exact_duplicates, normalised_text
from indexloom.llm.mixing import plan_mix
from indexloom.llm.personal_data import PII_DETECTORS, detect_pii
from indexloom.llm.quality_classifier import (
    MIN_SCORE,
    train_quality_classifier,
    score_documents,
)
from indexloom.llm.quality_rules import evaluate_quality_rules
from indexloom.llm.rows import row_key
from indexloom.llm.simhash import find_near_duplicates
from indexloom.llm.substring_dedup import remove_repeated_windows
from indexloom.llm.suffix_dedup import remove_repeated_bytes
from indexloom.llm.tokenization import encode_documents
from indexloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    HOST_BLOCKLIST,
    UrlRule,
    evaluate_url_rules,
)
from indexloom.operators.skew import ensure_parallelism
from indexloom.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SITE_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_quality_network(docs: DataFrame, sf_dir: str) -> ByteNetwork:
    """Train the quality classifier on `docs` and the `labels` table in `sf_dir`, excluding the holdout set."""
    return train_quality_classifier(
        docs,
        docs.sparkSession.read.parquet(table_path(sf_dir, "labels")).filter(
            ~is_held_out()
        ),
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with source weights cycling through 5, 2, 1, a budget of 150% of all words, and at most two epochs."""
    return plan_mix(docs, (5, 2, 1), budget_share=1.5, max_epochs=2)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return _load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a classifier trained on 75% of the labels."""
    docs = read_documents(spark, sf_dir)
    scores = score_documents(docs, train_quality_network(docs, sf_dir))
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using SimHash over 4-word shingles and a maximum Hamming distance of 4."""
    groups = find_near_duplicates(
        read_documents(spark, sf_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after whitespace normalisation."""
    docs = read_documents(spark, sf_dir)
    digests = ensure_parallelism(docs, "doc_id").select(
        row_key("text"), _sha256(normalised_text()).alias("text_sha256")
    )
    return (
        group_exact_duplicates(docs).join(digests.distinct(), "row_key").drop("row_key")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every document against quality rules with thresholds derived from its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality_rules(read_documents(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "outliers"
    )


def token_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    vocabulary = load_standard_vocabulary(tokenizer_dir)
    encoded = encode_documents(
        read_documents(spark, sf_dir), vocabulary, ["packed_ids", "decoded"]
    )
    digests = _sha256("packed_ids").alias("ids_sha256"), _sha256("decoded").alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words `plan_standard_mix` selects from each document."""
    plan = plan_standard_mix(read_documents(spark, sf_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of every 200-byte substring that appears at least twice in the corpus."""
    cleaned = remove_repeated_bytes(read_documents(spark, sf_dir), min_length=200)
    n_removed = col("n_bytes") - octet_length("kept")
    count_cols = n_removed.alias("n_removed"), size("removed").cast("long").alias(
        "n_spans"
    )
    return cleaned.select(
        "doc_id", "n_bytes", *count_cols, _sha256("kept").alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts for the kinds that can be detected without context."""
    unambiguous_kinds = [
        detector.kind for detector in PII_DETECTORS if detector.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in unambiguous_kinds
        ],
        _sha256(format_spans(filter_spans(*unambiguous_kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page according to the site `rule` that matches its raw URL.

    If none matches, fall back to the canonical URL; `pattern` is then the site rule or blocklisted host that blocks it.
    """
    evaluated = evaluate_url_rules(
        spark.read.parquet(table_path(sf_dir, "pages")), SITE_RULES + HOST_BLOCKLIST
    )
    site_verdict = coalesce(
        *[when(col("written_rule") == rule.name, rule.verdict) for rule in SITE_RULES]
    )
    return evaluated.select(
        "page_id",
        "host",
        "path",
        when(site_verdict.isNotNull(), col("written_rule")).alias("rule"),
        coalesce(site_verdict, evaluated["verdict"]).alias("verdict"),
        when(
            site_verdict.isNull() & (evaluated["verdict"] == BLOCK), evaluated["rule"]
        ).alias("pattern"),
    )


def repeated_window_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 20-word window that also occurs earlier in the corpus."""
    cleaned = remove_repeated_windows(read_documents(spark, sf_dir), window=20)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


@lru_cache(maxsize=2)
def _load_vocabulary(path: Path) -> Vocabulary:
    return Vocabulary.load(path)


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
