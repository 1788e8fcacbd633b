"""Train a text quality classifier on labelled documents and score the full text of each document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from indexloom.llm.arrays import split_by_weight
from indexloom.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from indexloom.llm.text import text_or_empty
from indexloom.operators.ordering import top_per_group
from indexloom.operators.skew import ensure_parallelism
from indexloom.storage.scratch import materialize

MIN_SCORE = 0.7
_BYTES_PER_BATCH = 1 << 20


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    chunks_per_example: int = 12,
    n_steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`. Text is the only feature.

    The training sample is limited to `max_examples` documents, selected by a hash of their id, and
    `chunks_per_example` evenly spaced chunks per document. That is at most 13 MB by default.

    Other label values, null ids and labels with no matching document are ignored. Conflicting labels resolve
    to the minimum, and documents are deduplicated by id. With no examples, the network scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    selected = materialize(
        matched_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
            max_examples
        )
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text")).join(
        broadcast(selected), "doc_id"
    )

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                _sample_chunks_evenly(text.as_py(), chunks_per_example)
                for text in batch["text"]
            ]
            yield batch.set_column(1, "text", pa.array(chunks, pa.binary()))

    examples = top_per_group(
        texts.mapInArrow(sample_chunks, texts.schema), ["doc_id"], ["text"], 1
    )
    sample = sorted(
        examples.select("doc_id", "text", col("quality").cast("int")).collect()
    )
    chunks = np.frombuffer(
        b"".join(example.text for example in sample), np.uint16
    ).reshape(-1, CHUNK_BYTES)
    chunk_counts = np.array(
        [len(example.text) // (chunks.itemsize * CHUNK_BYTES) for example in sample]
    )
    return ByteNetwork.fit(
        chunks,
        chunk_counts,
        np.array([example.quality for example in sample]),
        n_steps,
        seed,
    )


def quality_score(network: ByteNetwork, text: Column | str = "text") -> Column:
    """Return the probability, from 0 to 1, that the full text is high quality. Null text is scored as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch_ranges = split_by_weight(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
        )
        return pa.array(
            np.concatenate(
                [
                    network.score(texts[start:end].to_pylist())
                    for start, end in batch_ranges
                ]
            )
        )

    # Mark the UDF nondeterministic so Spark cannot push a score filter below the shuffle that distributes the work.
    return score.asNondeterministic()(text_or_empty(text).cast("binary"))


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return `doc_id` and `score` for every row, including duplicates and null ids. Empty input returns no rows."""
    return ensure_parallelism(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id", quality_score(network).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving all columns."""
    return ensure_parallelism(docs, "doc_id").filter(
        quality_score(network) >= min_score
    )


def _sample_chunks_evenly(text: bytes, max_chunks: int) -> bytes:
    chunks, _ = chunk_texts([text])
    return chunks[
        np.linspace(0, len(chunks) - 1, min(max_chunks, len(chunks)))
        .round()
        .astype(int)
    ].tobytes()
