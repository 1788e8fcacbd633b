"""Byte-level BPE encoding and decoding for document DataFrames. Neither operation shuffles large inputs."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from indexloom.llm.arrays import to_binary_array, split_batches, split_by_weight
from indexloom.llm.bpe import Vocabulary
from indexloom.llm.text import text_or_empty
from indexloom.operators.skew import ensure_parallelism

_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 19
_OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
    "round_trips": "boolean",
}


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, outputs: Sequence[str] = ("token_ids",)
) -> DataFrame:
    """Encode each text in full, without special tokens. Returns `doc_id`, `n_tokens` and the requested `outputs`:

    - `token_ids`: the token IDs as an array;
    - `packed_ids`: the token IDs as little-endian unsigned 32-bit integers, ready for training;
    - `decoded`: the bytes decoded from the token IDs;
    - `round_trips`: whether the decoded bytes match the original text.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, including duplicates and rows with null IDs. Empty input returns no rows.
    """
    schema = ", ".join(
        [
            "doc_id bigint, n_tokens bigint",
            *(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
            token_ids = vocabulary.encode(
                [text.decode(errors="replace") for text in batch["text"].to_pylist()]
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pc.list_value_length(token_ids).cast(pa.int64()),
                "token_ids": token_ids,
                "packed_ids": to_binary_array(
                    token_ids.values.to_numpy().astype("<u4"),
                    token_ids.offsets.to_numpy(),
                ),
            }
            if not columns.keys() >= set(outputs):
                decoded = vocabulary.decode(token_ids)
                columns |= {
                    "decoded": decoded,
                    "round_trips": pc.equal(decoded, batch["text"]),
                }
            yield pa.record_batch(columns).select(["doc_id", "n_tokens", *outputs])

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return ensure_parallelism(texts, "doc_id").mapInArrow(encode, schema)


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of each row's `token_ids`. Nulls are skipped; unknown IDs raise."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in (batch.columns for batch in batches):
            n_tokens = pc.list_value_length(token_ids).fill_null(0).to_numpy()
            for start, end in split_by_weight(n_tokens, _IDS_PER_BATCH):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "decoded": vocabulary.decode(token_ids[start:end]),
                    }
                )

    doc_tokens = encoded_docs.select(
        col("doc_id").cast("long"), array_compact("token_ids")
    )
    return doc_tokens.mapInArrow(decode, "doc_id bigint, decoded binary")
