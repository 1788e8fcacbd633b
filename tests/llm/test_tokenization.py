import os
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest

from indexloom.llm.bpe import Vocabulary
from indexloom.llm.queries import load_standard_vocabulary
from indexloom.llm.tokenization import decode_documents, encode_documents
from tests.helpers import sort_rows, collect_sorted
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_docs, prose


def assert_encodes_like_tiktoken(texts, file_name="byte_bpe_50k.tiktoken"):
    vocabulary = Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / file_name)
    ids = vocabulary.encode(texts)
    for text, actual in zip(texts, ids.to_pylist(), strict=True):
        assert actual == plain.tokenizer(file_name).encode_ordinary(text), repr(
            text[:80]
        )
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_random_texts(file_name):
    rng = random.Random(0)
    parts = [
        *"aae th\n\t\r'sl09.=-é中😀\xa0\x1c\x85 \0",
        "'ll",
        "'S",
        "  ",
        "ing",
        "<|endoftext|>",
    ]
    assert_encodes_like_tiktoken(
        ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(2000)],
        file_name,
    )


def test_pieces_of_varying_length_with_tied_merge_ranks():
    lengths = [*range(70), 255, 256, 257, 1023, 1024, 1025, 20_000]
    units = ["a", " ", "=", "ab", "0", prose(0, 9000).replace(" ", "")]
    assert_encodes_like_tiktoken(
        [
            (unit * (length // len(unit) + 1))[:length]
            for length in lengths
            for unit in units
        ]
    )


def test_assigned_unicode_characters_tokenize_like_tiktoken():
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    samples = [f"{character}'s \n\n{character}" for character in assigned_chars]
    assert_encodes_like_tiktoken(
        ["".join(samples[start : start + 64]) for start in range(0, len(samples), 64)]
    )


def test_edge_cases_round_trip(spark):
    vocabulary = load_standard_vocabulary()
    docs = [(doc_id, text or "") for doc_id, text in make_edge_case_docs()]
    encoded_df = encode_documents(
        documents(spark, make_edge_case_docs()),
        vocabulary,
        ["token_ids", "round_trips"],
    )
    expected = [
        (doc_id, plain.tokenizer().encode_ordinary(text)) for doc_id, text in docs
    ]
    assert collect_sorted(encoded_df) == sort_rows(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    )
    assert collect_sorted(decode_documents(encoded_df, vocabulary)) == sort_rows(
        (doc_id, text.encode()) for doc_id, text in docs
    )


@pytest.mark.parametrize("unknown", [-1, 50256])
def test_rejects_unknown_token_ids(unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        load_standard_vocabulary().decode(pa.array([[5, unknown]]))


def test_empty_table(spark):
    encoded_df = encode_documents(documents(spark, []), load_standard_vocabulary())
    assert decode_documents(encoded_df, load_standard_vocabulary()).collect() == []
