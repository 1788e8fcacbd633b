from dataclasses import astuple

import numpy as np
import pytest

from indexloom.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from indexloom.llm.quality_classifier import (
    drop_low_quality,
    train_quality_classifier,
    score_documents,
)
from tests.helpers import sort_rows, collect_sorted, table
from tests.llm.corpora import documents, make_edge_case_docs, prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed, n_words):
    """Generate synthetic low-quality text by inserting symbols between words."""
    return prose(seed, n_words).replace(" ", ["$$ ", " | "][seed % 2])


@pytest.fixture(scope="module")
def network(spark):
    docs = [
        (doc_id, (junk if doc_id % 3 == 0 else prose)(doc_id, 60))
        for doc_id in range(100, 220)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in docs]
    invalid_labels = [(None, 1), (1, None), (2, 7), (999, 0), (102, 1), (100, 1)]
    return train_quality_classifier(
        documents(spark, docs + make_edge_case_docs()),
        table(spark, LABELS_SCHEMA, labels + invalid_labels),
        n_steps=80,
    )


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 255])
def test_chunks_cover_every_byte(length):
    chunks, counts = chunk_texts([b"\xff" * 300, bytes(range(length))])
    assert set(chunks[counts[0] :].ravel()) - {256} == set(range(length))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weight.shape for weight in astuple(ByteNetwork.untrained(rng))]
    weights = [rng.normal(0, 0.2, shape) for shape in shapes]
    targets = np.array([0.0, 1.0, 1.0])
    texts = [rng.bytes(200) for _ in targets]

    def compute_loss(weight_index, delta):
        perturbed = [
            weight + delta if i == weight_index else weight
            for i, weight in enumerate(weights)
        ]
        scores = ByteNetwork(*perturbed).score(texts)
        return -np.mean(np.log(np.where(targets == 1, scores, 1 - scores)))

    gradients = ByteNetwork(*weights).gradients(
        chunk_texts(texts)[0].reshape(3, 2, -1), targets
    )
    for i, gradient in enumerate(astuple(gradients)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (compute_loss(i, delta) - compute_loss(i, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_unseen_texts(network):
    assert network.score([prose(seed, 80).encode() for seed in range(50)]).min() > 0.7
    assert network.score([junk(seed, 80).encode() for seed in range(50)]).max() < 0.3


def test_end_of_long_text_affects_score(network):
    prefix = prose(0, 20_000)
    clean_score, noisy_score = network.score(
        [prefix.encode(), f"{prefix} {junk(1, 40_000)}".encode()]
    )
    assert clean_score > 0.7 > noisy_score


def test_edge_cases(spark, network):
    docs_df = documents(spark, make_edge_case_docs())
    expected = [
        (doc_id, network.score([(text or "").encode()])[0])
        for doc_id, text in make_edge_case_docs()
    ]
    actual = score_documents(docs_df, network).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row.score for row in actual] == pytest.approx(
        [score for _, score in expected], abs=1e-4
    )
    filtered_df = drop_low_quality(docs_df, network)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, score in expected if score >= 0.7
    )


def test_empty_tables(spark):
    untrained = train_quality_classifier(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert untrained.score([b"", b"any text"]).tolist() == [0.5, 0.5]
    assert score_documents(documents(spark, []), untrained).collect() == []
