import random

import numpy as np
import pytest

from indexloom.llm.gray_index import GrayIndex, gray_rank
from indexloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_similarity_edges,
)
from tests.helpers import sort_rows, collect_sorted, table
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_docs, prose


def make_clustered_fingerprints(seed, count):
    """Generate random fingerprints, plus chains and dense clusters at Hamming distances around typical thresholds."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)]) ^ flip_mask
        )
    return sorted(set(fingerprints))


def group_by_label(members, labels):
    return {
        frozenset(
            member
            for member, member_label in zip(members, labels, strict=True)
            if member_label == label
        )
        for label in labels
    }


def test_gray_rank_inverts_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> np.uint64(1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("max_distance", [0, 2, 4, 6])
def test_index_components_match_brute_force(max_distance):
    index = GrayIndex(
        np.array(values := make_clustered_fingerprints(max_distance, 900), np.uint64),
        np.array([len(values)]),
    )
    fingerprints = index.fingerprints.tolist()
    labels = index.connect(np.array([0]), np.array([0]), max_distance)
    assert labels.tolist() == [
        fingerprints[root]
        for root in plain.find_connected_components(fingerprints, max_distance)
    ]


def test_edges_preserve_connectivity_across_hot_shard_pages(spark, as_if_large):
    fingerprints = make_clustered_fingerprints(1, 700)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = build_similarity_edges(
        table(spark, "fingerprint bigint", zip(signed)), 4, page_size=12
    ).collect()
    labels = {value: value for value in signed}
    for a, b in set(edges):
        old_label, new_label = labels[a], labels[b]
        if old_label != new_label:
            labels = {
                value: new_label if label == old_label else label
                for value, label in labels.items()
            }
    assert group_by_label(fingerprints, list(labels.values())) == group_by_label(
        fingerprints, plain.find_connected_components(fingerprints, 4)
    )


def test_edge_cases(spark):
    rows = find_near_duplicates(documents(spark, make_edge_case_docs())).collect()
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ]
    assert sort_rows(actual) == sort_rows(plain.near_copies(make_edge_case_docs()))


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = prose(0, 3000)
    docs_df = documents(
        spark,
        [
            (9, text),
            (7, f"{text} more"),
            (7, f"{text} more"),
            (8, "other"),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id") == [(7,), (8,)]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
