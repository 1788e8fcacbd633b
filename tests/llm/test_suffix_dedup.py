import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest

from indexloom.llm.induced_sort import build_suffix_array
from indexloom.llm.spill import RankQueue, SpillSpace
from indexloom.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import sort_rows, physical_plan
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    make_edge_case_docs,
    make_overlapping_docs,
    prose,
)


def collect_deduplicated(spark, docs, length, **options):
    rows = remove_repeated_bytes(documents(spark, docs), length, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("capacity", [7, 130, 1 << 20])
def test_suffix_and_lcp_arrays_match_brute_force(tmp_path, capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        length, n_symbols, max_lcp = (
            rng.choice(choices)
            for choices in ([0, 1, 5, 150], [1, 2, 8, 300], [1, 3, 200])
        )
        text = []
        while len(text) < length:
            text += [
                rng.randint(1, n_symbols) for _ in range(rng.randint(1, 4))
            ] * rng.choice([1, 1, 2, 9])
        text.append(0)
        suffix_array, lcp = build_suffix_array(
            np.array(text, np.uint16), max_lcp, SpillSpace(str(tmp_path), capacity)
        )
        suffixes = sorted(text[start:] for start in range(len(text)))
        assert [text[start:] for start in suffix_array] == suffixes
        assert lcp.tolist() == [
            min(max_lcp, len(commonprefix(pair)))
            for pair in zip([[], *suffixes], suffixes)
        ]


def test_shard_exceeding_memory_limit_spills_to_disk(tmp_path):
    text = np.append(np.frombuffer(prose(0, 50_000).encode(), np.uint8), np.uint8(0))
    in_memory = build_suffix_array(text, 200, SpillSpace(None, 1 << 20))
    tracemalloc.start()
    on_disk = build_suffix_array(text, 200, SpillSpace(str(tmp_path), 1 << 15))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(map(np.array_equal, on_disk, in_memory))
    assert peak_bytes < 2 * in_memory[0].nbytes
    assert not list(tmp_path.iterdir())


def test_queue_returns_spilled_values_in_order(tmp_path):
    queue = RankQueue(1000, SpillSpace(str(tmp_path), 128))
    ranks = np.random.default_rng(0).permutation(1000)
    for batch in np.split(ranks, 20):
        queue.push(batch, -batch)
    assert np.concatenate([values for _, values in queue.drain()]).tolist() == list(
        range(0, -1000, -1)
    )


def test_edge_cases(spark):
    assert collect_deduplicated(spark, make_edge_case_docs(), 200) == sort_rows(
        plain.without_repeated_bytes(make_edge_case_docs(), 200)
    )


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (8, {}),
        (30, {"copies_per_shard": 2}),
        (61, {"memory_symbols": 1024, "block_bytes": 900}),
    ],
)
def test_overlapping_passages(spark, length, options):
    docs = make_overlapping_docs(length, 200)
    assert collect_deduplicated(spark, docs, length, **options) == sort_rows(
        plain.without_repeated_bytes(docs, length)
    )


def test_length_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    docs = list(
        enumerate(
            [
                "<0123456789>",
                "(0123456789)",
                "[abcdefghi]",
                "{abcdefghi}",
                "xxxxx",
                "xxxxx",
            ]
        )
    )
    assert [
        remaining_bytes for *_, remaining_bytes in collect_deduplicated(spark, docs, 10)
    ] == [b"<>", b"()", *(text.encode() for _, text in docs[2:])]


def test_all_passes_reuse_single_text_shuffle(spark, sample_dir):
    deduped_df = remove_repeated_bytes(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduped_df.collect()
    plan = physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "ENSURE_REQUIREMENTS" not in plan


def test_empty_table(spark):
    assert collect_deduplicated(spark, [], 200) == []
