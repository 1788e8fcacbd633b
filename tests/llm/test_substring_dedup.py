import numpy as np
import pytest

from indexloom.llm.substring_dedup import estimate_counts, remove_repeated_windows
from tests.helpers import sort_rows, collect_sorted
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_docs, make_overlapping_docs


@pytest.mark.parametrize(("width", "most_wrong"), [(50, 1.0), (80_000, 0.01)])
def test_sketch_never_underestimates(width, most_wrong):
    keys = np.random.default_rng(0).integers(100_000, size=20_000).astype(np.uint32)
    errors = estimate_counts(keys, width) - np.bincount(keys)[keys]
    assert errors.min() >= 0
    assert (errors > 0).mean() <= most_wrong


def test_edge_cases(spark):
    expected = plain.without_repeated_windows(make_edge_case_docs(), 20)
    assert collect_sorted(
        remove_repeated_windows(documents(spark, make_edge_case_docs()))
    ) == sort_rows(expected)


@pytest.mark.parametrize(("window", "copies"), [(1, 128), (5, 3), (20, 128)])
def test_overlapping_passages(spark, window, copies):
    docs = make_overlapping_docs(window, 300)
    deduped_df = remove_repeated_windows(
        documents(spark, docs), window, block_bytes=1500, copies_per_group=copies
    )
    assert collect_sorted(deduped_df) == sort_rows(
        plain.without_repeated_windows(docs, window)
    )


def test_duplicate_windows_are_detected_in_original_text(spark):
    docs = [(1, "a b c"), (2, "x a b c y"), (3, "b c y z"), (4, "x y"), (5, "o o o o")]
    deduped_df = remove_repeated_windows(documents(spark, docs), 3)
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, "x y"),
        (3, "z"),
        (4, "x y"),
        (5, "o"),
    ]


def test_empty_table(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
