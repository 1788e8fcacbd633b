from indexloom.llm.blocks import Blocks
from indexloom.llm.substring_dedup import remove_repeated_windows
from indexloom.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import sort_rows, collect_sorted
from tests.llm import plain
from tests.llm.corpora import documents, make_overlapping_docs, prose

BASE_DOCS = [*make_overlapping_docs(0, 30), (900, prose(1000, 7))]
SKEWED_DOCS = BASE_DOCS + 4500 * [(500, prose(1000, 9))] + 300 * [(None, None)]


def test_duplicates_exceeding_block_size_collapse_to_two_rows(spark, either_plan):
    blocks = Blocks.of(documents(spark, SKEWED_DOCS), 5000)
    collapsed = [(500, 1), (500, 4499), (None, 1), (None, 299)]
    assert collect_sorted(blocks.rows, "doc_id", "n_rows") == sort_rows(
        collapsed + [(doc_id, 1) for doc_id, _ in BASE_DOCS]
    )


def test_window_dedup_keeps_words_only_in_first_collapsed_row(spark):
    deduped_df = remove_repeated_windows(
        documents(spark, SKEWED_DOCS), 5, block_bytes=5000
    )
    assert collect_sorted(deduped_df) == sort_rows(
        plain.without_repeated_windows(SKEWED_DOCS, 5)
    )


def test_byte_dedup_removes_bytes_from_all_collapsed_rows(spark):
    rows = remove_repeated_bytes(
        documents(spark, SKEWED_DOCS), 20, block_bytes=5000
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(plain.without_repeated_bytes(SKEWED_DOCS, 20))
