import random

from indexloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import sort_rows, collect_sorted, settings
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_docs


def test_edge_cases(spark):
    docs = make_edge_case_docs()
    assert collect_sorted(
        find_exact_duplicates(documents(spark, docs), block_bytes=30_000)
    ) == sort_rows(plain.exact_copies(docs))


def test_frequent_blocks_get_same_id_across_slices_and_batches(spark, as_if_large):
    rng = random.Random(0)
    docs = [
        (doc_id, "".join(rng.choices("aab", k=rng.randrange(11))))
        for doc_id in range(600)
    ]
    docs += [(doc_id, "abababa") for doc_id in range(600, 900)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert collect_sorted(
            find_exact_duplicates(documents(spark, docs), block_bytes=2)
        ) == sort_rows(plain.exact_copies(docs))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (3, "a  b"),
        (2, "a\nb"),
        (2, "a\nb"),
        (2, "other"),
        (4, " a b"),
        (None, None),
        (None, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = [
        (doc_id, text or "")
        for doc_id, text in collect_sorted(deduped_df, "doc_id", "text")
    ]
    assert actual == sort_rows([(2, "a\nb"), (2, "other"), (4, " a b"), (None, "")])


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
