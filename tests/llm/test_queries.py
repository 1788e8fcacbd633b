"""Test the built-in jobs on the sample tables against brute-force reference implementations."""

import struct
import zlib
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from indexloom.llm import queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.helpers import sort_rows, physical_plan, collect_sorted
from tests.llm import plain


def read(data_dir, table_name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet")
        .select(columns)
        .to_pylist()
    ]


@pytest.fixture
def docs(sample_dir):
    return read(sample_dir, "documents", "doc_id", "text")


@pytest.fixture
def labels(sample_dir):
    return {
        doc_id: label
        for doc_id, label in read(sample_dir, "labels", "doc_id", "quality")
        if label is not None
    }


def test_quality_scores_predict_held_out_labels(spark, sample_dir, docs, labels):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(dict(docs))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_near_copy_groups(spark, sample_dir, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in plain.near_copies(docs)
    ]
    assert collect_sorted(queries.near_copy_groups(spark, sample_dir)) == sort_rows(
        expected
    )


def test_exact_copy_groups(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copy_groups(spark, sample_dir),
        queries_sql.EXACT_COPY_GROUPS,
        sample_dir,
    )


def test_quality_verdicts(spark, sample_dir, docs, labels):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(
        (doc_id, *plain.quality_counts(text)) for doc_id, text in docs
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        verdicts = [
            row.kept
            for row in rows
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        assert verdicts.count(label) >= min_recall * len(verdicts) > 0


def test_token_round_trips(spark, sample_dir, docs):
    encoded = [
        (doc_id, text or "", plain.tokenizer().encode_ordinary(text or ""))
        for doc_id, text in docs
    ]
    expected = [
        (
            doc_id,
            len(ids),
            plain.sha256(struct.pack(f"<{len(ids)}I", *ids)),
            plain.sha256(text),
        )
        for doc_id, text, ids in encoded
    ]
    assert collect_sorted(queries.token_round_trips(spark, sample_dir)) == sort_rows(
        expected
    )


def test_source_mix(spark, sample_dir, docs):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (doc_id, len(plain.split_words(text))) for doc_id, text in docs
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = plain.compute_mix_targets(
        sizes, weights, Fraction(3, 2) * sizes.total(), 2
    )
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )


def test_repeated_byte_removal(spark, sample_dir, docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(removed_spans),
            plain.sha256(remaining_bytes),
        )
        for doc_id, n_bytes, removed_spans, remaining_bytes in plain.without_repeated_bytes(
            docs, 200
        )
    ]
    assert collect_sorted(
        queries.repeated_byte_removal(spark, sample_dir)
    ) == sort_rows(expected)


def test_personal_data_spans(spark, sample_dir, docs):
    expected = []
    for doc_id, text in docs:
        spans = plain.find_pii(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (doc_id, *counts, plain.sha256(serialized_spans), serialized_spans)
        )
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert collect_sorted(result_df) == sort_rows(expected)
    assert "Python" not in physical_plan(result_df)


def test_url_verdicts(spark, sample_dir):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    rules |= {"com/fr/": "allow", "com/de/": "block"}
    rows_by_page_id = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    for page_id, url in read(sample_dir, "pages", "page_id", "url"):
        host, path = plain.split_host_and_path(url)
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.partition('/')[0]}")
            and path.startswith(rule[rule.index("/") :])
        ]
        row = rows_by_page_id.pop(page_id)
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            max(matching_rules, key=len, default=None),
        )
        assert row.verdict == rules.get(row.rule, "block" if row.pattern else "allow")
    assert not rows_by_page_id


def test_repeated_window_removal(spark, sample_dir, docs):
    expected = [
        (*counts, plain.sha256(text))
        for *counts, text in plain.without_repeated_windows(docs, 20)
    ]
    assert collect_sorted(
        queries.repeated_window_removal(spark, sample_dir)
    ) == sort_rows(expected)
