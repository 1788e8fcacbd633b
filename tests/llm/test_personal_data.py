"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random

from indexloom.llm.personal_data import PII_DETECTORS, detect_pii, redact_pii
from tests.helpers import sort_rows, physical_plan, collect_sorted
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_docs


def assert_matches_reference_patterns(spark, docs):
    rows = detect_pii(
        documents(spark, docs),
        [detector for detector in PII_DETECTORS if detector.certain],
    ).collect()
    actual = [(row.doc_id, [span[:3] for span in row.spans]) for row in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, plain.find_pii(text)) for doc_id, text in docs
    )


def test_random_texts_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        *"a._-+@ (😀)\n019",
        "x@y.z",
        "1.2.",
        "255",
        "256",
        "007",
        "4111 1111-1111 1111",
        "+49 30 ",
        "555-0100",
    ]
    assert_matches_reference_patterns(
        spark, [(doc_id, "".join(rng.choices(parts, k=25))) for doc_id in range(3000)]
    )


def test_edge_cases_long_runs_and_many_spans(spark):
    long_runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "0" * 5000 + ".1.1.1",
        "é 10.0.0.1 " * 3000,
    ]
    assert_matches_reference_patterns(
        spark, make_edge_case_docs() + list(enumerate(long_runs, start=100))
    )


def test_ambiguous_pii_is_scored_by_checksum_and_context(spark):
    expected = {
        "DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00", 0.8)],
        "IBAN GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432", 1.0)],
        "IBAN GB83WEST12345698765432.": [],
        "BE68 5390 0754 7034 BIC ABCDBEBB": [("iban", "BE68 5390 0754 7034", 0.8)],
        "AT611904300234573201 1000 EUR": [("iban", "AT611904300234573201", 0.8)],
        "My SSN is 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "My SSN is 666-45-6789": [],
        "part 123-45-6789": [],
        "(202) 555-0100 (mobile)": [("local_phone", "(202) 555-0100", 0.6)],
        "202-555-0100": [],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 1.0)],
        "server 10.0.0.1": [("ip", "10.0.0.1", 0.9)],
        "version 10.0.0.1": [("ip", "10.0.0.1", 0.3)],
    }
    texts = list(expected)
    rows = detect_pii(documents(spark, list(enumerate(texts)))).collect()
    actual = {
        texts[doc_id]: [
            (kind, texts[doc_id][start:end], score) for kind, start, end, score in spans
        ]
        for doc_id, spans in rows
    }
    assert actual == expected


def test_redaction_merges_overlapping_spans(spark):
    def reference_redact(text):
        parts, prev_end = [], 0
        for start, negated_end, kind in sorted(
            (start, -end, kind) for kind, start, end in plain.find_pii(text)
        ):
            parts += [text[prev_end:start], f"<{kind}>"] if start >= prev_end else []
            prev_end = max(prev_end, -negated_end)
        return text and "".join(parts) + text[prev_end:]

    rng = random.Random(1)
    parts = [
        *"a.+ 😀\n1",
        "é😀" * 60,
        "x@y.z",
        "10.200.30.40",
        "4111 1111-1111 1111",
        "+49 30 ",
        "555-0100",
    ]
    docs = make_edge_case_docs() + [
        (doc_id, "".join(rng.choices(parts, k=25))) for doc_id in range(100, 600)
    ]
    docs.append((600, "é 10.0.0.1 " * 20_000))
    docs_df = documents(spark, docs)
    redacted_df = redact_pii(
        docs_df, [detector for detector in PII_DETECTORS if detector.certain]
    )
    assert collect_sorted(redacted_df, "doc_id", "text") == sort_rows(
        (doc_id, reference_redact(text)) for doc_id, text in docs
    )
    assert redacted_df.dtypes == docs_df.dtypes and "Python" not in physical_plan(
        redacted_df
    )
    assert reference_redact("to +10.200.30.40@y.z now") == "to <email> now"


def test_empty_table(spark):
    assert detect_pii(documents(spark, [])).collect() == []
    assert redact_pii(documents(spark, [])).collect() == []
