"""Test profiles and reports against hand-computed results."""

from pyspark.sql.functions import col

from indexloom import Readings
from indexloom.operators import profiling
from indexloom.operators.drift import audit_drift
from indexloom.operators.paging import summarize_failures_by_range, build_page_manifest
from tests.helpers import collect_sorted, shuffled_columns, table
from tests.model import DOCUMENTS_SCHEMA, STOCK_MAPPING


def test_field_profiles(spark):
    source = table(
        spark,
        "record_id string, stock string",
        [("é", "1"), ("é", ""), ("", "1.5"), (None, "1.5")],
    )
    actual = profiling.profile_fields(source, STOCK_MAPPING, ["record_id", "stock"])
    assert collect_sorted(actual) == [
        ("record_id", 1, 1, 0, 2, 2),
        ("stock", 0, 1, 3, 3, 3),
    ]


def test_vocabulary_counts_documents_and_occurrences(spark):
    documents = table(
        spark,
        "a array<string>, b array<string>",
        [(["x", "y", "x"], None), (["x"], ["x"])],
    )
    actual = profiling.build_vocabulary(documents, {"a": col("a"), "b": col("b")})
    assert collect_sorted(actual) == [
        ("a", "x", 2, 3),
        ("a", "y", 1, 1),
        ("b", "x", 1, 1),
    ]


def test_finds_characters_missing_from_dictionary(spark):
    source = table(
        spark,
        "pos int, name string, city string",
        [(7, "缺中缺a", "𠀀"), (3, None, "缺")],
    )
    actual = profiling.find_missing_characters(
        source, [col("name"), col("city")], table(spark, "ch string", ["中"])
    )
    assert collect_sorted(actual) == [("缺", 3, 2, 3), ("𠀀", 1, 1, 7)]


def test_groups_spellings_by_pinyin(spark):
    names = table(
        spark, "name string", zip(["音", "银", "银", "YIN", "音", "行", None])
    )
    actual = profiling.group_spellings_by_pinyin(
        names, "name", Readings({"银": ["yin"], "音": ["yin"]})
    )
    assert collect_sorted(actual) == [("yin", 5, 3, "银"), ("行", 1, 1, "行")]


def test_page_manifest(spark):
    rows = [(-1, "a"), (0, "a"), (7, None), (8, "b"), (499, "a"), (150_000, None)]
    assert collect_sorted(
        build_page_manifest(
            table(spark, "pos bigint, record_id string", rows), "record_id"
        )
    ) == [
        (-1, -1, -1, -1, 1, 0, 1, 0),
        (0, 0, 0, 499, 4, 1, 2, 1),
        (300, 1, 150_000, 150_000, 1, 1, 0, 0),
    ]


def test_failures_per_range(spark):
    rows = [
        (3, 0, "null_id"),
        (4, 0, "null_id"),
        (900, 1, "null_id"),
        (5, 0, "superseded"),
        (150_001, 300, "null_id"),
    ]
    actual = summarize_failures_by_range(
        table(spark, "pos bigint, page bigint, reason string", rows)
    )
    assert collect_sorted(actual) == [
        (0, "null_id", 3, 2, 3),
        (0, "superseded", 1, 1, 5),
        (1, "null_id", 1, 1, 150_001),
    ]


def test_detects_drift_without_shuffling_payloads(spark, as_if_large):
    source = table(
        spark,
        "pos bigint, record_id string, stock string",
        [(0, "a", "1"), (1, "b", None), (2, "c", "3")],
    )
    stored = [
        ("a", 5, '{"record_id":"a","stock":1}'),
        ("b", 5, '{"stock":""}'),
        ("d", 5, "{}"),
    ]
    drift = audit_drift(
        source,
        table(spark, DOCUMENTS_SCHEMA, stored),
        STOCK_MAPPING,
        ["record_id", "stock"],
    )
    expected = [
        ("b", "changed", "record_id,stock"),
        ("c", "missing", None),
        ("d", "orphan", None),
    ]
    assert collect_sorted(drift, "doc_id", "status", "changed_fields") == expected
    assert not any(
        {"stock", "source_json", "members"} & columns
        for columns in shuffled_columns(drift)
    )
