"""Test document serialization and parsing. The malformed JSON in this module is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from indexloom.functions.documents import from_document, to_document
from indexloom.operators.dynamic_fields import dynamic_fields
from indexloom.operators.parsing import parse_document_fields
from tests.helpers import evaluate, physical_plan, collect_sorted, table

NON_OBJECTS = [None, "", " ", "null", "5", '"name"', "[]", '[{"name":"x"}]']
BAD_SYNTAX = [
    '{"name":"x"',
    '{"name":"x",}',
    "{'name':'x'}",
    '{"name":NaN}',
    '{"name":"a\nb"}',
]
TRAILING_CONTENT = [
    '{"name":"x"} more',
    '{"name":"x"}{}',
    '{"name":"x"},{}',
    '{"name":"x"}}',
    '{"name":"x"}]}',
]
WRAPPER_INJECTIONS = [
    '{"name":"x"}],"z":[1',
    '{"n":8}],"closed":true} junk',
    '{"name":"x"},{}]} junk',
]
MALFORMED_DOCUMENTS = NON_OBJECTS + BAD_SYNTAX + TRAILING_CONTENT + WRAPPER_INJECTIONS
WRONG_VALUES = [
    '"n":"n/a"',
    '"n":2147483648',
    '"n":1.5',
    '"at":"soon"',
    '"at":9000000000000000000',
]
WRONG_SHAPES = [
    '"tags":"a"',
    '"tags":{"name":"y"}',
    '"box":[1]',
    '"parts":[5,{"qty":1}]',
    '"parts":[{"qty":"many"}]',
]
JSON_IN_STRINGS = ['"tags":"[\\"a\\"]"', '"box":"{\\"size\\":1}"']
SCHEMA_MISMATCHES = WRONG_VALUES + WRONG_SHAPES + JSON_IN_STRINGS


@pytest.fixture
def schema(spark):
    scalar_ddl = "name string, n int, at timestamp_ntz"
    return StructType.fromDDL(
        f"{scalar_ddl}, tags array<string>, box struct<size string>, parts array<struct<qty int>>"
    )


def parse_leniently(spark, schema, texts):
    documents = table(spark, "source_json string", [(text,) for text in texts])
    records = [
        row.asDict(recursive=True)
        for row in parse_document_fields(documents, schema).collect()
    ]
    return [
        {name: value for name, value in fields.items() if value is not None}
        for fields in records
    ]


def test_document_json_is_compact_sorted_and_omits_null_fields(spark, schema):
    record = (
        '"\\/\n\x1f𠀀',
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
        [],
        {"size": None},
        [None, {"qty": 1}],
    )
    serialized = (
        table(spark, schema.toDDL(), [record])
        .select(to_document(struct("*"), schema))
        .first()[0]
    )
    assert (
        serialized
        == r'{"at":-1,"box":{},"name":"\"\\/\n\u001F𠀀","parts":[null,{"qty":1}],"tags":[]}'
    )


def test_dates_and_timestamps_round_trip_at_any_depth(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    records = table(
        spark,
        "day date, zoned timestamp, log array<struct<at timestamp_ntz>>",
        [(date(1969, 1, 2), timestamp, [{"at": timestamp}, None]), (None,) * 3],
    )
    restored = records.select(
        from_document(to_document(struct("*"), records.schema), records.schema).alias(
            "record"
        )
    )
    assert collect_sorted(restored, "record.*") == collect_sorted(records)


def test_strict_parsing_rejects_malformed_documents_and_schema_mismatches(
    spark, schema
):
    texts = MALFORMED_DOCUMENTS + [
        f'{{{mismatch},"name":"x"}}' for mismatch in SCHEMA_MISMATCHES
    ]
    assert evaluate(spark, lambda text: from_document(text, schema), texts) == [
        None
    ] * len(texts)


def test_strict_parsing_ignores_unknown_keys_and_accepts_any_value_as_string(
    spark, schema
):
    texts = [
        ' {"Name":1, "name":[1, true], "fault":"x"}\n',
        '{"name":"first","name":"last"}',
        "{}",
    ]
    records = evaluate(spark, lambda text: from_document(text, schema), texts)
    assert [record["name"] for record in records] == ["[1,true]", "last", None]


def test_lenient_parsing_keeps_valid_fields_on_schema_mismatch(spark, schema):
    assert parse_leniently(spark, schema, MALFORMED_DOCUMENTS) == [{}] * len(
        MALFORMED_DOCUMENTS
    )
    records = parse_leniently(
        spark, schema, [f'{{{mismatch},"name":"x"}}' for mismatch in SCHEMA_MISMATCHES]
    )
    assert {fields["name"] for fields in records} == {"x"}
    assert not any("tags" in fields or "box" in fields for fields in records)
    assert parse_leniently(
        spark, schema, ['{"parts":[5,{"qty":1},"{\\"qty\\":2}"]}']
    ) == [{"parts": [None, {"qty": "1"}, None]}]


def test_lenient_parsing_preserves_numeric_literals(spark, schema):
    values = ["9.50", "1e2", "-0.10", "12345678901234567890123", "true"]
    assert parse_leniently(
        spark, schema, [f'{{"n": {value}}}' for value in values]
    ) == [{"n": value} for value in values]


def test_both_parsers_preserve_numeric_literals_in_string_fields(spark, schema):
    values = [
        "9.50",
        "12345678.90",
        "0.12345678901234567890123",
        "-0",
        "1e400",
        "1E+2",
        '[1.50,"2.50",{"a":-0}]',
    ]
    unrelated_fields = '"x":{"name":1.5},"y":"\\"name\\":2.5,"'
    texts = [
        f'{{{unrelated_fields},"name": {value} ,"n":-0,"tags":[{value}],"box":{{"size":{value}}}}}'
        for value in values
    ]
    strict_records = evaluate(spark, lambda text: from_document(text, schema), texts)
    for records in (strict_records, parse_leniently(spark, schema, texts)):
        for record, value in zip(records, values, strict=True):
            assert (record["name"], record["tags"], record["box"]) == (
                value,
                [value],
                {"size": value},
            )
    assert {record["n"] for record in strict_records} == {0}
    invalid_numbers = ["01.5", "1.", "-", "1e", "1.5.2"]
    assert not any(
        parse_leniently(
            spark, schema, [f'{{"x":1.5,"name":{value}}}' for value in invalid_numbers]
        )
    )


def test_field_filter_does_not_reparse_document(spark, schema, sample_dir):
    fields = parse_document_fields(
        spark.read.parquet(f"{sample_dir}/index_docs.parquet"), schema[:2]
    )
    assert (
        physical_plan(fields.filter("name = 'x' AND n = '1'")).count("from_json(") == 1
    )


def test_dynamic_field_type_inference(spark):
    expected_types = {
        '"7"': "text",
        '"true"': "text",
        '""': "text",
        '"\\\\"': "text",
        "7": "long",
        "-1" + "0" * 30: "long",
        "7.0": "float",
        "1e2": "float",
        "1e999": "float",
        "[-1e999]": "float",
        "false": "boolean",
        "{}": "object",
        '[null,[[]],["x",1]]': "text",
    }
    payloads = [
        f'{{"known":1,"k{i}":"earlier","k{i}": {value}}}'
        for i, value in enumerate(expected_types)
    ]
    payloads += ['{"gone":1,"gone":null,"empty":[[null]]}', '{"cut":1', "[1]"]
    actual = dynamic_fields(
        table(spark, "seq bigint, payload string", enumerate(payloads)), ["known"]
    )
    assert dict(collect_sorted(actual, "field_name", "inferred_type")) == {
        f"k{i}": field_type for i, field_type in enumerate(expected_types.values())
    }
