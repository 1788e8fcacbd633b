from datetime import datetime

import pytest

from indexloom import Analyzer, Field, FieldType, IndexMapping, MappingError, Readings
from indexloom.operators.mapping import (
    apply_mapping,
    document_columns,
    map_documents,
    rejection,
)
from indexloom.queries.listings import ListingsContext
from tests.helpers import physical_plan, collect_sorted, table


def test_field_type_defaults_to_keyword_and_undeclared_columns_pass_through(spark):
    people = table(spark, "name string, age int, height double", [("123", 0, 1.5)])
    mapping = IndexMapping(people.schema, (Field("name"), Field("age")))
    assert collect_sorted(apply_mapping(people, mapping)) == [("123", "0", 1.5)]


def test_pinyin_analyzer_requires_dictionary(spark):
    names = table(spark, "name string", [])
    with pytest.raises(MappingError, match="dictionary"):
        apply_mapping(
            names,
            IndexMapping(
                names.schema, (Field("name", FieldType.TEXT, Analyzer.PINYIN),)
            ),
        )


def test_otherwise_identical_mappings_use_their_own_dictionaries(spark):
    names = table(spark, "name string", [("行",)])
    mapping = IndexMapping(
        names.schema, (Field("name", FieldType.TEXT, Analyzer.PINYIN),)
    )
    for reading in ("xing", "hang"):
        mapped = names.select(
            document_columns(mapping.with_readings(Readings({"行": [reading]})))
        )
        assert collect_sorted(mapped, "fields.name.pinyin_raw") == [(reading,)]


def test_copy_to_appends_nested_text_to_declared_field(spark):
    part_type = "struct<name string, notes array<struct<name string>>>"
    schema = f"title string, author struct<name string>, parts array<{part_type}>"
    parts = [
        {"name": "P q", "notes": [{"name": "N"}, None]},
        None,
        {"name": None, "notes": None},
    ]
    books = table(spark, schema, [("T", {"name": "A"}, parts), (None, None, None)])
    name_field = Field("name", FieldType.TEXT, copy_to="title")
    fields = (
        Field("title", FieldType.TEXT),
        Field("author", FieldType.OBJECT, fields=(name_field,)),
        Field(
            "parts",
            FieldType.LIST,
            fields=(name_field, Field("notes", FieldType.LIST, fields=(name_field,))),
        ),
    )
    mapped = apply_mapping(books, IndexMapping(books.schema, fields))
    assert collect_sorted(mapped, "title.raw", "title.main") == [
        ("T", ["t", "a", "p", "q", "n"]),
        (None, []),
    ]


def test_detects_invalid_values_in_typed_columns_and_lists(spark):
    records = table(
        spark,
        "id int, big bigint, ratio double, parts array<struct<qty string>>",
        [
            (1, 1, 1.0, [{"qty": "1"}, None]),
            (2, 2**31, 1.0, None),
            (3, 1, float("nan"), []),
            (4, None, None, [{"qty": "x"}]),
        ],
    )
    parts_field = Field(
        "parts", FieldType.LIST, fields=(Field("qty", FieldType.INTEGER),)
    )
    mapping = IndexMapping(
        records.schema,
        (Field("big", FieldType.INTEGER), Field("ratio", FieldType.FLOAT), parts_field),
    )
    reasons = collect_sorted(records.select("id", rejection(mapping)))
    assert reasons == [
        (1, None),
        (2, "bad_value:big"),
        (3, "bad_value:ratio"),
        (4, "bad_value:parts.qty"),
    ]


def test_document_mapping_matches_source_record_mapping(spark, sample_dir):
    listings = ListingsContext(spark, sample_dir)
    documents = listings.table("source_records").select(
        "pos", *document_columns(listings.mapping)
    )
    remapped = map_documents(documents.drop("fields"), listings.mapping)
    # Documents only have millisecond precision, so updated_at is compared in a separate test.
    columns = [
        f"fields.{name}"
        for name in documents.schema["fields"].dataType.names
        if name != "updated_at"
    ]
    assert remapped.schema.simpleString() == documents.schema.simpleString()
    assert collect_sorted(remapped, "pos", *columns) == collect_sorted(
        documents, "pos", *columns
    )


def test_undeclared_columns_of_any_type_round_trip_through_document(spark):
    schema = "at timestamp_ntz, sizes array<int>, labels map<string,int>, blob binary, box struct<ok boolean>"
    records = table(
        spark,
        schema,
        [(datetime(2024, 3, 10, 2, 30), [1, None], [("a", 1)], b"\x00", {"ok": True})],
    )
    mapping = IndexMapping(records.schema, (Field("sizes", FieldType.LIST),))
    assert collect_sorted(
        map_documents(records.select(document_columns(mapping)[0]), mapping), "fields.*"
    ) == collect_sorted(records)


def test_mapping_avoids_shuffles_and_python_udfs(spark, sample_dir):
    listings = ListingsContext(spark, sample_dir)
    plan = physical_plan(
        apply_mapping(listings.table("source_records"), listings.mapping).select(
            "item_name.pinyin"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<item_name:string>" in plan
