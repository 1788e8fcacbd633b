import json

import pytest
from pyspark.sql.types import StructType

from indexloom import Analyzer, Field, FieldType, IndexMapping, MappingError, Readings
from indexloom.queries.listings import LISTING
from tests.helpers import table

PERSON_SCHEMA = StructType().add("name", "string").add("age", "integer")


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (lambda: Field("age", FieldType.INTEGER, Analyzer.PINYIN), "only TEXT"),
        (lambda: Field("name", fields=(Field("first"),)), "no member fields"),
        (lambda: Field("name", FieldType.OBJECT), "must declare"),
        (
            lambda: IndexMapping(PERSON_SCHEMA, (Field("name"), Field("name"))),
            "2 times",
        ),
        (lambda: IndexMapping(PERSON_SCHEMA, (Field("height"),)), "not in the record"),
        (lambda: IndexMapping(PERSON_SCHEMA, (), id_field="id"), "id field"),
        (
            lambda: IndexMapping(PERSON_SCHEMA, (Field("name", FieldType.LIST),)),
            "does not fit",
        ),
        (
            lambda: IndexMapping(
                PERSON_SCHEMA, (Field("name", FieldType.TEXT, copy_to="age"),)
            ),
            "not TEXT",
        ),
        (lambda: LISTING.with_fields(Field("tags")), "does not fit"),
        (
            lambda: LISTING.with_fields(
                Field("shop", FieldType.OBJECT, fields=(Field("zip"),))
            ),
            "shop.zip",
        ),
    ],
)
def test_invalid_declarations_raise_mapping_error(declare, complaint):
    with pytest.raises(MappingError, match=complaint):
        declare()


def test_coerces_strings_to_enums_and_lists_to_tuples():
    coerced = IndexMapping(PERSON_SCHEMA, [Field("name", "TEXT", "RAW_LOWER")])
    assert {coerced} == {
        IndexMapping(
            PERSON_SCHEMA, (Field("name", FieldType.TEXT, Analyzer.RAW_LOWER),)
        )
    }


def test_copy_to_includes_only_text_fields_with_default_analyzer():
    assert LISTING.copied_to("all_text") == ["title", "summary"]


def test_extend_puts_subtype_fields_first_and_inherits_id_transitively():
    base = IndexMapping(StructType().add("id", "long"), (Field("id"),), id_field="id")
    person = IndexMapping(PERSON_SCHEMA, (Field("name"),)).extend(base)
    employee = IndexMapping(
        StructType().add("role", "string"), (Field("role"),)
    ).extend(person)
    assert [field.name for field in employee.fields] == ["role", "name", "id"]
    assert (employee.record.names, employee.id_field) == (
        ["role", "name", "age", "id"],
        "id",
    )
    with pytest.raises(MappingError, match="2 times"):
        employee.extend(base)


def test_source_schema_requires_declared_columns_and_types():
    mapping = IndexMapping(PERSON_SCHEMA, ())
    mapping.check_source(
        StructType()
        .add("age", "integer", nullable=False)
        .add("name", "string")
        .add("more", "long")
    )
    with pytest.raises(MappingError, match="no column age"):
        mapping.check_source(StructType().add("name", "string"))
    with pytest.raises(MappingError, match="declared as int"):
        mapping.check_source(StructType().add("name", "string").add("age", "string"))


def test_mapping_round_trips_through_json():
    mapping = LISTING.with_readings(Readings({"行": ["xing", "hang"]}))
    assert IndexMapping.from_dict(json.loads(json.dumps(mapping.to_dict()))) == mapping


def test_readings_load_puts_main_reading_first_and_rejects_duplicate_or_invalid_entries(
    spark,
):
    schema = "ch string, latin string, other_readings array<string>"
    entries = [("行", "xing", ["hang", None, "xing"]), ("𠀀", "qiu", None)]
    assert Readings.load(table(spark, schema, entries)).by_character == {
        "行": ["xing", "hang"],
        "𠀀": ["qiu"],
    }
    with pytest.raises(ValueError, match="once"):
        Readings.load(
            table(spark, "ch string, latin string", [("行", "xing"), ("行", "hang")])
        )
    for entry in (("中文", "word"), ("", "none"), ("中", None)):
        with pytest.raises(ValueError, match="one character and its reading"):
            Readings.load(table(spark, "ch string, latin string", [entry]))
