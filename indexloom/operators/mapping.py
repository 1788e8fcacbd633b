"""Applies a mapping to records: one projection, no shuffle.

    KEYWORD                the value as text
    DATE, BOOLEAN, ...     the typed value; null if the value is bad
    OBJECT, LIST           the same shape, mapped member by member
    TEXT                   a struct of variants: `main` (tokens), `raw`, and those of its analyzer
    not declared           unchanged

Each catch-all field becomes one more column, with the tokens of the fields that are copied to it.
"""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    struct,
    transform,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    IntegerType,
    MapType,
    ShortType,
    StructType,
)

from indexloom.functions.analyzers import analyze
from indexloom.functions.caching import built_once
from indexloom.functions.documents import (
    DATETIME_TYPES,
    millis_to_datetime,
    datetime_to_millis,
    to_document,
)
from indexloom.functions.epoch import from_epoch_millis_unchecked
from indexloom.functions.text import tokens
from indexloom.functions.values import PARSERS
from indexloom.operators.parsing import with_raw_fields
from indexloom.readings import Readings
from indexloom.spec import Field, FieldType, IndexMapping

# Record types whose every value fits a declared type.
_COMPATIBLE_TYPES = {
    FieldType.BOOLEAN: (BooleanType,),
    FieldType.INTEGER: (ByteType, ShortType, IntegerType),
    FieldType.DATE: DATETIME_TYPES,
}


def apply_mapping(records: DataFrame, mapping: IndexMapping) -> DataFrame:
    """The records with each declared column mapped, and all other columns kept."""
    mapping.check_source(records.schema)
    return records.withColumns(
        _mapped_columns(_record_column(mapping), mapping.record, mapping)
    )


@built_once
def source_json(mapping: IndexMapping) -> Column:
    """The record in a row as a JSON document."""
    return to_document(_record_column(mapping), mapping.record).alias("source_json")


def document_columns(mapping: IndexMapping) -> list[Column]:
    """What an index stores for the record in a row: `source_json`, and its mapped columns as `fields`."""
    return [source_json(mapping), _build_fields_struct(mapping, None, mapping.record)]


def map_documents(documents: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Derive `fields` from `source_json`. What cannot be read or converted is null."""
    parsed = with_raw_fields(documents, "source_json", mapping.record)
    return parsed.withColumn("fields", mapped_fields(parsed, "members", mapping)).drop(
        "members"
    )


def mapped_fields(rows: DataFrame, column: str, mapping: IndexMapping) -> Column:
    """`fields` for the record in a struct column, whose values are typed or were read from a document as text."""
    return _build_fields_struct(mapping, column, rows.schema[column].dataType)


def build_invalid_value_checks(
    record: Column, held: StructType, fields: tuple[Field, ...]
) -> dict[str, Column]:
    """For the path of each field that can hold a bad value, whether it does, in declaration order."""
    return dict(
        fault
        for field in fields
        for fault in _iter_invalid_value_checks(
            record[field.name], held[field.name].dataType, field
        )
    )


def first_invalid_field(
    record: Column, held: StructType, fields: tuple[Field, ...]
) -> Column:
    """The path of the first field with a bad value, or null."""
    names = [
        when(is_bad, path)
        for path, is_bad in build_invalid_value_checks(record, held, fields).items()
    ]
    return coalesce(*names, lit(None).cast("string"))


@built_once
def rejection(mapping: IndexMapping, column: str | None = None) -> Column:
    """`bad_value:<field>` if the index would refuse a record, else null. The record is a struct column, or the row."""
    return concat(
        lit("bad_value:"),
        first_invalid_field(
            _record_column(mapping, column), mapping.record, mapping.fields
        ),
    )


def _record_column(mapping: IndexMapping, column: str | None = None) -> Column:
    return struct(*mapping.record.names) if column is None else col(column)


@built_once
def _build_fields_struct(
    mapping: IndexMapping, column: str | None, held: StructType
) -> Column:
    return _build_struct(
        _mapped_columns(_record_column(mapping, column), held, mapping)
    ).alias("fields")


def _build_struct(members: dict[str, Column]) -> Column:
    return struct(*[value.alias(name) for name, value in members.items()])


def _mapped_columns(
    record: Column, held: StructType, mapping: IndexMapping
) -> dict[str, Column]:
    columns = _map_members(
        record, held, mapping.record, mapping.fields, mapping.readings
    )
    copies = defaultdict(list)
    for target, copied in _iter_copy_to_tokens(record, mapping.fields):
        copies[target].append(coalesce(copied, array()))
    for target, parts in copies.items():
        if target in columns:
            own = coalesce(columns[target]["main"], array())
            columns[target] = columns[target].withField("main", concat(own, *parts))
        else:
            columns[target] = concat(*parts)
    return columns


def _map_members(
    value: Column,
    held: StructType,
    declared: StructType,
    fields: tuple[Field, ...],
    readings: Readings | None,
) -> dict[str, Column]:
    by_name = {field.name: field for field in fields}
    return {
        name: _map_value(
            value[name],
            held[name].dataType,
            declared[name].dataType,
            by_name.get(name),
            readings,
        )
        for name in declared.names
    }


def _map_value(
    value: Column,
    held: DataType,
    declared: DataType,
    field: Field | None,
    readings: Readings | None,
) -> Column:
    """Map one value. `held` is the type it has now: the declared one, or text if it was read from a document."""
    if field is None and held.simpleString() == declared.simpleString():
        return value
    if isinstance(held, ArrayType):
        item_types = (held.elementType, declared.elementType)
        return transform(
            value, lambda item: _map_value(item, *item_types, field, readings)
        )
    if isinstance(held, StructType):
        members = _map_members(
            value, held, declared, field.fields if field else (), readings
        )
        return when(value.isNotNull(), _build_struct(members))
    if field is None or field.type == FieldType.LIST:
        return value if held == declared else _cast_from_text(value, declared)
    if field.type == FieldType.DATE and isinstance(held, DATETIME_TYPES):
        return from_epoch_millis_unchecked(datetime_to_millis(value, held))
    if isinstance(held, _COMPATIBLE_TYPES.get(field.type, ())):
        return value.cast(field.type.lower())
    text = (
        datetime_to_millis(value, held) if isinstance(held, DATETIME_TYPES) else value
    ).cast("string")
    if field.type == FieldType.TEXT:
        return _build_struct(_text_variants(text, field, readings))
    return text if field.type == FieldType.KEYWORD else PARSERS[field.type](text)


def _cast_from_text(text: Column, declared: DataType) -> Column:
    if isinstance(declared, DATETIME_TYPES):
        return millis_to_datetime(text.try_cast("long"), declared)
    if isinstance(declared, MapType):
        return from_json(text, declared)
    if isinstance(declared, BinaryType):
        return try_to_binary(text, lit("base64"))
    return text.try_cast(declared)


def _text_variants(
    text: Column, field: Field, readings: Readings | None
) -> dict[str, Column]:
    analysed = {
        name: analyze(text, analyzer, readings)
        for name, analyzer in field.analyzer.sub_fields.items()
    }
    return {"main": tokens(text), "raw": text} | analysed


def _iter_copy_to_tokens(
    value: Column, fields: tuple[Field, ...], lists_above: int = 0
) -> Iterator[tuple[str, Column]]:
    """The target and the tokens of each copied field, at any depth."""
    for field in fields:
        member = value[field.name]
        if field.copy_target:
            text = (
                array_join(member.cast("array<string>"), " ")
                if lists_above
                else member.cast("string")
            )
            yield field.copy_target, tokens(text)
        elif field.type == FieldType.LIST and lists_above:
            yield from _iter_copy_to_tokens(
                flatten(array_compact(member)), field.fields, lists_above
            )
        else:
            yield from _iter_copy_to_tokens(
                member, field.fields, lists_above + (field.type == FieldType.LIST)
            )


def _iter_invalid_value_checks(
    value: Column, held: DataType, field: Field
) -> Iterator[tuple[str, Column]]:
    if isinstance(held, ArrayType):
        for path, _ in _iter_invalid_value_checks(
            get(value, 0), held.elementType, field
        ):
            yield path, _has_invalid_element(value, held, field, path)
    elif isinstance(held, StructType):
        for path, is_bad in build_invalid_value_checks(
            value, held, field.fields
        ).items():
            yield f"{field.name}.{path}", is_bad
    elif field.type in PARSERS and not isinstance(
        held, _COMPATIBLE_TYPES.get(field.type, ())
    ):
        yield field.name, value.isNotNull() & _map_value(
            value, held, held, field, None
        ).isNull()


def _has_invalid_element(
    items: Column, held: ArrayType, field: Field, path: str
) -> Column:
    return items.isNotNull() & exists(
        items,
        lambda item: dict(_iter_invalid_value_checks(item, held.elementType, field))[
            path
        ],
    )
