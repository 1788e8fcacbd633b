"""Serialize records to JSON documents, and parse them either strictly or leniently per field."""

import re
import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    timestamp_millis,
    to_json,
    transform,
    try_element_at,
    unix_millis,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from indexloom.functions.epoch import epoch_millis, from_epoch_millis

DATETIME_TYPES = (TimestampNTZType, TimestampType, DateType)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}
# Marks content injected before parsing. It is random so that it cannot collide with document content.
_SENTINEL = f"_{secrets.token_hex(12)}"
# Matches numbers that Spark may reformat when parsing into a string field: decimals (9.50 to 9.5), exponents and -0.
_REFORMATTABLE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?+\d++[.eE])"
# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,}\]])'


def to_document(record: Column, schema: StructType) -> Column:
    """Serialize a record to compact JSON with sorted keys, no null fields, and datetimes as epoch milliseconds."""
    return to_json(_to_json_value(record, schema), {"ignoreNullFields": "true"})


def to_single_line(text: Column) -> Column:
    """Replace raw line breaks with spaces so that the document can be written as JSON Lines."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def from_document(text: Column, schema: StructType) -> Column:
    """Parse a document into a record, or return null if it is malformed.

    A document is malformed if it is not exactly one JSON object, or if a value does not fit its field's type.
    String fields accept any value as text and preserve number formatting. Unknown keys are ignored.
    """

    def convert_datetimes(parsed: Column) -> Column:
        return when(
            parsed.isNotNull() & _datetimes_in_range(parsed, schema),
            _restore_datetimes(parsed, schema),
        )

    def preserve_number_format(parsed: Column) -> Column:
        string_fields = parse_object(
            _quote_numbers(text), _leaf_types_to_string(schema)
        )
        restored = _eval_once(
            string_fields, lambda quoted: _restore_string_values(parsed, quoted, schema)
        )
        return when(text.rlike(_REFORMATTABLE_NUMBER_PATTERN), restored).otherwise(
            parsed
        )

    return _eval_once(
        _eval_once(
            parse_object(text, _datetime_types_to_long(schema)), preserve_number_format
        ),
        convert_datetimes,
    )


def extract_string_fields(text: Column, names: list[str]) -> Column:
    """Extract the named fields of a JSON object as a struct of strings, ignoring all other fields."""
    return parse_object(
        text, StructType([StructField(name, StringType()) for name in names])
    )


def parse_fields_lenient(text: Column, schema: StructType) -> Column:
    """Parse a JSON object using the schema's structure, with all leaf values as strings.

    An array or object that does not match the schema becomes null without affecting its siblings. Only the
    rare document with such a mismatch is parsed level by level; all others are parsed in a single pass.
    """
    string_schema = _leaf_types_to_string(schema)

    def parse(prepared: Column) -> Column:
        fields = parse_object(prepared, string_schema)
        if any(_is_container(field.dataType) for field in schema):
            fields = coalesce(fields, _parse_nested_lenient(prepared, schema))
        is_quoted = octet_length(prepared) > octet_length(text)
        return _eval_once(
            fields,
            lambda parsed: when(
                is_quoted, _restore_string_values(parsed, parsed, string_schema)
            ).otherwise(parsed),
        )

    return _eval_once(
        when(text.rlike(_REFORMATTABLE_NUMBER_PATTERN), _quote_numbers(text)).otherwise(
            text
        ),
        parse,
    )


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse like `from_json`, but return null unless the text is exactly one object that matches the schema.

    Spark stops reading after the first value. To detect trailing content, the text is wrapped in an array
    and must be followed immediately by a sentinel object that the input cannot forge.
    """
    is_map = isinstance(schema, MapType)
    element_type = (
        schema
        if is_map
        else StructType([*schema, StructField(_SENTINEL, StringType())])
    )
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(element_type)).add("fault", "string")
    )

    def unwrap(parsed: Column) -> Column:
        payload = get(parsed[_SENTINEL], 0)
        sentinel = get(parsed[_SENTINEL], 1)
        has_sentinel = (
            try_element_at(sentinel, lit(_SENTINEL)) if is_map else sentinel[_SENTINEL]
        ).isNotNull()
        fields = (
            payload
            if is_map
            else _struct_or_null(
                payload, {name: payload[name] for name in schema.names}
            )
        )
        return when(parsed["fault"].isNull() & has_sentinel, fields)

    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}'))
    return _eval_once(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def datetime_to_millis(value: Column, data_type: DataType) -> Column:
    """Convert a value of one of the `DATETIME_TYPES` to epoch milliseconds, as stored in documents."""
    return (
        unix_millis(value)
        if isinstance(data_type, TimestampType)
        else epoch_millis(value.cast("timestamp_ntz"))
    )


def millis_to_datetime(millis: Column, target_type: DataType) -> Column:
    """Invert `datetime_to_millis`, returning null outside the years 1 to 9999."""
    timestamp = from_epoch_millis(millis)
    if isinstance(target_type, TimestampType):
        return when(timestamp.isNotNull(), timestamp_millis(millis))
    return timestamp.cast(target_type)


def _eval_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply `fn` to `value`, evaluating `value` only once however often `fn` references it."""
    return get(transform(array(value), fn), 0)


def _key_pattern(field: StructField) -> str:
    return rf'"{re.escape(field.name)}"\s*:\s*'


def _is_container(data_type: DataType) -> bool:
    return isinstance(data_type, StructType | ArrayType)


def _quote_numbers(text: Column) -> Column:
    """Convert each number outside a string literal to a string prefixed with the sentinel."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')


def _restore_string_values(
    value: Column, quoted: Column, data_type: DataType
) -> Column:
    """Replace the strings in `value` with those from `quoted`, the same document parsed with its numbers quoted."""
    if isinstance(data_type, StructType):
        fields = {
            name: _restore_string_values(
                value[name], quoted[name], data_type[name].dataType
            )
            for name in data_type.names
        }
        return _struct_or_null(value, fields)
    if isinstance(data_type, ArrayType):
        return zip_with(
            value,
            quoted,
            lambda item, quoted_item: _restore_string_values(
                item, quoted_item, data_type.elementType
            ),
        )
    return (
        regexp_replace(quoted, f'"{_SENTINEL}([^"]*+)"|{_SENTINEL}', "$1")
        if isinstance(data_type, StringType)
        else value
    )


def _parse_nested_lenient(text: Column, data_type: DataType) -> Column:
    """Parse the values of an array or object as strings, then recurse into those declared as arrays or structs."""
    if isinstance(data_type, ArrayType):
        items = from_json(text, "array<string>")
        if not _is_container(data_type.elementType):
            return items
        # JSON embedded in a string has its quotes escaped, so it does not appear verbatim in the array text.
        return transform(
            items,
            lambda item: when(
                text.contains(item), _parse_nested_lenient(item, data_type.elementType)
            ),
        )

    def parse_field(value: Column, field: StructField) -> Column:
        if not _is_container(field.dataType):
            return value
        is_stringified_json = text.rlike(_key_pattern(field) + r'"\s*[\[{]')
        return when(~is_stringified_json, _parse_nested_lenient(value, field.dataType))

    return _eval_once(
        extract_string_fields(text, data_type.names),
        lambda fields: _struct_or_null(
            fields,
            {field.name: parse_field(fields[field.name], field) for field in data_type},
        ),
    )


def _struct_or_null(original: Column, fields: dict[str, Column]) -> Column:
    return when(
        original.isNotNull(),
        struct(*[value.alias(name) for name, value in fields.items()]),
    )


def _to_json_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return _struct_or_null(
            value,
            {
                name: _to_json_value(value[name], data_type[name].dataType)
                for name in sorted(data_type.names)
            },
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, (StructType, ArrayType, *DATETIME_TYPES)
    ):
        return transform(
            value, lambda element: _to_json_value(element, data_type.elementType)
        )
    return (
        datetime_to_millis(value, data_type)
        if isinstance(data_type, DATETIME_TYPES)
        else value
    )


def _map_leaf_types(
    data_type: DataType, fn: Callable[[DataType], DataType]
) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _map_leaf_types(field.dataType, fn))
                for field in data_type
            ]
        )
    return (
        ArrayType(_map_leaf_types(data_type.elementType, fn))
        if isinstance(data_type, ArrayType)
        else fn(data_type)
    )


def _leaf_types_to_string(data_type: DataType) -> DataType:
    return _map_leaf_types(data_type, lambda _: StringType())


def _datetime_types_to_long(data_type: DataType) -> DataType:
    return _map_leaf_types(
        data_type, lambda leaf: LongType() if isinstance(leaf, DATETIME_TYPES) else leaf
    )


def _contains_datetime_type(data_type: DataType) -> bool:
    return _datetime_types_to_long(data_type).simpleString() != data_type.simpleString()


def _restore_datetimes(value: Column, target_type: DataType) -> Column:
    if not _contains_datetime_type(target_type):
        return value
    if isinstance(target_type, StructType):
        return _struct_or_null(
            value,
            {
                name: _restore_datetimes(value[name], target_type[name].dataType)
                for name in target_type.names
            },
        )
    if isinstance(target_type, ArrayType):
        return transform(
            value, lambda element: _restore_datetimes(element, target_type.elementType)
        )
    return millis_to_datetime(value, target_type)


def _datetimes_in_range(value: Column, target_type: DataType) -> Column:
    if isinstance(target_type, StructType):
        in_range = lit(True)
        for field in target_type:
            if _contains_datetime_type(field.dataType):
                in_range &= _datetimes_in_range(value[field.name], field.dataType)
        return in_range
    if isinstance(target_type, ArrayType):
        return value.isNull() | forall(
            value, lambda element: _datetimes_in_range(element, target_type.elementType)
        )
    return value.isNull() | from_epoch_millis(value).isNotNull()
