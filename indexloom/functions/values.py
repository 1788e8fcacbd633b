"""Strict parsers for typed fields. Malformed input returns null and never fails a job."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from indexloom.functions.epoch import from_epoch_millis
from indexloom.spec import FieldType

# Spark's casts trim whitespace and accept many other formats, so validate the format before casting.
_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_EPOCH_MILLIS_PATTERN = r"\A-?\d{1,13}\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def parse_boolean(text: Column) -> Column:
    return when(text.isin("true", "false"), text == "true")


def parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_float(text: Column) -> Column:
    return _parse_finite(text, "float")


def parse_double(text: Column) -> Column:
    return _parse_finite(text, "double")


def parse_date(text: Column) -> Column:
    """Parse text in one of `spec.DATE_FORMATS` as a UTC timestamp. Digit-only input is always epoch milliseconds."""
    parsed_datetime = when(
        text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz")
    )
    return parsed_datetime.when(
        text.rlike(_EPOCH_MILLIS_PATTERN), from_epoch_millis(text.try_cast("long"))
    )


def date_form(text: Column) -> Column:
    """Classify the format of a date string as `datetime`, `date`, `epoch_millis`, `missing` or `bad`."""
    return (
        when(text.isNull(), "missing")
        .when(text.rlike(_EPOCH_MILLIS_PATTERN), "epoch_millis")
        .when(parse_date(text).isNull(), "bad")
        .when(text.contains(" "), "datetime")
        .otherwise("date")
    )


def _parse_finite(text: Column, sql_type: str) -> Column:
    number = text.try_cast(sql_type)
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


PARSERS: dict[FieldType, Callable[[Column], Column]] = {
    FieldType.DATE: parse_date,
    FieldType.BOOLEAN: parse_boolean,
    FieldType.INTEGER: parse_integer,
    FieldType.FLOAT: parse_float,
    FieldType.DOUBLE: parse_double,
}
