"""Detect undeclared fields in write payloads and infer the type that a backend would assign to each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    get,
    json_object_keys,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import MapType, StringType

from indexloom.functions.documents import parse_object

_KINDS = ["text", "object", "boolean", "long", "float"]
# "7" and 7 are identical once parsed as strings, so every JSON string (keys included) gets this prefix first.
_TAG = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
# Captures the start of the first non-null value, including inside nested arrays.
_FIRST_VALUE = r"\A(?:[\[\],]|null)*+(-?\d++[.E]?|\"?.)"


def dynamic_fields(writes: DataFrame, declared_fields: list[str]) -> DataFrame:
    """Return each undeclared top-level `payload` key, the type of its first value and its type conflict count."""
    tagged_payload = regexp_replace("payload", _JSON_STRING, f'"{_TAG}$1')
    candidates = writes.filter(
        array_size(array_except(json_object_keys("payload"), lit(declared_fields))) > 0
    )
    entries = candidates.select(
        "seq",
        posexplode(parse_object(tagged_payload, MapType(StringType(), StringType()))),
    )
    undeclared = entries.filter(
        ~col("key").isin([_TAG + name for name in declared_fields])
    )
    # Deduplicate rows, keeping the last value when a key appears more than once in a payload.
    value_types = undeclared.groupBy("key", "seq").agg(
        max_by(_infer_kind_index(col("value")), "pos").alias("kind_no")
    )
    type_counts = (
        value_types.dropna()
        .groupBy("key", "kind_no")
        .agg(F.min("seq").alias("seq"), count("*").alias("n"))
    )
    return type_counts.groupBy(
        substr("key", lit(len(_TAG) + 1)).alias("field_name")
    ).agg(
        get(lit(_KINDS), min_by("kind_no", "seq")).alias("inferred_type"),
        F.min("seq").alias("first_seq"),
        F.sum("n").alias("n_values"),
        (F.sum("n") - min_by("n", "seq")).alias("n_conflicts"),
    )


def _infer_kind_index(value: Column) -> Column:
    """Return the `_KINDS` index of a parsed value's type, or null. Overflowing doubles parse as `"Infinity"`."""
    prefix = regexp_extract(value, _FIRST_VALUE, 1)
    type_checks = [
        prefix.isin(_TAG, f'"{_TAG}'),
        prefix == "{",
        prefix.isin("t", "f"),
        prefix.rlike(r"\d\z"),
        prefix != "",
    ]
    return coalesce(*[when(check, index) for index, check in enumerate(type_checks)])
