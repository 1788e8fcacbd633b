"""Index dump files: one JSON line per document, with `_id`, `_version` and `_source`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    rtrim,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from indexloom.functions.documents import (
    from_document,
    parse_fields_lenient,
    to_single_line,
)
from indexloom.operators.parsing import evaluate_once
from indexloom.operators.skew import ensure_parallelism

# Matches the line prefix that `write_dump` emits before the document body.
_STANDARD_PREFIX_PATTERN = (
    r'\A\{"_id":"(?:[^"\\]++|\\.)*+","_version":-?\d++,"_source":'
)
_ENVELOPE_SCHEMA = (
    StructType().add("_id", "string").add("_version", "string").add("_source", "string")
)


def write_dump(documents: DataFrame, path: str) -> None:
    """Dump documents with their JSON unchanged, except that line breaks are replaced with spaces."""
    metadata = to_json(
        struct(col("doc_id").alias("_id"), col("version_ms").alias("_version"))
    )
    body = to_single_line(coalesce("source_json", lit("null")))
    documents.select(
        concat(rtrim(metadata, lit("}")), lit(',"_source":'), body, lit("}"))
    ).write.text(path)


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each `line` into `doc_id`, `version_ms`, `source_json` and a typed `record` (null if malformed).

    Lines in the standard layout preserve the document JSON verbatim. Otherwise the JSON is normalized.
    """
    lines = ensure_parallelism(spark.read.text(path).toDF("line"), "line")
    lines = evaluate_once(
        lines, "head", regexp_extract("line", _STANDARD_PREFIX_PATTERN, 0)
    )
    is_standard_layout = (col("head") != "") & col("line").endswith("}}")
    envelope = when(is_standard_layout, concat("head", lit("null}"))).otherwise(
        col("line")
    )
    lines = evaluate_once(
        lines, "envelope", parse_fields_lenient(envelope, _ENVELOPE_SCHEMA)
    )
    raw_source = substring(
        "line", length("head") + 1, length("line") - length("head") - 1
    )
    documents = lines.select(
        "line",
        col("envelope._id").alias("doc_id"),
        col("envelope._version").try_cast("long").alias("version_ms"),
        when(is_standard_layout, raw_source)
        .otherwise(col("envelope._source"))
        .alias("source_json"),
    )
    has_id_and_version = col("doc_id").isNotNull() & col("version_ms").isNotNull()
    return evaluate_once(
        documents,
        "record",
        when(has_id_and_version, from_document(col("source_json"), schema)),
    )
