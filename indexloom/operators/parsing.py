"""Extract columns from JSON documents, parsing each document only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType

from indexloom.functions.caching import built_once
from indexloom.functions.documents import from_document, parse_fields_lenient


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression only once per row.

    The optimizer inlines a projected expression into every filter that references it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def with_parsed_record(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse the JSON in `column` into a typed `record` struct, which is null if the document is malformed."""
    return evaluate_once(df, "record", _parse_record(column, schema))


def with_raw_fields(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse the JSON in `column` into a `members` struct, preserving nesting and reading leaf values as strings.

    A malformed field does not affect the others. The struct is null if the input is not a JSON object.
    """
    return evaluate_once(df, "members", _parse_raw_fields(column, schema))


def parse_document_fields(documents: DataFrame, schema: StructType) -> DataFrame:
    """Replace `source_json` with one column per field, parsed by `with_raw_fields`."""
    passthrough_cols = [name for name in documents.columns if name != "source_json"]
    return with_raw_fields(documents, "source_json", schema).select(
        *passthrough_cols, "members.*"
    )


@built_once
def _parse_record(column: str, schema: StructType) -> Column:
    return from_document(col(column), schema)


@built_once
def _parse_raw_fields(column: str, schema: StructType) -> Column:
    return parse_fields_lenient(col(column), schema)
