"""Compute exact profiling statistics for sources and indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from indexloom.functions.pinyin import to_pinyin_key
from indexloom.functions.text import extract_han_characters
from indexloom.functions.values import PARSERS
from indexloom.operators.parsing import evaluate_once
from indexloom.readings import Readings
from indexloom.spec import IndexMapping


def field_numbers(df: DataFrame, n_fields: int) -> DataFrame:
    """Return one row per `field_no`, so that reports on `df` can include fields with no values."""
    return df.sparkSession.range(n_fields, numPartitions=1).select(
        col("id").cast("int").alias("field_no")
    )


def profile_fields(
    source: DataFrame, mapping: IndexMapping, field_names: list[str]
) -> DataFrame:
    """Return null, empty, invalid and distinct counts and the maximum byte length for each given string column."""
    value = col("value")
    field_no = col("field_no")
    is_invalid = lit(False)
    for field in mapping.fields:
        if field.name in field_names and field.type in PARSERS:
            is_invalid |= (
                (field_no == field_names.index(field.name))
                & value.isNotNull()
                & PARSERS[field.type](value).isNull()
            )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    # Pre-aggregate so that each distinct value is validated once and hot values are shuffled once per task.
    unpivoted = source.select(
        posexplode(array(*field_names)).alias("field_no", "value")
    )
    value_counts = unpivoted.groupBy("field_no", "value").count()
    zero_counts = field_numbers(source, len(field_names)).withColumn("count", lit(0))
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(get(lit(field_names), field_no).alias("field_name"))
        .agg(
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(value == "").alias("n_empty"),
            count_rows_where(is_invalid).alias("n_bad"),
            count(value).alias("n_distinct"),
            F.max(octet_length(value)).alias("max_bytes"),
        )
    )


def build_vocabulary(
    documents: DataFrame, tokens_by_field: dict[str, Column]
) -> DataFrame:
    """Return document frequency (`n_docs`) and total term frequency (`n_occurrences`) per `field_name` and `token`."""
    token_arrays = documents.select(
        posexplode(array(*tokens_by_field.values())).alias("field_no", "tokens")
    )
    counts = (
        _explode_occurrences(token_arrays, col("tokens"), "token")
        .groupBy("field_no", "token")
        .agg(count_if("is_first").alias("n_docs"), count("*").alias("n_occurrences"))
    )
    field_name = get(lit(list(tokens_by_field)), "field_no")
    return counts.select(
        field_name.alias("field_name"), "token", "n_docs", "n_occurrences"
    )


def find_missing_characters(
    source: DataFrame, text_cols: list[Column], dictionary: DataFrame
) -> DataFrame:
    """Return Han characters missing from the dictionary, with their occurrence count, record count and first position."""
    counts = (
        _explode_occurrences(
            source, extract_han_characters(concat_ws(" ", *text_cols)), "ch"
        )
        .groupBy("ch")
        .agg(
            count("*").alias("n_occurrences"),
            count_if("is_first").alias("n_records"),
            F.min("pos").alias("first_pos"),
        )
    )
    return counts.join(dictionary.select("ch"), "ch", "left_anti")


def group_spellings_by_pinyin(
    documents: DataFrame, field: str, readings: Readings
) -> DataFrame:
    """Return the document count, distinct spelling count and most frequent spelling per `pinyin` key of a field."""
    spelling_counts = documents.filter(col(field).isNotNull()).groupBy(field).count()
    return spelling_counts.groupBy(
        to_pinyin_key(col(field), readings).alias("pinyin")
    ).agg(
        F.sum("count").alias("n_docs"),
        count("*").alias("n_spellings"),
        F.min(struct(-col("count"), field))[field].alias("top_spelling"),
    )


def _explode_occurrences(df: DataFrame, items: Column, name: str) -> DataFrame:
    """Explode `items`. `is_first` flags each value once per source row, so rows can be counted without `distinct`."""
    with_sorted_items = evaluate_once(df, "_items", sort_array(items))
    exploded = with_sorted_items.select("*", posexplode("_items").alias("_index", name))
    return exploded.withColumn(
        "is_first", ~get("_items", col("_index") - 1).eqNullSafe(col(name))
    )
