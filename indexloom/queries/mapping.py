"""Queries that show how the listing mapping indexes each field type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from indexloom.functions.segmentation import unicode_tokens
from indexloom.functions.values import date_form
from indexloom.operators.lists import (
    flatten_objects,
    explode_keywords,
    matches_flattened,
    matches_one_element,
)
from indexloom.operators.mapping import apply_mapping, build_invalid_value_checks
from indexloom.operators.parsing import evaluate_once
from indexloom.operators.skew import ensure_parallelism
from indexloom.queries.listings import LISTING, ListingsContext


def map_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast keyword fields to strings regardless of source type, and pass unmapped columns through.

    As a result, the numeric `sort_no` is indexed and sorted as a string.
    """
    return _load_mapped_records(
        spark, sf_dir, "category", "sort_no", "note", "updated_at"
    )


def map_text_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tokens and raw value of each title and summary.

    There is one row per non-null field. Tokens are lower-cased and joined with spaces; no stemming or
    stop word removal is applied.
    """
    return _unpivot_text_fields(
        _load_mapped_records(spark, sf_dir, "title", "summary"), ["title", "summary"]
    ).select(
        "pos",
        "field_name",
        "raw",
        _join_with_spaces("main").alias("tokens"),
        array_size("main").alias("n_tokens"),
    )


def map_copy_to(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's catch-all field and the number of non-null fields copied into it.

    The catch-all field lets one search cover title and summary. The brand also declares a copy target,
    but only text fields with the default analyzer are copied.
    """
    source_fields = LISTING.copied_to("all_text")
    n_sources = sum(
        col(f"{name}.raw").isNotNull().cast("int") for name in source_fields
    )
    return _load_mapped_records(spark, sf_dir, *source_fields).select(
        "pos",
        _join_with_spaces("all_text").alias("all_text"),
        array_size("all_text").alias("n_tokens"),
        n_sources.alias("n_sources"),
    )


def map_text_named_analyzer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each brand's tokens, lower-cased value and raw value.

    These support full-text search, case-insensitive matching and exact filters, respectively.
    """
    return _load_mapped_records(spark, sf_dir, "brand").select(
        "pos",
        _join_with_spaces("brand.main").alias("brand_tokens"),
        col("brand.text").alias("brand_text"),
        col("brand.raw").alias("brand_raw"),
    )


def map_pinyin_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the six subfields used to search, sort and group by a Chinese name.

    `main` and `text` hold the tokens, and `pinyin` their readings. The other three hold the whole name in
    raw, lower-cased and transliterated form. Characters missing from the dictionary are left unchanged.
    """
    return _load_mapped_records(spark, sf_dir, "item_name").select(
        "pos",
        *[
            _join_with_spaces(f"item_name.{subfield}").alias(f"name_{subfield}")
            for subfield in ("main", "text", "pinyin")
        ],
        *[
            col(f"item_name.{subfield}").alias(f"name_{subfield}")
            for subfield in ("raw", "raw_lower", "pinyin_raw")
        ],
    )


def map_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each listing date as a UTC timestamp and report its source format.

    The `form` is `datetime`, `date` or `epoch_millis`, or else `missing` or `bad`. Use it to check which
    formats writers send before a rebuild rejects their rows.
    """
    source = (
        ListingsContext(spark, sf_dir)
        .table("source_records")
        .withColumn("form", date_form(col("listed")))
    )
    return apply_mapping(source, LISTING.only("listed")).select(
        "pos", "form", col("listed").alias("listed_at")
    )


def map_scalars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast strings to booleans and numbers, and list the fields that fail in `bad_fields`.

    Casting is strict: padded values, empty strings and out-of-range numbers are invalid and become null.
    """
    mapping = LISTING.only("active", "stock", "rating", "price")
    invalid_checks = build_invalid_value_checks(
        struct(*mapping.record.names), mapping.record, mapping.fields
    )
    invalid_fields = concat_ws(
        ",", *[when(is_invalid, name) for name, is_invalid in invalid_checks.items()]
    )
    source = ListingsContext(spark, sf_dir).table("source_records")
    return apply_mapping(
        source.select("pos", *mapping.record.names, invalid_fields.alias("bad_fields")),
        mapping,
    )


def map_nested_object(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mapped shop and nested address fields of each record.

    Analyzers apply at any depth. A null object is distinguished from an object whose fields are all
    null.
    """
    return _load_mapped_records(spark, sf_dir, "shop").select(
        "pos",
        col("shop").isNotNull().alias("has_shop"),
        col("shop.address").isNotNull().alias("has_address"),
        _join_with_spaces("shop.shop_name.text").alias("shop_tokens"),
        col("shop.shop_name.raw").alias("shop_raw"),
        col("shop.address.city.text").alias("city_pinyin"),
        col("shop.address.city.raw").alias("city_raw"),
        "shop.address.zip",
    )


def map_string_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's distinct tags with their first position and occurrence count.

    A tag is a keyword: it is never tokenized, trimmed or lower-cased.
    """
    return explode_keywords(_load_mapped_records(spark, sf_dir, "tags"), "tags", "tag")


def map_object_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each record's variants into separate colour and quantity values, as the index stores them.

    Nulls are skipped, so the values of the two paths no longer align by `value_no`.
    """
    field_names = [field.name for field in LISTING.field("variants").fields]
    return flatten_objects(
        _load_mapped_records(spark, sf_dir, "variants"), "variants", field_names
    )


def match_object_list(
    spark: SparkSession, sf_dir: str, color: str = "red", min_qty: int = 10
) -> DataFrame:
    """Filter records by variant colour and quantity, and flag whether a single variant meets both conditions.

    The index flattens arrays, so one variant may match the colour and another the quantity.
    `same_element` is false for these cross-object matches.
    """
    conditions = (
        lambda variant: variant["color"] == color,
        lambda variant: variant["qty"] >= min_qty,
    )
    matches = (
        ListingsContext(spark, sf_dir)
        .table("source_records")
        .filter(matches_flattened(col("variants"), *conditions))
    )
    return matches.select(
        "pos",
        "record_id",
        matches_one_element(col("variants"), *conditions).alias("same_element"),
    )


def analyze_full_segmentation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each text field using the full Unicode word-boundary rules, and compare with the simple analyzer.

    Where `same_as_simple` is false, a backend's standard analyzer would return different matches from
    the searches here.
    """
    field_names = ["item_name", "title", "summary", "brand"]
    tokenized = evaluate_once(
        _unpivot_text_fields(
            _load_mapped_records(spark, sf_dir, *field_names), field_names
        ),
        "segments",
        unicode_tokens(col("raw")),
    )
    return tokenized.select(
        "pos",
        "field_name",
        _join_with_spaces("segments").alias("tokens"),
        array_size("segments").alias("n_tokens"),
        (col("segments") == col("main")).alias("same_as_simple"),
    )


def _load_mapped_records(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Load `pos` and the given columns from the source records, and apply the mapping."""
    listings = ListingsContext(spark, sf_dir)
    source = listings.table("source_records").select("pos", *columns)
    mapping = listings.mapping_of(*columns)
    return apply_mapping(
        ensure_parallelism(source, "pos") if mapping.text_paths() else source, mapping
    )


def _unpivot_text_fields(mapped: DataFrame, field_names: list[str]) -> DataFrame:
    """Unpivot the non-null mapped text fields into rows of `pos`, `field_name`, `raw` and `main`."""
    field_structs = [
        struct(lit(name).alias("field_name"), f"{name}.raw", f"{name}.main")
        for name in field_names
    ]
    return mapped.select("pos", inline(array(*field_structs))).filter(
        col("raw").isNotNull()
    )


def _join_with_spaces(tokens_col: str) -> Column:
    return array_join(tokens_col, " ")
