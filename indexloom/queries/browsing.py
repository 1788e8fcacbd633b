"""Jobs that sort, group and aggregate the live index by its mapped fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, trunc

from indexloom.functions.pinyin import to_pinyin_key
from indexloom.operators.mapping import map_documents
from indexloom.operators.ordering import number_rows_within
from indexloom.operators.profiling import group_spellings_by_pinyin, build_vocabulary
from indexloom.operators.skew import ensure_parallelism
from indexloom.plans.documents import number_in_default_order
from indexloom.queries.listings import LISTING, ListingsContext
from indexloom.storage.scratch import materialize


def default_sort_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a row number, ordered by the mapping's default sort field.

    `place` is contiguous, so it can be used for pagination and exports. The field is a keyword and sorts
    lexicographically (10 before 9), with nulls last.
    """
    return number_in_default_order(
        ensure_parallelism(
            ListingsContext(spark, sf_dir).table("index_docs"), "doc_id"
        ),
        LISTING,
    )


def sort_by_pinyin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank documents alphabetically by name within each category, sorting Chinese names by pinyin.

    Code point order is not meaningful to users. `place` starts at 1 in each category, and
    null names sort last.
    """
    ctx = ListingsContext(spark, sf_dir)
    names = ctx.documents("category", "item_name").drop("version_ms")
    with_pinyin = names.withColumn(
        "name_pinyin", to_pinyin_key(col("item_name"), ctx.readings)
    )
    return number_rows_within(
        materialize(with_pinyin),
        "category",
        [asc_nulls_last("name_pinyin"), "doc_id"],
        "place",
    )


def group_by_pinyin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group item names by pinyin key to find homophones.

    Multiple spellings for one key often indicate a single item entered inconsistently. `top_spelling`
    is the most frequent spelling.
    """
    ctx = ListingsContext(spark, sf_dir)
    groups = group_spellings_by_pinyin(
        ctx.documents("item_name"), "item_name", ctx.readings
    )
    return groups.withColumnRenamed("pinyin", "name_pinyin")


def term_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the vocabulary of each analyzed field and of the catch-all field.

    Reports each token's document frequency and total term frequency, which help identify stop words
    and misspellings.
    """
    field_names = ["item_name", "title", "summary", "brand"]
    token_columns = {name: col(f"{name}.main") for name in field_names} | {
        "all_text": col("all_text")
    }
    return build_vocabulary(
        _load_mapped_fields(spark, sf_dir, *field_names), token_columns
    )


def aggregate_typed_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate stock and prices of active listings by listing month and category.

    Invalid values are treated as null, and listings without a valid date are excluded.
    """
    listings = _load_mapped_fields(
        spark, sf_dir, "active", "listed", "category", "stock", "price"
    )
    month = trunc(col("listed").cast("date"), "month").alias("listed_month")
    grouped = listings.filter("active").groupBy(month, "category")
    return grouped.agg(
        count("*").alias("n_docs"),
        F.sum("stock").alias("total_stock"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("avg_price"),
    ).filter(col("listed_month").isNotNull())


def _load_mapped_fields(
    spark: SparkSession, sf_dir: str, *field_names: str
) -> DataFrame:
    ctx = ListingsContext(spark, sf_dir)
    return map_documents(
        ensure_parallelism(ctx.table("index_docs"), "doc_id"),
        ctx.mapping_of(*field_names),
    ).select("fields.*")
