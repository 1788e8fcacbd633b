"""Jobs that hydrate raw search responses into listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    map_keys,
    map_values,
    sort_array,
    when,
)

from indexloom.operators import hydration
from indexloom.operators.replay import detect_stale_hits
from indexloom.queries.listings import LISTING, ListingsContext
from indexloom.spec import REFRESH_INTERVAL_MS


def unpack_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode responses into one row per hit, with its raw source JSON and a summary of its highlights.

    Documents are not parsed, so malformed ones cause no failures, and null hits keep their position.
    Use this as the base table for analyzing search results.
    """
    highlighted_fields = concat_ws(",", sort_array(map_keys("highlight")))
    n_fragments = coalesce(
        array_size(flatten(array_compact(map_values("highlight")))), lit(0)
    )
    return hydration.unpack_hits(
        ListingsContext(spark, sf_dir).table("search_responses")
    ).select(
        "response_id",
        "hit_no",
        "searched_at",
        "doc_id",
        "version_ms",
        "source_json",
        highlighted_fields.alias("highlighted"),
        n_fragments.alias("n_fragments"),
    )


def hydrate_hits(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hydrate listings from responses in which every hit parses, and report the other responses.

    This is the strict policy, for callers that prefer no results to partial results. The first
    malformed hit of each failed response is written to `responses/has_failed=true`.
    """
    ctx = ListingsContext(spark, sf_dir, out_dir)
    records, _ = hydration.hydrate(
        ctx.responses(), LISTING.record, path=f"{ctx.out_dir}/responses"
    )
    return records.select(
        "response_id",
        "hit_no",
        *[
            f"record.{name}"
            for name in (
                "record_id",
                "item_name",
                "title",
                "sort_no",
                "price",
                "shop.address.city",
            )
        ],
        array_size("record.tags").alias("n_tags"),
        "record.updated_at",
    )


def hydrate_hits_highlighted(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hydrate listings with highlight fragments in the requested fields, and report failed hits.

    This is the lenient policy, for result pages. The first fragment replaces the field's text.
    Failed hits are written to `hits/has_failed=true`, and the remaining hits keep their `hit_no`.
    """
    ctx = ListingsContext(spark, sf_dir, out_dir)
    records, _ = hydration.hydrate_highlighted(
        ctx.responses(), LISTING.record, path=f"{ctx.out_dir}/hits"
    )
    display_columns = [
        f"record.{name}"
        for name in ("item_name", "title", "summary", "brand", "sort_no")
    ]
    return records.select("response_id", "hit_no", "doc_id", *display_columns)


def hydration_error_report(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each hit that fails hydration, with the reason and the number of records lost under the strict policy.

    The `reason` is `malformed`, or `no_fragment` or `not_text` for the requested `field_name`. Failed hits
    are written to `quarantined_hits` with their raw text.
    """
    ctx = ListingsContext(spark, sf_dir, out_dir)
    failures = hydration.hydrate_highlighted(ctx.responses(), LISTING.record).failures
    n_lost_strict = when(col("reason") == "malformed", col("n_hits")).otherwise(0)
    return ctx.save("quarantined_hits", failures).select(
        "response_id",
        "hit_no",
        "doc_id",
        "reason",
        "field_name",
        n_lost_strict.alias("n_lost_strict"),
    )


def find_stale_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hits that returned a deleted or outdated document after the index should have refreshed.

    Each hit is compared with the latest change to its document that arrived at least one refresh interval
    before the search. A high number of stale hits indicates indexing lag in the backend.
    """
    ctx = ListingsContext(spark, sf_dir)
    hits = hydration.unpack_hits(ctx.table("search_responses"), "doc_id", "version_ms")
    return detect_stale_hits(hits, ctx.table("change_log"), REFRESH_INTERVAL_MS)
