"""Deserialize search responses into typed records. These transformations do not shuffle, so they support streaming."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    element_at,
    format_string,
    get,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    raise_error,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructType

from indexloom.functions.documents import from_document
from indexloom.operators.parsing import evaluate_once, with_parsed_record


class HydrationResult(NamedTuple):
    """The typed records parsed from search responses, and the hits that failed hydration."""

    records: DataFrame
    failures: DataFrame


def unpack_hits(responses: DataFrame, *hit_fields: str) -> DataFrame:
    """Return one row per hit with its response columns, `n_hits`, 1-based `hit_no` and the hit's fields.

    Spark reads an exploded struct in full, so pass `hit_fields` to prune it if the documents are not needed.
    """
    response_cols = [name for name in responses.columns if name != "hits"]
    if hit_fields:
        responses = responses.withColumn(
            "hits", arrays_zip(*[col("hits")[name].alias(name) for name in hit_fields])
        )
    with_counts = responses.withColumn("n_hits", array_size("hits"))
    hits = with_counts.select(
        *response_cols, "n_hits", posexplode("hits").alias("index", "hit")
    )
    return hits.select(
        *response_cols, "n_hits", (col("index") + 1).alias("hit_no"), "hit.*"
    )


def hydrate(
    responses: DataFrame,
    schema: StructType,
    *,
    fail_fast: bool = False,
    path: str | None = None
) -> HydrationResult:
    """Parse hits strictly: one malformed document fails its whole response, or the whole job if `fail_fast` is set.

    Records have `response_id`, `hit_no` and `record`. Failures hold each failed response's first malformed hit.
    If both outputs are needed, pass `path` to write them there and parse the documents only once.
    """
    all_records = transform(
        "hits.source_json", lambda source_json: from_document(source_json, schema)
    )
    parsed = evaluate_once(responses, "records", all_records)
    first_malformed_pos = array_position(
        transform("records", lambda record: record.isNull()), True
    ).cast("int")
    has_failed = (first_malformed_pos > 0).eqNullSafe(True)
    if fail_fast:
        error_message = format_string(
            "response %s has a malformed document at hit %s",
            "response_id",
            first_malformed_pos,
        )
        has_failed = when(has_failed, raise_error(error_message)).otherwise(False)
    failed_hit_cols = [
        element_at("hits", first_malformed_pos)[name].alias(name)
        for name in ("doc_id", "source_json")
    ]
    failure = struct(
        array_size("hits").alias("n_hits"),
        first_malformed_pos.alias("hit_no"),
        *failed_hit_cols
    )
    flagged = parsed.withColumn("has_failed", has_failed).select(
        "response_id",
        when(~col("has_failed"), col("records")).alias("records"),
        when(col("has_failed"), failure).alias("failure"),
        "has_failed",
    )
    valid, failed = _split_valid_and_failed(flagged, path)
    records = (
        valid.select(
            "response_id", posexplode_outer("records").alias("index", "record")
        )
        .filter(col("index").isNotNull())
        .select("response_id", (col("index") + 1).alias("hit_no"), "record")
    )
    return HydrationResult(records, failed.select("response_id", "failure.*"))


def overlay_highlights(responses: DataFrame, schema: StructType) -> DataFrame:
    """Return every hit with its `record`, replacing each requested text field with its first highlight fragment.

    Failed hits have a `reason`: `malformed`, `no_fragment` or `not_text`. For the last two,
    `field_name` is the first requested field whose highlight cannot be applied.
    """
    non_text_fields = [field.name for field in schema if field.dataType != StringType()]

    def get_first_fragment(name: Column) -> Column:
        return get(try_element_at("highlight", name), 0)

    def has_invalid_highlight(name: Column) -> Column:
        return array_contains(map_keys("highlight"), name) & (
            get_first_fragment(name).isNull() | name.isin(non_text_fields)
        )

    def apply_highlight(name: str) -> Column:
        if name in non_text_fields:
            return col("record")[name]
        return coalesce(
            when(
                array_contains("highlight_fields", name), get_first_fragment(lit(name))
            ),
            col("record")[name],
        )

    is_parsed = col("record").isNotNull()
    hits = with_parsed_record(unpack_hits(responses), "source_json", schema)
    hits = hits.withColumn(
        "field_name",
        when(is_parsed, get(F.filter("highlight_fields", has_invalid_highlight), 0)),
    )
    reason = (
        when(~is_parsed, "malformed")
        .when(col("field_name").isNull(), None)
        .when(get_first_fragment(col("field_name")).isNull(), "no_fragment")
        .otherwise("not_text")
    )
    record = when(
        reason.isNull(),
        struct(*[apply_highlight(name).alias(name) for name in schema.names]),
    )
    return hits.withColumns({"reason": reason, "record": record}).drop(
        "highlight", "highlight_fields"
    )


def hydrate_highlighted(
    responses: DataFrame, schema: StructType, *, path: str | None = None
) -> HydrationResult:
    """Apply `overlay_highlights` leniently, rejecting only the hits that fail. See `hydrate` for `path`."""
    has_failed = col("reason").isNotNull()
    failure_cols = {
        "has_failed": has_failed,
        "source_json": when(has_failed, col("source_json")),
    }
    records, failures = _split_valid_and_failed(
        overlay_highlights(responses, schema).withColumns(failure_cols), path
    )
    return HydrationResult(
        records.drop("source_json", "reason", "field_name"), failures.drop("record")
    )


def _split_valid_and_failed(
    df: DataFrame, path: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and failed rows. If `path` is given, write them there partitioned by `has_failed` first."""
    if path:
        df.write.partitionBy("has_failed").parquet(path)
        df = df.sparkSession.read.schema(df.schema).parquet(path)
    return df.filter("NOT has_failed").drop("has_failed"), df.filter("has_failed").drop(
        "has_failed"
    )
