"""Bulk-load files for a search backend: UTF-8 text with an action line before each document line.

index.json     settings and mapping for creating the index (full exports)
deletes/       delete actions, which must be sent first (incremental exports)
requests/      index actions and their documents, which can be sent in any order
without_id/    source rows that have no document id and cannot be sent (full exports)
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    replace,
    split,
    struct,
    to_json,
    when,
)

from indexloom.concurrency import run_concurrently
from indexloom.functions.documents import to_single_line
from indexloom.operators.changes import compute_net_changes
from indexloom.operators.mapping import source_json
from indexloom.operators.paging import is_first_in_page, page_number, with_doc_ids
from indexloom.sources.definition import index_definition
from indexloom.spec import IndexMapping
from indexloom.storage.files import Folder
from indexloom.storage.scratch import materialize, scratch_scope

_ACTION_START = '{"index":{"_index":'
_TARGET_SCHEMA = "struct<_index string, _id string, version bigint>"


def write_bulk_files(
    source: DataFrame,
    mapping: IndexMapping,
    index_name: str,
    path: str,
    base_version: int,
    id_rule: Column | None = None,
) -> None:
    """Export the full source as paginated bulk requests.

    Each page is sorted, written to a single file and versioned `base_version + page`, so later pages
    win regardless of file load order. `index.json` is written last, once the export is complete.
    """
    records = with_doc_ids(source, mapping, id_rule).withColumn(
        "page", page_number(col("pos"))
    )
    document = source_json(mapping)
    requests = (
        records.filter(col("doc_id").isNotNull())
        .repartition("page")
        .withColumn("_is_sent", is_first_in_page())
        .filter("_is_sent")
        .sortWithinPartitions("page", "doc_id")
        .select(_build_index_request(index_name, col("page") + base_version, document))
    )
    null_id_records = records.filter(col("doc_id").isNull()).select("pos", document)
    run_concurrently(
        source.sparkSession,
        lambda: requests.write.text(f"{path}/requests"),
        lambda: null_id_records.write.json(f"{path}/without_id"),
    )
    Folder(source.sparkSession, path).create_text(
        "index.json", json.dumps(index_definition(mapping), indent=2)
    )


@scratch_scope()
def write_bulk_changes(log: DataFrame, index_name: str, path: str) -> None:
    """Export a log's net changes as bulk actions, with at most one delete and one write per document."""
    net_changes = materialize(compute_net_changes(log))
    deletes = net_changes.filter(col("last_delete").isNotNull()).select(
        _build_action_line("delete", index_name)
    )
    request = _build_index_request(
        index_name, col("version_ms"), to_single_line(col("source_json"))
    )
    requests = net_changes.filter(col("version_ms").isNotNull()).select(request)
    run_concurrently(
        log.sparkSession,
        lambda: deletes.write.text(f"{path}/deletes"),
        lambda: requests.write.text(f"{path}/requests"),
    )


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's index actions as `index_name`, `doc_id`, `version_ms` and `source_json`."""
    # Delimit on the action prefix so each action stays with its document and files remain splittable.
    raw_requests = spark.read.text(f"{path}/requests", lineSep=f"\n{_ACTION_START}")
    text = col("value")
    request = when(text.startswith(_ACTION_START), text).otherwise(
        concat(lit(_ACTION_START), text)
    )
    target = from_json(get("lines", 0), f"index {_TARGET_SCHEMA}")["index"]
    return (
        raw_requests.select(split(request, "\n").alias("lines"))
        .select(target.alias("target"), get("lines", 1).alias("document"))
        .select("target.*", "document")
        .toDF("index_name", "doc_id", "version_ms", "source_json")
    )


def read_bulk_deletes(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's delete actions as `index_name` and `doc_id`."""
    actions = spark.read.schema(f"delete {_TARGET_SCHEMA}").json(f"{path}/deletes")
    return actions.select("delete._index", "delete._id").toDF("index_name", "doc_id")


def _build_action_line(
    action_type: str, index_name: str, *extra_fields: Column
) -> Column:
    target = struct(
        lit(index_name).alias("_index"), col("doc_id").alias("_id"), *extra_fields
    )
    return to_json(struct(target.alias(action_type)))


def _build_index_request(index_name: str, version: Column, document: Column) -> Column:
    action = _build_action_line(
        "index",
        index_name,
        version.alias("version"),
        lit("external").alias("version_type"),
    )
    # Prepend a space to documents that start with the action prefix so they are not parsed as actions.
    return replace(
        concat_ws("\n", action, document),
        lit(f"\n{_ACTION_START}"),
        lit(f"\n {_ACTION_START}"),
    )
