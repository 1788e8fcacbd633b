"""Rebuild all tenant indexes in a single job, each from its record type's declaration.

Tenants share the tables of one stored index and cut over together. Use `read_tenant_index` to read one by name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, get, lit, split

from indexloom.concurrency import run_concurrently
from indexloom.operators.declarations import resolve_declared_fields, fields_to_mappings
from indexloom.operators.paging import (
    find_excluded_rows_from_validated,
    select_indexable_records,
)
from indexloom.operators.tenants import assemble_records, resolve_id_fields, map_records
from indexloom.plans.rebuild import LEFT_OUT
from indexloom.readings import Readings
from indexloom.storage.buckets import estimate_load_bucket_count
from indexloom.storage.scratch import materialize, scratch_scope
from indexloom.storage.snapshot import DOCUMENTS
from indexloom.storage.store import Cutover, IndexNotFoundError, IndexStore

# Tables stored alongside the documents, in addition to `LEFT_OUT`.
TENANT_INDEXES = "tenant_indexes"
MAPPED_PATHS = "mapped_paths"
REFUSED_TYPES = "refused_types"


@scratch_scope()
def rebuild_tenants(
    store: IndexStore,
    types: DataFrame,
    fields: DataFrame,
    values: DataFrame,
    readings: Readings,
    alias: str,
    suffix: str,
) -> Cutover:
    """Index the records in `values` (see `operators.tenants`) using their declarations and publish under `alias`.

    Within each type, duplicate ids and invalid values are handled as in a regular rebuild. A type without
    an id field is rejected along with its records, without failing the other types.
    """
    declared_fields = materialize(resolve_declared_fields(types, fields))
    indexes = materialize(resolve_id_fields(types, declared_fields))
    has_id = col("id_field_id").isNotNull()
    records = assemble_records(values, declared_fields, indexes.filter(has_id))
    # Prefix document ids with the type id to avoid collisions across tenants.
    records = materialize(
        records.withColumn("doc_id", concat("type_id", lit(":"), "doc_id"))
    )
    unprefixed_id = get(split("doc_id", ":", 2), 1)
    buckets = estimate_load_bucket_count(records)
    with store.create(alias + suffix, buckets=buckets) as snapshot:
        excluded = materialize(
            find_excluded_rows_from_validated(records, col("reason"))
        )
        documents = map_records(
            select_indexable_records(records, excluded, buckets).drop("reason"),
            readings,
        )
        documents = documents.withColumns(
            {"key": col("doc_id"), "doc_id": unprefixed_id}
        )
        exclusion_report = excluded.join(
            records.select("pos", "type_id"), "pos"
        ).withColumn("doc_id", unprefixed_id)
        rejected_types = indexes.filter(~has_id).select(
            "type_id", "index_name", lit("no_id").alias("reason")
        )
        run_concurrently(
            store.spark,
            lambda: snapshot.write(DOCUMENTS, documents, key="key"),
            lambda: snapshot.write(LEFT_OUT, exclusion_report),
            lambda: snapshot.write(MAPPED_PATHS, fields_to_mappings(declared_fields)),
            lambda: snapshot.write(TENANT_INDEXES, indexes.filter(has_id)),
            lambda: snapshot.write(REFUSED_TYPES, rejected_types),
        )
    return store.publish(alias, snapshot.name)


def read_tenant_index(store: IndexStore, alias: str, index_name: str) -> DataFrame:
    """Return the published documents of one tenant's index."""
    snapshot = store.resolve(alias)
    tenant_filter = col("index_name") == index_name
    if snapshot.read(TENANT_INDEXES).filter(tenant_filter).isEmpty():
        raise IndexNotFoundError(f"{alias} has no index named {index_name}")
    return snapshot.read().filter(tenant_filter).drop("key")
