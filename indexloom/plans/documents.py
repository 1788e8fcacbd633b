"""Creates, writes and reads the document table of an index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.types import StructType

from indexloom.operators.mapping import map_documents
from indexloom.operators.ordering import number_rows
from indexloom.spec import FieldType, IndexMapping, MappingError
from indexloom.storage.buckets import estimate_bucket_count
from indexloom.storage.scratch import materialize
from indexloom.storage.snapshot import DOCUMENTS, Snapshot
from indexloom.storage.store import IndexStore

# Lineage columns `pos`, `seq` and `call_id` identify the source row, change and call that wrote a document, if any.
# An index with a mapping also has `fields`, the mapped form of the document.
DOCUMENT_SCHEMA = (
    StructType()
    .add("doc_id", "string")
    .add("version_ms", "long")
    .add("source_json", "string")
    .add("pos", "long")
    .add("seq", "long")
    .add("call_id", "long")
)
_HAS_UNMAPPED_ROWS = "has_unmapped_rows"


def create_index(
    store: IndexStore,
    name: str,
    documents: DataFrame | None = None,
    mapping: IndexMapping | None = None,
    n_buckets: int | None = None,
) -> None:
    """Create an index, empty or from `doc_id`, `version_ms` and `source_json` rows. Estimate `n_buckets` if omitted."""
    with store.create(name, mapping, n_buckets) as snapshot:
        snapshot.declare(DOCUMENTS, DOCUMENT_SCHEMA, key="doc_id")
        if documents is not None:
            write_documents(snapshot, documents)


def attach_index(
    store: IndexStore,
    name: str,
    path: str,
    mapping: IndexMapping | None = None,
    n_buckets: int | None = None,
) -> None:
    """Register an existing Parquet table of documents as an index. The source table is never modified.

    Rows are mapped on read until `compact_index` persists the mapped form. They are copied into buckets
    only once the ids written since attaching are too many to broadcast, so reads never shuffle them.
    """
    with store.create(name, mapping, n_buckets) as snapshot:
        snapshot.declare(DOCUMENTS, DOCUMENT_SCHEMA, key="doc_id")
        snapshot.attach(DOCUMENTS, path)
        snapshot.progress[_HAS_UNMAPPED_ROWS] = True


def compact_index(store: IndexStore, alias: str, n_buckets: int | None = None) -> None:
    """Compact the documents into one directory so reads are a plain scan. Estimate `n_buckets` from size if omitted."""
    with store.edit(alias) as snapshot:
        snapshot.buckets = n_buckets or estimate_bucket_count(snapshot.read())
        snapshot.overwrite(DOCUMENTS, _mapped_documents(snapshot), key="doc_id")
        snapshot.progress.pop(_HAS_UNMAPPED_ROWS, None)


def read_index(
    store: IndexStore, alias: str, *, in_default_order: bool = False
) -> DataFrame:
    """Read the documents of the index that `alias` resolves to, including `fields` if it has a mapping."""
    snapshot = store.resolve(alias)
    documents = _mapped_documents(snapshot)
    if in_default_order:
        return documents.orderBy(
            col(_sort_field_path(snapshot.mapping)).asc_nulls_last(), "doc_id"
        )
    return documents


def number_in_default_order(documents: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Return `doc_id`, `sort_key` and row number `place` for pagination and export. Keywords sort lexicographically."""
    sort_key = _sort_field_path(mapping)
    if "fields" not in documents.columns:
        documents = map_documents(documents, mapping.only(mapping.sort_field.name))
    keyed_docs = materialize(
        documents.select("doc_id", col(sort_key).alias("sort_key"))
    )
    return number_rows(keyed_docs, [asc_nulls_last("sort_key"), "doc_id"], "place")


def write_documents(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Write documents and tombstones, applying the index mapping unless the rows are already mapped."""
    if snapshot.mapping and "fields" not in df.columns:
        df = map_documents(df, snapshot.mapping)
    snapshot.declare(DOCUMENTS, DOCUMENT_SCHEMA, key="doc_id")
    present_columns = [
        column for column in DOCUMENT_SCHEMA if column.name in df.columns
    ]
    casts = {
        column.name: col(column.name).cast(column.dataType)
        for column in present_columns
    }
    return snapshot.write(DOCUMENTS, df.withColumns(casts))


def _mapped_documents(snapshot: Snapshot) -> DataFrame:
    documents = snapshot.read()
    if snapshot.mapping and (
        snapshot.progress.get(_HAS_UNMAPPED_ROWS) or "fields" not in documents.columns
    ):
        return map_documents(documents, snapshot.mapping)
    return documents


def _sort_field_path(mapping: IndexMapping | None) -> str:
    field = mapping.sort_field if mapping else None
    if field is None:
        raise MappingError("no field is declared as the default sort field")
    return (
        f"fields.{field.name}.raw"
        if field.type == FieldType.TEXT
        else f"fields.{field.name}"
    )
