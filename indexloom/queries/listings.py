"""Record schema, index mapping and table access for the listing jobs."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StringType, StructType

from indexloom.operators.parsing import parse_document_fields
from indexloom.operators.skew import ensure_parallelism
from indexloom.plans.documents import attach_index
from indexloom.readings import Readings
from indexloom.sources.tables import (
    CHANGE_LOG_SCHEMA,
    SEARCH_RESPONSES_SCHEMA,
    SYNC_CALLS_SCHEMA,
    read_stream,
    table_path,
)
from indexloom.spec import Analyzer, Field, FieldType, IndexMapping
from indexloom.storage.scratch import get_checkpoint_dir, write_table
from indexloom.storage.store import IndexStore, Kind

ALIAS = "listings"

_ADDRESS = StructType().add("city", "string").add("zip", "string")
_SHOP = StructType().add("shop_name", "string").add("address", _ADDRESS)
_VARIANT = StructType().add("color", "string").add("qty", "integer")

LISTING = IndexMapping(
    record=StructType()
    .add("record_id", "string")
    .add("item_name", "string")
    .add("title", "string")
    .add("summary", "string")
    .add("brand", "string")
    .add("category", "string")
    .add("sort_no", "integer")
    .add("listed", "string")
    .add("active", "string")
    .add("stock", "string")
    .add("rating", "string")
    .add("price", "string")
    .add("shop", _SHOP)
    .add("tags", ArrayType(StringType()))
    .add("variants", ArrayType(_VARIANT))
    .add("note", "string")
    .add("updated_at", "timestamp_ntz"),
    id_field="record_id",
    fields=(
        Field("item_name", FieldType.TEXT, Analyzer.PINYIN),
        Field("title", FieldType.TEXT, copy_to="all_text"),
        Field("summary", FieldType.TEXT, copy_to="all_text"),
        Field("brand", FieldType.TEXT, Analyzer.RAW_LOWER, copy_to="all_text"),
        Field("category"),
        Field("sort_no", sort_default=True),
        Field("listed", FieldType.DATE),
        Field("active", FieldType.BOOLEAN),
        Field("stock", FieldType.INTEGER),
        Field("rating", FieldType.FLOAT),
        Field("price", FieldType.DOUBLE),
        Field(
            "shop",
            FieldType.OBJECT,
            fields=(
                Field("shop_name", FieldType.TEXT, Analyzer.STANDARD),
                Field(
                    "address",
                    FieldType.OBJECT,
                    fields=(
                        Field("city", FieldType.TEXT, Analyzer.PINYIN_RAW),
                        Field("zip"),
                    ),
                ),
            ),
        ),
        Field("tags", FieldType.LIST),
        Field(
            "variants",
            FieldType.LIST,
            fields=(Field("color"), Field("qty", FieldType.INTEGER)),
        ),
    ),
)

# String columns that hold a listing's content.
CONTENT_FIELDS = [
    "item_name",
    "title",
    "summary",
    "brand",
    "category",
    "listed",
    "active",
    "stock",
    "rating",
    "price",
]

_SCHEMAS = {
    "source_records": StructType(
        [*StructType().add("pos", "long").add("lookup_id", "long"), *LISTING.record]
    ),
    "index_docs": "doc_id string, version_ms bigint, source_json string",
    "change_log": CHANGE_LOG_SCHEMA,
    "sync_calls": SYNC_CALLS_SCHEMA,
    "search_responses": SEARCH_RESPONSES_SCHEMA,
    "saved_searches": "search_id bigint, search_type string, query_text string",
    "char_readings": "ch string, latin string, other_readings array<string>",
    "checked_readings": "check_id bigint, pos bigint, char_no int, reading string",
    "record_types": "type_id bigint, type_name string, parent_id bigint, index_name string",
    "field_specs": (
        "field_id bigint, type_id bigint, field_name string, declared_as string, ref_type_id bigint, "
        "field_type string, analyzer string, copy_to string, sort_default boolean, is_id boolean"
    ),
}


class ListingsContext:
    """Provides access to the input tables and output directory of a job run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        keep_replaced: int = 1,
    ):
        self.spark = spark
        self._keep_replaced = keep_replaced
        self._data_dir = data_dir
        self._out_dir = out_dir
        self._run_id = uuid.uuid4().hex

    def table(self, name: str) -> DataFrame:
        """Read an input table, applying its declared schema if it has one."""
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(table_path(self._data_dir, name))

    def source(self) -> DataFrame:
        """Read the source records with the schema inferred from the files, for jobs that validate before indexing."""
        return self.spark.read.parquet(table_path(self._data_dir, "source_records"))

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, table_path(self._data_dir, name), _SCHEMAS[name])

    def documents(self, *field_names: str) -> DataFrame:
        """Read `doc_id`, `version_ms` and the given fields of live documents, even if other fields are malformed."""
        return parse_document_fields(
            ensure_parallelism(self.table("index_docs"), "doc_id"),
            LISTING.only(*field_names).record,
        )

    def responses(self) -> DataFrame:
        """Read the search responses, repartitioned as needed for jobs that parse their documents."""
        return ensure_parallelism(self.table("search_responses"), "response_id")

    def searches(self, search_type: str) -> DataFrame:
        return self.table("saved_searches").filter(col("search_type") == search_type)

    @cached_property
    def readings(self) -> Readings:
        return Readings.load(self.table("char_readings"))

    @property
    def mapping(self) -> IndexMapping:
        return LISTING.with_readings(self.readings)

    def mapping_of(self, *field_names: str) -> IndexMapping:
        """Return the mapping for the given fields, loading the pinyin dictionary only if one of them needs it."""
        projected_mapping = LISTING.only(*field_names)
        return (
            projected_mapping.with_readings(self.readings)
            if projected_mapping.transliterated_paths()
            else projected_mapping
        )

    @property
    def out_dir(self) -> str:
        return (
            self._out_dir
            or f"{get_checkpoint_dir(self.spark)}/indexloom-output-{self._run_id}"
        )

    @cached_property
    def store(self) -> IndexStore:
        return IndexStore(self.spark, f"{self.out_dir}/indexes", self._keep_replaced)

    def publish_live_index(self, mapping: IndexMapping | None = None) -> IndexStore:
        """Publish the live documents table under `ALIAS` if no index exists there yet, and return the store."""
        if self.store.kind(ALIAS) == Kind.ABSENT:
            attach_index(
                self.store,
                f"{ALIAS}_live",
                table_path(self._data_dir, "index_docs"),
                mapping,
            )
            self.store.publish(ALIAS, f"{ALIAS}_live")
        return self.store

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to the output directory and return the written table."""
        return write_table(df, f"{self.out_dir}/{name}")
