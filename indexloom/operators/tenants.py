"""Multi-tenant record mapping, where each record is mapped by the field declarations of its type.

There may be too many indexes to run a job for each, so declarations are joined to the records instead
of being compiled. Input is in long format, one row per value: `type_id`, the record's unique `pos`, and
the field's `path`, `field_id` and `value` (as a string). Each list element is a separate row.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    map_from_arrays,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from indexloom.functions.analyzers import analyze
from indexloom.functions.ids import doc_id
from indexloom.functions.text import tokens
from indexloom.functions.values import PARSERS
from indexloom.operators.declarations import resolve_declared_fields
from indexloom.operators.skew import lookup_join
from indexloom.readings import Readings
from indexloom.spec import Analyzer, Field, FieldType, IndexMapping, MappingError

# A compiled mapping is a single projection, so its size must be capped.
MAX_COMPILED_FIELDS = 10_000
_WHOLE_VALUE_ANALYZERS = (Analyzer.RAW_LOWER, Analyzer.PINYIN_RAW)


def resolve_id_fields(types: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Return `type_id`, `index_name` and `id_field_id` (first id field, subtype first, or null) per indexed type."""
    first_id_field = min_by("field_id", struct("depth", "field_id")).alias(
        "id_field_id"
    )
    indexed_types = types.filter(col("index_name").isNotNull()).select(
        "type_id", "index_name"
    )
    return indexed_types.join(
        declared_fields.filter("is_id").groupBy("type_id").agg(first_id_field),
        "type_id",
        "left",
    )


def assemble_records(
    values: DataFrame, declared_fields: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Return one row per record in `indexes`, with `type_id`, `index_name`, `pos`, `doc_id`, `reason` and `values`.

    `reason` names the first invalid field, if any. Id fields only identify the document and are not validated.
    """
    with_index = lookup_join(values, indexes, "type_id", "inner", spread_by="pos")
    enriched = lookup_join(
        with_index,
        declared_fields,
        ["type_id", "path", "field_id"],
        "left",
        spread_by="pos",
        keys_like=values,
    )
    value = col("value")
    field_type = col("field_type")
    is_invalid = coalesce(
        *[
            when(field_type == name, parse(value).isNull())
            for name, parse in PARSERS.items()
        ]
    )
    invalid_field = when(
        value.isNotNull() & ~col("is_id") & is_invalid, struct("field_id", "path")
    )
    entry = struct(
        "path",
        "field_id",
        "is_id",
        "field_type",
        "analyzer",
        "copy_to",
        value.alias("raw"),
    )
    return enriched.groupBy("type_id", "index_name", "pos").agg(
        doc_id(
            F.min(when(col("is_id") & (col("field_id") == col("id_field_id")), value))
        ).alias("doc_id"),
        concat(lit("bad_value:"), F.min(invalid_field)["path"]).alias("reason"),
        sort_array(collect_list(when(value.isNotNull(), entry))).alias("values"),
    )


def map_records(records: DataFrame, readings: Readings) -> DataFrame:
    """Replace the `values` of assembled records with mapped `fields`, and add the `copy_to` tokens as `copies`.

    Each field has its `raw` value and, depending on its type, `main` tokens and `sub_fields`, a `date` or a `number`.
    """

    def map_field(entry: Column) -> Column:
        raw = entry["raw"]
        field_type = entry["field_type"]
        text = when(field_type == FieldType.TEXT, raw)
        sub_fields = [
            when(
                text.isNotNull() & (entry["analyzer"] == analyzer),
                _sub_fields(text, analyzer, readings),
            )
            for analyzer in Analyzer
            if analyzer.sub_fields
        ]
        numeric_types = (FieldType.INTEGER, FieldType.FLOAT, FieldType.DOUBLE)
        numbers = [
            when(field_type == name, PARSERS[name](raw).cast("double"))
            for name in numeric_types
        ]
        return (
            entry.withField("main", tokens(text))
            .withField("sub_fields", coalesce(*sub_fields))
            .withField(
                "date", when(field_type == FieldType.DATE, PARSERS[FieldType.DATE](raw))
            )
            .withField("number", coalesce(*numbers))
        )

    def build_copy_to_entry(target: Column) -> Column:
        return struct(
            target,
            flatten(
                F.filter("fields", lambda field: field["copy_to"] == target)["main"]
            ),
        )

    with_fields = records.withColumn("fields", transform("values", map_field))
    targets = array_distinct(array_compact("values.copy_to"))
    return with_fields.withColumn(
        "copies", map_from_entries(transform(targets, build_copy_to_entry))
    ).drop("values")


def build_tenant_mapping(
    types: DataFrame,
    fields: DataFrame,
    index_name: str,
    readings: Readings | None = None,
) -> IndexMapping:
    """Compile one tenant's declarations into a mapping for a dedicated index that all other jobs can use.

    The record schema stores scalars as strings. For duplicate field names, the first is kept, subtype first.
    """
    tenant_types = types.withColumn(
        "index_name", when(col("index_name") == index_name, col("index_name"))
    )
    rows = (
        resolve_declared_fields(tenant_types, fields)
        .orderBy("depth", "field_id")
        .take(MAX_COMPILED_FIELDS + 1)
    )
    if not 0 < len(rows) <= MAX_COMPILED_FIELDS:
        raise MappingError(
            f"{index_name} must be an index with 1 to {MAX_COMPILED_FIELDS} declared fields"
        )
    fields_by_prefix: dict[str, dict[str, Row]] = defaultdict(dict)
    for row in rows:
        fields_by_prefix[row.path.removesuffix(row.field_name)].setdefault(
            row.field_name, row
        )

    def compile_fields(prefix: str) -> tuple[StructType, tuple[Field, ...]]:
        schema, searchable_fields = StructType(), []
        for name, row in fields_by_prefix[prefix].items():
            data_type, nested_fields = (
                compile_fields(f"{row.path}.")
                if row.embeds_record
                else (StringType(), ())
            )
            if row.embeds_record and not nested_fields:
                continue
            schema.add(
                name,
                ArrayType(data_type) if row.field_type == FieldType.LIST else data_type,
            )
            if row.field_type:
                analyzer = row.analyzer if row.field_type == FieldType.TEXT else None
                field_args = (
                    row.field_type,
                    analyzer or Analyzer.DEFAULT,
                    row.copy_to,
                    row.sort_default,
                    nested_fields,
                )
                searchable_fields.append(Field(name, *field_args))
        return schema, tuple(searchable_fields)

    return IndexMapping(
        *compile_fields(""),
        next((row.field_name for row in rows if row.is_id), None),
        readings,
    )


def _sub_fields(text: Column, field_analyzer: Analyzer, readings: Readings) -> Column:
    """Build a map from sub-field name to terms. Whole-value analyzers produce a single term."""
    terms = [
        (
            array(analyze(text, analyzer, readings))
            if analyzer in _WHOLE_VALUE_ANALYZERS
            else analyze(text, analyzer, readings)
        )
        for analyzer in field_analyzer.sub_fields.values()
    ]
    return map_from_arrays(lit(list(field_analyzer.sub_fields)), array(*terms))
