"""Resolve and validate record declarations for many tenants at once, using two input tables.

`types` has `type_id`, `parent_id` and `index_name`. `fields` holds each type's directly declared fields:
`field_id`, `type_id`, `field_name`, `declared_as`, `ref_type_id`, `field_type` (null if the field
is not mapped), `analyzer`, `copy_to`, `sort_default` and `is_id`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    nullif,
    size,
    struct,
    when,
)

from indexloom.operators.graph import DirectedGraph, hops_per_pass, find_ancestors
from indexloom.operators.ordering import preceding_frame, number_rows_within
from indexloom.operators.skew import lookup_join
from indexloom.spec import DATE_FORMATS, SORTABLE_SUB_FIELD, Analyzer, FieldType
from indexloom.storage.scratch import materialize, materialize_with_metric

# Valid `declared_as` values for a LIST field.
LIST_TYPES = ("List", "Set")


def resolve_inherited_fields(types: DataFrame, fields: DataFrame) -> DataFrame:
    """Return each type's own and inherited fields with their `depth` and `place`, ranked subtype first.

    `hidden` flags a field shadowed by an earlier one with the same name; `chosen_id` flags the first id field.
    Fields are ranked once within their declaring type, so each window partition here holds at most
    one row per ancestor, regardless of how many fields a type has.
    """
    own_fields = fields.select(
        col("type_id").alias("declarer"), "field_id", "field_name", "is_id"
    )
    ancestors = _resolve_ancestors_with_offsets(types, own_fields)
    all_fields = lookup_join(
        ancestors,
        _rank_own_fields(own_fields),
        "declarer",
        "inner",
        spread_by="type_id",
        bounded_by=own_fields,
    )
    is_duplicate = col("is_first_of_name").isNull()
    name_window = Window.partitionBy(
        "type_id", "field_name", when(is_duplicate, col("field_id"))
    )
    return all_fields.select(
        "type_id",
        "field_id",
        "field_name",
        "depth",
        (col("n_fields_before") + col("own_place")).cast("int").alias("place"),
        (is_duplicate | (col("depth") > F.min("depth").over(name_window))).alias(
            "hidden"
        ),
        col("field_id").eqNullSafe(col("chosen_field_id")).alias("chosen_id"),
    )


def validate_declarations(types: DataFrame, fields: DataFrame) -> DataFrame:
    """Return `type_id`, `field_id` and `problem` for declarations a rebuild would reject or silently ignore."""
    ancestors = _resolve_ancestors(types)
    mapped_fields = _get_mapped_fields(types, fields)
    field_type = col("field_type")
    rules = {
        "bad_list": (field_type == FieldType.LIST)
        & ~col("declared_as").isin(*LIST_TYPES),
        "analyzer_on_non_text": _has_analyzer()
        & ~field_type.isin(FieldType.TEXT, FieldType.LIST, FieldType.OBJECT),
        "copy_ignored": (col("copy_to") != "") & ~_is_default_text(),
    }
    violations = array_compact(
        array(*[when(is_violated, problem) for problem, is_violated in rules.items()])
    )
    field_errors = mapped_fields.select(
        "type_id", "field_id", explode(violations).alias("problem")
    )

    id_declarers = (
        fields.filter("is_id").select(col("type_id").alias("declarer")).distinct()
    )
    types_with_id = lookup_join(
        ancestors, id_declarers, "declarer", "left_semi", spread_by="type_id"
    )
    types_without_id = _get_indexed_types(types).join(
        types_with_id, "type_id", "left_anti"
    )
    id_errors = types_without_id.select("type_id", lit("no_id").alias("problem"))

    name_errors = _find_duplicate_field_names(ancestors, mapped_fields).select(
        "type_id", "field_id", lit("duplicate_name").alias("problem")
    )
    return field_errors.unionByName(name_errors).unionByName(
        id_errors, allowMissingColumns=True
    )


def resolve_declared_fields(types: DataFrame, fields: DataFrame) -> DataFrame:
    """Return own, inherited and embedded fields, one row per indexed `type_id`, dotted `path` and `field_id`.

    `depth` is the inheritance depth of the field, or of its outermost enclosing field. `is_id` is true
    only for top-level fields, and `copy_to` is set only where it takes effect.
    """
    known_type_fields = lookup_join(
        fields, types.select("type_id"), "type_id", "left_semi", spread_by="field_id"
    )
    own_fields = known_type_fields.withColumnRenamed("type_id", "declarer")
    scopes = (
        _resolve_scopes(types, own_fields.filter(_embeds_record()))
        .groupBy("type_id", "prefix", "declarer")
        .agg(F.min("depth"))
    )
    scopes = scopes.toDF("type_id", "prefix", "declarer", "depth")
    return lookup_join(
        scopes, own_fields, "declarer", "inner", spread_by="type_id"
    ).select(
        "type_id",
        concat("prefix", "field_name").alias("path"),
        *("field_id", "field_name", "depth", "field_type", "analyzer", "sort_default"),
        when(_is_default_text(), nullif("copy_to", lit(""))).alias("copy_to"),
        (col("is_id") & (col("prefix") == "")).alias("is_id"),
        _embeds_record().eqNullSafe(True).alias("embeds_record"),
    )


def build_flat_mappings(types: DataFrame, fields: DataFrame) -> DataFrame:
    """Build each indexed type's mapping: one row per `path` and field, with sub-fields, analyzers and date formats."""
    return fields_to_mappings(resolve_declared_fields(types, fields))


def fields_to_mappings(declared_fields: DataFrame) -> DataFrame:
    """Convert the output of `resolve_declared_fields` to flat mappings."""
    leaf_fields = declared_fields.filter(
        col("field_type").isNotNull() & ~col("embeds_record")
    )
    entries = leaf_fields.select(
        "type_id", "path", "field_id", inline(_field_mapping_entries())
    )
    date_formats = when(col("mapped_type") == "date", "||".join(DATE_FORMATS))
    return entries.withColumns(
        {"path": concat("path", "suffix"), "format": date_formats}
    ).drop("suffix")


def build_mapping_lines(types: DataFrame, mappings: DataFrame) -> DataFrame:
    """Sort flat mappings by `index_name` so that each mapping's rows are contiguous, regardless of its size.

    An index with no mapped fields gets a single row with a null path.
    """
    indexes = _get_indexed_types(types)
    empty_indexes = indexes.join(
        mappings.select("type_id").distinct(), "type_id", "left_anti"
    )
    index_mappings = lookup_join(
        mappings, indexes, "type_id", "inner", spread_by="path"
    )
    lines = index_mappings.select("index_name", *mappings.columns).unionByName(
        empty_indexes, allowMissingColumns=True
    )
    return lines.orderBy("index_name", "path", "field_id")


def find_conflicting_paths(mappings: DataFrame) -> DataFrame:
    """Find paths in flat mappings that have conflicting definitions within the same index."""
    definitions = mappings.groupBy(
        "type_id", "path", "mapped_type", "analyzer", "copy_to"
    ).agg(count("*").alias("n"), F.min("field_id").alias("field_id"))
    path_stats = definitions.groupBy("type_id", "path").agg(
        F.sum("n").alias("n_fields"),
        count("*").alias("n_definitions"),
        F.min("field_id").alias("first_field_id"),
        (F.min("mapped_type") != F.max("mapped_type")).alias("types_differ"),
    )
    return path_stats.filter(col("n_definitions") > 1)


def find_type_dependencies(types: DataFrame, fields: DataFrame) -> DataFrame:
    """Return each index's own type and all types it transitively inherits from or embeds, with their `distance`.

    `in_loop` flags a dependency that is part of an inheritance or embedding cycle.
    """
    embedding_edges = (
        _get_mapped_fields(types, fields)
        .filter(_embeds_record())
        .select("type_id", "ref_type_id")
    )
    edges = (
        types.select("type_id", "parent_id")
        .union(embedding_edges)
        .toDF("source", "target")
        .dropna()
    )
    known_types = types.select(col("type_id").alias("target"))
    graph = DirectedGraph(
        lookup_join(edges, known_types, "target", "left_semi", spread_by="source")
    )
    paths = graph.paths_from(_get_indexed_types(types).select("type_id")).filter(
        col("source") != col("target")
    )
    self_paths = _get_indexed_types(types).select("type_id", "type_id", lit(0))
    dependencies = paths.union(self_paths).toDF("type_id", "used_type_id", "distance")
    cyclic_types = (
        graph.loops_among(dependencies)
        .toDF("used_type_id")
        .withColumn("in_loop", lit(True))
    )
    by_index = lookup_join(
        dependencies,
        _get_indexed_types(types),
        "type_id",
        "inner",
        spread_by="used_type_id",
    )
    flagged = lookup_join(
        by_index, cyclic_types, "used_type_id", "left", spread_by="type_id"
    ).fillna({"in_loop": False})
    return flagged.select(
        "type_id", "index_name", "used_type_id", "distance", "in_loop"
    )


def _get_indexed_types(types: DataFrame) -> DataFrame:
    return types.filter(col("index_name").isNotNull()).select("type_id", "index_name")


def _resolve_ancestors(
    types: DataFrame, type_ids: DataFrame | None = None
) -> DataFrame:
    """Return `declarer` and `depth` for each `type_id` and its ancestors, optionally only for `type_ids`."""
    ancestors = find_ancestors(
        types.select(col("type_id").alias("node"), col("parent_id").alias("parent")),
        type_ids,
    )
    return ancestors.withColumnsRenamed({"node": "type_id", "ancestor": "declarer"})


def _resolve_ancestors_with_offsets(
    types: DataFrame, own_fields: DataFrame
) -> DataFrame:
    """Return ancestors with their field offset `n_fields_before`, and `chosen_field_id` on the one declaring it."""
    first_id = F.min(when(col("is_id"), col("field_id")))
    declarer_stats = own_fields.groupBy("declarer").agg(
        count("*").alias("n_fields"), first_id.alias("first_id")
    )
    subtype_window = preceding_frame(Window.partitionBy("type_id").orderBy("depth"))
    return lookup_join(
        _resolve_ancestors(types),
        declarer_stats,
        "declarer",
        "inner",
        spread_by="type_id",
    ).select(
        "type_id",
        "declarer",
        "depth",
        coalesce(F.sum("n_fields").over(subtype_window), lit(0)).alias(
            "n_fields_before"
        ),
        when(count("first_id").over(subtype_window) == 0, col("first_id")).alias(
            "chosen_field_id"
        ),
    )


def _rank_own_fields(own_fields: DataFrame) -> DataFrame:
    """Add the rank `own_place` and `is_first_of_name` (null for later duplicates) within each declaring type."""
    first_by_name = own_fields.groupBy("declarer", "field_name").agg(
        F.min("field_id").alias("field_id")
    )
    first_flags = first_by_name.select("field_id", lit(True).alias("is_first_of_name"))
    return number_rows_within(own_fields, "declarer", ["field_id"], "own_place").join(
        first_flags, "field_id", "left"
    )


def _get_mapped_fields(types: DataFrame, fields: DataFrame) -> DataFrame:
    mapped_fields = fields.filter(col("field_type").isNotNull())
    return lookup_join(
        mapped_fields,
        types.select("type_id"),
        "type_id",
        "left_semi",
        spread_by="field_id",
    )


def _has_analyzer() -> Column:
    return coalesce("analyzer", lit(Analyzer.DEFAULT)) != Analyzer.DEFAULT


def _is_default_text() -> Column:
    return (col("field_type") == FieldType.TEXT) & ~_has_analyzer()


def _embeds_record() -> Column:
    field_type = col("field_type")
    return (field_type == FieldType.OBJECT) | (
        (field_type == FieldType.LIST) & col("ref_type_id").isNotNull()
    )


def _find_duplicate_field_names(
    ancestors: DataFrame, mapped_fields: DataFrame
) -> DataFrame:
    """Find mapped fields that share a name with another mapped field in the same type or an ancestor."""
    name_counts = mapped_fields.groupBy("type_id", "field_name").agg(
        count("*").alias("n")
    )
    candidates = lookup_join(
        name_counts,
        ancestors.filter(col("depth") > 0),
        "type_id",
        "inner",
        spread_by="field_name",
    )
    declared_names = name_counts.select(col("type_id").alias("declarer"), "field_name")
    ancestor_matches = candidates.join(
        declared_names, ["declarer", "field_name"], "left_semi"
    )
    join_keys = ["type_id", "field_name"]
    duplicates = (
        ancestor_matches.select(join_keys)
        .union(name_counts.filter(col("n") > 1).select(join_keys))
        .distinct()
    )
    return lookup_join(
        mapped_fields,
        duplicates,
        join_keys,
        "left_semi",
        spread_by="field_id",
        bounded_by=mapped_fields,
    )


def _resolve_scopes(types: DataFrame, embedding_fields: DataFrame) -> DataFrame:
    """For each indexed `type_id`, return every `declarer` contributing fields, with its path `prefix` and `depth`."""
    edges = materialize(_build_embedding_edges(types, embedding_fields))
    roots = _resolve_ancestors(types, _get_indexed_types(types).select("type_id"))
    empty_path = array().cast("array<long>")
    frontier = roots.select(
        "type_id",
        "depth",
        lit("").alias("prefix"),
        "declarer",
        empty_path.alias("path"),
    )
    scope_dfs, n_levels = [frontier], 0
    while True:
        level_dfs = []
        for _ in range(hops_per_pass(edges)):
            frontier = _expand_scopes(frontier, edges)
            level_dfs.append(frontier)
        n_levels += len(level_dfs)
        is_deepest = size("path") == n_levels
        new_scopes, n_deepest = materialize_with_metric(
            reduce(DataFrame.union, level_dfs), count_if(is_deepest)
        )
        scope_dfs.append(new_scopes)
        if not n_deepest:
            return reduce(DataFrame.union, scope_dfs).drop("path")
        frontier = new_scopes.filter(is_deepest)


def _build_embedding_edges(types: DataFrame, embedding_fields: DataFrame) -> DataFrame:
    """Link fields to their `inner` types: an object's own type, or a list's element type and that type's parent."""
    ref_types = types.select(col("type_id").alias("ref_type_id"), "parent_id")
    element_parent_id = when(col("field_type") == FieldType.LIST, col("parent_id"))
    return (
        lookup_join(
            embedding_fields, ref_types, "ref_type_id", "inner", spread_by="field_id"
        )
        .select(
            "declarer",
            "field_name",
            "ref_type_id",
            explode(array("ref_type_id", element_parent_id)).alias("inner"),
        )
        .dropna()
        .distinct()
    )


def _expand_scopes(scopes: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand scopes by one nesting level, skipping types already on a scope's `path` to avoid cycles."""
    nested_scopes = lookup_join(scopes, edges, "declarer", "inner", spread_by="type_id")
    return nested_scopes.filter(~array_contains("path", col("ref_type_id"))).select(
        "type_id",
        "depth",
        concat("prefix", "field_name", lit(".")).alias("prefix"),
        col("inner").alias("declarer"),
        array_append("path", col("ref_type_id")).alias("path"),
    )


def _field_mapping_entries() -> Column:
    """Build the mapping entries for a leaf field: its main entry, plus sub-fields for TEXT."""
    field_type = col("field_type")
    analyzer = when(_has_analyzer(), lower("analyzer"))

    def build_entry(
        suffix: str,
        mapped_type: Column | str,
        analyzer=None,
        *,
        copy_to=None,
        fielddata=None,
    ) -> Column:
        return struct(
            lit(suffix).alias("suffix"),
            lit(mapped_type).alias("mapped_type"),
            lit(analyzer).alias("analyzer"),
            lit(copy_to).alias("copy_to"),
            lit(fielddata).alias("fielddata"),
        )

    text_entries = [
        build_entry("", "text", copy_to=col("copy_to")),
        build_entry(".raw", "keyword"),
    ]
    pinyin_entries = [
        build_entry(
            f".{name}",
            "text",
            sub_analyzer.lower(),
            fielddata=True if name == SORTABLE_SUB_FIELD else None,
        )
        for name, sub_analyzer in Analyzer.PINYIN.sub_fields.items()
    ]
    return (
        when(field_type == FieldType.LIST, array(build_entry("", "keyword")))
        .when(field_type == FieldType.DATE, array(build_entry("", "date")))
        .when(
            field_type != FieldType.TEXT,
            array(build_entry("", lower(field_type), analyzer)),
        )
        .when(~_has_analyzer(), array(*text_entries))
        .when(col("analyzer") == Analyzer.PINYIN, array(*text_entries, *pinyin_entries))
        .otherwise(array(*text_entries, build_entry(".text", "text", analyzer)))
    )
