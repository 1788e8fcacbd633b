"""Jobs that compile and validate tenant record type declarations."""

from pyspark.sql import DataFrame, SparkSession

from indexloom.operators import declarations
from indexloom.operators.changes import get_valid_writes
from indexloom.operators.dynamic_fields import dynamic_fields
from indexloom.operators.skew import ensure_parallelism
from indexloom.queries.listings import LISTING, ListingsContext


def compile_mappings(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the flattened mapping of every indexed type and write it as JSON Lines, sorted by index.

    Includes inherited fields and expands embedded types into dotted paths, stopping at cycles.
    Each text field also gets the sub-fields defined by its analyzer.
    """
    ctx = ListingsContext(spark, sf_dir, out_dir)
    types = ctx.table("record_types")
    mappings = ctx.save(
        "mapped_paths",
        declarations.build_flat_mappings(types, ctx.table("field_specs")),
    )
    declarations.build_mapping_lines(types, mappings).write.json(
        f"{ctx.out_dir}/mappings"
    )
    return mappings.select(
        "type_id", "path", "field_id", "mapped_type", "analyzer", "copy_to"
    )


def find_mapping_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find paths with conflicting definitions across an index's own, inherited and embedded fields.

    A backend keeps only one definition per path, so searches relying on the others would silently return no hits.
    """
    ctx = ListingsContext(spark, sf_dir)
    mappings = declarations.build_flat_mappings(
        ctx.table("record_types"), ctx.table("field_specs")
    )
    return declarations.find_conflicting_paths(mappings)


def collect_inherited_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each type's own and inherited fields, subtype first, and identify its id field.

    `depth` is the inheritance distance to the declaring type. `hidden` marks a field shadowed by an earlier
    one with the same name, and `chosen_id` marks the field used as the document id.
    """
    ctx = ListingsContext(spark, sf_dir)
    return declarations.resolve_inherited_fields(
        ctx.table("record_types"), ctx.table("field_specs")
    )


def validate_specs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report declarations that a rebuild would reject or silently ignore.

    The `problem` is `no_id` for an indexed type, and `bad_list`, `analyzer_on_non_text`, `copy_ignored`
    or `duplicate_name` for a field.
    """
    ctx = ListingsContext(spark, sf_dir)
    return declarations.validate_declarations(
        ctx.table("record_types"), ctx.table("field_specs")
    )


def rebuild_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the indexes affected by a change to each type, and flag types with circular dependencies.

    An index depends on its own type and, transitively, on every type it extends or embeds, at any `distance`.
    Filter by `used_type_id` to find the indexes to rebuild.
    """
    ctx = ListingsContext(spark, sf_dir)
    return declarations.find_type_dependencies(
        ctx.table("record_types"), ctx.table("field_specs")
    )


def infer_dynamic_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the types of payload fields that are not in the listing schema, and count type conflicts.

    A backend infers a dynamic field's type from its first value and may reject later documents with a
    different type. `n_conflicts` counts those documents.
    """
    change_log = ensure_parallelism(
        ListingsContext(spark, sf_dir).table("change_log"), "seq"
    )
    return dynamic_fields(get_valid_writes(change_log), LISTING.record.names)
