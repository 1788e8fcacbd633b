"""Build nested records from normalized tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from indexloom.functions.ids import doc_id
from indexloom.operators.skew import has_hot_key, lookup_join
from indexloom.sizing import is_broadcastable

_PARENT_KEY_COL = "_owner"


def nest_object(
    df: DataFrame, name: str, lookup_df: DataFrame, *, on: tuple[str, str], row_key: str
) -> DataFrame:
    """Add the matching row of `lookup_df` as a struct column, or null if there is no match.

    `on` names the foreign key in `df` and the unique key in `lookup_df`. `row_key` identifies the rows of `df`.
    """
    foreign_key, lookup_key = on
    lookup_structs = lookup_df.select(
        col(lookup_key).alias(foreign_key), struct(*lookup_df.columns).alias(name)
    )
    return lookup_join(
        df, lookup_structs, foreign_key, "left", spread_by=row_key
    ).select(*df.columns, name)


def nest_list(
    parent_df: DataFrame,
    name: str,
    child_df: DataFrame,
    *,
    on: tuple[str, str],
    order: list[str],
    keys_from: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add an array of each parent's child rows, sorted by `order` with nulls last.

    `on` names the parent's unique key and the child's foreign key. If `parent_df` is the result of a join,
    `keys_from` can supply a base table with the same keys.

    Each array belongs to one document, so it must fit in a row. Orphaned children are dropped before
    aggregation. Those sharing a hot placeholder key are dropped earlier, before the children's only shuffle.

    If the key is an index's id field, pass that index's number of `buckets`. Parents and children are then
    co-partitioned by document id to match the storage buckets, so the load does not shuffle them again.
    """
    parent_key, foreign_key = on
    child_struct = struct(*child_df.columns)
    children = child_df.select(
        col(foreign_key)
        .try_cast(parent_df.schema[parent_key].dataType)
        .alias(parent_key),
        child_struct.alias("entry"),
    )
    parent_keys_df = (parent_df if keys_from is None else keys_from).select(parent_key)
    if not is_broadcastable(parent_keys_df):
        is_hot_key = has_hot_key(children, parent_key)
        hot_keys_df = broadcast(
            parent_keys_df.filter(is_hot_key).withColumn("is_owned", lit(True))
        )
        children = children.join(hot_keys_df, parent_key, "left").filter(
            ~is_hot_key | col("is_owned")
        )
    join_key = doc_id(col(parent_key)) if buckets else col(parent_key)
    if buckets:
        parent_df = parent_df.repartition(buckets, join_key)
        children = children.repartition(buckets, join_key)
        parent_keys_df = parent_keys_df.repartition(buckets, join_key).hint(
            "shuffle_hash"
        )
    else:
        children = children.repartition(join_key)
    matched_children = children.select(join_key.alias(_PARENT_KEY_COL), "entry").join(
        parent_keys_df.select(join_key.alias(_PARENT_KEY_COL)),
        _PARENT_KEY_COL,
        "left_semi",
    )
    child_arrays = matched_children.groupBy(_PARENT_KEY_COL).agg(
        _collect_sorted_list("entry", order).alias(name)
    )
    nested = parent_df.withColumn(_PARENT_KEY_COL, join_key).join(
        child_arrays, _PARENT_KEY_COL, "left"
    )
    return nested.select(*parent_df.columns, coalesce(name, array()).alias(name))


def _collect_sorted_list(column: str, order: list[str]) -> Column:
    """Aggregate a struct column into an array, sorted by the fields in `order` with nulls last."""
    sort_fields = [col(f"{column}.{field_name}") for field_name in order]
    sort_key = struct(
        *[part for field in sort_fields for part in (field.isNull(), field)]
    )
    return sort_array(collect_list(struct(sort_key, col(column).alias("element"))))[
        "element"
    ]
