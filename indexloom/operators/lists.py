"""Flatten and match lists as the index does, with one multi-valued field per path. No operation here shuffles."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from indexloom.operators.parsing import evaluate_once

Condition = Callable[[Column], Column]


def explode_keywords(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Return one row per distinct non-null array element, with its 1-based `first_place` and count `n_times`.

    Elements are sorted with their positions, so equal values form a run whose length is their count.
    """

    def with_position(item: Column, index: Column) -> Column:
        return struct(item.alias("item"), (index + 1).alias("place"))

    def mark_run_start(entry: Column, index: Column) -> Column:
        return when(~entry["item"].eqNullSafe(get("_placed", index - 1)["item"]), index)

    other_cols = [name for name in df.columns if name != array_col]
    with_sorted_items = evaluate_once(
        df, "_placed", sort_array(transform(array_col, with_position))
    )
    runs = evaluate_once(
        with_sorted_items,
        "_starts",
        array_compact(transform("_placed", mark_run_start)),
    )
    first_entry = get("_placed", "_start")
    run_end = coalesce(get("_starts", col("_run") + 1), array_size("_placed"))
    return runs.select("*", posexplode("_starts").alias("_run", "_start")).select(
        *other_cols,
        first_entry["item"].alias(output_col),
        first_entry["place"].alias("first_place"),
        (run_end - col("_start")).alias("n_times"),
    )


def flatten_objects(df: DataFrame, array_col: str, fields: list[str]) -> DataFrame:
    """Flatten an array of structs to one row per `path` and non-null `value_text`, with a 1-based `value_no`."""
    other_cols = [name for name in df.columns if name != array_col]
    path_structs = [
        struct(
            lit(f"{array_col}.{field}").alias("path"),
            array_compact(col(array_col)[field].cast("array<string>")).alias("values"),
        )
        for field in fields
    ]
    return (
        df.select(*other_cols, inline(array(*path_structs)))
        .select(*other_cols, "path", posexplode("values").alias("index", "value_text"))
        .select(*other_cols, "path", (col("index") + 1).alias("value_no"), "value_text")
    )


def matches_flattened(items: Column, *conditions: Condition) -> Column:
    """Check whether each condition is met by some element, not necessarily the same one, as index filters do."""
    return reduce(
        and_, [exists(items, condition) for condition in conditions]
    ).eqNullSafe(True)


def matches_one_element(items: Column, *conditions: Condition) -> Column:
    """Check whether any single element meets all the conditions."""
    return exists(
        items, lambda item: reduce(and_, [condition(item) for condition in conditions])
    ).eqNullSafe(True)
