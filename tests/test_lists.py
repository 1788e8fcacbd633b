"""Tests for list and nested record operators, using hand-computed expected results."""

import pytest
from pyspark.sql.functions import col

from indexloom.operators.lists import (
    flatten_objects,
    explode_keywords,
    matches_flattened,
    matches_one_element,
)
from indexloom.operators.nesting import nest_list
from tests.helpers import collect_sorted, shuffled_columns, table

VARIANTS = [
    (1, [("red", 1), None, ("blue", 9), (None, 2)]),
    (2, [("red", 9)]),
    (3, []),
    (4, None),
]


@pytest.fixture
def listings(spark):
    return table(
        spark, "pos int, variants array<struct<color string, qty int>>", VARIANTS
    )


def test_explode_keywords_returns_first_position_and_count(spark):
    df = table(
        spark,
        "pos int, tags array<string>",
        [(1, ["b", None, "a", "b", "B", ""]), (2, [None]), (3, None)],
    )
    keywords = explode_keywords(df, "tags", "tag")
    assert collect_sorted(keywords) == [
        (1, "", 6, 1),
        (1, "B", 5, 1),
        (1, "a", 3, 1),
        (1, "b", 1, 2),
    ]


def test_flatten_objects_drops_nulls(listings):
    flattened = flatten_objects(
        listings.filter("pos <> 2"), "variants", ["color", "qty"]
    )
    assert collect_sorted(flattened.drop("pos")) == [
        ("variants.color", 1, "red"),
        ("variants.color", 2, "blue"),
        ("variants.qty", 1, "1"),
        ("variants.qty", 2, "9"),
        ("variants.qty", 3, "2"),
    ]


def test_flattened_conditions_can_match_across_elements(listings):
    conditions = (lambda item: item["color"] == "red", lambda item: item["qty"] > 5)
    match_columns = [
        matcher(col("variants"), *conditions)
        for matcher in (matches_flattened, matches_one_element)
    ]
    actual = collect_sorted(listings, "pos", *match_columns)
    assert actual == [
        (1, True, False),
        (2, True, True),
        (3, False, False),
        (4, False, False),
    ]


@pytest.mark.usefixtures("either_plan")
def test_nest_list_sorts_elements_and_shuffles_them_once(spark):
    lines = [
        (1, None, "c"),
        (1, 2, "b"),
        (1, 1, "a"),
        (1, 1, "a"),
        (None, 1, "x"),
        *[(0, 1, "orphan")] * 50,
    ]
    elements = table(spark, "owner int, line int, part string", lines)
    nested = nest_list(
        table(spark, "id bigint", zip([1, 2])),
        "lines",
        elements,
        on=("id", "owner"),
        order=["line"],
    )
    assert collect_sorted(nested, "id", "lines.part") == [
        (1, ["a", "a", "b", "c"]),
        (2, []),
    ]
    assert (
        sum(bool({"entry", "lines"} & columns) for columns in shuffled_columns(nested))
        == 1
    )
