"""Test record type declarations against hand-computed results."""

import pytest
from indexloom.operators import declarations
from indexloom.storage.scratch import materialize
from tests.helpers import get_table_folder, collect_sorted, table

TYPES_SCHEMA = "type_id bigint, parent_id bigint, index_name string"
FIELDS_SCHEMA = (
    "field_id bigint, type_id bigint, field_name string, field_type string, ref_type_id bigint, analyzer string, "
    "copy_to string, declared_as string, is_id boolean, sort_default boolean"
)
# Goods (2) extend a base type (1) and contain parts (3), which extend a measure (4) and are self-referential.
TYPES = [
    (1, None, None),
    (2, 1, "goods"),
    (3, 4, None),
    (4, None, None),
    (5, None, "notes"),
    (6, 1, "plain"),
]


def field(
    field_id,
    type_id,
    name,
    field_type,
    ref=None,
    analyzer=None,
    copy_to=None,
    declared_as="List",
    is_id=False,
):
    return (
        field_id,
        type_id,
        name,
        field_type,
        ref,
        analyzer,
        copy_to,
        declared_as,
        is_id,
        False,
    )


FIELDS = [
    field(10, 1, "code", "KEYWORD", is_id=True),
    field(11, 1, "title", "KEYWORD", copy_to="all"),
    field(20, 2, "sku", None, is_id=True),
    field(21, 2, "title", "TEXT", copy_to="all"),
    field(22, 2, "parts", "LIST", ref=3, declared_as="ArrayList"),
    field(30, 3, "name", "TEXT", analyzer="RAW_LOWER"),
    field(31, 3, "inner", "OBJECT", ref=3),
    field(40, 4, "made", "DATE", analyzer="STANDARD"),
    field(50, 5, "text", None),
]


@pytest.fixture
def declared(spark):
    return table(spark, TYPES_SCHEMA, TYPES), table(spark, FIELDS_SCHEMA, FIELDS)


def test_own_fields_precede_and_shadow_inherited_fields(declared):
    assert collect_sorted(
        declarations.resolve_inherited_fields(*declared)
        .filter("type_id = 2")
        .drop("type_id")
    ) == [
        (10, "code", 1, 4, False, False),
        (11, "title", 1, 5, True, False),
        (20, "sku", 0, 1, False, True),
        (21, "title", 0, 2, False, False),
        (22, "parts", 0, 3, False, False),
    ]


def test_validation_reports_invalid_declarations(declared):
    assert collect_sorted(declarations.validate_declarations(*declared)) == [
        (1, 11, "copy_ignored"),
        (2, 21, "duplicate_name"),
        (2, 22, "bad_list"),
        (4, 40, "analyzer_on_non_text"),
        (5, None, "no_id"),
    ]


def test_flat_mapping_paths_and_conflicts(declared):
    mappings = declarations.build_flat_mappings(*declared)
    assert collect_sorted(
        mappings.filter("type_id = 2"),
        "path",
        "field_id",
        "mapped_type",
        "analyzer",
        "copy_to",
    ) == [
        ("code", 10, "keyword", None, None),
        ("parts.made", 40, "date", None, None),
        ("parts.name", 30, "text", None, None),
        ("parts.name.raw", 30, "keyword", None, None),
        ("parts.name.text", 30, "text", "raw_lower", None),
        ("title", 11, "keyword", None, None),
        ("title", 21, "text", None, "all"),
        ("title.raw", 21, "keyword", None, None),
    ]
    assert collect_sorted(declarations.find_conflicting_paths(mappings)) == [
        (2, "title", 2, 2, 11, True)
    ]


def test_large_mapping_lines_are_contiguous_and_ordered(spark):
    types = table(
        spark, TYPES_SCHEMA, [(1, None, "huge"), (2, None, "empty"), (3, None, "small")]
    )
    fields = [field(i, 1, f"f{i:05}", "KEYWORD") for i in range(10_200)] + [
        field(-1, 3, "a", "DATE")
    ]
    lines = declarations.build_mapping_lines(
        types,
        declarations.build_flat_mappings(types, table(spark, FIELDS_SCHEMA, fields)),
    )
    expected = [
        ("empty", None),
        *[("huge", row[2]) for row in fields[:-1]],
        ("small", "a"),
    ]
    assert [(line.index_name, line.path) for line in lines.collect()] == expected


def test_type_dependencies(declared):
    assert collect_sorted(
        declarations.find_type_dependencies(*declared).drop("type_id")
    ) == [
        ("goods", 1, 1, False),
        ("goods", 2, 0, False),
        ("goods", 3, 1, True),
        ("goods", 4, 2, False),
        ("notes", 5, 0, False),
        ("plain", 1, 1, False),
        ("plain", 6, 0, False),
    ]


def test_paths_are_not_materialized_for_unreachable_types(spark):
    chain = [
        (type_id, type_id + 1, "last" if type_id == 1498 else None)
        for type_id in range(1500)
    ]
    inputs = table(spark, TYPES_SCHEMA, chain), table(spark, FIELDS_SCHEMA, [])
    scratch_dir = get_table_folder(materialize(spark.range(1))).parent
    tables_before = set(scratch_dir.iterdir())
    assert (
        declarations.find_type_dependencies(*inputs).count(),
        declarations.build_flat_mappings(*inputs).count(),
    ) == (2, 0)
    assert (
        sum(
            spark.read.parquet(str(path)).count()
            for path in set(scratch_dir.iterdir()) - tables_before
        )
        < 1510
    )
