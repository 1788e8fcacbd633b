import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from indexloom import Field
from indexloom.plans.changes import INVALID_CHANGES, apply_change_log
from indexloom.plans.documents import (
    attach_index,
    compact_index,
    create_index,
    read_index,
)
from indexloom.plans.maintenance import REJECTED_DOCUMENTS, reindex, sync_with_source
from indexloom.sources.tables import CHANGE_LOG_SCHEMA
from tests.helpers import sort_rows, collect_sorted, table
from tests.model import (
    DOCUMENTS_SCHEMA,
    EPOCH,
    SOURCE_SCHEMA,
    STOCK_MAPPING,
    STORED_DOCUMENTS,
)

ROWS = [
    (0, "a", "1"),
    (1, "a", "2"),
    (2, None, "3"),
    (3, "b", "bad"),
    (4, "b", "4"),
    (5, "c", "5"),
    (500, "a", "bad"),
    (4_000_000, "c", "10"),
]


@pytest.fixture
def source(spark):
    return table(
        spark,
        SOURCE_SCHEMA,
        [(pos, 0, record_id, stock) for pos, record_id, stock in ROWS],
    )


def test_reindex_includes_concurrent_writes(spark, store, monkeypatch):
    # The last payload is intentionally malformed.
    log = [
        (1, EPOCH, "delete", "a", None, None),
        (2, EPOCH, "index", "new", 1, "{}"),
        (3, EPOCH, "index", "b", 9, "{"),
    ]
    create_index(store, "stock", table(spark, DOCUMENTS_SCHEMA, STORED_DOCUMENTS[:3]))

    def publish_after_concurrent_write(*args, **kwargs):
        monkeypatch.undo()
        apply_change_log(store, "stock", table(spark, CHANGE_LOG_SCHEMA, log))
        return store.publish(*args, **kwargs)

    monkeypatch.setattr(store, "publish", publish_after_concurrent_write)
    assert reindex(store, "stock", STOCK_MAPPING, "_typed").target == "stock_typed"
    assert collect_sorted(store.read("stock"), "doc_id", "fields.stock") == [
        ("hot", 0),
        ("new", None),
    ]
    assert collect_sorted(store.read("stock", REJECTED_DOCUMENTS), "doc_id") == [("b",)]


def test_sync_with_source_is_idempotent(spark, store, source):
    create_index(
        store,
        "stock",
        table(
            spark, DOCUMENTS_SCHEMA, [("a", 5, "{}"), ("b", 5, "{}"), ("gone", 5, "{}")]
        ),
        STOCK_MAPPING,
    )
    first_sync_actions = collect_sorted(
        sync_with_source(store, "stock", source, lit(6)), "doc_id", "action"
    )
    assert first_sync_actions == [
        ("a", "updated"),
        ("b", "kept"),
        ("c", "inserted"),
        ("gone", "deleted"),
    ]
    assert (
        collect_sorted(sync_with_source(store, "stock", source, lit(6)), "action")
        == [("kept",)] * 3
    )
    synced_rows = collect_sorted(
        store.read("stock"), "doc_id", "version_ms", "fields.stock"
    )
    assert synced_rows == [("a", 6, 1), ("b", 5, None), ("c", 6, 10)]


def test_reindex_updates_sort_order_and_rejects_invalid_documents(
    spark, store, tmp_path
):
    # The last document is intentionally malformed.
    rows = [
        (stock, 1, json.dumps({"stock": stock})) for stock in ("9", "10", "many")
    ] + [("cut", 1, '{"stock":')]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(str(tmp_path / "given"))
    attach_index(
        store,
        "stock",
        str(tmp_path / "given"),
        STOCK_MAPPING.with_fields(Field("stock", sort_default=True)),
    )

    def read_ids_in_default_order():
        return [
            row.doc_id
            for row in read_index(store, "stock", in_default_order=True).collect()
        ]

    assert read_ids_in_default_order() == ["10", "9", "many", "cut"]
    compact_index(store, "stock")
    assert read_ids_in_default_order() == ["10", "9", "many", "cut"]
    reindex(store, "stock", STOCK_MAPPING, "_typed")
    assert read_ids_in_default_order() == ["9", "10"]
    assert collect_sorted(
        store.read("stock"), "doc_id", "version_ms", "source_json"
    ) == sort_rows(rows[:2])
    rejected = collect_sorted(
        store.read("stock", REJECTED_DOCUMENTS), "doc_id", "reason"
    )
    assert rejected == [("cut", "malformed"), ("many", "bad_value:stock")]
