import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from indexloom import IndexStore
from indexloom.plans.documents import attach_index, compact_index, create_index
from indexloom.storage.files import Folder
from indexloom.storage.scratch import materialize
from indexloom.storage.snapshot import DOCUMENTS
from indexloom.storage.store import (
    ConcurrentWriteError,
    Cutover,
    IndexExistsError,
    IndexNotFoundError,
    Kind,
)
from indexloom.storage.tables import MAX_PUSHED_KEYS, REMOVED
from tests.helpers import (
    get_table_folder,
    sort_rows,
    physical_plan,
    collect_sorted,
    settings,
    table,
)
from tests.model import DOCUMENTS_SCHEMA


def documents(spark, *doc_ids):
    return table(spark, DOCUMENTS_SCHEMA, [(doc_id, 1, "{}") for doc_id in doc_ids])


def read_doc_ids(store, name):
    return "".join(doc_id for (doc_id,) in collect_sorted(store.read(name), "doc_id"))


def list_data_folders(store):
    return [name.split(".")[0] for name in store.root.names_in("data")]


def test_publish_handles_new_name_existing_index_and_existing_alias(spark, store):
    for name in ("plain", "v1", "v2", "v3"):
        create_index(store, name, documents(spark, name))
    assert store.publish("fresh", "v1") == Cutover(
        "fresh", Kind.ABSENT, "v1", retired=None
    )
    assert store.publish("plain", "v2") == Cutover(
        "plain", Kind.INDEX, "v2", retired="plain"
    )
    assert store.publish("plain", "v3") == Cutover(
        "plain", Kind.ALIAS, "v3", retired="v2"
    )
    assert store.names() == {
        "fresh": Kind.ALIAS,
        "plain": Kind.ALIAS,
        "v1": Kind.INDEX,
        "v3": Kind.INDEX,
    }
    assert list_data_folders(store) == ["v1", "v3"]
    assert read_doc_ids(IndexStore(spark.newSession(), store.root.uri), "plain") == "v3"


def test_index_is_retained_while_any_alias_references_it(spark, store):
    create_index(store, "v1", documents(spark, "a"))
    create_index(store, "v2")
    for alias in ("live", "live", "backup"):
        assert store.publish(alias, "v1").retired is None
    assert store.publish("live", "v2").retired is None
    assert (read_doc_ids(store, "backup"), read_doc_ids(store, "live")) == ("a", "")


def test_feed_state_moves_with_alias_when_old_index_is_retained(spark, store):
    with store.create("v1") as snapshot:
        snapshot.write("journal", spark.range(3))
        snapshot.progress |= {"position": 3, "own": 1}
        snapshot.keep_with_alias("journal", "position")
    create_index(store, "v2")
    for alias, index in (("live", "v1"), ("backup", "v1"), ("live", "v2")):
        store.publish(alias, index)
    assert (store.resolve("live").progress, store.resolve("backup").progress) == (
        {"position": 3},
        {"own": 1},
    )
    assert store.publish("backup", "v2").retired == "v1"
    assert store.read("live", "journal").count() == 3


def test_only_an_unpublished_index_can_be_discarded(spark, store):
    for name in ("v1", "v2"):
        create_index(store, name, documents(spark, name))
    store.publish("live", "v1")
    with pytest.raises(ValueError, match="published"):
        store.discard("v1")
    with pytest.raises(IndexNotFoundError):
        store.discard("live")
    store.discard("v2")
    assert (store.kind("v2"), list_data_folders(store)) == (Kind.ABSENT, ["v1"])


def test_rejects_duplicate_unknown_and_invalid_index_names(store):
    create_index(store, "taken")
    with pytest.raises(IndexExistsError):
        create_index(store, "taken")
    with pytest.raises(IndexNotFoundError):
        store.publish("live", "missing")
    with pytest.raises(IndexNotFoundError):
        store.read("live")
    with pytest.raises(ValueError, match="valid"):
        store.read("../elsewhere")


def test_uncommitted_writes_are_isolated_and_rolled_back_on_failure(spark, store):
    create_index(store, "live", documents(spark, "a"))
    with pytest.raises(ZeroDivisionError), store.edit("live") as snapshot:
        snapshot.write(DOCUMENTS, documents(spark, "b"))
        assert read_doc_ids(store, "live") == "a"
        raise ZeroDivisionError
    assert (read_doc_ids(store, "live"), store.leftovers()) == ("a", [])


def test_concurrent_write_conflict_rejects_the_later_commit(spark, store):
    create_index(store, "live")
    with pytest.raises(ConcurrentWriteError), store.edit("live") as slow_writer:
        slow_writer.write(DOCUMENTS, documents(spark, "slow"))
        with store.edit("live") as fast_writer:
            fast_writer.write(DOCUMENTS, documents(spark, "fast"))
    assert (read_doc_ids(store, "live"), store.leftovers()) == ("fast", [])


def test_pointer_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("names/first", "中")
    with pytest.raises(FileExistsError):
        folder.create_text("names/first", "other")
    assert folder.read_text("names/first") == "中"


def test_data_not_written_by_this_run_is_retired_but_not_deleted(
    spark, store, tmp_path
):
    documents(spark, "a").write.parquet(str(tmp_path / "given"))
    attach_index(store, "attached", str(tmp_path / "given"))
    compact_index(store, "attached")
    assert spark.read.parquet(str(tmp_path / "given")).count() == 1

    shutil.copytree(tmp_path / "store", tmp_path / "of another run")
    copied_store = IndexStore(spark, str(tmp_path / "of another run"))
    assert read_doc_ids(copied_store, "attached") == "a"
    create_index(copied_store, "v2")
    cutover = copied_store.publish("attached", "v2")
    assert (cutover.retired, list(cutover.stayed)) == (
        "attached",
        copied_store.leftovers(),
    )
    assert [Path(uri).name.split(".")[0] for uri in copied_store.leftovers()] == [
        "attached"
    ]


def test_attached_table_is_not_deleted_even_if_written_by_this_run(spark, store):
    materialized_df = materialize(documents(spark, "a"))
    attach_index(store, "attached", str(get_table_folder(materialized_df)))
    compact_index(store, "attached")
    assert materialized_df.count() == 1


def test_default_retention_keeps_reader_valid_after_compaction_and_small_writes(
    spark, tmp_path
):
    store = IndexStore(spark, str(tmp_path))
    create_index(store, "live", documents(spark, "a"))
    snapshot_df = store.read("live")
    compact_index(store, "live")
    for _ in range(3):
        with store.edit("live") as snapshot:
            snapshot.overwrite("figures", spark.range(1))
    assert collect_sorted(snapshot_df, "doc_id") == [("a",)]


def test_default_retention_keeps_reader_valid_after_alias_cutover(spark, tmp_path):
    store = IndexStore(spark, str(tmp_path))
    for name in ("v1", "v2", "v3"):
        snapshot_df = store.read("live") if name != "v1" else None
        create_index(store, name, documents(spark, name))
        store.publish("live", name)
    assert (collect_sorted(snapshot_df, "doc_id"), list_data_folders(store)) == (
        [("v2",)],
        ["v2", "v3"],
    )


@pytest.mark.parametrize("buckets", [None, 4])
def test_small_upserts_and_deletes_match_dict_model_with_bounded_layer_count(
    spark, store, buckets
):
    rng, expected = random.Random(3), dict.fromkeys(range(3000), -1)
    with store.create("numbers", buckets=buckets) as snapshot:
        snapshot.write(
            "values", table(spark, "key int, value int", expected.items()), key="key"
        )
    for step in range(14):
        batch = [
            (key, step, rng.random() < 0.4) for key in rng.sample(range(2990, 3010), 8)
        ]
        with store.edit("numbers") as snapshot:
            snapshot.write(
                "values",
                table(spark, f"key int, value int, {REMOVED} boolean", batch).coalesce(
                    1
                ),
            )
        expected |= {
            key: None if is_removed else value for key, value, is_removed in batch
        }
        expected_rows = [
            (key, value) for key, value in expected.items() if value is not None
        ]
        assert collect_sorted(store.read("numbers", "values")) == sort_rows(
            expected_rows
        )
    assert len(store.resolve("numbers").tables["values"].layers) <= 5
    assert store.leftovers() == []


@pytest.mark.usefixtures("as_if_large")
def test_bucketed_layer_is_not_shuffled_on_read(spark, store):
    with store.create("live", buckets=8) as snapshot:
        snapshot.write(DOCUMENTS, documents(spark, "a", "b"), key="doc_id")
        snapshot.write(DOCUMENTS, documents(spark, "b").withColumn(REMOVED, lit(True)))
    plan = physical_plan(store.read("live"))
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert (read_doc_ids(store, "live"), spark.catalog.listTables()) == ("a", [])


@pytest.mark.parametrize(
    ("n_keys", "in_plan"),
    [
        (1, "SelectedBucketsCount: 1 out of 8"),
        (MAX_PUSHED_KEYS + 1, "BroadcastHashJoin"),
        (20_000, "LeftSemi"),
    ],
)
def test_large_table_read_is_filtered_to_batch_keys(spark, store, n_keys, in_plan):
    with store.create("numbers", buckets=8) as snapshot:
        snapshot.write("values", spark.range(50_000), key="id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50kb"}):
        matched_df = store.resolve("numbers").read("values", near=spark.range(n_keys))
        assert in_plan in physical_plan(matched_df.groupBy("id").count())
        assert matched_df.agg(count("id"), F.max("id")).first() == (n_keys, n_keys - 1)
