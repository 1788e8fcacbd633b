import json
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.types import StructType

from indexloom.plans.maintenance import CORRUPT_LINES, restore_dump
from indexloom.queries.declarations import compile_mappings
from indexloom.queries.listings import LISTING
from indexloom.sources.bulk import read_bulk_files, write_bulk_changes, write_bulk_files
from indexloom.sources.definition import index_definition
from indexloom.sources.dumps import write_dump
from indexloom.sources.tables import CHANGE_LOG_SCHEMA
from tests.helpers import sort_rows, collect_sorted, settings, table
from tests.model import (
    DOCUMENTS_SCHEMA,
    EPOCH,
    SOURCE_SCHEMA,
    STOCK_MAPPING,
    STORED_DOCUMENTS,
    replay_changes,
    random_log,
)


def read_json_lines(directory):
    return [
        [json.loads(line) for line in path.read_bytes().splitlines()]
        for path in sorted(directory.glob("part-*"))
    ]


def test_bulk_files_alternate_actions_and_documents_without_splitting_pages(
    spark, tmp_path
):
    rows = [
        (pos, 0, f'\n{{"index":{{"_index":{pos % 400}', "1")
        for pos in range(0, 3000, 5)
    ] + [(1, 0, None, "2")]
    write_bulk_files(
        table(spark, SOURCE_SCHEMA, rows),
        STOCK_MAPPING,
        "stock_1",
        str(tmp_path),
        base_version=100,
    )
    files = read_json_lines(tmp_path / "requests")
    for lines in files:
        assert [action["index"]["_id"] for action in lines[::2]] == [
            document["record_id"] for document in lines[1::2]
        ]
    versions_by_file = [
        {action["index"]["version"] for action in lines[::2]} for lines in files
    ]
    assert sorted(
        version for versions in versions_by_file for version in versions
    ) == list(range(100, 106))
    assert json.loads((tmp_path / "index.json").read_text()) == index_definition(
        STOCK_MAPPING
    )
    assert [
        line["pos"]
        for lines in read_json_lines(tmp_path / "without_id")
        for line in lines
    ] == [1]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        actual = collect_sorted(
            read_bulk_files(spark, str(tmp_path)), "index_name", "version_ms", "doc_id"
        )
    assert actual == sort_rows(
        {("stock_1", 100 + pos // 500, record_id) for pos, _, record_id, _ in rows[:-1]}
    )


def test_replaying_exported_changes_matches_full_log_replay(spark, tmp_path):
    log = random_log(9)
    write_bulk_changes(table(spark, CHANGE_LOG_SCHEMA, log), "stock", str(tmp_path))
    exported = []
    for lines in read_json_lines(tmp_path / "deletes"):
        exported += [
            ("delete", action["delete"]["_id"], None, None) for action in lines
        ]
    for lines in read_json_lines(tmp_path / "requests"):
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            exported.append(
                (
                    "index",
                    action["index"]["_id"],
                    action["index"]["version"],
                    json.dumps(document),
                )
            )
    replayed = replay_changes(
        STORED_DOCUMENTS, [(seq, EPOCH, *action) for seq, action in enumerate(exported)]
    )
    assert [(row[:2], row[3]) for row in replayed] == [
        (row[:2], row[3]) for row in replay_changes(STORED_DOCUMENTS, log)
    ]


def test_bulk_payload_is_not_parsed_as_action_line(spark, tmp_path):
    # Synthetic edge-case payloads.
    payloads = {
        "a": '{"index":{"_index":"other","_id":"x"}}',
        "b": '{\n"stock":1}',
        "c": "",
    }
    log = [
        (seq, EPOCH, "index", record_id, 1, payload)
        for seq, (record_id, payload) in enumerate(payloads.items())
    ]
    write_bulk_changes(table(spark, CHANGE_LOG_SCHEMA, log), "stock", str(tmp_path))
    actual = collect_sorted(
        read_bulk_files(spark, str(tmp_path)), "doc_id", "source_json"
    )
    assert actual == [("a", f" {payloads['a']}"), ("b", '{ "stock":1}'), ("c", "")]


def test_index_definition_maps_each_field_type():
    def make_text_field(analyzer, **options):
        return {"type": "text", "analyzer": analyzer, **options}

    keyword_field = {"type": "keyword"}
    definition = index_definition(
        LISTING.only(
            "item_name", "title", "brand", "listed", "tags", "variants", "note"
        )
    )
    assert definition["settings"] == {"refresh_interval": "1000ms"}
    assert definition["mappings"]["properties"] == {
        "item_name": {
            "type": "text",
            "fields": {
                "raw": keyword_field,
                "text": make_text_field("standard"),
                "pinyin": make_text_field("pinyin"),
                "pinyin_raw": make_text_field("pinyin_raw", fielddata=True),
                "raw_lower": make_text_field("raw_lower"),
            },
        },
        "title": {
            "type": "text",
            "copy_to": "all_text",
            "fields": {"raw": keyword_field},
        },
        "brand": {
            "type": "text",
            "fields": {"raw": keyword_field, "text": make_text_field("raw_lower")},
        },
        "listed": {
            "type": "date",
            "format": "yyyy-MM-dd HH:mm:ss||yyyy-MM-dd||epoch_millis",
        },
        "tags": keyword_field,
        "variants": {
            "properties": {"color": keyword_field, "qty": {"type": "integer"}}
        },
    }


def test_restore_dump_preserves_documents_and_deduplicates_by_id(
    spark, store, tmp_path
):
    valid_rows = [('a"}', 1, '{"price": 9.50,  "stock":"1"}'), ("", -1, "{}")]
    # These documents are intentionally malformed.
    malformed_rows = [
        ("cut", 1, '{"stock":"1"'),
        ("extra", 1, "{}}"),
        ("null", 1, "null"),
        ("sly", 1, '{},"_source":{}'),
    ]
    write_dump(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*valid_rows, *malformed_rows, ("twice", 1, "{\n}")],
        ),
        str(tmp_path / "dump"),
    )
    external_dump = (
        '{"_source": {"stock": "2"}, "_version": 2, "_id": "twice"}\n{"_source":{}}\n'
    )
    (tmp_path / "dump" / "other.json").write_text(external_dump)
    restore_dump(store, str(tmp_path / "dump"), STOCK_MAPPING, "stock", "_1")
    restored = collect_sorted(
        store.read("stock"), "doc_id", "version_ms", "source_json"
    )
    assert restored == sort_rows([*valid_rows, ("twice", 2, '{"stock":"2"}')])
    assert store.read("stock", CORRUPT_LINES).count() == len(malformed_rows) + 1


def test_compiles_one_mapping_per_index_with_date_formats(spark, sample_dir, tmp_path):
    n_paths = compile_mappings(spark, sample_dir, str(tmp_path)).count()
    entries = [
        entry for lines in read_json_lines(tmp_path / "mappings") for entry in lines
    ]
    indexed_types = spark.read.parquet(f"{sample_dir}/record_types.parquet").dropna(
        subset="index_name"
    )
    assert sort_rows(
        (name,) for name, _ in groupby(entries, itemgetter("index_name"))
    ) == collect_sorted(indexed_types, "index_name")
    assert sum("path" in entry for entry in entries) == n_paths
    assert {
        entry["format"] for entry in entries if entry.get("mapped_type") == "date"
    } == {"yyyy-MM-dd HH:mm:ss||yyyy-MM-dd||epoch_millis"}
