import json
from datetime import timedelta
from pathlib import Path

import pytest

from indexloom import cli
from indexloom.sources.bulk import read_bulk_deletes, read_bulk_files
from indexloom.sources.change_files import write_daily_files
from indexloom.sources.tables import (
    CHANGE_LOG_SCHEMA,
    SEARCH_RESPONSES_SCHEMA,
    SYNC_CALLS_SCHEMA,
)
from tests.helpers import create_in_memory_database, collect_sorted, table
from tests.model import DOCUMENTS_SCHEMA, EPOCH, SOURCE_SCHEMA

MAPPING = {
    "record": "record_id string, stock string",
    "id_field": "record_id",
    "fields": [{"name": "stock", "type": "INTEGER"}],
}
SOURCE = [(0, 1, "a", "1"), (1, 2, "b", "2")]
BASELINE = [("a", 1, '{"stock":"7"}'), ("c", 1, '{"stock":"8"}')]
LOG = [
    (1, EPOCH, "index", "a", 2, '{"stock":3}'),
    (2, EPOCH + timedelta(days=1), "delete", "c", None, None),
]


class CliRunner:
    """Run CLI commands against the `stock` index and capture the last command's JSON output."""

    def __init__(self, store, folder: Path, capsys):
        self._store = store
        self._folder = folder
        self._capsys = capsys
        (folder / "mapping.json").write_text(json.dumps(MAPPING))
        self.mapped = ["--mapping", folder / "mapping.json"]
        self.printed = None

    def save(self, name: str, schema: str, rows: list[tuple]) -> Path:
        table(self._store.spark, schema, rows).write.parquet(str(self._folder / name))
        return self._folder / name

    def run(self, command: str, *args) -> None:
        cli.main(
            [command, self._store.root.uri, "stock", *map(str, args)], self._store.spark
        )
        self.printed = json.loads(self._capsys.readouterr().out or "null")

    def stock_after(self, command: str, *args) -> dict[str, int]:
        self.run(command, *args)
        return dict(collect_sorted(self._store.read("stock"), "doc_id", "fields.stock"))


@pytest.fixture
def shell(store, tmp_path, capsys) -> CliRunner:
    """Return a CLI runner whose index is seeded with `BASELINE`."""
    runner = CliRunner(store, tmp_path, capsys)
    runner.run(
        "attach",
        runner.save("baseline", DOCUMENTS_SCHEMA, BASELINE),
        *runner.mapped,
        "--suffix",
        "_0"
    )
    runner.run("publish", "--suffix", "_0")
    assert runner.stock_after("compact") == {"a": 7, "c": 8}
    return runner


def test_rebuild_with_catch_up(shell):
    source = shell.save("source", SOURCE_SCHEMA, SOURCE)
    log = [(1, EPOCH, "delete", "b", None, None)]
    options = [
        "--suffix",
        "_1",
        "--buckets",
        2,
        "--catch-up",
        shell.save("log", CHANGE_LOG_SCHEMA, log),
    ]
    assert shell.stock_after(
        "rebuild", "--source", source, *shell.mapped, *options
    ) == {"a": 1}
    (retained_path,) = shell.printed.pop("stayed")
    assert shell.printed == {
        "alias": "stock",
        "kind_before": "alias",
        "target": "stock_1",
        "retired": "stock_0",
    }
    assert Path(retained_path).name.startswith("stock_0.documents-")


def test_rebuild_from_jdbc_with_id_rule(spark, shell):
    url = create_in_memory_database(table(spark, SOURCE_SCHEMA, SOURCE), "records")
    source_args = [
        "--jdbc-url",
        url,
        "--source",
        "records",
        "--id-rule",
        "upper(record_id)",
    ]
    assert shell.stock_after(
        "rebuild", *source_args, *shell.mapped, "--suffix", "_1"
    ) == {"A": 1, "B": 2}


def test_rejected_command_exits_with_error_message(shell):
    source = shell.save("source", SOURCE_SCHEMA, SOURCE)
    with pytest.raises(SystemExit, match="indexloom: stock_0 already exists"):
        shell.run("rebuild", "--source", source, *shell.mapped, "--suffix", "_0")


def test_discard_unpublished_index(store, shell, tmp_path):
    shell.run("attach", tmp_path / "baseline", *shell.mapped, "--suffix", "_1")
    shell.run("discard", "--suffix", "_1")
    assert list(store.names()) == ["stock", "stock_0"]


def test_apply_roll_back_and_stream_changes(shell, tmp_path):
    log = shell.save("log", CHANGE_LOG_SCHEMA, LOG)
    assert shell.stock_after("apply-changes", log) == {"a": 3}
    options = [
        "--baseline",
        tmp_path / "baseline",
        "--moment",
        "1970-01-02",
        "--suffix",
        "_back",
    ]
    assert shell.stock_after("roll-back", log, *options) == {"a": 3, "c": 8}
    assert shell.printed == {"revived": 1}
    assert shell.stock_after(
        "stream-changes", log, "--checkpoint", tmp_path / "progress", "--until-done"
    ) == {"a": 3}


def test_daily_loads(spark, shell, tmp_path):
    write_daily_files(table(spark, CHANGE_LOG_SCHEMA, LOG), str(tmp_path / "drops"))
    assert shell.stock_after(
        "load-daily", tmp_path / "drops", "--through", "1970-01-01"
    ) == {"a": 3, "c": 8}
    assert shell.stock_after("load-daily", tmp_path / "drops") == {"a": 3}


def test_sync_calls(shell, tmp_path):
    source_args = ["--source", shell.save("source", SOURCE_SCHEMA, SOURCE)]
    calls = shell.save("calls", SYNC_CALLS_SCHEMA, [(1, EPOCH, "index", 2, None, None)])
    assert shell.stock_after("apply-calls", calls, *source_args) == {
        "a": 7,
        "b": 2,
        "c": 8,
    }
    assert shell.stock_after(
        "delete", shell.save("ids", "record_id string", [("a",), ("b",)])
    ) == {"c": 8}
    stream_args = ["--checkpoint", tmp_path / "progress", "--until-done"]
    assert shell.stock_after("stream-calls", calls, *source_args, *stream_args) == {
        "b": 2,
        "c": 8,
    }


def test_audit_and_repair(shell, tmp_path):
    source_args = ["--source", shell.save("source", SOURCE_SCHEMA, SOURCE)]
    shell.run("audit", tmp_path / "drift", *source_args, "--compare", "stock")
    assert shell.printed == {"changed": 1, "missing": 1, "orphan": 1}
    assert shell.stock_after("repair", *source_args, "--version", "2L") == {
        "a": 1,
        "b": 2,
    }
    shell.run("audit", tmp_path / "no_drift", *source_args, "--compare", "stock")
    assert shell.printed == {}


def test_dump_restore_and_reindex(shell, tmp_path):
    shell.run("dump", tmp_path / "dump")
    assert shell.stock_after(
        "restore", tmp_path / "dump", *shell.mapped, "--suffix", "_1"
    ) == {"a": 7, "c": 8}
    retained_paths = shell.printed["stayed"]
    assert shell.stock_after(
        "reindex", *shell.mapped, "--suffix", "_2", "--buckets", 2
    ) == {"a": 7, "c": 8}
    retained_paths += shell.printed["stayed"]
    shell.run("status")
    assert (shell.printed["index"], shell.printed["leftovers"]) == (
        "stock_2",
        retained_paths,
    )


def test_exports(spark, shell, tmp_path):
    source_args = ["--source", shell.save("source", SOURCE_SCHEMA, SOURCE)]
    shell.run("export-source", tmp_path / "all", *source_args, "--suffix", "_1")
    exported = read_bulk_files(spark, str(tmp_path / "all"))
    assert collect_sorted(exported, "index_name", "doc_id") == [
        ("stock_1", "a"),
        ("stock_1", "b"),
    ]
    shell.run(
        "export-changes",
        shell.save("log", CHANGE_LOG_SCHEMA, LOG),
        tmp_path / "changes",
    )
    assert collect_sorted(read_bulk_deletes(spark, str(tmp_path / "changes"))) == [
        ("stock", "c")
    ]


def test_strict_and_lenient_hydration(shell, tmp_path):
    response = (1, EPOCH, None, [{"source_json": '{"stock":"1"}'}, None])
    responses = shell.save("responses", SEARCH_RESPONSES_SCHEMA, [response])
    shell.run("hydrate", responses, tmp_path / "strict")
    assert shell.printed == {"records": 0, "failures": 1}
    shell.run("hydrate", responses, tmp_path / "lenient", "--highlights")
    assert shell.printed == {"records": 1, "failures": 1}
