"""Index maintenance jobs, exposed as commands for a scheduler to run."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from indexloom.functions.epoch import now_millis
from indexloom.operators.drift import audit_drift
from indexloom.operators.hydration import hydrate, hydrate_highlighted
from indexloom.plans.calls import apply_calls, delete_documents
from indexloom.plans.changes import apply_change_log
from indexloom.plans.daily import load_daily_files
from indexloom.plans.documents import attach_index, compact_index
from indexloom.plans.maintenance import (
    reindex,
    restore_dump,
    roll_back,
    sync_with_source,
)
from indexloom.plans.rebuild import LoadOptions, TooManyRejectsError, rebuild
from indexloom.readings import Readings
from indexloom.session import create_session
from indexloom.sources.bulk import write_bulk_changes, write_bulk_files
from indexloom.sources.database import read_database
from indexloom.sources.dumps import write_dump
from indexloom.sources.tables import (
    CHANGE_LOG_SCHEMA,
    SEARCH_RESPONSES_SCHEMA,
    SYNC_CALLS_SCHEMA,
    read_stream,
)
from indexloom.spec import REFRESH_INTERVAL_MS, IndexMapping, MappingError
from indexloom.storage.scratch import write_table
from indexloom.storage.store import (
    ConcurrentWriteError,
    IndexExistsError,
    IndexNotFoundError,
    IndexStore,
)
from indexloom.streaming.index import stream_calls, stream_changes
from indexloom.streaming.runner import StreamOptions

# A command may return a summary, which is printed as a line of JSON.
Command = Callable[[IndexStore, Namespace], dict | None]

_ARGUMENT_SPECS = {
    "store": {"help": "shared folder that holds the indexes"},
    "alias": {"help": "name under which the index is published"},
    "input": {"help": "the files to read"},
    "output": {"help": "a new folder to write"},
    "--source": {
        "required": True,
        "help": "Parquet table of source records, or a database table with --jdbc-url",
    },
    "--jdbc-url": {"help": "read the source from this database"},
    "--id-rule": {"help": "SQL expression to use instead of the id field"},
    "--mapping": {"required": True, "help": "local JSON file with the mapping"},
    "--readings": {
        "help": "Parquet table of character readings, for the pinyin analyzers"
    },
    "--suffix": {"required": True, "help": "added to the alias to name the index"},
    "--max-rejects": {"type": int, "help": "fail if more rows than this are rejected"},
    "--unique-ids": {"action": "store_true", "help": "no id repeats in the source"},
    "--buckets": {
        "type": int,
        "help": "buckets for the documents; by default as their size calls for",
    },
    "--catch-up": {"help": "change log that grows during the rebuild"},
    "--resume": {
        "action": "store_true",
        "help": "publish the index if an earlier run has loaded it",
    },
    "--through": {"type": date.fromisoformat, "help": "the last day to load"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--until-done": {
        "action": "store_true",
        "help": "end when the backlog is worked off",
    },
    "--refresh-ms": {
        "type": int,
        "default": REFRESH_INTERVAL_MS,
        "help": "time between batches",
    },
    "--version": {
        "required": True,
        "help": "SQL expression for a record's version in epoch milliseconds",
    },
    "--compare": {
        "required": True,
        "nargs": "+",
        "help": "the fields that count as a difference",
    },
    "--moment": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO time; in UTC unless it has a zone",
    },
    "--baseline": {
        "required": True,
        "help": "Parquet table of the documents at the start of the log",
    },
    "--highlights": {
        "action": "store_true",
        "help": "overlay highlights, and drop single hits instead of responses",
    },
}
_SOURCE_ARGS = ("--source", "--jdbc-url", "--id-rule")
_NEW_INDEX_ARGS = ("--mapping", "--readings", "--suffix")
_STREAM_ARGS = ("input", "--checkpoint", "--until-done", "--refresh-ms")
# Errors with self-explanatory messages, which a traceback would only obscure.
_HANDLED_ERRORS = (
    ConcurrentWriteError,
    IndexExistsError,
    IndexNotFoundError,
    MappingError,
    TooManyRejectsError,
)
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, defaulting to the process arguments and a new SparkSession."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("indexloom").setLevel(logging.INFO)
    try:
        summary = options.run(
            IndexStore(spark or create_session(), options.store), options
        )
    except _HANDLED_ERRORS as error:
        raise SystemExit(f"indexloom: {error}") from error
    if summary is not None:
        print(json.dumps(summary))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="indexloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in ("store", "alias", *arg_names):
            subparser.add_argument(arg_name, **_ARGUMENT_SPECS[arg_name])
    return parser


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arg_names)
        return handler

    return register


@_register_command(
    "rebuild",
    *_SOURCE_ARGS,
    *_NEW_INDEX_ARGS,
    "--max-rejects",
    "--unique-ids",
    "--buckets",
    "--catch-up",
    "--resume",
)
def _rebuild(store: IndexStore, options: Namespace) -> dict:
    """Load a source into a new index and switch the alias to it."""
    mapping = _load_mapping(store.spark, options)
    cutover = rebuild(
        store,
        _read_source(store.spark, mapping, options),
        mapping,
        options.alias,
        options.suffix,
        id_rule=_parse_id_rule(options),
        options=LoadOptions(
            max_rejects=options.max_rejects,
            unique_ids=options.unique_ids,
            buckets=options.buckets,
        ),
        catch_up=(
            (lambda: _read_change_log(store.spark, options.catch_up))
            if options.catch_up
            else None
        ),
        resume=options.resume,
    )
    return asdict(cutover)


@_register_command("attach", "input", *_NEW_INDEX_ARGS, "--buckets")
def _attach(store: IndexStore, options: Namespace) -> None:
    """Register an existing Parquet table of documents as an unpublished index, without copying it."""
    attach_index(
        store,
        options.alias + options.suffix,
        options.input,
        _load_mapping(store.spark, options),
        options.buckets,
    )


@_register_command("publish", "--suffix")
def _publish(store: IndexStore, options: Namespace) -> dict:
    """Switch the alias to a loaded index."""
    return asdict(store.publish(options.alias, options.alias + options.suffix))


@_register_command("discard", "--suffix")
def _discard(store: IndexStore, options: Namespace) -> None:
    """Discard a loaded index without publishing it."""
    store.discard(options.alias + options.suffix)


@_register_command("apply-changes", "input")
def _apply_changes(store: IndexStore, options: Namespace) -> None:
    """Apply a change log of upserts and deletes."""
    apply_change_log(store, options.alias, _read_change_log(store.spark, options.input))


@_register_command("apply-calls", "input", *_SOURCE_ARGS)
def _apply_calls(store: IndexStore, options: Namespace) -> None:
    """Apply a table of index, delete and batch-delete calls."""
    calls = store.spark.read.schema(SYNC_CALLS_SCHEMA).parquet(options.input)
    source = _read_source(store.spark, _get_stored_mapping(store, options), options)
    apply_calls(store, options.alias, calls, source, _parse_id_rule(options))


@_register_command("delete", "input")
def _delete(store: IndexStore, options: Namespace) -> None:
    """Delete the documents whose record_id appears in the input table."""
    delete_documents(store, options.alias, store.spark.read.parquet(options.input))


@_register_command("load-daily", "input", "--through")
def _load_daily(store: IndexStore, options: Namespace) -> None:
    """Load the daily change files that have not been loaded yet."""
    load_daily_files(store, options.alias, options.input, through=options.through)


@_register_command("stream-changes", *_STREAM_ARGS)
def _stream_changes(store: IndexStore, options: Namespace) -> None:
    """Stream change logs from a directory into the index."""
    change_log = read_stream(store.spark, options.input, CHANGE_LOG_SCHEMA)
    stream_changes(
        store, options.alias, change_log, _build_stream_options(options)
    ).awaitTermination()


@_register_command("stream-calls", *_STREAM_ARGS, "--source", "--id-rule")
def _stream_calls(store: IndexStore, options: Namespace) -> None:
    """Stream sync calls from a directory, looking up source records at processing time."""

    def read_current_source() -> DataFrame:
        return store.spark.read.parquet(options.source)

    calls = read_stream(store.spark, options.input, SYNC_CALLS_SCHEMA)
    stream_calls(
        store,
        options.alias,
        calls,
        read_current_source,
        _build_stream_options(options),
        _parse_id_rule(options),
    ).awaitTermination()


@_register_command("audit", "output", *_SOURCE_ARGS, "--compare")
def _audit(store: IndexStore, options: Namespace) -> dict:
    """List the documents that are missing, orphaned or outdated."""
    mapping = _get_stored_mapping(store, options)
    source = _read_source(store.spark, mapping, options)
    drift = audit_drift(
        source,
        store.read(options.alias),
        mapping,
        options.compare,
        _parse_id_rule(options),
    )
    return _count_by(write_table(drift, options.output), "status")


@_register_command("repair", *_SOURCE_ARGS, "--version")
def _repair(store: IndexStore, options: Namespace) -> dict:
    """Upsert new and updated records, and delete documents that are no longer in the source."""
    source = _read_source(store.spark, _get_stored_mapping(store, options), options)
    return _count_by(
        sync_with_source(
            store, options.alias, source, expr(options.version), _parse_id_rule(options)
        ),
        "action",
    )


@_register_command("reindex", *_NEW_INDEX_ARGS, "--buckets")
def _reindex(store: IndexStore, options: Namespace) -> dict:
    """Reindex the stored documents with a new mapping."""
    return asdict(
        reindex(
            store,
            options.alias,
            _load_mapping(store.spark, options),
            options.suffix,
            options.buckets,
        )
    )


@_register_command("roll-back", "input", "--baseline", "--moment", "--suffix")
def _roll_back(store: IndexStore, options: Namespace) -> dict:
    """Restore the index to a point in time from a change log and publish it."""
    baseline = store.spark.read.parquet(options.baseline)
    change_log = _read_change_log(store.spark, options.input)
    return _count_by(
        roll_back(
            store, options.alias, options.moment, baseline, change_log, options.suffix
        ),
        "effect",
    )


@_register_command("compact", "--buckets")
def _compact(store: IndexStore, options: Namespace) -> None:
    """Compact the documents into a single directory."""
    compact_index(store, options.alias, options.buckets)


@_register_command("dump", "output")
def _dump(store: IndexStore, options: Namespace) -> None:
    """Write the documents as JSON Lines."""
    write_dump(store.read(options.alias), options.output)


@_register_command("restore", "input", *_NEW_INDEX_ARGS, "--buckets")
def _restore(store: IndexStore, options: Namespace) -> dict:
    """Load JSON Lines dumps into a new index and switch the alias to it."""
    mapping = _load_mapping(store.spark, options)
    return asdict(
        restore_dump(
            store,
            options.input,
            mapping,
            options.alias,
            options.suffix,
            options.buckets,
        )
    )


@_register_command("export-source", "output", *_SOURCE_ARGS, "--suffix")
def _export_source(store: IndexStore, options: Namespace) -> None:
    """Export a source as bulk-load files for a new search backend index, using the alias's mapping."""
    mapping = _get_stored_mapping(store, options)
    source = _read_source(store.spark, mapping, options)
    write_bulk_files(
        source,
        mapping,
        options.alias + options.suffix,
        options.output,
        now_millis(),
        _parse_id_rule(options),
    )


@_register_command("export-changes", "input", "output")
def _export_changes(store: IndexStore, options: Namespace) -> None:
    """Export the net changes in a change log as bulk-load files for a search backend."""
    write_bulk_changes(
        _read_change_log(store.spark, options.input), options.alias, options.output
    )


@_register_command("hydrate", "input", "output", "--highlights")
def _hydrate(store: IndexStore, options: Namespace) -> dict:
    """Parse search responses into a table of records, writing failures to the has_failed=true partition."""
    responses = store.spark.read.schema(SEARCH_RESPONSES_SCHEMA).parquet(options.input)
    hydrate_fn = hydrate_highlighted if options.highlights else hydrate
    tables = hydrate_fn(
        responses, _get_stored_mapping(store, options).record, path=options.output
    )._asdict()
    return {name: df.count() for name, df in tables.items()}


@_register_command("status")
def _status(store: IndexStore, options: Namespace) -> dict:
    """Show the index the alias points to, its tables, and any unreferenced directories in the store."""
    snapshot = store.resolve(options.alias)
    return {
        "index": snapshot.name,
        "layer_bytes": {
            name: [layer.size for layer in table.layers]
            for name, table in snapshot.tables.items()
        },
        "progress": snapshot.progress,
        "leftovers": store.leftovers(),
    }


def _load_mapping(spark: SparkSession, options: Namespace) -> IndexMapping:
    mapping = IndexMapping.from_dict(
        json.loads(Path(options.mapping).read_text(encoding="utf-8"))
    )
    return (
        mapping.with_readings(Readings.load(spark.read.parquet(options.readings)))
        if options.readings
        else mapping
    )


def _get_stored_mapping(store: IndexStore, options: Namespace) -> IndexMapping:
    return store.resolve(options.alias).required_mapping()


def _read_source(
    spark: SparkSession, mapping: IndexMapping, options: Namespace
) -> DataFrame:
    if options.jdbc_url:
        return read_database(spark, options.jdbc_url, options.source, mapping.record)
    return spark.read.parquet(options.source)


def _read_change_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path)


def _parse_id_rule(options: Namespace) -> Column | None:
    return expr(options.id_rule) if options.id_rule else None


def _build_stream_options(options: Namespace) -> StreamOptions:
    return StreamOptions(options.checkpoint, options.until_done, options.refresh_ms)


def _count_by(report: DataFrame, group_col: str) -> dict[str, int]:
    """Count a report's rows, grouped by a low-cardinality column."""
    return dict(report.groupBy(group_col).count().collect())
