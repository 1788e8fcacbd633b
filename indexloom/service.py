"""Service API over an index, its mapping and its source, for applications that sync by id instead of by change log."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from indexloom.functions.epoch import from_epoch_millis, now_millis
from indexloom.functions.ids import doc_id
from indexloom.operators.calls import BATCH_DELETE, DELETE, INDEX
from indexloom.operators.hydration import HydrationResult, hydrate, hydrate_highlighted
from indexloom.operators.ordering import number_rows
from indexloom.plans.calls import CALL_OUTCOMES, answer_calls
from indexloom.plans.documents import read_index
from indexloom.plans.rebuild import LoadOptions, rebuild
from indexloom.sources.tables import create_small_dataframe
from indexloom.spec import IndexMapping
from indexloom.storage.scratch import scratch_scope
from indexloom.storage.store import Cutover, IndexStore

_CALLS_PROCESSED = "calls_answered"


@dataclass(frozen=True)
class SyncService:
    """Syncs an index with its source. `source` is called whenever records are needed, so each job sees current data.

    `index`, `delete` and `batch_delete` return one row per call with its `call_id`, `status` and item
    counts by outcome. Failure details are in the index's `failed_items` table, keyed by `call_id`.
    """

    store: IndexStore
    alias: str
    mapping: IndexMapping
    source: Callable[[], DataFrame]
    id_rule: Column | None = None

    def rebuild(
        self, suffix: str, options: LoadOptions | None = None, **kwargs
    ) -> Cutover:
        """Load the full source into the index `alias + suffix` and switch the alias to it.

        `kwargs` (`catch_up`, `before_publish` and `resume`) are forwarded to `plans.rebuild.rebuild`.
        """
        return rebuild(
            self.store,
            self.source(),
            self.mapping,
            self.alias,
            suffix,
            id_rule=self.id_rule,
            options=options,
            **kwargs,
        )

    def index(
        self, lookup_ids: DataFrame | Sequence, version_ms: int | None = None
    ) -> DataFrame:
        """Upsert source records with one call per distinct `lookup_id`. The version defaults to the current time.

        Ids passed as a list are pushed down to the source scan.
        """
        source = self.source()
        if not isinstance(lookup_ids, DataFrame):
            source = source.filter(col("lookup_id").isin(list(lookup_ids)))
            lookup_ids = self._as_table(
                lookup_ids, "lookup_id", dict(source.dtypes)["lookup_id"]
            )
        return self._call(INDEX, lookup_ids.select("lookup_id"), source, version_ms)

    def delete(self, record_ids: DataFrame | Sequence[str]) -> DataFrame:
        """Delete documents with one call per distinct `record_id`."""
        if not isinstance(record_ids, DataFrame):
            record_ids = self._as_table(record_ids, "record_id", "string")
        return self._call(
            DELETE, record_ids.select("record_id"), self.source().limit(0)
        )

    def batch_delete(self, record_ids: Sequence[str] | None) -> DataFrame:
        """Delete the documents for a list of record ids in a single call."""
        batch = self._as_table(
            [_as_list(record_ids or [])], "record_ids", "array<string>"
        )
        return self._call(BATCH_DELETE, batch, self.source().limit(0))

    def read(self, *, in_default_order: bool = False) -> DataFrame:
        """Return all documents with their mapped `fields`."""
        return read_index(self.store, self.alias, in_default_order=in_default_order)

    def get(self, *record_ids: str) -> DataFrame:
        """Look up documents for a few record ids. The filter is pushed down to the scan for bucket pruning."""
        return self.read().filter(
            col("doc_id").isin([doc_id(lit(record_id)) for record_id in record_ids])
        )

    def hydrate(
        self, responses: DataFrame, *, with_highlights: bool = False
    ) -> HydrationResult:
        """Hydrate search responses, returning typed records and any failures."""
        return (hydrate_highlighted if with_highlights else hydrate)(
            responses, self.mapping.record
        )

    @scratch_scope()
    def _call(
        self,
        call_type: str,
        arguments: DataFrame,
        source: DataFrame,
        now_ms: int | None = None,
    ) -> DataFrame:
        """Process one call per distinct argument value. Call ids continue from the last processed call."""
        missing_columns = {
            name: lit(None).cast("long")
            for name in ("pos", "lookup_id")
            if name not in source.columns
        }
        source = source.withColumns(missing_columns)
        arg_types = {
            "lookup_id": dict(source.dtypes)["lookup_id"],
            "record_id": "string",
            "record_ids": "array<string>",
        }
        arg_columns = {
            name: col(name) if name in arguments.columns else lit(None)
            for name in arg_types
        }
        numbered = number_rows(arguments.distinct(), arguments.columns, "call_id")
        with self.store.edit(self.alias) as snapshot:
            id_offset = snapshot.progress.get(_CALLS_PROCESSED, 0)
            calls = numbered.select(
                (col("call_id") + id_offset).alias("call_id"),
                from_epoch_millis(
                    lit(now_millis() if now_ms is None else now_ms)
                ).alias("called_at"),
                lit(call_type).alias("call_type"),
                *[
                    arg_columns[name].cast(sql_type).alias(name)
                    for name, sql_type in arg_types.items()
                ],
            )
            snapshot.progress[_CALLS_PROCESSED] = (
                id_offset + answer_calls(snapshot, calls, source, self.id_rule).count()
            )
            snapshot.keep_with_alias(_CALLS_PROCESSED)
        return snapshot.read(CALL_OUTCOMES).filter(col("call_id") > id_offset)

    def _as_table(self, values: Sequence, name: str, sql_type: str) -> DataFrame:
        return create_small_dataframe(
            self.store.spark,
            [{name: value} for value in _as_list(values)],
            f"{name} {sql_type}",
        )


def _as_list(ids: Sequence) -> list:
    # A string is also a sequence, so each character would be treated as an id.
    if isinstance(ids, str):
        raise TypeError(f"give a list of ids, not the single id {ids!r}")
    return list(ids)
