"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from indexloom.storage.files import Folder

_SESSION_FOLDERS: dict[tuple[str, str], Folder] = {}
_SETUP_LOCK = threading.RLock()
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session in one process may do without the setting."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="indexloom-"))
        return sc.getCheckpointDir()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once and truncate their lineage. Files last until the `scratch_scope`, or else the session, ends.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics and supports column pruning.
    """
    folder = _get_session_folder(rows.sparkSession)
    path = folder.claim("step")
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(folder.remove_own, path)
    return write_table(rows, folder.uri_of(path))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize rows and compute an aggregate metric in the same pass, returning both."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in a block or decorated function on exit, so it does not accumulate in a service."""
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            yield
        finally:
            _CLEANUP_STACK.reset(token)


def _get_session_folder(spark: SparkSession) -> Folder:
    with _SETUP_LOCK:
        checkpoint_dir = get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _SESSION_FOLDERS:
            root = Folder(spark, checkpoint_dir)
            _SESSION_FOLDERS[key] = Folder(
                spark, root.uri_of(root.claim_for_session("indexloom-scratch"))
            )
        return _SESSION_FOLDERS[key]
