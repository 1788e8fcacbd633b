"""Build search-ready tables from a source of record on Spark, and keep them in sync with it."""

from indexloom.readings import Readings
from indexloom.service import SyncService
from indexloom.spec import Analyzer, Field, FieldType, IndexMapping, MappingError
from indexloom.storage.store import IndexStore

__all__ = [
    "Analyzer",
    "Field",
    "FieldType",
    "IndexMapping",
    "IndexStore",
    "MappingError",
    "Readings",
    "SyncService",
]
