"""Caching for large column expressions, which take thousands of JVM calls to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a column builder so that a stream does not rebuild the expression for every micro-batch."""

    # Include the SparkContext in the cache key: a column is tied to its context's JVM and must not outlive it.
    @lru_cache(maxsize=32)
    def build_for_context(
        _context: SparkContext, *args: Hashable, **kwargs: Hashable
    ) -> Column:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Column:
        return build_for_context(SparkSession.active().sparkContext, *args, **kwargs)

    return wrapper
