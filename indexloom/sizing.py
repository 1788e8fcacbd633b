"""Size estimates used to choose between execution plans for small and large inputs.

These use optimizer statistics and session configuration, and do not scan any data.
"""

from pyspark.sql import DataFrame


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. Filters do not reduce it, and joins multiply it."""
    return int(_optimized_plan(rows).stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(rows) <= broadcast_threshold_bytes(rows)


def broadcast_threshold_bytes(rows: DataFrame) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold`."""
    return _sql_conf(rows).autoBroadcastJoinThreshold()


def largest_input_bytes(rows: DataFrame) -> int:
    """Return the estimated size of the largest input table in the query plan."""
    leaves = _optimized_plan(rows).collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def max_partition_bytes(rows: DataFrame) -> int:
    """The session's `spark.sql.files.maxPartitionBytes`."""
    return _sql_conf(rows).filesMaxPartitionBytes()


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return _sql_conf(rows).numShufflePartitions()


def _optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def _sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
