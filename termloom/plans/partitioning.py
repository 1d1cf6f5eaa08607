"""Helpers that size partitions by compute cost rather than bytes when rows are expensive."""

from contextlib import AbstractContextManager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.session import temporary_settings

_SPLIT_BYTES = 128 << 20
_CLUSTER_BYTES = 8 << 20
_SCAN_BYTES = 16 << 20
_UNKNOWN_BYTES = 1 << 62


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def repartition_if_few_splits(
    rows: DataFrame, task_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Repartition the input only if it has too few splits to use every core.

    After repartitioning, each task gets at most about ``task_bytes`` of the stored input.
    """
    n_cores = total_cores(rows.sparkSession)
    n_bytes = _input_bytes(rows)
    if n_bytes >= n_cores * _SPLIT_BYTES:
        return rows
    return rows.repartition(max(n_bytes // task_bytes, n_cores))


def repartition_if_few_files(rows: DataFrame) -> DataFrame:
    """Apply ``repartition_if_few_splits`` only if there are fewer input files than cores.

    Use this for cheap transformations, where the shuffle is not worth its cost otherwise.
    """
    repartitioned = repartition_if_few_splits(rows)
    return (
        rows
        if repartitioned is rows
        or len(rows.inputFiles()) >= total_cores(rows.sparkSession)
        else repartitioned
    )


def is_evenly_partitioned(rows: DataFrame) -> bool:
    """Return whether every partition has fewer than twice the average row count per core."""
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes, default=0) * total_cores(rows.sparkSession) < 2 * sum(sizes)


def cluster_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows before a broadcast join or an explode increases the row count.

    A subsequent aggregation on ``keys`` then runs in the same task, so the expanded rows are
    never shuffled. The partition count is explicit because adaptive query execution would
    coalesce partitions based on their size before the expansion. The caller must ensure that
    the keys are not skewed.
    """
    return rows.repartition(_num_cluster_partitions(rows), *keys)


def sort_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort like ``orderBy``, keeping enough partitions for a later explode to use every core."""
    return rows.repartitionByRange(
        _num_cluster_partitions(rows), *keys
    ).sortWithinPartitions(*keys)


def ensure_range_partitioned(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition by ``key`` and sort within partitions, like ``sort_by``.

    Skips the shuffle if the partitions are already balanced and their key ranges do not overlap.
    """
    bounds = (
        rows.groupBy(F.spark_partition_id())
        .agg(F.min(key), F.max(key))
        .dropna()
        .collect()
    )
    key_ranges = sorted((min_key, max_key) for _, min_key, max_key in bounds)
    if all(
        prev[1] <= curr[0] for prev, curr in pairwise(key_ranges)
    ) and is_evenly_partitioned(rows):
        return rows.sortWithinPartitions(key)
    return sort_by(rows, key)


def sort_stored_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort a stored table, raising the partition count if the session default would spill."""
    n_partitions = partitions_to_fit_memory(rows)
    if n_partitions <= shuffle_partitions(rows.sparkSession):
        return rows.orderBy(*keys)
    return rows.repartitionByRange(n_partitions, *keys).sortWithinPartitions(*keys)


def partitions_to_fit_memory(rows: DataFrame) -> int:
    """Return a partition count at which each partition of a stored table fits in task memory."""
    spark = rows.sparkSession
    n_bytes = _input_bytes(rows)
    n_partitions = (
        n_bytes // _CLUSTER_BYTES
        if n_bytes < _UNKNOWN_BYTES
        else shuffle_partitions(spark)
    )
    return max(n_partitions, total_cores(spark))


def partitions_for(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return a partition count that uses every core and gives each task at most ``per_task``."""
    return max(amount // per_task + 1, total_cores(spark))


def small_scan_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the split size so tasks can sort splits of a compact table in memory."""
    return temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": _SCAN_BYTES})


def _num_cluster_partitions(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return max(
        min(_input_bytes(rows) // _CLUSTER_BYTES, shuffle_partitions(spark)),
        total_cores(spark),
    )


def _input_bytes(rows: DataFrame) -> int:
    """Return the total stored size in bytes of all tables that the plan reads."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
