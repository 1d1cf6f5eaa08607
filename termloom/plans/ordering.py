"""Row numbering and top-k selection without shuffling a whole group to a single task."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.plans.joins import join, measure
from termloom.plans.scratch import stage
from termloom.session import temporary_settings

Order = Sequence[str | Column]

_IDS_PER_PARTITION = 1 << 33
_COALESCE_CACHES = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def top_k(
    rows: DataFrame,
    k: int,
    order: Order,
    within: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. ``order`` must have no ties.

    Spark applies the limit in every task before the shuffle, so a group of any size shuffles
    at most ``k`` rows per task. This only applies up to ``windowGroupLimitThreshold``; for a
    larger ``k``, all rows are numbered and then filtered.
    """
    if k < 0:
        raise ValueError(f"the limit must not be negative, got {k}")
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(rows, order, within, name).where(F.col(name) <= k)
    window = Window.partitionBy(*within).orderBy(*order)
    numbered = rows.withColumn(name, F.row_number().over(window))
    return numbered.where(F.col(name) <= k).withColumn(name, F.col(name).cast("long"))


def number_rows(
    rows: DataFrame,
    order: Order,
    within: Sequence[str] = (),
    name: str = "rank",
    size_name: str | None = None,
) -> DataFrame:
    """Number all rows of each group from 1, and optionally add the size of the group.

    A global sort splits large groups, and long runs of equal scores, across consecutive
    partitions. A row's number is its position among its group's rows in that partition plus
    the group's row count in earlier partitions. The sorted rows are staged first, so both values
    come from the same partitioning even if tasks are retried. Group keys must not be null.
    """
    sorted_rows = stage(
        rows.orderBy(*within, *order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_rows.groupBy(*within, "_slice").agg(
        F.count("*").alias("n_rows"), F.min("_place").alias("first_place")
    )
    # This window is small: each group has at most one row per sort partition.
    window = Window.partitionBy(*within)
    n_preceding = F.sum("n_rows").over(window.orderBy("_slice")) - F.col("n_rows")
    columns = [(n_preceding + 1 - F.col("first_place")).alias("_shift")]
    if size_name:
        columns.append(F.sum("n_rows").over(window).alias(size_name))
    offsets = measure(partition_stats.select(*within, "_slice", *columns))
    return (
        join(sorted_rows, offsets, [*within, "_slice"])
        .withColumn(name, F.col("_place") + F.col("_shift"))
        .drop("_slice", "_place", "_shift")
    )


@contextmanager
def sorted_with_row_numbers(
    rows: DataFrame, order: Order, name: str
) -> Iterator[DataFrame]:
    """Yield the rows sorted and numbered from 1, ready to write without a second sort.

    Partition order is lost when files are read back, so the sorted rows are cached for the
    duration of the block instead. The range boundaries are fixed by then, so a lost partition
    is recomputed with the same boundaries. ``order`` must have no ties.
    """
    with temporary_settings(rows.sparkSession, _COALESCE_CACHES):
        sorted_rows = rows.orderBy(*order).persist(StorageLevel.DISK_ONLY)
    try:
        sizes = dict(sorted_rows.groupBy(F.spark_partition_id()).count().collect())
        offsets = accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
        )
        offset = F.from_json(F.lit(json.dumps([*offsets])), "array<long>")[
            F.spark_partition_id()
        ]
        yield sorted_rows.withColumn(name, offset + row_index_in_partition())
    finally:
        sorted_rows.unpersist()


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION
