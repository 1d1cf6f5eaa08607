"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each (key, shard) pair gets an independent score, and the key goes to the highest-scoring shard.
Adding a shard therefore only moves rows into that shard, and removing one only moves its own rows.
The implementation uses only built-in Spark functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.frames import (
    column,
    columns_by_name,
    add_group_row_number,
    unnest_input_columns,
    nest_input_columns,
)

ShardSpec = int | Sequence[float]

_UNIFORM_BITS = 52


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard for a key, given a number of equal shards or a weight per shard.

    A shard's expected share of keys is proportional to its weight, and weight 0 disables it. Keys
    are hashed as strings, so widening their type does not reassign them. Null is a valid key.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shards need finite, non-negative weights, at least one of them positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - _UNIFORM_BITS
        )
        log_uniform = F.ln((hash_bits + 0.5) / float(1 << _UNIFORM_BITS))
        return F.struct(
            F.try_divide(log_uniform, weight).alias("bid"), shard.alias("shard")
        )

    return F.array_max(F.transform(F.lit(weights), score_shard))["shard"]


def assign_shards(
    df: DataFrame, shards: ShardSpec, key_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row number per shard in deterministic hash order.

    Rows with the same key get the same shard and consecutive slots. Slots are assigned with a
    parallel sort, so no shard is funneled through a single task. Empty input gives empty output.
    """
    key = column(key_column)
    sort_key = F.xxhash64(key.cast("string")).alias("order")
    sharded_df = nest_input_columns(
        df, shard_for_key(key, shards).alias("shard"), sort_key
    )
    return unnest_input_columns(
        add_group_row_number(sharded_df, "shard", ["order"], "slot"),
        columns_by_name("shard", "slot"),
    )


def plan_rebalance(
    df: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key_column: str = "doc_id",
) -> DataFrame:
    """Return the rows that move when resharding, with ``old_shard`` and ``new_shard`` columns."""
    key = column(key_column)
    assignments_df = df.withColumns(
        {
            "old_shard": shard_for_key(key, old_shards),
            "new_shard": shard_for_key(key, new_shards),
        }
    )
    return assignments_df.where(F.col("old_shard") != F.col("new_shard"))


def write_shards(
    df: DataFrame, path: str, shards: ShardSpec, key_column: str = "doc_id"
) -> None:
    """Write Parquet partitions ``shard=N`` without a shuffle. ``path`` must not already exist."""
    sharded_df = df.withColumn("shard", shard_for_key(column(key_column), shards))
    sharded_df.write.partitionBy("shard").parquet(str(path))
