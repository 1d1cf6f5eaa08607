"""Skew-tolerant joins.

One side is materialised and measured first. If it fits the broadcast limit, the other side is
joined without a shuffle. Otherwise both are shuffled, and hot keys are salted across several
tasks. Spark's own estimates cannot make this choice: they do not account for the rows that
tokenisation produces, and adaptive skew handling skips joins that feed an aggregate.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from termloom.plans.partitioning import cluster_by, partitions_for, shuffle_partitions
from termloom.plans.scratch import stage

BROADCAST_SETTING = "spark.termloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_KEY_BUCKETS = 1 << 16
_MAX_PUSHED_KEYS = 1000
_HASH_TABLE_BYTES = 16 << 20

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Measured:
    """A materialised DataFrame with upper bounds on its row count and size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def small(self) -> bool:
        """Whether the table fits the broadcast limit."""
        return self.n_bytes <= broadcast_limit(self.rows.sparkSession)

    @property
    def hashes_fit(self) -> bool:
        """Whether one hash per row fits the broadcast limit."""
        return replace(
            self, n_bytes=self.n_rows * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES)
        ).small

    def select(self, *columns: str | Column) -> "Measured":
        """Project to ``columns``, which must not widen the rows so that the bounds still hold."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> "Measured":
        return replace(self, rows=self.rows.where(condition))

    def first(self, n_rows: int, *order: str | Column) -> "Measured":
        rows = self.rows.orderBy(*order).limit(n_rows)
        return replace(self, rows=rows, n_rows=min(n_rows, self.n_rows))

    def distinct(self, *columns: str | Column) -> "Measured":
        return replace(self, rows=self.rows.select(*columns).distinct())

    def condense(self, key: str, *aggregates: Column) -> "Measured":
        """Group by ``key`` and aggregate. Aggregates must be no larger than their input rows."""
        return replace(self, rows=self.rows.groupBy(key).agg(*aggregates))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure(rows: DataFrame) -> Measured:
    """Stage ``rows``, collecting the row count and size in bytes in the same pass."""
    observation = Observation()
    metrics = F.count("*").alias("n_rows"), F.sum(row_bytes(rows)).alias("n_bytes")
    staged = stage(rows.observe(observation, *metrics))
    return Measured(staged, observation.get["n_rows"], observation.get["n_bytes"] or 0)


def row_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a join's hash table."""
    sizes = (_value_bytes(F.col(field.name), field.dataType) for field in rows.schema)
    return sum(sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("long"))


def join(
    rows: DataFrame,
    side: Measured,
    on: str | Sequence[str],
    how: str = "inner",
    hashed: bool = False,
) -> DataFrame:
    """Perform a skew-tolerant inner, left, semi or anti equi-join.

    If ``side`` is too large to broadcast, ``rows`` is scanned an extra time to detect hot keys,
    so it should be materialised or cheap to compute. The salted sides then use a sort-merge
    join or, if ``hashed`` is set, a shuffle hash join with ``side`` as the build side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if side.small:
        return rows.join(F.broadcast(side.rows), keys, how)
    salter = _JoinSalter(rows, side.rows, keys, cut_right=how == "inner")
    right = salter.right(side.rows)
    return salter.join(
        salter.left(rows), right.hint("shuffle_hash") if hashed else right, how
    )


def skew_join(
    rows: DataFrame,
    side: Measured,
    keys: Sequence[str],
    freq_column: str,
    read_once: bool = False,
) -> DataFrame:
    """Inner join to a ``side`` whose ``freq_column`` bounds each key's row count in ``rows``.

    If ``side`` is too large to broadcast, only its most frequent keys are broadcast. They cover
    most rows, so only rows with rare keys are shuffled. These are staged after the join, making
    the result cheap to read again. Set ``read_once`` to skip staging them.
    """
    if side.small:
        return join(rows, side, keys)
    is_frequent = most_frequent_condition(side.rows, freq_column)
    frequent = measure(side.rows.where(is_frequent))
    # No rare key can be hot, since each of the many broadcast keys is more frequent.
    rare = _hash_join(
        join(rows, frequent, keys, "anti"), side.where(~is_frequent), keys
    )
    return join(rows, frequent, keys).unionByName(
        rare if read_once else stage(rare, compact=True)
    )


def _hash_join(rows: DataFrame, side: Measured, keys: Sequence[str]) -> DataFrame:
    """Shuffle hash join on unskewed keys. With no sort, a task can take any number of ``rows``."""
    n_partitions = partitions_for(rows.sparkSession, side.n_bytes, _HASH_TABLE_BYTES)
    build_side = side.rows.repartition(n_partitions, *keys).hint("shuffle_hash")
    return rows.repartition(n_partitions, *keys).join(build_side, list(keys))


def most_frequent_condition(rows: DataFrame, freq_column: str) -> Column:
    """Return a predicate for the top rows by ``freq_column`` that fit the broadcast limit."""
    magnitude = F.floor(F.log2(freq_column))
    bucket_sizes = rows.groupBy(magnitude).agg(F.sum(row_bytes(rows))).collect()
    remaining_bytes = broadcast_limit(rows.sparkSession)
    for bucket, n_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            return magnitude > bucket
    return F.lit(True)


@contextmanager
def repeated_join(
    rows: DataFrame, like: Measured, *keys: str
) -> Iterator[Callable[[Measured], DataFrame]]:
    """Yield a function that joins ``rows`` to successive tables with the size and keys of ``like``.

    If those are too large to broadcast, ``rows`` is salted, shuffled and sorted only once.
    """
    if like.small:
        yield lambda side: join(rows, side, keys)
        return
    salter = _JoinSalter(rows, like.rows, list(keys), cut_right=False)
    left = (
        cluster_by(salter.left(rows), *salter.keys)
        .sortWithinPartitions(*salter.keys)
        .persist()
    )
    try:
        yield lambda side: salter.join(left, salter.right(side.rows), "inner")
    finally:
        left.unpersist()


def prefilter(rows: DataFrame, wanted: Measured, *keys: str) -> DataFrame:
    """Drop most rows whose keys are not in ``wanted``, or keep all if that would need a shuffle.

    This is only an optimisation, so downstream steps must be correct either way. Keys are
    compared by their hashes, which are smaller to broadcast and much faster to look up.
    """
    if not wanted.hashes_fit:
        return rows
    cast_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    hashes = wanted.rows.select(F.xxhash64(*cast_keys).alias("_wanted"))
    return rows.join(F.broadcast(hashes), F.xxhash64(*keys) == F.col("_wanted"), "semi")


def prefilter_with_pushdown(stored: DataFrame, wanted: Measured, key: str) -> DataFrame:
    """Apply ``prefilter`` to a table that is clustered by ``key``.

    A small key set is pushed down to the scan, which then skips non-matching row groups.
    """
    if wanted.small and wanted.n_rows <= _MAX_PUSHED_KEYS:
        return stored.where(
            F.col(key).isin({row[0] for row in wanted.rows.select(key).collect()})
        )
    return prefilter(stored, wanted, key)


def build_key_uniqueness_filters(keys: DataFrame) -> tuple[RowFilter, RowFilter]:
    """Return one filter for rows whose key is known to be unique in ``keys``, and one for the rest.

    Neither filter shuffles its input. If there are too many duplicate keys to broadcast, no key
    is treated as unique.
    """
    key_hash = F.xxhash64(*keys.columns)
    hash_counts = keys.groupBy(key_hash.alias("_repeated")).count()
    duplicates = measure(hash_counts.where(F.col("count") > 1).select("_repeated"))
    if not duplicates.small:
        return lambda rows: rows.limit(0), lambda rows: rows
    duplicate_hashes = F.broadcast(duplicates.rows)
    is_duplicate = key_hash == F.col("_repeated")
    return (
        lambda rows: rows.join(duplicate_hashes, is_duplicate, "anti"),
        lambda rows: rows.join(duplicate_hashes, is_duplicate, "semi"),
    )


class _JoinSalter:
    """Salts each side's hot keys and replicates its rows across the other side's salt values.

    Keys are counted in a fixed number of hash buckets, which bounds both the shuffle that
    detects hot keys and the broadcast of their salt counts. Only an inner join may split its
    right side: the other join types must see each left row exactly once.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame, keys: list[str], cut_right: bool
    ):
        self.keys = [*keys, "_left", "_right"]
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS)).alias("_bucket")
        self._key_types = {key: left.schema.toNullable()[key].dataType for key in keys}
        both = left.select(self._bucket, F.lit(True).alias("is_left")).union(
            self._typed_like_left(right).select(self._bucket, F.lit(False))
        )
        n_left = F.count_if("is_left")
        n_right = F.count_if(~F.col("is_left"))
        sizes = stage(
            both.groupBy("_bucket").agg(n_left.alias("_left"), n_right.alias("_right"))
        )
        n_rows = sizes.agg(F.sum(F.col("_left") + F.col("_right"))).first()[0] or 0
        rows_per_salt = max(n_rows / (2 * shuffle_partitions(left.sparkSession)), 1)

        def salt_count(side: str, split: bool) -> Column:
            n_salts = F.ceil(F.col(side) / rows_per_salt)
            return (
                F.when(F.lit(split) & (n_salts > 1), n_salts).otherwise(1).alias(side)
            )

        buckets = sizes.select(
            "_bucket", salt_count("_left", True), salt_count("_right", cut_right)
        )
        self._hot = F.broadcast(buckets.where(F.col("_left") * F.col("_right") > 1))

    def left(self, rows: DataFrame) -> DataFrame:
        return self._salted(rows, own="_left", other="_right")

    def right(self, rows: DataFrame) -> DataFrame:
        return self._salted(self._typed_like_left(rows), own="_right", other="_left")

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return left.join(right, self.keys, how).drop("_left", "_right")

    def _typed_like_left(self, rows: DataFrame) -> DataFrame:
        """Cast the join keys to the left side's types, so equal values hash to the same bucket."""
        keys = {
            key: F.col(key).try_cast(dtype) for key, dtype in self._key_types.items()
        }
        return rows.withColumns(keys)

    def _salted(self, rows: DataFrame, own: str, other: str) -> DataFrame:
        # Salts must be deterministic across task retries, but recomputed floating-point sums may
        # differ in their last bits, so hash only the stable fields.
        stable_fields = list(_stable_hash_fields(F.struct(*rows.columns), rows.schema))
        with_salt_counts = rows.select("*", self._bucket).join(
            self._hot, "_bucket", "left"
        )
        return with_salt_counts.fillna(1, [own, other]).select(
            *rows.columns,
            F.pmod(F.xxhash64(F.lit(own), *stable_fields), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
        )


def _stable_hash_fields(value: Column, dtype: DataType) -> Iterator[Column]:
    """Yield the fields of ``value`` that are hashable and contain no doubles."""
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _stable_hash_fields(value[field.name], field.dataType)
    elif not any(
        name in dtype.simpleString() for name in ("double", "map<", "variant")
    ):
        yield value


def _value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    elif isinstance(dtype, StructType):
        n_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        n_bytes = F.array_size(value) * _FIELD_BYTES
    elif isinstance(dtype, ArrayType):
        zero = F.lit(0).cast("long")
        n_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
    elif isinstance(dtype, (AtomicType, NullType)):
        return F.lit(_FIELD_BYTES)
    else:
        raise TypeError(f"cannot measure values of type {dtype.simpleString()}")
    return F.coalesce(n_bytes, F.lit(0)) + _FIELD_BYTES
