"""DataFrame helpers that let operators work with arbitrary input schemas."""

import pickle
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.arrays import blocks
from termloom.plans.ordering import number_rows
from termloom.plans.scratch import cleans_up_scratch, stage

# Identifies rows even when ids are null or duplicated. Rows with the same key are interchangeable.
ROW_KEY = ("id_hash", "text_hash")

_BLOCK_BYTES = 1 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def row_key(id_column: str, text_column: str) -> list[Column]:
    hashes = F.xxhash64(column(id_column)), F.xxhash64(utf8_bytes(text_column))
    return [expr.alias(name) for expr, name in zip(hashes, ROW_KEY)]


def nest_input_columns(rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return rows.select(F.struct("*").alias("row"), *extra_columns)


def unnest_input_columns(
    nested_df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns and append ``results``, dropping the inputs they replace."""
    results = results or {}
    input_names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    columns = {name: F.col("row")[name] for name in input_names} | dict(results)
    return nested_df.select(*(expr.alias(name) for name, expr in columns.items()))


def columns_by_name(*names: str) -> dict[str, Column]:
    """Map each name to its column, for returning internal columns under the same names."""
    return {name: F.col(name) for name in names}


def blockwise_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on blocks of about 1 MB of text.

    The first argument must be the binary text column, which determines the block boundaries.
    """

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        slices = list(blocks(columns[0], _BLOCK_BYTES)) or [slice(0)]
        return pa.concat_arrays(
            [func(*(values[block] for values in columns)) for block in slices]
        )

    # Mark as nondeterministic so Spark does not evaluate it for both a filter and a projection.
    return F.arrow_udf(apply_in_blocks, result_type).asNondeterministic()


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudPickleWrapper(value))


class _CloudPickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


@cleans_up_scratch
def add_group_row_number(
    rows: DataFrame, group: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number per group, in parallel even when many rows are identical."""
    staged_df = stage(rows.withColumn("serial", F.monotonically_increasing_id()))
    numbered_df = number_rows(staged_df, [*order, "serial"], [group], name)
    return numbered_df.withColumn(name, F.col(name) - 1).drop("serial")
