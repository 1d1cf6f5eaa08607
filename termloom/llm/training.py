"""Collect bounded training samples for the classifiers and run batch scoring on DataFrames."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.features import FEATURE_SCHEMA, Rows
from termloom.llm.frames import blockwise_udf, column, share
from termloom.plans.partitioning import total_cores, repartition_if_few_files


def sample_labels(labels: DataFrame, n_rows: int) -> DataFrame:
    """Deterministically sample at most ``n_rows`` rows from a DataFrame with unique ``doc_id``."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_rows)


def collect_examples(
    docs: DataFrame,
    sampled_labels: DataFrame,
    id_column: str,
    inputs: Sequence[Column],
    extract_features: Callable[..., Rows],
    n_dense: int,
) -> tuple[Rows, np.ndarray]:
    """Collect features and labels for the ``doc_id`` and ``label`` rows from ``sample_labels``.

    Documents sharing an id yield one example per label, which keeps the sample bounded. Identical
    texts are also deduplicated per label. Raw texts stay on the executors.
    """
    input_columns = [col.alias(f"input_{i}") for i, col in enumerate(inputs)]
    inputs_df = docs.select(
        column(id_column).alias("doc_id"), F.struct(*input_columns).alias("inputs")
    )
    grouped = inputs_df.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    examples = grouped.agg(F.min("inputs").alias("inputs")).repartition(
        total_cores(docs.sparkSession)
    )
    features_udf = blockwise_udf(
        lambda *values: extract_features(*values).to_arrow(), FEATURE_SCHEMA
    )
    features = features_udf(*(F.col(f"inputs.input_{i}") for i in range(len(inputs))))
    digest = F.xxhash64("inputs", "label").alias("digest")
    sample = (
        examples.select(digest, "label", features.alias("features"))
        .toArrow()
        .combine_chunks()
    )
    sample = sample.take(np.unique(sample["digest"].to_numpy(), return_index=True)[1])
    return (
        Rows.from_arrow(sample["features"].combine_chunks(), n_dense),
        sample["label"].to_numpy(),
    )


def add_scores(docs: DataFrame, model: object, inputs: Sequence[Column]) -> DataFrame:
    """Add ``score`` using ``model.predict``. The model is broadcast; its settings fix its size."""
    score = blockwise_udf(partial(_predict, share(docs.sparkSession, model)), "double")(
        *inputs
    )
    return repartition_if_few_files(docs).withColumn("score", score)


def _predict(model: Broadcast, *inputs: pa.Array) -> pa.Array:
    return pa.array(model.value.predict(*inputs), pa.float64())
