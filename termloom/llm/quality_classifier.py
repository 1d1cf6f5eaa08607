"""Document quality classifier based on a factorisation machine (Rendle, 2010).

The features are a text's hashed words, its surface statistics and optional numeric metadata.
Each feature has a linear weight and a latent factor vector, and each pair of features adds the
dot product of their vectors to the score. The pairwise sum equals half the difference between the
squared norm of the summed vectors and the sum of their squared norms, so scoring is linear in
the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm import training
from termloom.llm.arrays import flatten, find_run_starts, sum_runs
from termloom.llm.features import (
    N_STATISTICS,
    Rows,
    Words,
    sigmoid,
    compute_text_statistics,
)
from termloom.llm.frames import column, utf8_bytes

_STEPS, _BATCH_SIZE = 800, 32
_WORD_RATE, _DENSE_RATE = 0.02, 0.1
_WEIGHT_DECAY = 1e-3
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class FactorisationMachine:
    """A factorisation machine over hashed words and dense features.

    Each row of ``words`` and ``dense`` holds one feature's linear weight followed by its latent
    factors. Dense features are standardised using ``mean`` and ``deviation``. The last dense
    feature is always 1, so its weight is the bias.
    """

    words: np.ndarray
    dense: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    metadata: tuple[str, ...] = ()

    def predict(self, texts: pa.Array, *metadata: pa.Array) -> np.ndarray:
        rows = self.standardise(
            extract_quality_features(len(self.words), texts, *metadata)
        )
        return sigmoid(self.forward(rows)[0])

    def standardise(self, rows: Rows) -> Rows:
        z_scores = np.nan_to_num((rows.dense - self.mean) / self.deviation)
        z_scores = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE)
        return rows._replace(dense=np.column_stack([z_scores, np.ones(len(z_scores))]))

    def forward(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's margin and its value-weighted sums of weights and factors."""
        word_terms = self.words.take(rows.slots, axis=0) * rows.values[:, None]
        dense_terms = self.dense * rows.dense[:, :, None]
        sums = sum_runs(word_terms, rows.offsets) + dense_terms.sum(axis=1)
        sum_of_squares = sum_runs(_squared_factor_norms(word_terms), rows.offsets)
        sum_of_squares = sum_of_squares + _squared_factor_norms(dense_terms).sum(axis=1)
        return sums[:, 0] + (_squared_factor_norms(sums) - sum_of_squares) / 2, sums


def score_quality(
    docs: DataFrame, model: FactorisationMachine, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1.

    Null text is treated as empty, and null metadata is imputed with the training mean.
    """
    return training.add_scores(docs, model, _input_columns(text_column, model.metadata))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 12000,
    n_slots: int = 1 << 17,
    rank: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> FactorisationMachine:
    """Train on 0/1 labels using a random sample of at most ``max_examples`` documents.

    ``metadata`` lists numeric columns of ``docs``. Multiple labels for an id are averaged. Null
    labels and null or unmatched ids are ignored. With no training examples, the model scores
    every document 0.5.
    """
    labels_df = labels.select(
        column(id_column).alias("doc_id"), column(label_column).alias("label")
    )
    mean_label = F.avg(F.col("label").cast("double")).alias("label")
    sampled_labels = training.sample_labels(
        labels_df.dropna().groupBy("doc_id").agg(mean_label), max_examples
    )
    inputs = _input_columns(text_column, metadata)
    n_dense = N_STATISTICS + len(metadata)
    extract_features = partial(extract_quality_features, n_slots)
    rows, targets = training.collect_examples(
        docs, sampled_labels, id_column, inputs, extract_features, n_dense
    )
    return fit(rows, targets, n_slots, rank, tuple(metadata))


def extract_quality_features(
    n_slots: int, texts: pa.Array, *metadata: pa.Array
) -> Rows:
    """Extract unit-norm bag-of-words vectors, text statistics and arcsinh-scaled metadata."""
    flat_texts = flatten(texts)
    words = Words.of(flat_texts)
    slots, counts, offsets = words.count(n_slots)
    values = np.sqrt(
        counts / np.repeat(np.diff(words.offsets), np.diff(offsets)), dtype=np.float32
    )
    scaled_metadata = (
        np.arcsinh(array.to_numpy(zero_copy_only=False)) for array in metadata
    )
    return Rows(
        slots,
        values,
        offsets,
        np.column_stack([compute_text_statistics(flat_texts, words), *scaled_metadata]),
    )


def fit(
    rows: Rows,
    targets: np.ndarray,
    n_slots: int,
    rank: int,
    metadata: tuple[str, ...] = (),
) -> FactorisationMachine:
    """Fit the model by minimising logistic loss with mini-batch AdaGrad."""
    word_params = np.zeros((n_slots, 1 + rank), np.float32)
    dense_params = np.zeros((rows.dense.shape[1] + 1, 1 + rank))
    model = FactorisationMachine(
        word_params, dense_params, *_compute_mean_and_std(rows.dense), metadata
    )
    if not len(targets):
        return model
    # Word parameters are initialised to zero so that words unseen in training have no effect.
    rng = np.random.default_rng(0)
    dense_params[:, 1:] = rng.normal(0, 0.05, (len(dense_params), rank))
    rows = model.standardise(rows)
    word_accumulator = np.full_like(word_params, 1e-4)
    dense_accumulator = np.full_like(dense_params, 1e-4)
    for _ in range(_STEPS):
        batch_indices = rng.integers(len(targets), size=_BATCH_SIZE)
        batch = rows.take(batch_indices)
        margins, sums = model.forward(batch)
        errors = (sigmoid(margins) - targets[batch_indices]) / _BATCH_SIZE
        coo_entries = batch.owners, batch.slots, batch.values
        _apply_gradient_step(
            word_params, word_accumulator, _WORD_RATE, *coo_entries, errors, sums
        )
        coo_entries = *np.indices(batch.dense.shape).reshape(2, -1), batch.dense.ravel()
        _apply_gradient_step(
            dense_params, dense_accumulator, _DENSE_RATE, *coo_entries, errors, sums
        )
    return model


def _apply_gradient_step(
    params: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
    row_indices: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
    errors: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Apply one in-place AdaGrad update to the rows of ``params`` used by the batch."""
    order = np.argsort(feature_ids)
    row_indices = row_indices[order]
    feature_ids = feature_ids[order]
    values = values[order]
    offsets = np.append(find_run_starts(feature_ids), len(feature_ids))
    active_ids = feature_ids[offsets[:-1]]
    weighted_errors = (errors[row_indices] * values).astype(params.dtype)
    active_params = params[active_ids]
    # The margin's gradient with respect to a feature's weight is the feature value. With respect
    # to its factors, it is that value times the weighted sum of the other features' factors.
    gradient = sum_runs(
        weighted_errors[:, None] * sums.astype(params.dtype).take(row_indices, axis=0),
        offsets,
    )
    gradient -= sum_runs(weighted_errors * values, offsets)[:, None] * active_params
    gradient[:, 0] = sum_runs(weighted_errors, offsets)
    gradient += _WEIGHT_DECAY * active_params
    accumulator[active_ids] = squared_gradient_sum = (
        accumulator[active_ids] + gradient**2
    )
    params[active_ids] = active_params - learning_rate * gradient / np.sqrt(
        squared_gradient_sum
    )


def _squared_factor_norms(params: np.ndarray) -> np.ndarray:
    return np.einsum("...f,...f->...", params[..., 1:], params[..., 1:])


def _compute_mean_and_std(dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's mean and standard deviation, ignoring non-finite values.

    A small constant is added to the standard deviation to keep it away from zero.
    """
    is_finite = np.isfinite(dense)
    n_values = np.maximum(is_finite.sum(axis=0), 1)
    mean = dense.sum(axis=0, where=is_finite, dtype=float) / n_values
    return (
        mean,
        np.sqrt(((dense - mean) ** 2).sum(axis=0, where=is_finite) / n_values) + 0.02,
    )


def _input_columns(text_column: str, metadata: Sequence[str]) -> list[Column]:
    return [
        utf8_bytes(text_column),
        *(column(name).cast("double") for name in metadata),
    ]
