"""Toxicity classifier trained with non-negative positive-unlabelled (PU) learning.

Moderation provides confirmed toxic documents (positives); everything else is unlabelled. Given
the class prior, the risk on negatives is estimated as the risk on unlabelled text minus the
positives' contribution. Overfitting drives this estimate below zero, which is impossible for a
true risk, so training then takes a gradient ascent step on it (Kiryo et al., 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm import arrays, training
from termloom.llm.arrays import sum_runs
from termloom.llm.features import N_HASH_BUCKETS, Rows, Words, sigmoid
from termloom.llm.frames import column, utf8_bytes

_STEM_BYTES = 5, 7
_SHORT_TEXT_WORDS = 100
_MIN_LIFT, _MIN_DEVIATIONS = 1.5, 3
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_SPARSITY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over hashed words. Weights are non-negative, so no word offsets a toxic one."""

    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        features = extract_toxicity_features(texts)
        return sigmoid(
            self.bias
            + sum_runs(self.weights[features.slots] * features.values, features.offsets)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on each full text. Null and empty texts score lowest."""
    return training.add_scores(docs, model, [utf8_bytes(text_column)])


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 2000,
    max_unlabelled: int = 6000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model with the ids in ``confirmed`` as positives and all ``docs`` as unlabelled data.

    ``prior`` is the fraction of ``docs`` that is toxic. Both sets are randomly sampled to a bounded
    size. Null, duplicate and unknown ids add no examples. Without positives, every text scores
    ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must lie between 0 and 1, got {prior}")

    def sample_ids(df: DataFrame, n_rows: int, is_confirmed: bool) -> DataFrame:
        ids = df.select(column(id_column).alias("doc_id")).dropna().distinct()
        return training.sample_labels(ids, n_rows).withColumn(
            "label", F.lit(is_confirmed)
        )

    labels = sample_ids(confirmed, max_confirmed, True).union(
        sample_ids(docs, max_unlabelled, False)
    )
    examples = training.collect_examples(
        docs, labels, id_column, [utf8_bytes(text_column)], extract_toxicity_features, 0
    )
    return fit(*examples, prior)


def extract_toxicity_features(texts: pa.Array) -> Rows:
    """Compute length-normalised term frequencies for words and their prefix stems.

    Stems group the inflected forms of an insult. Raw counts are unsuitable because any word may
    occur by chance in a long text.
    """
    words, doc_offsets = arrays.split_words(
        arrays.flatten(texts).lower(), arrays.ALPHANUMERIC
    )
    prefixes = arrays.sliding_uint64(words.data)[words.offsets[:-1]]
    lengths = np.diff(words.offsets)
    stems = (
        arrays.mix64(arrays.keep_low_bytes(prefixes, n_bytes))
        for n_bytes in _STEM_BYTES
    )
    term_mask = lengths[:, None] >= (1, *_STEM_BYTES)
    hashes = np.column_stack([arrays.hash_words(words), *stems])[term_mask]
    n_terms = arrays.sum_runs(term_mask.ravel(), doc_offsets * term_mask.shape[1])
    buckets, counts, offsets = Words(hashes, arrays.sizes_to_offsets(n_terms)).count(
        N_HASH_BUCKETS
    )
    length_norms = np.repeat(
        1 + np.diff(doc_offsets) / _SHORT_TEXT_WORDS, np.diff(offsets)
    )
    return Rows(buckets, counts / length_norms, offsets, np.zeros((len(texts), 0)))


def risk_gradient(
    margins: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk (logistic loss) with respect to margins."""
    positive_weights = prior * is_confirmed / is_confirmed.sum()
    negative_weights = ~is_confirmed / (~is_confirmed).sum() - positive_weights
    scores = sigmoid(margins)
    if negative_weights @ np.logaddexp(0, margins) < 0:
        return -negative_weights * scores
    return positive_weights * (scores - 1) + negative_weights * scores


def fit(features: Rows, is_confirmed: np.ndarray, prior: float) -> ToxicityModel:
    """Minimise the PU risk plus a small L1 penalty using projected Adam."""
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    weights = np.zeros(N_HASH_BUCKETS, np.float32)
    bias = np.log(prior / (1 - prior))
    if is_confirmed.all() or not is_confirmed.any():
        return ToxicityModel(weights, float(bias))
    is_informative = _select_informative_features(features, is_confirmed)
    entry_mask = is_informative[features.slots]
    row_indices = features.owners[entry_mask]
    values = features.values[entry_mask]
    feature_indices = (np.cumsum(is_informative) - 1)[features.slots[entry_mask]]
    l1_penalty = _SPARSITY * prior / is_confirmed.sum()

    # The bias is the last parameter.
    parameters = np.append(np.zeros(is_informative.sum()), bias)
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        weighted_sums = np.bincount(
            row_indices, parameters[feature_indices] * values, len(is_confirmed)
        )
        margin_grads = risk_gradient(
            parameters[-1] + weighted_sums, is_confirmed, prior
        )
        weight_grads = np.bincount(
            feature_indices, margin_grads[row_indices] * values, len(parameters) - 1
        )
        gradient = np.append(weight_grads + l1_penalty, margin_grads.sum())
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        scale = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * moment1
            / (1 - 0.9**step)
            / scale
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    weights[is_informative] = parameters[:-1]
    return ToxicityModel(weights, float(parameters[-1]))


def _select_informative_features(
    features: Rows, is_confirmed: np.ndarray
) -> np.ndarray:
    """Return a mask of hash buckets far more frequent in positive than in unlabelled documents."""
    in_confirmed = np.repeat(is_confirmed, np.diff(features.offsets))
    positive_counts = np.bincount(
        features.slots[in_confirmed], minlength=N_HASH_BUCKETS
    )
    unlabelled_counts = np.bincount(
        features.slots[~in_confirmed], minlength=N_HASH_BUCKETS
    )
    expected = (
        _MIN_LIFT * (unlabelled_counts + 1) * is_confirmed.sum() / (~is_confirmed).sum()
    )
    return (positive_counts > 1) & (
        positive_counts > expected + _MIN_DEVIATIONS * np.sqrt(expected)
    )
