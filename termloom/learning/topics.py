"""Topic modeling with probabilistic latent semantic analysis (PLSA; Hofmann, 1999).

The term-topic and document-topic matrices are both tables, with one row per term or document,
so the vocabulary needs no pruning. Counts use the same term weighting as search (Wilson and Chew,
2010), which keeps very common terms and very long documents from dominating every topic.
"""

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from termloom.learning.clustering import compute_latent_clusters
from termloom.learning.tiles import Tile
from termloom.learning.vectors import WordMatrix, dense, noise
from termloom.plans.joins import Measured, join, measure
from termloom.plans.ordering import top_k
from termloom.plans.scratch import cleans_up_scratch
from termloom.sources.corpus import Corpus
from termloom.sources.sinks import OutputFolder

# Pickle the helpers below by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_N_TOP_WORDS = 8

# Upper bound on a document's total initial weight on topics other than its cluster's.
_FOREIGN_SHARE = 0.4
_EPSILON = 1e-200


@cleans_up_scratch
def fit_topic_model(
    corpus: Corpus,
    output: str,
    n_topics: int = 12,
    min_gain: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return each document's topic mixture: a ``weight`` and ``top_words`` per ``topic_id``.

    Topics are initialized from approximate clusters and refined until an iteration improves the
    mean per-word log-likelihood by less than ``min_gain``. Documents with no terms get the
    corpus-wide mixture. Writes the ``words`` (per-topic term probabilities), ``topics`` and
    ``mixtures`` tables.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, got {min_gain}")
    folder = OutputFolder(corpus.texts.sparkSession, output)
    with WordMatrix.of(corpus) as matrix:
        term_probs, doc_topics, topic_proportions = _fit_em(
            matrix, n_topics, min_gain, seed
        )
    stored_term_probs = folder.write_table(term_probs.rows, "words")
    topics = measure(
        folder.write_table(
            _describe_topics(stored_term_probs, topic_proportions), "topics"
        )
    )

    mixture = F.coalesce("mixture", F.lit(topic_proportions))
    doc_mixtures = corpus.doc_ids.distinct().join(doc_topics.rows, "doc_id", "left")
    weights = doc_mixtures.select(
        "doc_id", F.posexplode(mixture).alias("topic_id", "weight")
    )
    with_top_words = join(
        folder.write_table(weights, "mixtures"), topics, "topic_id", "left"
    )
    return with_top_words.select("doc_id", "topic_id", "weight", "top_words").fillna(
        {"top_words": ""}
    )


def _fit_em(
    matrix: WordMatrix, n_topics: int, min_gain: float, seed: int
) -> tuple[Measured, Measured, list[float]]:
    """Fit the model with expectation-maximization (EM).

    The likelihood is bounded and never decreases, which guarantees termination.
    """

    def initial_weight(topic: int) -> Column:
        jitter = (1.5 + noise("doc_id", seed, topic)) * (_FOREIGN_SHARE / 2 / n_topics)
        return (F.col("cluster_id") == topic).cast("double") + jitter

    def update_term_probs(term_probs: DataFrame) -> tuple[Measured, list[float]]:
        expected_counts = tiles.sum_by(
            "term", n_topics, doc_topics.rows, term_probs, kernel=_sum_responsibilities
        )
        return _estimate_term_probabilities(expected_counts, n_topics)

    tiles, vector = matrix.tiles, F.col("vector")
    clusters = compute_latent_clusters(
        matrix, n_topics, n_dimensions=n_topics, seed=seed
    )
    initial_mixture = dense([initial_weight(topic) for topic in range(n_topics)])
    doc_topics = measure(clusters.select("doc_id", initial_mixture.alias("vector")))
    term_probs, topic_proportions = update_term_probs(
        tiles.sides["term"].withColumn("vector", F.lit([1.0] * n_topics))
    )

    doc_log_likelihood = vector[n_topics]
    doc_weight = vector[n_topics + 1]
    mixture = dense([vector[topic] / doc_weight for topic in range(n_topics)])
    log_likelihood = float("-inf")
    while term_probs.n_rows:
        observation = Observation()
        mean_log_likelihood = (F.sum(doc_log_likelihood) / F.sum(doc_weight)).alias(
            "mean"
        )
        doc_stats = tiles.sum_by(
            "doc_id",
            n_topics + 2,
            doc_topics.rows,
            term_probs.rows,
            kernel=_sum_responsibilities,
        )
        doc_topics = measure(
            doc_stats.observe(observation, mean_log_likelihood).withColumn(
                "vector", mixture
            )
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = observation.get["mean"]
        if log_likelihood - prev_log_likelihood < min_gain:
            break
        term_probs, topic_proportions = update_term_probs(term_probs.rows)
    term_probs = term_probs.select("term", vector.alias("probabilities"))
    return (
        term_probs,
        doc_topics.select("doc_id", vector.alias("mixture")),
        topic_proportions,
    )


def _sum_responsibilities(tile: Tile, key: str, values: np.ndarray) -> np.ndarray:
    """Split each matrix entry across topics by responsibility (E-step) and sum by ``key``.

    Documents get two extra sums: the log-likelihood and the total weight of their entries.
    """
    marginals = np.full(len(values), _EPSILON)
    for weights, probabilities in zip(tile.vectors["doc_id"], tile.vectors["term"]):
        marginals += weights.take(tile.places["doc_id"]) * probabilities.take(
            tile.places["term"]
        )
    expected_counts = tile.vectors[key] * tile.multiply(key, values / marginals)
    if key == "term":
        return expected_counts
    return np.vstack(
        [
            expected_counts,
            tile.add_up(key, values * np.log(marginals)),
            tile.add_up(key, values),
        ]
    )


def _estimate_term_probabilities(
    expected_counts: DataFrame, n_topics: int
) -> tuple[Measured, list[float]]:
    """Return each ``term``'s probability ``vector`` and the corpus-wide topic proportions."""
    observation = Observation()
    sums = dense([F.sum(F.col("vector")[topic]) for topic in range(n_topics)])
    term_counts = measure(expected_counts.observe(observation, sums.alias("masses")))
    topic_totals = [total or _EPSILON for total in observation.get["masses"]]
    probabilities = F.zip_with(
        "vector", F.lit(topic_totals), lambda count, total: count / total
    )
    topic_proportions = [total / sum(topic_totals) for total in topic_totals]
    return (
        term_counts.select("term", "tiles", "scale", probabilities.alias("vector")),
        topic_proportions,
    )


def _describe_topics(
    term_probs: DataFrame, topic_proportions: list[float]
) -> DataFrame:
    """Label each topic with the terms that contribute most to its KL divergence from the corpus."""
    marginal = sum(
        F.col("probabilities")[topic] * proportion
        for topic, proportion in enumerate(topic_proportions)
    )
    per_topic = F.posexplode("probabilities").alias("topic_id", "probability")
    topic_terms = term_probs.select("term", marginal.alias("overall"), per_topic)
    kl_contribution = F.col("probability") * F.log(
        F.try_divide("probability", "overall")
    )
    top_terms = top_k(
        topic_terms, _N_TOP_WORDS, [kl_contribution.desc(), "term"], ["topic_id"]
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy("topic_id").agg(
        F.array_join(ranked_terms, " ").alias("top_words")
    )
