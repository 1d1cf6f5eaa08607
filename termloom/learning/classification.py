"""Nearest-centroid (Rocchio) classification of documents by subject.

Training is a single aggregation and the model is a table, so neither the vocabulary nor the
set of subjects has to fit on a single machine.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions import text
from termloom.functions.weights import ranking_order
from termloom.operators.indexing import (
    Index,
    document_frequency,
    index_corpus,
    term_frequency,
    normalize_vectors,
)
from termloom.plans.joins import Measured, join, skew_join, measure
from termloom.plans.ordering import top_k
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus
from termloom.sources.sinks import OutputFolder

log = logging.getLogger(__name__)


def classify_documents(corpus: Corpus, labels: DataFrame, output: str) -> DataFrame:
    """Train on the non-holdout labels and predict a subject for all other documents.

    ``labels`` has columns ``doc_id`` (unique), ``subject`` and ``holdout``. Writes the ``model``,
    the ``predictions`` and a ``report`` of the accuracy on the holdout set.
    """
    folder = OutputFolder(corpus.texts.sparkSession, output)
    index = index_corpus(corpus, text.words)
    train_labels = labels.where(~F.col("holdout") & F.col("subject").isNotNull())
    examples = measure(
        train_labels.join(corpus.doc_ids.distinct(), "doc_id").select(
            "doc_id", "subject"
        )
    )
    _save_model(index, examples, folder)

    doc_ids_to_predict = corpus.doc_ids.distinct().join(examples.rows, "doc_id", "anti")
    counts = _join_examples(index.counts, examples, "anti")
    actual = labels.select("doc_id", F.col("subject").alias("actual"))
    predicted = predict_subjects(counts, doc_ids_to_predict, f"{output}/model")
    predictions = folder.write_table(
        predicted.join(actual, "doc_id", "left"), "predictions"
    )

    is_correct = (F.col("predicted") == F.col("actual")).cast("double")
    report = predictions.agg(
        F.count("actual").alias("n_labels"), F.avg(is_correct).alias("accuracy")
    )
    log.info("held-out subjects: %s", folder.write_table(report, "report").first())
    return predictions


def predict_subjects(
    counts: DataFrame, doc_ids: DataFrame, model_path: str
) -> DataFrame:
    """Return the ``predicted`` subject of each distinct document, based on its term counts.

    Documents with no terms in the model's vocabulary fall back to the majority class.
    """
    spark = counts.sparkSession
    weights = spark.read.parquet(f"{model_path}/weights").join(
        document_frequency(counts), "term"
    )
    subjects = spark.read.parquet(f"{model_path}/subjects")
    majority_class = (
        subjects.orderBy(F.desc("n_examples"), "subject").limit(1).select("subject")
    )

    # The join emits a row for each of a term's subjects, so avoid shuffling the frequent terms.
    weighted_counts = skew_join(counts, measure(weights), ["term"], "df")
    by_doc_and_subject = term_frequency(weighted_counts).groupBy("doc_id", "subject")
    scores = by_doc_and_subject.agg(F.sum(F.col("tf") * F.col("weight")).alias("score"))
    top_subjects = top_k(scores, 1, ranking_order("score", "subject"), ["doc_id"])
    predicted = F.coalesce("subject", majority_class.scalar()).alias("predicted")
    return doc_ids.join(top_subjects, "doc_id", "left").select("doc_id", predicted)


def _join_examples(df: DataFrame, examples: Measured, how: str) -> DataFrame:
    """Join ``df`` with the training examples on ``doc_id``.

    The result is read several times, so it is materialized if the join requires a shuffle.
    """
    joined = join(df, examples, "doc_id", how, hashed=True)
    return joined if examples.small else stage(joined, compact=True)


def _save_model(index: Index, examples: Measured, folder: OutputFolder) -> None:
    """Save L2-normalized centroids multiplied by IDF, so prediction needs only term frequencies."""
    postings = index.postings.select("doc_id", "term", "idf", "tfidf")
    vectors = normalize_vectors(_join_examples(postings, examples, "inner"))
    sums = measure(
        vectors.groupBy("subject", "term", "idf").agg(F.sum("value").alias("value"))
    )
    norm = F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length")
    centroids = join(
        sums.rows, measure(sums.rows.groupBy("subject").agg(norm)), "subject"
    )
    weight = (F.col("idf") * F.col("value") / F.col("length")).alias("weight")
    folder.write_table(centroids.select("term", "subject", weight), "model/weights")
    class_counts = examples.rows.groupBy("subject").agg(
        F.count("*").alias("n_examples")
    )
    folder.write_table(class_counts, "model/subjects")
