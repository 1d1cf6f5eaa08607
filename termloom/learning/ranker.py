"""Pointwise learning to rank from relevance judgments."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators import scoring
from termloom.operators.evaluation import pairwise_accuracy
from termloom.operators.relevance import bm25_postings, index_with_lengths
from termloom.plans.joins import join, measure
from termloom.plans.scratch import cleans_up_scratch, stage
from termloom.sources.corpus import Corpus
from termloom.sources.sinks import OutputFolder

log = logging.getLogger(__name__)

FEATURES = ["score", "bm25", "coverage", "density", "log_length"]


@cleans_up_scratch
def learn_to_rank(
    corpus: Corpus, queries: DataFrame, grades: DataFrame, output: str
) -> DataFrame:
    """Train on the non-holdout queries and predict relevance grades for the ``holdout`` queries.

    ``grades`` has one ``grade`` per ``query_id`` and ``doc_id``. Writes the ``model``, the
    ``predictions`` and a ``report`` of the pairwise accuracy of the model and of the baseline
    TF-IDF score on the holdout set.
    """
    folder = OutputFolder(corpus.texts.sparkSession, output)
    corpus_grades = join(grades, measure(corpus.doc_ids.distinct()), "doc_id", "semi")
    pairs = stage(
        join(corpus_grades, measure(queries.select("query_id", "holdout")), "query_id")
    )
    examples = stage(add_ranking_features(corpus, queries, pairs))

    _fit_ridge_regression(examples.where(~F.col("holdout"))).save(f"{output}/model")
    scored_holdout = PipelineModel.load(f"{output}/model").transform(
        examples.where("holdout")
    )
    columns = ["query_id", "doc_id", "grade", "predicted", "score"]
    predictions = folder.write_table(scored_holdout.select(columns), "predictions")

    report = folder.write_table(
        pairwise_accuracy(predictions, ["predicted", "score"]), "report"
    )
    log.info("held-out comparisons: %s", report.collect())
    return predictions


def add_ranking_features(
    corpus: Corpus, queries: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add the ``FEATURES`` columns to distinct (``query_id``, ``doc_id``) pairs.

    The features are the TF-IDF score, BM25, the fraction of query terms found in the document,
    the square root of the fraction of document tokens that match, and the log document length.
    """
    query_terms = scoring.count_query_terms(queries)
    postings, doc_lengths = bm25_postings(index_with_lengths(corpus, query_terms))
    matched_postings = scoring.look_up(
        measure(pairs.select("query_id", "doc_id")), query_terms, postings
    )
    match_features = matched_postings.groupBy("query_id", "doc_id").agg(
        F.sum(F.col("repeats") * F.col("tfidf")).alias("score"),
        F.sum(F.col("repeats") * F.col("bm25")).alias("bm25"),
        F.count("*").alias("n_held"),
        F.sqrt(F.sum(F.col("cnt") / F.col("length"))).alias("density"),
    )
    query_lengths = query_terms.condense("query_id", F.count("*").alias("n_terms"))
    with_lengths = join(
        join(pairs, doc_lengths, "doc_id", "left"), query_lengths, "query_id", "left"
    )
    derived_features = {
        "coverage": F.col("n_held") / F.col("n_terms"),
        "log_length": F.log1p("length"),
    }
    with_features = with_lengths.join(
        match_features, ["query_id", "doc_id"], "left"
    ).withColumns(derived_features)
    return with_features.select(*pairs.columns, *FEATURES).fillna(0, FEATURES)


def _fit_ridge_regression(examples: DataFrame) -> PipelineModel:
    """Fit ridge regression to the grades, or fall back to the TF-IDF score if there are none."""
    if examples.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, score predicted FROM __THIS__")]
        )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LinearRegression(
        labelCol="grade", predictionCol="predicted", regParam=0.01
    )
    return Pipeline(stages=[assembler, regression]).fit(examples)
