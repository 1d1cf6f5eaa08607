"""Approximate queries. The tests check each against the exact result within its error bound."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.serving import write_term_sketches
from termloom.operators import query_log, scoring, similarity, sketches
from termloom.plans.scratch import scratch_path
from termloom.queries.tables import read_corpus, read_table


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate vocabulary and index size per shelf and overall, without building the index."""
    return sketches.estimate_index_size(read_corpus(spark, sf_dir, "shelf"))


def approx_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate corpus-wide document frequency and IDF by merging stored per-shelf sketches."""
    corpus = read_corpus(spark, sf_dir, "shelf")
    return sketches.estimate_idf(
        write_term_sketches(corpus, scratch_path(spark)), corpus.doc_ids
    )


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stop word candidates: terms that account for about 0.1% or more of the corpus."""
    return sketches.frequent_terms(read_corpus(spark, sf_dir), one_in=1000)


def approx_hit_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the hit count of each logged query without running the searches."""
    search_log = read_table(spark, sf_dir, "search_log")
    return sketches.estimate_hit_counts(read_corpus(spark, sf_dir), search_log)


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each saved query's score percentiles, to pick cutoffs without ranking all hits."""
    queries = read_table(spark, sf_dir, "saved_queries")
    return sketches.score_percentiles(
        scoring.search_all(read_corpus(spark, sf_dir), queries)
    )


def approx_top_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top ten hits per logged query, without scoring every match."""
    search_log = read_table(spark, sf_dir, "search_log")
    return query_log.nearly_best_hits(
        read_corpus(spark, sf_dir), search_log, limit=10, quality=0.9
    )


def approx_nearest_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors per document, without comparing all pairs."""
    return similarity.nearest_documents(read_corpus(spark, sf_dir), limit=5)
