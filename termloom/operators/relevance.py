"""Ranking methods that improve on summed TF-IDF, which is biased toward long documents."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions import text, weights
from termloom.operators import scoring
from termloom.operators.indexing import (
    Index,
    count_terms,
    index_corpus,
    build_index_from_counts,
    tokenize,
    compute_vector_norms,
)
from termloom.plans.joins import Measured, join, measure, prefilter
from termloom.plans.ordering import top_k
from termloom.plans.partitioning import cluster_by
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus

# Sentinel for all terms that appear in no query; real terms are never empty.
_OTHER_TERMS_PLACEHOLDER = ""

_MAX_CANDIDATE_WORDS = 1000


def cosine_search(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """Score hits by cosine similarity between query term counts and document TF-IDF weights."""
    return _cosine_scores(index_corpus(corpus), scoring.count_query_terms(queries))


def bm25_search(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """Score hits by the sum of their BM25 weights."""
    terms = scoring.count_query_terms(queries)
    postings, _ = bm25_postings(index_with_lengths(corpus, terms))
    return scoring.score_queries(postings, terms, weight="bm25")


def score_with_all_rankers(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """Score hits with each ``ranker`` (``tfidf``, ``cosine`` and ``bm25``) using one index."""
    index = index_corpus(corpus)
    terms = scoring.count_query_terms(queries)
    hits_by_ranker = {
        "tfidf": scoring.score_queries(index.postings, terms),
        "cosine": _cosine_scores(index, terms),
        "bm25": scoring.score_queries(bm25_postings(index)[0], terms, weight="bm25"),
    }
    labeled_hits = (
        hits.withColumn("ranker", F.lit(ranker))
        for ranker, hits in hits_by_ranker.items()
    )
    return reduce(DataFrame.unionByName, labeled_hits)


def index_with_lengths(corpus: Corpus, needed: Measured) -> Index:
    """Index the ``needed`` terms so that the counts still sum to each document's length.

    If ``needed`` is small, all other terms are counted under one placeholder, which keeps the
    shuffle as small as for a plain search.
    """
    tokens = tokenize(corpus)
    if needed.small:
        term_hash = F.xxhash64("term").alias("code")
        needed_hashes = needed.distinct(term_hash, F.lit(True).alias("needed"))
        flagged_tokens = join(
            tokens.select("*", term_hash), needed_hashes, "code", "left"
        )
        term = F.when(F.col("needed"), F.col("term")).otherwise(
            _OTHER_TERMS_PLACEHOLDER
        )
        tokens = flagged_tokens.select("doc_id", term.alias("term"))
    return build_index_from_counts(count_terms(tokens), corpus.doc_ids)


def bm25_postings(index: Index) -> tuple[DataFrame, Measured]:
    """Return the postings with ``bm25`` weights, and the ``length`` of each non-empty document."""
    doc_lengths = measure(
        index.counts.groupBy("doc_id").agg(F.sum("cnt").alias("length"))
    )
    n_docs = F.col("n_docs")
    mean_length = doc_lengths.rows.agg(F.sum("length")).scalar() / n_docs
    bm25 = weights.bm25(
        F.col("cnt"), n_docs, F.col("df"), F.col("length") / mean_length
    )
    postings = index.postings.where(F.col("term") != _OTHER_TERMS_PLACEHOLDER)
    return join(postings, doc_lengths, "doc_id").withColumn("bm25", bm25), doc_lengths


def feedback_search(
    corpus: Corpus, queries: DataFrame, n_additions: int = 3, limit: int = 10
) -> DataFrame:
    """Return the top hits after expanding each query with pseudo-relevance feedback.

    Each step adds the new word with the highest total weight across the query's current top
    ``limit`` hits. The ``added`` column lists these words in order, separated by spaces.
    """
    postings = stage(index_corpus(corpus).postings.select("term", "doc_id", "tfidf"))
    terms = measure(
        scoring.count_query_terms(queries).rows.withColumn("step", F.lit(0))
    )

    def get_top_hits() -> DataFrame:
        return scoring.rank(scoring.score_queries(postings, terms), limit, ["query_id"])

    for step in range(1, n_additions + 1):
        hits = measure(get_top_hits().select("query_id", "doc_id"))
        expansion_terms = _top_expansion_terms(postings, hits, terms, limit)
        terms = measure(
            terms.rows.union(
                expansion_terms.select("query_id", "term", F.lit(1), F.lit(step))
            )
        )

    ordered_terms = F.sort_array(F.collect_list(F.struct("step", "term")))["term"]
    added = F.array_join(ordered_terms, " ").alias("added")
    expansions = terms.where(F.col("step") > 0).condense("query_id", added)
    return join(get_top_hits(), expansions, "query_id", "left").fillna("", "added")


def _cosine_scores(index: Index, terms: Measured) -> DataFrame:
    query_norm = F.sqrt(
        F.sum(F.col("repeats") * F.col("repeats")).over(Window.partitionBy("query_id"))
    )
    normalized_queries = terms.select(
        "query_id", "term", (F.col("repeats") / query_norm).alias("repeats")
    )
    query_postings = prefilter(index.postings, terms, "term")
    with_norms = join(query_postings, compute_vector_norms(index.postings), "doc_id")
    normalized_postings = with_norms.withColumn("value", F.col("tfidf") / F.col("norm"))
    return scoring.score_queries(
        normalized_postings, normalized_queries, weight="value"
    )


def _top_expansion_terms(
    postings: DataFrame, hits: Measured, terms: Measured, limit: int
) -> DataFrame:
    """For each query, return the highest-weighted word in its ``hits`` that is not in ``terms``.

    Very large documents match nearly every query, and summing all their words per query would
    dominate the job. A first pass over the top candidates sets a threshold per query; the full
    pass then prunes words whose upper bound is below it.
    """

    def select_top_term(query_postings: DataFrame) -> DataFrame:
        term_weights = query_postings.groupBy("query_id", "term").agg(
            F.sum("tfidf").alias("weight")
        )
        new_terms = join(term_weights, terms, ["query_id", "term"], "anti")
        return top_k(
            new_terms, 1, weights.ranking_order("weight", "term"), ["query_id"]
        )

    hit_postings = stage(prefilter(postings, hits, "doc_id"))
    total_weight = F.sum("tfidf")
    upper_bound = F.least(total_weight, limit * F.max("tfidf")).alias("ceiling")
    term_stats = hit_postings.groupBy("term").agg(
        total_weight.alias("total"), upper_bound
    )
    candidates = measure(term_stats.where(text.is_word(F.col("term"))))

    top_candidates = candidates.first(_MAX_CANDIDATE_WORDS, F.desc("total"), "term")
    lower_bounds = select_top_term(
        join(join(hit_postings, top_candidates, "term"), hits, "doc_id")
    )
    threshold = (F.coalesce("weight", F.lit(0.0)) - weights.SCORE_TOLERANCE).alias(
        "bar"
    )
    hit_thresholds = measure(
        hits.rows.join(lower_bounds, "query_id", "left").select(
            "query_id", "doc_id", threshold
        )
    )

    candidate_postings = join(hit_postings, candidates, "term")
    if hit_thresholds.small:
        # Skew is bounded: a term has at most as many of these postings as there are hits.
        candidate_postings = cluster_by(candidate_postings, "term")
    return select_top_term(
        join(candidate_postings, hit_thresholds, "doc_id").where(
            F.col("ceiling") >= F.col("bar")
        )
    )
