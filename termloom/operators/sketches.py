"""Approximate statistics from mergeable sketches, avoiding the large shuffles of exact ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions import text, weights
from termloom.operators.indexing import count_documents, tokenize
from termloom.operators.query_log import distinct_query_texts
from termloom.plans.joins import join, measure, prefilter
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus

# HyperLogLog sketches have 2^precision registers. The standard error is 0.8% for the few
# per-scope sketches, and 2.3% for the many per-term sketches, which take at most 2 kB each.
_SCOPE_HLL_PRECISION = 14
_TERM_HLL_PRECISION = 11

# A group's per-task sketches are merged into this many buckets before the final merge.
_MERGE_BUCKETS = 64

# A frequent-items sketch with m counters overestimates by at most this factor * total items / m.
_FREQUENT_ITEMS_ERROR = 3.5

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_index_size(corpus: Corpus) -> DataFrame:
    """Return ``approx_terms``, ``approx_postings`` and the exact ``n_tokens`` per collection.

    A final row with a null scope covers the whole corpus. Only sketches are shuffled.
    """
    term = F.explode_outer(text.terms(F.col("text"))).alias("term")
    tokens = corpus.texts.select(
        *corpus.scope, "doc_id", _merge_bucket(), "text"
    ).select("*", term)

    def build_sketch(*columns: str) -> Column:
        hashed = F.when(F.col("term").isNotNull(), F.xxhash64(*columns))
        return F.hll_sketch_agg(hashed, _SCOPE_HLL_PRECISION)

    partials = stage(
        tokens.groupBy(*corpus.scope, "lane").agg(
            F.count("term").alias("n_tokens"),
            build_sketch("term").alias("terms"),
            build_sketch("term", "doc_id").alias("postings"),
        )
    )
    aggs = (
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        _estimate_union_size("terms").alias("approx_terms"),
        _estimate_union_size("postings").alias("approx_postings"),
    )
    total = partials.agg(*aggs)
    if not corpus.scope:
        return total
    return (
        partials.groupBy(*corpus.scope)
        .agg(*aggs)
        .unionByName(total, allowMissingColumns=True)
    )


def sketch_documents(tokens: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of the ``documents`` containing each ``term``."""
    sketch = F.hll_sketch_agg(F.xxhash64("doc_id"), _TERM_HLL_PRECISION)
    return tokens.groupBy(*scope, "term").agg(sketch.alias("documents"))


def estimate_idf(sketches: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Merge sketches into ``approx_df`` and ``approx_idf``, counting shared documents once."""
    merged = sketches.groupBy("term").agg(
        _estimate_union_size("documents").alias("estimate")
    )
    n_docs = F.col("n_docs")
    doc_freq = F.least(F.greatest("estimate", F.lit(1)), n_docs)
    return merged.withColumn("n_docs", count_documents(doc_ids)).select(
        "term",
        n_docs,
        doc_freq.alias("approx_df"),
        weights.idf(n_docs, doc_freq).alias("approx_idf"),
    )


def estimate_hit_counts(corpus: Corpus, log: DataFrame) -> DataFrame:
    """Return ``n_known_terms`` and ``approx_hits`` per logged query text, using term sketches."""
    term = F.explode_outer(
        F.array_distinct(text.query_terms(F.col("query_text")))
    ).alias("term")
    query_terms = distinct_query_texts(log).select("query_text", term)
    term_keys = measure(query_terms.select("term").distinct())
    sketches = sketch_documents(
        prefilter(tokenize(corpus, text.distinct_terms), term_keys, "term")
    )
    by_query = join(query_terms, measure(sketches), "term", "left").groupBy(
        "query_text"
    )
    return by_query.agg(
        F.count("documents").alias("n_known_terms"),
        _estimate_union_size("documents").alias("approx_hits"),
    )


def frequent_terms(corpus: Corpus, one_in: int = 1000) -> DataFrame:
    """Return every term with a token share of at least ``1 / one_in``, and none below half that.

    ``approx_cnt`` never underestimates, and overestimates by less than half the threshold.
    """
    n_counters = int(4 * _FREQUENT_ITEMS_ERROR * one_in)
    partials = (
        tokenize(corpus)
        .select("term", _merge_bucket())
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {n_counters})").alias("sketch"),
            F.count("*").alias("n_tokens"),
        )
    )
    merged = partials.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    top_terms = F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    estimates = merged.select(top_terms.alias("term", "approx_cnt"), "n_tokens")
    return estimates.where(F.col("approx_cnt") * one_in >= F.col("n_tokens"))


def score_percentiles(
    hits: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Return approximate score percentiles and the exact ``n_hits`` and ``max_score`` per query.

    Each percentile is the score of an actual hit, with rank error at most ``n_hits / accuracy``.
    """
    estimates = F.percentile_approx("score", list(percentiles.values()), accuracy)
    return hits.groupBy("query_id").agg(
        F.count("*").alias("n_hits"),
        F.max("score").alias("max_score"),
        *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
    )


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def _estimate_union_size(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketch_column, allowDifferentLgConfigK=True)
    )
