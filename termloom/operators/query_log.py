"""Query log analytics: zero-hit queries, query rewrites and popular results.

The log has ``request_id``, ``user_id``, ``query_text`` and ``asked_at`` columns. Rows with the
same ``request_id`` are redeliveries and are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions import text
from termloom.operators import scoring
from termloom.operators.indexing import index_corpus, tokenize
from termloom.plans.joins import Measured, join, measure, prefilter
from termloom.plans.ordering import number_rows
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus


def distinct_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and the given columns, deduplicating redelivered requests."""
    return log.select("request_id", *columns).distinct()


def distinct_query_texts(log: DataFrame) -> DataFrame:
    """Return the distinct non-null ``query_text`` values."""
    return log.select("query_text").where(F.col("query_text").isNotNull()).distinct()


def request_terms(log: DataFrame) -> DataFrame:
    """Tokenize each distinct request into ``request_id``, ``position`` and ``term`` rows."""
    return scoring.split_queries(distinct_requests(log, "query_text"), "request_id")


def zero_hit_queries(corpus: Corpus, log: DataFrame) -> DataFrame:
    """Return request count, user count and last request time for queries with terms but no hits."""
    failed_queries = _query_success_flags(corpus, log).where(~F.col("succeeds"))
    requests = distinct_requests(log, "query_text", "user_id", "asked_at")
    per_user = (
        join(requests, failed_queries, "query_text", "semi")
        .groupBy("query_text", "user_id")
        .agg(F.count("*").alias("n_requests"), F.max("asked_at").alias("asked_at"))
    )
    return per_user.groupBy("query_text").agg(
        F.sum("n_requests").alias("n_requests"),
        F.count("user_id").alias("n_users"),
        F.max("asked_at").alias("last_asked_at"),
    )


def query_rewrites(corpus: Corpus, log: DataFrame, max_seconds: int = 120) -> DataFrame:
    """Count rewrites: a user's ``failed_text`` followed by a ``fixed_text`` within ``max_seconds``.

    A bot can generate much of the log, even within one second, which would skew a per-user
    window. Instead, requests are numbered in one parallel sort and self-joined to the next row.
    """
    signed_in_log = log.where(F.col("user_id").isNotNull())
    requests = distinct_requests(signed_in_log, "user_id", "query_text", "asked_at")
    numbered = number_rows(
        requests, ["user_id", "asked_at", "request_id"], name="number"
    )
    flagged_requests = join(
        numbered, _query_success_flags(corpus, signed_in_log), "query_text"
    )

    def build_join_side(prefix: str, succeeds: bool, offset: int) -> DataFrame:
        return flagged_requests.where(F.col("succeeds") == succeeds).select(
            "user_id",
            (F.col("number") + offset).alias("number"),
            F.col("query_text").alias(f"{prefix}_text"),
            F.unix_micros("asked_at").alias(f"{prefix}_at"),
        )

    consecutive_pairs = build_join_side("failed", False, 1).join(
        build_join_side("fixed", True, 0), ["user_id", "number"]
    )
    rewrites = consecutive_pairs.where(
        F.col("fixed_at") - F.col("failed_at") <= max_seconds * 1_000_000
    )
    return rewrites.groupBy("failed_text", "fixed_text").agg(
        F.count("*").alias("n_rewrites"), F.count_distinct("user_id").alias("n_users")
    )


def popular_results(
    corpus: Corpus, log: DataFrame, n_queries: int = 100, limit: int = 10
) -> DataFrame:
    """Return the first result page for the most frequent queries, with their ``n_requests``."""
    requests = distinct_requests(
        log.where(F.col("query_text").isNotNull()), "query_text"
    )
    request_counts = requests.groupBy("query_text").agg(
        F.count("*").alias("n_requests")
    )
    top_queries = request_counts.orderBy(F.desc("n_requests"), "query_text").limit(
        n_queries
    )
    queries = measure(
        top_queries.withColumn("query_id", F.monotonically_increasing_id())
    )
    top_hits = scoring.rank(
        scoring.search_all(corpus, queries.rows), limit, ["query_id"]
    )
    return join(top_hits, queries, "query_id").select(
        *request_counts.columns, "doc_id", "score", "rank"
    )


def _query_success_flags(corpus: Corpus, log: DataFrame) -> Measured:
    """For each ``query_text`` with terms, set ``succeeds`` if any term occurs in the corpus."""
    term = F.explode(F.array_distinct(text.query_terms(F.col("query_text")))).alias(
        "term"
    )
    query_terms = distinct_query_texts(log).select("query_text", term)
    distinct_terms = measure(query_terms.select("term").distinct())
    corpus_terms = (
        prefilter(tokenize(corpus), distinct_terms, "term").select("term").distinct()
    )
    flagged_terms = join(
        query_terms,
        measure(corpus_terms.withColumn("held", F.lit(True))),
        "term",
        "left",
    )
    return measure(
        flagged_terms.groupBy("query_text").agg((F.count("held") > 0).alias("succeeds"))
    )
