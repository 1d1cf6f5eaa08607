"""Keyword search: a hit contains any query term, and its score sums those terms' weights.

Repeated query terms count once per occurrence. Query DataFrames have the columns ``query_id``
and ``query_text``.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions import text
from termloom.functions.weights import ranking_order
from termloom.operators.indexing import (
    count_selected_terms,
    index_corpus,
    build_index_from_counts,
)
from termloom.plans.joins import Measured, join, measure, prefilter
from termloom.plans.ordering import number_rows, top_k
from termloom.plans.partitioning import cluster_by
from termloom.sources.corpus import Corpus


def search(corpus: Corpus, query: str) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each hit of a query, indexing only the query's terms."""
    counts = count_selected_terms(corpus, text.split_query(query))
    index = build_index_from_counts(counts, corpus.doc_ids, corpus.scope)
    return score_query(index.postings, query, corpus.scope)


def search_all(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``doc_id`` and ``score`` for each hit of a batch of queries."""
    terms = count_query_terms(queries)
    return score_queries(
        index_corpus(corpus, needed=terms).postings, terms, scope=corpus.scope
    )


def rank(
    hits: DataFrame, limit: int | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` by descending score, then ``doc_id``, up to ``limit`` if given."""
    if limit is None:
        return number_rows(hits, ranking_order(), within)
    return top_k(hits, limit, ranking_order(), within)


def score_query(
    postings: DataFrame, query: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Score one query against weighted postings, pushing the term filter down to a stored index."""
    term_counts = Counter(text.split_query(query))
    count_map = F.create_map(
        *(F.lit(value) for entry in term_counts.items() for value in entry)
    )
    weight = count_map.cast("map<string, int>")[F.col("term")] * F.col("tfidf")
    matches = postings.where(F.col("term").isin(list(term_counts)))
    return matches.groupBy(*scope, "doc_id").agg(F.sum(weight).alias("score"))


def split_queries(queries: DataFrame, id_column: str = "query_id") -> DataFrame:
    """Explode queries into one row per ``term`` occurrence, with its 1-based ``position``."""
    tokens = F.posexplode(text.query_terms(F.col("query_text"))).alias(
        "position", "term"
    )
    return queries.select(id_column, tokens).withColumn(
        "position", F.col("position") + 1
    )


def count_query_terms(queries: DataFrame) -> Measured:
    """Return ``query_id``, ``term`` and ``repeats`` for each distinct term of each query."""
    terms = split_queries(queries).groupBy("query_id", "term")
    return measure(terms.agg(F.count("*").alias("repeats")))


def match(
    postings: DataFrame,
    terms: Measured,
    scope: Sequence[str] = (),
    on: Sequence[str] = ("term",),
) -> DataFrame:
    """Join postings to the matching rows of ``terms``, ready for aggregation by document.

    The join output is far larger than the postings, so when the queries can be broadcast, the
    postings are repartitioned by document before the join. Each document contributes at most
    as many postings as the queries have terms.
    """
    filtered = prefilter(postings, terms, *on)
    return join(
        cluster_by(filtered, *scope, "doc_id") if terms.small else filtered, terms, on
    )


def score_queries(
    postings: DataFrame,
    terms: Measured,
    weight: str = "tfidf",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Score the output of ``count_query_terms`` using the postings' ``weight`` column."""
    hits = match(postings, terms, scope).groupBy("query_id", *scope, "doc_id")
    return hits.agg(F.sum(F.col("repeats") * F.col(weight)).alias("score"))


def look_up(pairs: Measured, terms: Measured, postings: DataFrame) -> DataFrame:
    """Return the postings of the query's terms for each ``query_id`` and ``doc_id`` pair.

    The join key is (term, document), so each key has at most one row per query. Both sides are
    plain shuffles that adaptive query execution can split further.
    """
    lookup_keys = join(pairs.rows.select("query_id", "doc_id"), terms, "query_id")
    filtered_postings = prefilter(prefilter(postings, terms, "term"), pairs, "doc_id")
    return lookup_keys.join(filtered_postings, ["term", "doc_id"])


def explain_scores(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """Return each query term's score contribution, one row per query, position and document."""
    terms = measure(split_queries(queries))
    matches = join(index_corpus(corpus, needed=terms).postings, terms, "term")
    return matches.select(
        "query_id", "position", "term", *corpus.scope, "doc_id", "tfidf"
    )
