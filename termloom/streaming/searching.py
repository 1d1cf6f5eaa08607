"""Streaming search against a stored index, and alerts for files that match standing queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termloom.operators import scoring
from termloom.operators.indexing import (
    count_terms,
    document_frequency,
    term_frequency,
    tokenize,
    with_idf,
)
from termloom.operators.versions import is_put
from termloom.plans.joins import join, measure, prefilter_with_pushdown, prefilter
from termloom.sources.corpus import Corpus
from termloom.sources.table_set import TableSet, Update
from termloom.streaming.feeds import commit_batches


def answer_queries(
    queries: DataFrame,
    index: str,
    tables: TableSet,
    limit: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Search a stored index for each incoming query and append its top hits to ``answers``."""
    postings = tables.spark.read.parquet(str(index))

    def append_answers(update: Update, batch: DataFrame) -> None:
        terms = scoring.count_query_terms(batch)
        hits = scoring.score_queries(
            prefilter_with_pushdown(postings, terms, "term"), terms
        )
        update.append("answers", scoring.rank(hits, limit, ["query_id"]))

    return commit_batches(queries, tables, append_answers, interval)


def register_standing_queries(
    corpus: Corpus, queries: DataFrame, tables: TableSet
) -> None:
    """Store the standing queries' terms, weighted by their current IDF in the corpus.

    Terms missing from the corpus default to a document frequency of 1.
    """
    terms = scoring.count_query_terms(queries)
    frequencies = document_frequency(
        count_terms(prefilter(tokenize(corpus), terms, "term"))
    )
    with_n_terms = join(
        terms.rows,
        terms.condense("query_id", F.count("*").alias("n_terms")),
        "query_id",
    )
    term_stats = join(with_n_terms, measure(frequencies), "term", "left").fillna(
        1, "df"
    )
    weight = (F.col("repeats") * F.col("idf")).alias("weight")
    with tables.create() as update:
        watched_terms = with_idf(term_stats, corpus.doc_ids).select(
            "query_id", "n_terms", "term", weight
        )
        update.replace("watched_terms", watched_terms)


def emit_alerts(
    changes: DataFrame, tables: TableSet, interval: str | None = None
) -> StreamingQuery:
    """Append to ``alerts`` every ``put`` change that contains all terms of a standing query.

    A change can be redelivered arbitrarily late, so no watermark can bound the deduplication
    state. New alerts are deduplicated against the stored alerts instead.
    """
    watched_terms = measure(tables.read("watched_terms"))

    def append_alerts(update: Update, batch: DataFrame) -> None:
        puts = batch.where(is_put()).select("change_id", "file_name", "text").distinct()
        tokens = tokenize(Corpus.from_table(puts, "file_name", scope=["change_id"]))
        counts = count_terms(prefilter(tokens, watched_terms, "term"))
        matches = scoring.match(term_frequency(counts), watched_terms, ["change_id"])
        hits = matches.groupBy("query_id", "change_id", "doc_id").agg(
            F.sum(F.col("tf") * F.col("weight")).alias("score"),
            (F.count("*") == F.max("n_terms")).alias("complete"),
        )
        alerts = (
            hits.where("complete")
            .drop("complete")
            .withColumnRenamed("doc_id", "file_name")
        )
        if "alerts" in update:
            candidates = measure(alerts)
            existing_alerts = prefilter_with_pushdown(
                update.read("alerts"), candidates, "change_id"
            )
            alerts = candidates.rows.join(
                existing_alerts, ["query_id", "change_id"], "anti"
            )
        update.append("alerts", alerts)

    return commit_batches(changes, tables, append_alerts, interval)
