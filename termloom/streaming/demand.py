"""Hourly search term counts from the streaming request log."""

import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termloom.functions import text
from termloom.functions.dates import utc_hour
from termloom.operators.indexing import tokenize
from termloom.plans.joins import join, measure, prefilter
from termloom.plans.ordering import top_k
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus
from termloom.sources.table_set import TableSet, Update, merge_by_sum
from termloom.streaming.feeds import commit_batches


def register_vocabulary(corpus: Corpus, tables: TableSet) -> None:
    """Store the corpus's distinct terms, which are used to flag search terms as indexed."""
    with tables.create() as update:
        update.replace("vocabulary", tokenize(corpus).select("term").distinct())


def count_searched_terms(
    requests: DataFrame,
    tables: TableSet,
    max_delay: datetime.timedelta = datetime.timedelta(hours=1),
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests and add them to ``hourly_counts``, once per distinct term.

    Requests received more than ``max_delay`` after ``asked_at``, or missing either timestamp,
    go to ``late_requests`` instead. Lateness is evaluated per row, so micro-batch boundaries
    cannot affect the result. No watermark is used: redeliveries are deduplicated against the
    stored ``request_ids``, so the input may arrive in any order.
    """
    is_on_time = F.col("received_at") - F.col("asked_at") <= F.lit(max_delay)

    def process_batch(update: Update, batch: DataFrame) -> None:
        batch = _deduplicate_requests(update, batch)
        update.append("late_requests", batch.where(~is_on_time.eqNullSafe(True)))

        term = F.explode(F.array_distinct(text.query_terms(F.col("query_text")))).alias(
            "term"
        )
        terms = batch.where(is_on_time).select(
            utc_hour(F.col("asked_at")).alias("hour_start"), term
        )
        counts = measure(
            terms.groupBy("hour_start", "term").agg(F.count("*").alias("n_requests"))
        )
        indexed_terms = prefilter(update.read("vocabulary"), counts, "term")
        indexed_flags = measure(indexed_terms.withColumn("indexed", F.lit(True)))
        flagged_counts = join(counts.rows, indexed_flags, "term", "left").fillna(False)
        update.append("hourly_counts", flagged_counts, merge_by_sum("n_requests"))

    return commit_batches(requests, tables, process_batch, interval)


def read_hourly_counts(tables: TableSet) -> DataFrame:
    """Return ``hour_start``, ``term``, ``n_requests`` and ``indexed``, including partial hours."""
    counts = merge_by_sum("n_requests")(tables.read("hourly_counts"))
    return counts.select("hour_start", "term", "n_requests", "indexed")


def _deduplicate_requests(update: Update, batch: DataFrame) -> DataFrame:
    """Return one row per previously unseen request ID, and record those IDs.

    IDs are stored sorted and mostly arrive in order, so filtering on the batch's ID range prunes
    nearly all row groups.
    """
    request_id = F.col("request_id")
    id_range = Observation()
    earliest = top_k(
        batch, 1, ["received_at", "asked_at", "query_text"], ["request_id"]
    ).drop("rank")
    bounds = F.min(request_id).alias("low"), F.max(request_id).alias("high")
    deduped = measure(earliest.observe(id_range, *bounds))
    unseen = deduped.rows
    if "request_ids" in update:
        in_range = request_id.between(id_range.get["low"], id_range.get["high"])
        seen_ids = update.read("request_ids").where(in_range)
        unseen = stage(
            unseen.join(
                prefilter(seen_ids, deduped, "request_id"), "request_id", "anti"
            )
        )
    new_ids = unseen.select(request_id).sortWithinPartitions(request_id)
    update.append("request_ids", new_ids, lambda df: df.orderBy(request_id))
    return unseen
