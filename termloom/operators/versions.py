"""Point-in-time search and drift analysis for a collection with a change feed.

Files have ``file_id``, ``shelf``, ``folder``, ``file_name``, ``modified_at`` and ``text``.
Changes have ``change_id``, ``change_kind`` and ``changed_at`` in place of ``modified_at``.
A ``put`` upserts a file, a ``delete`` removes it, and other kinds are ignored.
Each file's latest change wins, ordered by ``changed_at`` and then ``change_id``, so
out-of-order and duplicate deliveries do not affect the result.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions import text
from termloom.functions.dates import utc_date
from termloom.operators import scoring
from termloom.operators.indexing import (
    Index,
    count_corpus_terms,
    count_selected_terms,
    count_terms,
    build_index_from_counts,
    tokenize,
)
from termloom.plans.joins import join, measure, prefilter, build_key_uniqueness_filters
from termloom.plans.ordering import top_k
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus


def is_put() -> Column:
    return F.col("change_kind") == "put"


def change_order() -> Column:
    """Return a sort key that orders changes from earliest to latest."""
    return F.struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest put or delete per file. Each task shuffles at most one row per file."""
    latest_first = [F.desc("changed_at"), F.desc("change_id")]
    return top_k(changes.where(_is_put_or_delete()), 1, latest_first, ["file_id"]).drop(
        "rank"
    )


def search_as_of(
    files: DataFrame, changes: DataFrame, query: str, dates: Sequence[datetime.date]
) -> DataFrame:
    """Rank the hits of a query against the collection as of the start of each UTC date."""
    changed_on = utc_date(F.col("changed_at"))
    corpus = _all_versions(files, changes)
    counts = count_selected_terms(corpus, text.split_query(query))
    index = _build_index_per_state(
        counts, corpus, changes, {day: changed_on < F.lit(day) for day in dates}
    )
    hits = scoring.score_query(index.postings, query, ["state"])
    return scoring.rank(hits, within=["state"]).withColumnRenamed("state", "as_of")


def ranking_drift(
    files: DataFrame, changes: DataFrame, queries: DataFrame, limit: int = 10
) -> DataFrame:
    """Return ``old_rank`` and ``new_rank`` of each query's top hits, before and after changes."""
    terms = scoring.count_query_terms(queries)
    corpus = _all_versions(files, changes)
    counts = count_terms(prefilter(tokenize(corpus), terms, "term"))
    index = _build_index_per_state(counts, corpus, changes, _old_new_conditions())
    hits = scoring.score_queries(index.postings, terms, scope=["state"])
    top_hits = scoring.rank(hits, limit, ["query_id", "state"])
    return top_hits.groupBy("query_id", "doc_id").agg(*_pivot_old_new("rank"))


def vocabulary_drift(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``old_df`` and ``new_df`` for each term whose document frequency changes."""
    corpus = _all_versions(files, changes)
    index = _build_index_per_state(
        count_corpus_terms(corpus), corpus, changes, _old_new_conditions()
    )
    frequencies = (
        index.vocabulary.rows.groupBy("term").agg(*_pivot_old_new("df")).fillna(0)
    )
    return frequencies.where(F.col("old_df") != F.col("new_df"))


def _old_new_conditions() -> dict[str, Column]:
    return {"old": F.lit(False), "new": F.lit(True)}


def _pivot_old_new(value: str) -> list[Column]:
    return [
        F.max(F.when(F.col("state") == state, F.col(value))).alias(f"{state}_{value}")
        for state in _old_new_conditions()
    ]


def _all_versions(files: DataFrame, changes: DataFrame) -> Corpus:
    """Build a corpus with each file version once, regardless of how many states include it."""
    columns = ["file_id", "file_name", "text"]
    puts = stage(
        changes.where(is_put()).select(*columns, "change_id").distinct(), compact=True
    )
    versions = files.select(columns).unionByName(puts, allowMissingColumns=True)
    return Corpus.from_table(versions, "file_name", scope=["file_id", "change_id"])


def _build_index_per_state(
    counts: DataFrame,
    corpus: Corpus,
    changes: DataFrame,
    conditions: Mapping[object, Column],
) -> Index:
    """Build an index per ``state`` from the term counts of each file version.

    ``conditions`` maps each state name to a predicate selecting the changes applied in it. A
    version belongs to the states in which its change is the file's latest. The original version
    belongs to the states in which the file has no changes.
    """
    latest_ids = [
        F.max(F.when(cond, change_order()))["change_id"] for cond in conditions.values()
    ]
    by_file = changes.where(_is_put_or_delete()).groupBy("file_id")
    latest_changes = measure(by_file.agg(F.array(*latest_ids).alias("deciding")))
    state = F.posexplode(F.lit(list(conditions))).alias("state_no", "state")

    def assign_states(rows: DataFrame) -> DataFrame:
        candidates = join(rows, latest_changes, "file_id", "left").select("*", state)
        return candidates.where(
            F.get("deciding", "state_no").eqNullSafe(F.col("change_id"))
        )

    state_docs = stage(assign_states(corpus.doc_ids).select("state", "doc_id"))
    versions = assign_states(stage(counts, compact=True)).select(
        "state", "term", "doc_id", "cnt"
    )
    # Only documents that span multiple files need their counts aggregated.
    single_file, multi_file = (
        fn(versions) for fn in build_key_uniqueness_filters(state_docs)
    )
    summed = multi_file.groupBy("state", "term", "doc_id").agg(
        F.sum("cnt").alias("cnt")
    )
    return build_index_from_counts(
        summed.unionByName(single_file), state_docs, ["state"]
    )


def _is_put_or_delete() -> Column:
    return F.col("change_kind").isin("put", "delete")
