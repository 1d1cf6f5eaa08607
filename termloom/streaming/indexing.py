"""Incremental updates to term counts and statistics from file and change streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termloom.jobs.updating import IncrementalIndex
from termloom.operators.indexing import count_terms, term_frequency, tokenize
from termloom.sources.corpus import Corpus
from termloom.sources.table_set import TableSet, Update, merge_by_sum
from termloom.streaming.feeds import commit_batches


def start_file_indexing(
    files: DataFrame, tables: TableSet, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch of new files to the stored per-document term counts.

    Any document may grow at any time, so a stateful aggregation would keep the whole index in
    state indefinitely. Counts are additive, so each batch appends its partial counts instead.
    """

    def append_counts(update: Update, batch: DataFrame) -> None:
        counts = count_terms(tokenize(Corpus.from_table(batch, "file_name")))
        update.append("counts", counts, merge_by_sum("cnt"))

    return commit_batches(files, tables, append_counts, interval)


def read_counts(tables: TableSet) -> DataFrame:
    """Return ``term``, ``doc_id``, ``cnt`` and ``tf`` from all ``start_file_indexing`` commits."""
    return term_frequency(merge_by_sum("cnt")(tables.read("counts")))


def start_index_updates(
    changes: DataFrame, index: IncrementalIndex, interval: str | None = None
) -> StreamingQuery:
    """Apply streaming changes, including late arrivals, to an existing index and its statistics."""
    index.keep_statistics()
    return commit_batches(changes, index.tables, index.apply_within, interval)
