"""Jobs that build term counts, weights and indexes from a corpus.

Each job fails if the output folder already exists. Jobs that write text quarantine rows whose
document id cannot be serialized, but still include them in the returned DataFrame.
"""

from pyspark.sql import DataFrame

from termloom.operators import posting_lists
from termloom.operators.indexing import (
    count_corpus_terms,
    count_terms,
    index_corpus,
    term_frequency,
    tokenize,
    normalize_vectors,
)
from termloom.operators.validation import check_files
from termloom.plans.ordering import sorted_with_row_numbers
from termloom.plans.partitioning import sort_stored_rows
from termloom.plans.scratch import cleans_up_scratch, stage
from termloom.sources.corpus import Corpus
from termloom.sources.sinks import DAMAGED_FILES, OutputFolder


def open_output(corpus: Corpus, output: str) -> OutputFolder:
    """Open a new output folder and record in it any input files skipped as corrupt."""
    folder = OutputFolder(corpus.texts.sparkSession, output)
    if corpus.damaged_files is not None:
        folder.set_aside(corpus.damaged_files, DAMAGED_FILES)
    return folder


@cleans_up_scratch
def export_term_counts(corpus: Corpus, output: str) -> DataFrame:
    """Write per-document term counts as posting lines."""
    folder = open_output(corpus, output)
    return _export_postings(count_corpus_terms(corpus), "cnt", folder)


@cleans_up_scratch
def export_term_frequencies(corpus: Corpus, output: str) -> DataFrame:
    """Write per-document log-scaled term frequencies as posting lines."""
    folder = open_output(corpus, output)
    return _export_postings(term_frequency(count_corpus_terms(corpus)), "tf", folder)


@cleans_up_scratch
def export_tfidf(corpus: Corpus, output: str, with_counts: bool = False) -> DataFrame:
    """Write per-document TF-IDF weights as posting lines.

    If ``with_counts`` is true, the returned DataFrame also includes the ``cnt`` column.
    """
    folder = open_output(corpus, output)
    postings = index_corpus(corpus).postings.select("term", "doc_id", "cnt", "tfidf")
    folder.write_postings(postings.drop("cnt"), "tfidf")
    return postings if with_counts else postings.drop("cnt")


@cleans_up_scratch
def write_index(corpus: Corpus, output: str) -> DataFrame:
    """Write ``term``, ``doc_id`` and ``tfidf`` as an index table for repeated searches.

    Sorting by term lets a search skip most row groups. Also sorting by document spreads a
    frequent term across several files, which avoids file size skew.
    """
    folder = open_output(corpus, output)
    postings = index_corpus(corpus).postings.select("term", "doc_id", "tfidf")
    return folder.write_table(sort_stored_rows(postings, "term", "doc_id"))


def write_sorted_counts(corpus: Corpus, output: str) -> DataFrame:
    """Write term counts sorted by term and document, with the row number in ``position``."""
    folder = open_output(corpus, output)
    with sorted_with_row_numbers(
        count_terms(tokenize(corpus)), ["term", "doc_id"], "position"
    ) as sorted_counts:
        return folder.write_table(sorted_counts)


@cleans_up_scratch
def write_posting_blocks(
    corpus: Corpus, output: str, block_size: int = 128
) -> DataFrame:
    """Write the inverted index in blocks of at most ``block_size`` documents."""
    folder = open_output(corpus, output)
    counts = count_corpus_terms(corpus)
    return folder.write_table(
        posting_lists.build_posting_blocks(counts, corpus.doc_ids, block_size)
    )


@cleans_up_scratch
def write_document_vectors(corpus: Corpus, output: str) -> DataFrame:
    """Write a ``dictionary`` of term ids and a ``matrix`` of L2-normalized document vectors."""
    folder = open_output(corpus, output)
    index = posting_lists.assign_term_ids(index_corpus(corpus))
    folder.write_table(
        index.vocabulary.rows.select("term_id", "term", "df", "idf"), "dictionary"
    )
    matrix = normalize_vectors(index.postings).select(
        "doc_id", "term_id", "term", "value"
    )
    return folder.write_table(matrix, "matrix", compact=True)


@cleans_up_scratch
def report_input_files(files: DataFrame, output: str) -> DataFrame:
    """Write a report of which files would be read, skipped as corrupt or merged by name."""
    return OutputFolder(files.sparkSession, output).write_table(check_files(files))


def _export_postings(
    postings: DataFrame, value_column: str, folder: OutputFolder
) -> DataFrame:
    staged = stage(postings.select("term", "doc_id", value_column), compact=True)
    folder.write_postings(staged, value_column)
    return staged
