"""Jobs that publish small serving tables for a search front end."""

from pyspark.sql import DataFrame

from termloom.functions import text
from termloom.jobs.indexing import open_output
from termloom.operators.indexing import tokenize
from termloom.operators.query_log import popular_results
from termloom.operators.sketches import sketch_documents
from termloom.operators.suggestions import word_completions
from termloom.plans.scratch import cleans_up_scratch
from termloom.sources.corpus import Corpus
from termloom.sources.table_set import TableSet


def write_completions(corpus: Corpus, output: str) -> DataFrame:
    """Write the autocomplete table."""
    return open_output(corpus, output).write_table(word_completions(corpus))


def write_term_sketches(corpus: Corpus, output: str) -> DataFrame:
    """Write a mergeable sketch of the documents containing each term, per collection."""
    folder = open_output(corpus, output)
    return folder.write_table(
        sketch_documents(tokenize(corpus, text.distinct_terms), corpus.scope)
    )


@cleans_up_scratch
def refresh_popular_results(
    corpus: Corpus, log: DataFrame, tables: TableSet
) -> DataFrame:
    """Atomically overwrite ``popular_results``. Readers see the old version until the commit."""
    with tables.update() as update:
        return update.replace("popular_results", popular_results(corpus, log))
