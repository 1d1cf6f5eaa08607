"""Jobs that run keyword queries against a corpus or a stored index."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.weights import ranking_order
from termloom.jobs.indexing import open_output
from termloom.operators import scoring
from termloom.plans.ordering import sorted_with_row_numbers
from termloom.plans.scratch import cleans_up_scratch, stage
from termloom.sources.corpus import Corpus
from termloom.sources.sinks import OutputFolder


def get_top_documents(
    df: DataFrame, id_column: str, text_column: str, query: str, limit: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``rank`` for the top ``limit`` matches of a query."""
    corpus = Corpus.from_table(df, id_column, text_column)
    return scoring.rank(scoring.search(corpus, query), limit)


@cleans_up_scratch
def export_hits(corpus: Corpus, query: str, output: str) -> DataFrame:
    """Write all hits for a query as hit lines, sorted by document id."""
    folder = open_output(corpus, output)
    hits = stage(scoring.search(corpus, query))
    folder.write_hits(hits, "doc_id")
    return hits


@cleans_up_scratch
def export_ranking(corpus: Corpus, query: str, output: str) -> DataFrame:
    """Write all hits for a query as hit lines, globally sorted by descending score."""
    folder = open_output(corpus, output)
    return write_ranking(scoring.search(corpus, query), folder)


def write_ranking(hits: DataFrame, folder: OutputFolder) -> DataFrame:
    """Write hit lines by descending score and return the hits with a ``rank`` column."""
    with sorted_with_row_numbers(hits, ranking_order(), "rank") as ranking:
        folder.write_hits(ranking)
        return stage(ranking)


@cleans_up_scratch
def write_batch_rankings(
    corpus: Corpus, queries: DataFrame, output: str, limit: int | None = None
) -> DataFrame:
    """Write ranked hits for a table of queries, keeping at most ``limit`` per query if set."""
    folder = open_output(corpus, output)
    hits = scoring.search_all(corpus, queries)
    return folder.write_table(scoring.rank(hits, limit, ["query_id", *corpus.scope]))


def search_index(
    spark: SparkSession, index: str, query: str, limit: int | None = None
) -> DataFrame:
    """Return a query's ranked hits using only the index written by ``write_index``."""
    return scoring.rank(
        scoring.score_query(spark.read.parquet(str(index)), query), limit
    )
