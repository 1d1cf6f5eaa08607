"""Queries that compute exact corpus statistics."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import profiling
from termloom.operators.indexing import count_terms, tokenize
from termloom.queries import sql
from termloom.queries.tables import read_corpus, read_table

CORPUS_SIZE_SQL = f"""
WITH {sql.index()}
SELECT count(*) AS n_files, count(DISTINCT doc_id) AS n_docs,
    count(DISTINCT doc_id) - (SELECT count(DISTINCT doc_id) FROM tokens) AS n_empty_docs
FROM texts
"""


def corpus_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the files and documents, including empty ones."""
    return profiling.corpus_size(read_table(spark, sf_dir, "corpus_files"))


CORPUS_PROFILE_SQL = f"""
WITH files AS (
    SELECT unnest([shelf, NULL]) AS shelf, file_id, file_name, text FROM corpus_files
),
tokens AS (
    SELECT *, count(term) OVER (PARTITION BY shelf, file_name) AS doc_tokens
    FROM (
        SELECT shelf, file_id, file_name, unnest(list_append({sql.split_terms("text")}, NULL)) AS term
        FROM files
    )
)
SELECT shelf, count(DISTINCT file_id) AS n_files,
    n_files - count(DISTINCT file_id) FILTER (term IS NOT NULL) AS n_empty_files,
    count(DISTINCT file_name) AS n_docs, count(term) AS n_tokens, count(DISTINCT term) AS n_terms,
    count(DISTINCT (term, file_name)) FILTER (term IS NOT NULL) AS n_postings,
    max(doc_tokens) AS max_doc_tokens
FROM (SELECT * FROM tokens UNION ALL SELECT NULL, NULL, NULL, NULL, 0) GROUP BY shelf
"""


def corpus_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents, terms and postings per shelf and for the whole corpus."""
    return profiling.profile_shelves(read_table(spark, sf_dir, "corpus_files"))


POSTING_LENGTH_HISTOGRAM_SQL = f"""
WITH {sql.index()},
powers AS (SELECT (1::BIGINT << exponent) AS min_df FROM range(62) AS exponents(exponent))
SELECT min_df, count(DISTINCT term) AS n_terms, count(*) AS n_postings,
    sum(cnt)::BIGINT AS n_tokens,
    sum(count(*)) OVER (ORDER BY min_df DESC) / sum(count(*)) OVER () AS share_from_here
FROM postings JOIN powers ON df >= min_df AND df < 2 * min_df GROUP BY min_df
"""


def posting_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of posting list lengths and the savings from dropping common terms."""
    return profiling.posting_length_histogram(
        count_terms(tokenize(read_corpus(spark, sf_dir)))
    )


VOCABULARY_GROWTH_SQL = f"""
WITH tokens AS (
    SELECT date_trunc('month', modified_at AT TIME ZONE 'UTC')::DATE AS month_start, file_id,
        unnest(list_append({sql.split_terms("text")}, NULL)) AS term
    FROM corpus_files WHERE modified_at IS NOT NULL
),
months AS (
    SELECT month_start, count(DISTINCT file_id) AS n_files, count(term) AS n_tokens,
        count(DISTINCT term) AS n_terms,
        count(DISTINCT term) FILTER (month_start = debut) AS n_new_terms
    FROM (SELECT *, min(month_start) OVER (PARTITION BY term) AS debut FROM tokens) GROUP BY ALL
)
SELECT *, sum(n_new_terms) OVER (ORDER BY month_start)::BIGINT AS vocabulary_size FROM months
"""


def vocabulary_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the new terms added to the index each month."""
    return profiling.vocabulary_growth(read_table(spark, sf_dir, "corpus_files"))
