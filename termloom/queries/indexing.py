"""Queries for term counts, TF-IDF weights and the index output formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions import records
from termloom.jobs import indexing as jobs
from termloom.operators import indexing, posting_lists
from termloom.plans.scratch import scratch_path
from termloom.queries import sql
from termloom.queries.tables import read_corpus, read_table
from termloom.sources.corpus import Corpus
from termloom.sources.sinks import REJECTED

TOKENIZE_SQL = f"WITH {sql.index()} SELECT doc_id, term FROM tokens"


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per token, preserving case and punctuation."""
    return indexing.tokenize(read_corpus(spark, sf_dir))


DOC_WORD_COUNT_SQL = f"WITH {sql.index()} SELECT term, doc_id, cnt FROM counts"


def doc_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count every term in every document and write the counts as text."""
    return jobs.export_term_counts(read_corpus(spark, sf_dir), scratch_path(spark))


TERM_FREQUENCY_SQL = f"WITH {sql.index()} SELECT term, doc_id, tf FROM postings"


def term_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the log-scaled frequency of every term in every document as text."""
    return jobs.export_term_frequencies(read_corpus(spark, sf_dir), scratch_path(spark))


TFIDF_SQL = f"WITH {sql.index()} SELECT term, doc_id, tfidf FROM postings"


def tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the TF-IDF index as text."""
    return jobs.export_tfidf(read_corpus(spark, sf_dir), scratch_path(spark))


_FILES_BY_PATH = (
    "SELECT concat_ws('/', shelf, folder, file_name) AS doc_id, text FROM corpus_files"
)
TFIDF_BY_PATH_SQL = (
    f"WITH {sql.index(_FILES_BY_PATH)} SELECT term, doc_id, tfidf FROM postings"
)


def tfidf_by_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the TF-IDF index keyed by full path, so files with the same name are not merged."""
    path = F.concat_ws("/", "shelf", "folder", "file_name")
    files = read_table(spark, sf_dir, "corpus_files").withColumn("path", path)
    postings = indexing.index_corpus(Corpus.from_table(files, "path")).postings
    return postings.select("term", "doc_id", "tfidf")


DOCUMENT_FREQUENCY_SQL = f"WITH {sql.index()} SELECT term, df FROM frequencies"


def document_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents that contain each term."""
    return indexing.document_frequency(indexing.count_terms(tokenize(spark, sf_dir)))


INVERSE_DOCUMENT_FREQUENCY_SQL = (
    f"WITH {sql.index()} SELECT DISTINCT term, idf FROM postings"
)


def inverse_document_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the smoothed inverse document frequency of each term."""
    doc_ids = read_corpus(spark, sf_dir).doc_ids
    return indexing.with_idf(document_frequency(spark, sf_dir), doc_ids).select(
        "term", "idf"
    )


POSTINGS_WITH_STATS_SQL = (
    f"WITH {sql.index()} SELECT term, doc_id, tf, df, n_docs FROM postings"
)


def postings_with_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return postings with document frequency and corpus size, for use in any weighting scheme."""
    postings = indexing.index_corpus(read_corpus(spark, sf_dir)).postings
    return postings.select("term", "doc_id", "tf", "df", "n_docs")


INVERTED_INDEX_SQL = f"""
WITH {sql.index()}
SELECT term, df, list(struct_pack(doc_id, tf) ORDER BY doc_id) AS postings
FROM postings GROUP BY term, df
"""


def inverted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the inverted index with one complete posting list per term."""
    return posting_lists.build_inverted_index(
        indexing.count_corpus_terms(read_corpus(spark, sf_dir))
    )


POSTING_BLOCKS_SQL = f"""
WITH {sql.index()},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 128 AS block_no
    FROM postings
)
SELECT term, block_no, list(doc_id ORDER BY doc_id) AS doc_ids,
    list(cnt ORDER BY doc_id) AS counts, max(tfidf) AS max_tfidf
FROM numbered GROUP BY term, block_no
"""


def posting_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the inverted index in blocks of 128 documents."""
    return jobs.write_posting_blocks(read_corpus(spark, sf_dir), scratch_path(spark))


SORTED_BY_KEY_SQL = f"""
WITH {sql.index()}
SELECT term, doc_id, cnt, row_number() OVER (ORDER BY term, doc_id) AS position FROM counts
"""


def sorted_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the term counts globally sorted by term and document id, with row numbers."""
    return jobs.write_sorted_counts(read_corpus(spark, sf_dir), scratch_path(spark))


DOCUMENT_VECTORS_SQL = f"""
WITH {sql.index()}
SELECT doc_id, dense_rank() OVER (ORDER BY term) - 1 AS term_id, term,
    tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc_id)) AS value
FROM postings
"""


def document_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the index as a sparse matrix with integer term ids and L2-normalized rows."""
    return jobs.write_document_vectors(read_corpus(spark, sf_dir), scratch_path(spark))


WRITE_RESULTS_TEXT_SQL = rf"""
WITH {sql.index()}
SELECT term || '#####' || doc_id || chr(9) || cnt AS line,
    regexp_matches(doc_id, '^#|#####|[\t\r\n]') AS rejected
FROM counts
"""


def write_results_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the term counts, then read back both the written and the rejected lines."""
    output_path = scratch_path(spark)
    counts = jobs.export_term_counts(read_corpus(spark, sf_dir), output_path)
    accepted = spark.read.text(output_path).select("value", F.lit(False))
    rejected = spark.read.schema(counts.schema).parquet(f"{output_path}/{REJECTED}")
    line = records.format_posting_line(F.col("term"), F.col("doc_id"), F.col("cnt"))
    return accepted.union(rejected.select(line, F.lit(True))).toDF("line", "rejected")


def validate_input_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which raw files would be read, skipped as corrupt or merged by file name."""
    return jobs.report_input_files(
        read_table(spark, sf_dir, "raw_files"), scratch_path(spark)
    )
