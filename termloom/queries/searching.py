"""Keyword search for a single query or a table of queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs import searching as jobs
from termloom.jobs.indexing import write_index
from termloom.operators import evaluation, pruning, result_pages, scoring
from termloom.operators.indexing import index_corpus
from termloom.plans.joins import join, measure
from termloom.plans.scratch import scratch_path
from termloom.queries import sql
from termloom.queries.tables import read_corpus, read_table
from termloom.sources.corpus import Corpus

DOCUMENT_QUERY = "erble ernd"
FILE_QUERY = "daidev zenzom daidev ze"
INDEX_QUERIES = ("daidev zenzom", "Promval søprïr", ".### ?")

TOP_TEN_DOCUMENTS_SQL = f"""
WITH {sql.index("SELECT doc_id, text FROM documents")}, {sql.hits(sql.literal_queries(DOCUMENT_QUERY))}
SELECT doc_id, score, {sql.rank()} FROM hits QUALIFY rank <= 10
"""


def top_ten_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents in a table for one keyword query."""
    documents = read_table(spark, sf_dir, "documents")
    return jobs.get_top_documents(documents, "doc_id", "text", DOCUMENT_QUERY, limit=10)


SEARCH_SQL = f"""
WITH {sql.index()}, {sql.hits(sql.literal_queries(FILE_QUERY))} SELECT doc_id, score FROM hits
"""


def search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document against one query and write the hits."""
    return jobs.export_hits(read_corpus(spark, sf_dir), FILE_QUERY, scratch_path(spark))


RANK_SQL = f"SELECT doc_id, score, {sql.rank()} FROM ({SEARCH_SQL})"


def rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all hits for one query, globally sorted by descending score."""
    return jobs.export_ranking(
        read_corpus(spark, sf_dir), FILE_QUERY, scratch_path(spark)
    )


BATCH_SEARCH_SQL = f"""
WITH {sql.index()}, {sql.hits()} SELECT query_id, doc_id, score, {sql.rank("query_id")} FROM hits
"""


def batch_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and rank the corpus for all saved queries in one run."""
    queries = read_table(spark, sf_dir, "saved_queries")
    return jobs.write_batch_rankings(
        read_corpus(spark, sf_dir), queries, scratch_path(spark)
    )


PERSISTED_INDEX_SQL = f"""
WITH {sql.index()}, {sql.hits(sql.literal_queries(*INDEX_QUERIES))}
SELECT query_id AS query_no, doc_id, score, {sql.rank("query_id")} FROM hits
"""


def persisted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the index once, then run several queries against it without rereading the corpus."""
    index_path = scratch_path(spark)
    write_index(read_corpus(spark, sf_dir), index_path)
    results = (
        jobs.search_index(spark, index_path, query).select(
            F.lit(query_no).alias("query_no"), "*"
        )
        for query_no, query in enumerate(INDEX_QUERIES, 1)
    )
    return reduce(DataFrame.union, results)


MATCH_QUERY_SQL = f"""
WITH {sql.index()},
typed AS (
    SELECT query_id, generate_subscripts(pieces, 1)::INT AS position, unnest(pieces) AS term
    FROM (SELECT query_id, {sql.split_query("query_text")} AS pieces FROM saved_queries)
)
SELECT query_id, position, term, doc_id, tfidf FROM typed JOIN postings USING (term)
"""


def match_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved query term's contribution to the score of each matching document."""
    queries = read_table(spark, sf_dir, "saved_queries")
    return scoring.explain_scores(read_corpus(spark, sf_dir), queries)


_DOCUMENTS_AND_PAGES = """
SELECT {origin: 'documents', id: doc_id} AS doc_id, text FROM documents
UNION ALL SELECT {origin: 'pages', id: page_id}, html FROM pages
"""
MULTI_SOURCE_SEARCH_SQL = f"""
WITH {sql.index(_DOCUMENTS_AND_PAGES)}, {sql.hits(sql.literal_queries(DOCUMENT_QUERY))}
SELECT doc_id.origin, doc_id.id AS doc_id, score, rank FROM (SELECT *, {sql.rank()} FROM hits)
"""


def multi_source_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search plain documents and raw web pages as one corpus with shared term statistics."""

    def read_source(table: str, id_column: str, text_column: str) -> DataFrame:
        key = F.struct(F.lit(table).alias("origin"), F.col(id_column).alias("doc_id"))
        return (
            read_table(spark, sf_dir, table)
            .select(key, text_column)
            .toDF("doc_id", "text")
        )

    combined = read_source("documents", "doc_id", "text").union(
        read_source("pages", "page_id", "html")
    )
    ranking = scoring.rank(scoring.search(Corpus.from_table(combined), DOCUMENT_QUERY))
    return ranking.select("doc_id.*", "score", "rank")


LONG_QUERY_TOP_HITS_SQL = f"""
WITH {sql.index("SELECT doc_id, text FROM documents")},
{sql.hits("(SELECT item_id AS query_id, text AS query_text FROM benchmark)")}
{sql.TOP_TEN}
"""


def long_query_top_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents for each passage-length query with many common terms."""
    passages = read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    query_terms = scoring.count_query_terms(passages.toDF("query_id", "query_text"))
    corpus = Corpus.from_table(read_table(spark, sf_dir, "documents"))
    return pruning.top_hits(
        index_corpus(corpus, needed=query_terms), query_terms, limit=10
    )


_FILES_WITH_SHELF = "SELECT shelf, file_name AS doc_id, text FROM corpus_files"
SHELF_SCOPED_SEARCH_SQL = f"""
WITH {sql.index(_FILES_WITH_SHELF, scope="shelf")}, {sql.hits()}
SELECT query_id, scope AS shelf, doc_id, score, {sql.rank("query_id, scope")}
FROM hits QUALIFY rank <= 5
"""


def shelf_scoped_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five hits per saved query and shelf, using per-shelf term statistics."""
    queries = read_table(spark, sf_dir, "saved_queries")
    hits = scoring.search_all(read_corpus(spark, sf_dir, "shelf"), queries)
    return scoring.rank(hits, limit=5, within=["query_id", "shelf"])


SEARCH_FACETS_SQL = rf"""
WITH held AS (SELECT file_id, unnest({sql.split_terms("text")}) AS term FROM corpus_files),
typed AS (SELECT query_id, unnest({sql.split_query("query_text")}) AS term FROM saved_queries),
matching AS (
    SELECT query_id, shelf, regexp_extract(file_name, '\.([^.]*)$', 1) AS extension,
        coalesce(year(modified_at AT TIME ZONE 'UTC')::VARCHAR, 'unknown') AS year
    FROM (SELECT DISTINCT query_id, file_id FROM typed JOIN held USING (term))
    JOIN corpus_files USING (file_id)
)
SELECT query_id, facet, facet_value, count(*) AS n_files
FROM matching UNPIVOT (facet_value FOR facet IN (shelf, extension, year)) GROUP BY ALL
"""


def search_facets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each saved query's matching files by shelf, file extension and year."""
    files = read_table(spark, sf_dir, "corpus_files")
    queries = read_table(spark, sf_dir, "saved_queries")
    return result_pages.count_facets(files, queries, result_pages.file_facets())


HIT_SNIPPETS_SQL = f"""
WITH {sql.index()}, {sql.hits()},
best AS (SELECT query_id, doc_id, {sql.rank("query_id")} FROM hits QUALIFY rank <= 3),
lines AS (
    SELECT file_name AS doc_id, file_id, generate_subscripts(all_lines, 1) AS line_no,
        unnest(all_lines) AS snippet
    FROM (SELECT *, {sql.split_lines("text")} AS all_lines FROM corpus_files)
),
held AS (SELECT doc_id, file_id, line_no, unnest({sql.split_terms("snippet")}) AS term FROM lines),
winners AS (
    SELECT query_id, doc_id, rank, file_id, line_no
    FROM best JOIN typed USING (query_id) JOIN held USING (doc_id, term)
    GROUP BY query_id, doc_id, rank, file_id, line_no
    QUALIFY row_number() OVER (
        PARTITION BY query_id, doc_id ORDER BY count(DISTINCT term) DESC, file_id, line_no) = 1
)
SELECT winners.*, snippet FROM winners JOIN lines USING (file_id, line_no)
"""


def hit_snippets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best matching line from each of the top three documents per saved query."""
    files = read_table(spark, sf_dir, "corpus_files")
    return result_pages.hit_snippets(
        files, read_table(spark, sf_dir, "saved_queries"), limit=3
    )


EVALUATE_RANKING_SQL = f"""
WITH relevant AS (
    SELECT DISTINCT query_id, file_name AS doc_id
    FROM judgments SEMI JOIN saved_queries USING (query_id) WHERE grade > 0
),
found AS (
    SELECT query_id, rank, row_number() OVER (PARTITION BY query_id ORDER BY rank) AS n_found
    FROM relevant LEFT JOIN ({BATCH_SEARCH_SQL}) USING (query_id, doc_id)
)
SELECT query_id, count(*) AS n_relevant, count(*) FILTER (rank <= 10) / 10 AS precision_10,
    coalesce(1 / min(rank), 0) AS reciprocal_rank,
    coalesce(sum(n_found / rank), 0) / count(*) AS average_precision
FROM found GROUP BY query_id
"""


def evaluate_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each saved query's ranking against the relevance judgments."""
    queries = read_table(spark, sf_dir, "saved_queries")
    hits = scoring.search_all(read_corpus(spark, sf_dir), queries)
    query_ids = measure(queries.select("query_id"))
    judgments = join(
        read_table(spark, sf_dir, "judgments"), query_ids, "query_id", "semi"
    )
    ranking = scoring.rank(hits, within=["query_id"])
    return evaluation.evaluate_ranking(ranking, evaluation.get_max_grades(judgments))
