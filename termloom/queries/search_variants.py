"""Searches that run the saved queries with alternative matching and scoring methods."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import evaluation, matching, relevance, scoring
from termloom.queries import sql
from termloom.queries.tables import read_corpus, read_table
from termloom.sources.corpus import Corpus

BOOLEAN_SEARCH_SQL = f"""
WITH {sql.index()},
clauses AS (
    SELECT query_id, unnest({sql.split_query("query_text")}) AS clause FROM saved_queries
),
forbidden AS (SELECT query_id, clause[2:] AS term FROM clauses WHERE clause LIKE '-_%'),
wanted AS (
    SELECT query_id, clause, unnest(string_split(clause, '|')) AS term
    FROM clauses WHERE clause NOT LIKE '-_%'
),
required AS (SELECT query_id, count(DISTINCT clause) AS n_clauses FROM wanted GROUP BY ALL),
scored AS (
    SELECT query_id, doc_id, count(DISTINCT clause) AS n_clauses, sum(tfidf) AS score
    FROM wanted JOIN postings USING (term) GROUP BY ALL
)
SELECT query_id, doc_id, score
FROM scored JOIN required USING (query_id, n_clauses)
ANTI JOIN (SELECT * FROM forbidden JOIN postings USING (term)) USING (query_id, doc_id)
"""


def boolean_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all hits for Boolean queries with AND, OR and NOT clauses."""
    return matching.boolean_search(*_read_corpus_and_queries(spark, sf_dir))


PHRASE_SEARCH_SQL = f"""
WITH lines AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS line_id, {sql.split_terms("line")} AS terms
    FROM (SELECT file_name AS doc_id, unnest({sql.split_lines("text")}) AS line FROM corpus_files)
),
placed AS (
    SELECT doc_id, line_id, generate_subscripts(terms, 1) AS place, unnest(terms) AS term FROM lines
),
typed AS (
    SELECT query_id, len(terms) AS n_terms, generate_subscripts(terms, 1) AS step,
        unnest(terms) AS term
    FROM (SELECT query_id, {sql.split_query("query_text")} AS terms FROM saved_queries)
),
occurrences AS (
    SELECT query_id, doc_id FROM placed JOIN typed USING (term)
    GROUP BY query_id, doc_id, line_id, place - step, n_terms HAVING count(*) = n_terms
),
counted AS (SELECT query_id, doc_id, count(*) AS n_matches FROM occurrences GROUP BY ALL)
SELECT *, (1 + log10(n_matches)) * log10(
    1 + (SELECT count(DISTINCT file_name) FROM corpus_files) / count(*) OVER (PARTITION BY query_id)
) AS score
FROM counted
"""


def phrase_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents that contain a query's terms as an exact phrase."""
    return matching.phrase_search(*_read_corpus_and_queries(spark, sf_dir))


PREFIX_SEARCH_SQL = f"""
WITH {sql.index()},
typed AS (SELECT query_id, unnest({sql.split_query("query_text")}) AS piece FROM saved_queries),
expanded AS (
    SELECT query_id, term FROM typed JOIN frequencies
    ON if(piece LIKE '_%*', starts_with(term, piece[:-2]), term = piece)
),
hits AS (
    SELECT query_id, doc_id, sum(tfidf) AS score
    FROM expanded JOIN postings USING (term) GROUP BY ALL
)
{sql.TOP_TEN}
"""


def prefix_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents per query, allowing a trailing wildcard in query terms."""
    return _top_ten(matching.prefix_search(*_read_corpus_and_queries(spark, sf_dir)))


CASE_FOLDED_SEARCH_SQL = f"""
WITH {sql.index(split=lambda text: f"[lower(term) FOR term IN {sql.split_terms(text)}]")},
{sql.hits("(SELECT query_id, lower(query_text) AS query_text FROM saved_queries)")}
{sql.TOP_TEN}
"""


def case_folded_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents per query using case-insensitive matching."""
    return _top_ten(
        matching.case_folded_search(*_read_corpus_and_queries(spark, sf_dir))
    )


COSINE_SEARCH_SQL = f"""
WITH {sql.index()}, {sql.hits()},
norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM postings GROUP BY ALL),
lengths AS (
    SELECT query_id, sqrt(sum(n * n)) AS length
    FROM (SELECT query_id, term, count(*) AS n FROM typed GROUP BY ALL) GROUP BY ALL
),
cosines AS (
    SELECT query_id, doc_id, score / norm / length AS score
    FROM hits JOIN norms USING (doc_id) JOIN lengths USING (query_id)
)
SELECT *, {sql.rank("query_id")} FROM cosines QUALIFY rank <= 10
"""


def cosine_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents per query by cosine similarity."""
    return _top_ten(relevance.cosine_search(*_read_corpus_and_queries(spark, sf_dir)))


BM25_SEARCH_SQL = f"""
WITH {sql.index()},
weighted AS (
    SELECT *, sum(cnt) OVER (PARTITION BY doc_id) / (sum(cnt) OVER () / n_docs) AS length,
        ln(1 + (n_docs - df + 0.5) / (df + 0.5)) AS rarity
    FROM postings
),
{sql.hits(weight="rarity * 2.2 * cnt / (cnt + 1.2 * (0.25 + 0.75 * length))", postings="weighted")}
{sql.TOP_TEN}
"""


def bm25_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents per query by BM25 score."""
    return _top_ten(relevance.bm25_search(*_read_corpus_and_queries(spark, sf_dir)))


COMPARE_RANKERS_SQL = f"""
WITH rankings AS (
    SELECT 'tfidf' AS ranker, * FROM (WITH {sql.index()}, {sql.hits()} {sql.TOP_TEN})
    UNION ALL SELECT 'cosine', * FROM ({COSINE_SEARCH_SQL})
    UNION ALL SELECT 'bm25', * FROM ({BM25_SEARCH_SQL})
),
grades AS (SELECT query_id, file_name AS doc_id, max(grade) AS grade FROM judgments GROUP BY ALL),
ideal AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS rank
    FROM grades WHERE grade > 0 QUALIFY rank <= 10
),
most AS (SELECT query_id, sum((2 ** grade - 1) / log2(1 + rank)) AS gain FROM ideal GROUP BY ALL)
SELECT ranker, query_id, count(grade) AS n_judged,
    coalesce(sum((2 ** grade - 1) / log2(1 + rank)), 0) / gain AS ndcg
FROM rankings LEFT JOIN grades USING (query_id, doc_id) JOIN most USING (query_id)
GROUP BY ranker, query_id, gain
"""


def compare_rankers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute nDCG@10 per query for the TF-IDF, cosine and BM25 rankers."""
    hits = relevance.score_with_all_rankers(*_read_corpus_and_queries(spark, sf_dir))
    rankings = scoring.rank(hits, limit=10, within=["ranker", "query_id"])
    grades = evaluation.get_max_grades(read_table(spark, sf_dir, "judgments"))
    return evaluation.ndcg(rankings, grades, cutoff=10)


def _feedback_step_sql(step: int) -> str:
    """Build the CTEs for one feedback step: get the top hits, then add one term to each query."""
    return f"""
    best_{step} AS MATERIALIZED (
        SELECT query_id, doc_id, sum(tfidf) AS score, {sql.rank("query_id", "sum(tfidf)")}
        FROM typed_{step} JOIN postings USING (term) GROUP BY query_id, doc_id QUALIFY rank <= 10
    ),
    typed_{step + 1} AS MATERIALIZED (
        SELECT * FROM typed_{step}
        UNION ALL
        SELECT query_id, term, {step + 1}
        FROM best_{step} JOIN postings USING (doc_id) ANTI JOIN typed_{step} USING (query_id, term)
        WHERE {sql.is_word("term")} GROUP BY query_id, term
        QUALIFY row_number() OVER (
            PARTITION BY query_id ORDER BY round(sum(tfidf), 6) DESC, term) = 1
    )"""


FEEDBACK_SEARCH_SQL = f"""
WITH {sql.index()},
typed_0 AS (
    SELECT query_id, unnest({sql.split_query("query_text")}) AS term, 0 AS step FROM saved_queries
),
{", ".join(map(_feedback_step_sql, range(4)))},
additions AS (
    SELECT query_id, coalesce(string_agg(term, ' ' ORDER BY step) FILTER (step > 0), '') AS added
    FROM typed_3 GROUP BY query_id
)
SELECT * FROM best_3 JOIN additions USING (query_id)
"""


def feedback_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents per query after three rounds of pseudo-relevance feedback."""
    return relevance.feedback_search(
        *_read_corpus_and_queries(spark, sf_dir), n_additions=3, limit=10
    )


def _read_corpus_and_queries(
    spark: SparkSession, sf_dir: str
) -> tuple[Corpus, DataFrame]:
    return read_corpus(spark, sf_dir), read_table(spark, sf_dir, "saved_queries")


def _top_ten(hits: DataFrame) -> DataFrame:
    return scoring.rank(hits, limit=10, within=["query_id"])
