"""Individual search pipeline stages, run on text exports from other collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs import exported
from termloom.plans.scratch import scratch_path
from termloom.queries import sql
from termloom.queries.tables import read_table

_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]{1,2})?"


def _parsed_postings_sql(value_pattern: str) -> str:
    return rf"""
    SELECT export_dir, export_kind, coalesce(cut.term <> '' AND cut.doc_id <> '', false) AS valid,
        if(valid, cut.term, NULL) AS term, if(valid, cut.doc_id, NULL) AS doc_id,
        if(valid, cut.number::DOUBLE, NULL) AS value, if(valid, NULL, line_text) AS bad_line
    FROM (
        SELECT *, regexp_extract(
            line_text, '(?s)^(.*)#####(.*)\t({value_pattern})$', ['term', 'doc_id', 'number']) AS cut
        FROM posting_lines
    )"""


READ_POSTINGS_TEXT_SQL = _parsed_postings_sql(_NUMBER_PATTERN)


def read_postings_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse exported posting lines into a typed table, flagging malformed lines."""
    return exported.load_postings(
        read_table(spark, sf_dir, "posting_lines"), scratch_path(spark)
    )


READ_SCORES_TEXT_SQL = rf"""
SELECT run_dir, coalesce(regexp_full_match(line_text, '[^\t]+\t{_NUMBER_PATTERN}'), false) AS valid,
    if(valid, split_part(line_text, chr(9), 1), NULL) AS doc_id,
    if(valid, split_part(line_text, chr(9), 2)::DOUBLE, NULL) AS score,
    if(valid, NULL, line_text) AS bad_line
FROM score_lines
"""


def read_scores_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse exported hit lines into a typed table, flagging malformed lines."""
    return exported.load_hits(
        read_table(spark, sf_dir, "score_lines"), scratch_path(spark)
    )


WEIGHT_EXPORTED_TF_SQL = f"""
SELECT export_dir, term, doc_id, max(value) * log10(
    1 + count(DISTINCT doc_id) OVER (PARTITION BY export_dir)
        / count(*) OVER (PARTITION BY export_dir, term)
) AS tfidf
FROM ({READ_POSTINGS_TEXT_SQL}) WHERE valid AND export_kind = 'tf'
GROUP BY export_dir, term, doc_id
"""


def weight_exported_tf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each term frequency export."""
    return exported.compute_tfidf_from_export(
        _read_lines_by_kind(spark, sf_dir, "tf"), scratch_path(spark)
    )


MERGE_EXPORTED_COUNTS_SQL = f"""
WITH per_export AS (
    SELECT export_dir, term, doc_id, max(value) AS value
    FROM ({_parsed_postings_sql("[1-9][0-9]{0,8}")})
    WHERE valid AND export_kind = 'counts' GROUP BY ALL
)
SELECT term, doc_id, sum(value)::BIGINT AS cnt, (1 + log10(sum(value))) * log10(
    1 + (SELECT count(DISTINCT doc_id) FROM per_export) / count(*) OVER (PARTITION BY term)
) AS tfidf
FROM per_export GROUP BY term, doc_id
"""


def merge_exported_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all term count exports into one index with corpus-wide TF-IDF weights."""
    return exported.merge_counts(
        _read_lines_by_kind(spark, sf_dir, "counts"), scratch_path(spark)
    )


SEARCH_EXPORTED_INDEX_SQL = f"""
WITH postings AS (
    SELECT 0 AS scope, term, doc_id, max(value) AS tfidf
    FROM ({READ_POSTINGS_TEXT_SQL}) WHERE valid AND export_kind = 'tfidf' GROUP BY term, doc_id
),
{sql.hits()}
SELECT query_id, doc_id, score FROM hits
"""


def search_exported_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the saved queries against all TF-IDF exports."""
    lines = _read_lines_by_kind(spark, sf_dir, "tfidf")
    queries = read_table(spark, sf_dir, "saved_queries")
    return exported.search_weights(lines, queries, scratch_path(spark))


EXPORT_QUERY = "daidev ze daidev .###"
EXPORTED_RANKED_SEARCH_SQL = rf"""
WITH postings AS (
    SELECT 0 AS scope, term, doc_id, max(value) AS tfidf
    FROM ({READ_POSTINGS_TEXT_SQL}) WHERE valid AND export_kind = 'tfidf' GROUP BY ALL
),
{sql.hits(sql.literal_queries(EXPORT_QUERY))}
SELECT doc_id, score, {sql.rank()} FROM hits WHERE NOT regexp_matches(doc_id, '[\t\r\n]')
UNION ALL SELECT doc_id, score, NULL FROM hits WHERE regexp_matches(doc_id, '[\t\r\n]')
"""


def exported_ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one query against all TF-IDF exports, write the hits as text and rank those lines."""
    lines = _read_lines_by_kind(spark, sf_dir, "tfidf")
    return exported.export_weighted_ranking(lines, EXPORT_QUERY, scratch_path(spark))


RANK_EXPORTED_SCORES_SQL = f"""
SELECT run_dir, doc_id, max(score) AS score,
    row_number() OVER (PARTITION BY run_dir ORDER BY max(score) DESC, doc_id) AS rank
FROM ({READ_SCORES_TEXT_SQL}) WHERE valid GROUP BY run_dir, doc_id
"""


def rank_exported_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the exported hits of each run by descending score."""
    return exported.rank_hits(
        read_table(spark, sf_dir, "score_lines"), scratch_path(spark)
    )


def _read_lines_by_kind(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    lines = read_table(spark, sf_dir, "posting_lines").where(
        F.col("export_kind") == kind
    )
    return lines.select("export_dir", "line_text")
