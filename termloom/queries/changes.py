"""Queries that apply the file change feed to the corpus."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.updating import IncrementalIndex, StoredCorpus, split_by_arrival
from termloom.operators import versions
from termloom.plans.scratch import scratch_path
from termloom.queries import sql
from termloom.queries.tables import read_table

HISTORY_QUERY = "daidev zenzom"
HISTORY_DATES = tuple(datetime.date(2025, 1, day) for day in (1, 8, 15))

MERGE_FILE_CHANGES_SQL = sql.files_after_changes()


def merge_file_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus, merge the change feed into it and return the resulting rows."""
    files, changes = _read_files_and_changes(spark, sf_dir)
    corpus = StoredCorpus(spark, scratch_path(spark))
    corpus.create(files)
    corpus.merge(changes)
    return corpus.read()


INCREMENTAL_INDEX_UPDATE_SQL = f"""
WITH {sql.index(f"SELECT file_name AS doc_id, text FROM ({sql.files_after_changes()})")}
SELECT term, doc_id, cnt, tfidf FROM postings
"""


def incremental_index_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the index and update it incrementally in two batches, without a full rebuild."""
    files, changes = _read_files_and_changes(spark, sf_dir)
    index = IncrementalIndex(spark, scratch_path(spark))
    index.create(files)
    for batch in split_by_arrival(changes, n_batches=2):
        index.apply(batch)
    return index.read().postings.select("term", "doc_id", "cnt", "tfidf")


def _state_sql(state_expr: str, change_filter: str) -> str:
    files_sql = sql.files_after_changes(
        f"(SELECT * FROM file_changes WHERE {change_filter})"
    )
    return f"SELECT {state_expr} AS state, file_name AS doc_id, text FROM ({files_sql})"


_STATES_BY_DATE = " UNION ALL ".join(
    _state_sql(f"DATE '{date}'", f"changed_at < TIMESTAMPTZ '{date} 00:00:00+00'")
    for date in HISTORY_DATES
)
SEARCH_AS_OF_SQL = f"""
WITH {sql.index(_STATES_BY_DATE, scope="state")}, {sql.hits(sql.literal_queries(HISTORY_QUERY))}
SELECT scope AS as_of, doc_id, score, {sql.rank("scope")} FROM hits
"""


def search_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the same ranked search on point-in-time snapshots of the corpus for three dates."""
    return versions.search_as_of(
        *_read_files_and_changes(spark, sf_dir), HISTORY_QUERY, HISTORY_DATES
    )


_BEFORE_AND_AFTER = f"{_state_sql('0', 'false')} UNION ALL {_state_sql('1', 'true')}"
RANKING_DRIFT_SQL = f"""
WITH {sql.index(_BEFORE_AND_AFTER, scope="state")}, {sql.hits()},
best AS (SELECT *, {sql.rank("query_id, scope")} FROM hits QUALIFY rank <= 10)
SELECT query_id, doc_id,
    max(rank) FILTER (scope = 0) AS old_rank, max(rank) FILTER (scope = 1) AS new_rank
FROM best GROUP BY query_id, doc_id
"""


def ranking_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each saved query's top ten before and after indexing the pending changes."""
    queries = read_table(spark, sf_dir, "saved_queries")
    return versions.ranking_drift(
        *_read_files_and_changes(spark, sf_dir), queries, limit=10
    )


VOCABULARY_DRIFT_SQL = f"""
WITH {sql.index(_BEFORE_AND_AFTER, scope="state")}
SELECT term, count(*) FILTER (scope = 0) AS old_df, count(*) FILTER (scope = 1) AS new_df
FROM counts GROUP BY term HAVING old_df <> new_df
"""


def vocabulary_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terms whose document frequency differs after applying the pending changes."""
    return versions.vocabulary_drift(*_read_files_and_changes(spark, sf_dir))


def _read_files_and_changes(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "corpus_files"), read_table(
        spark, sf_dir, "file_changes"
    )
