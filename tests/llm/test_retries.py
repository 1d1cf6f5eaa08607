"""Verify that retrying partially completed tasks, as after executor loss, does not change results."""

import pytest

import corpus_pipeline
from termloom.llm import queries
from tests.support import assert_same_rows, data_folder, table_to_rows

# The pipeline covers the five operators it calls, so they are not listed separately.
QUERIES = [
    corpus_pipeline.run,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.document_shards,
    queries.archived_pages,
    queries.url_verdicts,
]


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_do_not_change_results(spark, request, query):
    folder = data_folder("sf0.001")
    expected = table_to_rows(query(spark, folder))
    request.getfixturevalue("failing_tasks")
    assert_same_rows(table_to_rows(query(spark, folder)), expected)
