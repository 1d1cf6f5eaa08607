"""Check that results are unchanged when tasks fail midway and retry, as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from termloom.plans.scratch import stage
from termloom.queries import changes, searching
from tests.support import assert_matches_sql, table_to_rows

pytestmark = pytest.mark.usefixtures("failing_tasks")


def test_injected_failures_trigger_task_retries(spark):
    attempt_number = F.udf(lambda: TaskContext.get().attemptNumber(), "int")
    assert table_to_rows(stage(spark.range(40)).select(attempt_number())) == [(1,)] * 40


def test_batch_search_with_salted_joins_tolerates_retries(
    spark, odd_folder, nothing_fits
):
    rankings = searching.batch_search(spark, odd_folder)
    assert_matches_sql(rankings, searching.BATCH_SEARCH_SQL, odd_folder)


def test_incremental_index_update_tolerates_retries(spark, odd_folder):
    postings = changes.incremental_index_update(spark, odd_folder)
    assert_matches_sql(postings, changes.INCREMENTAL_INDEX_UPDATE_SQL, odd_folder)
