import math
from functools import partial

import pytest

from termloom.jobs.indexing import write_index
from termloom.jobs.updating import IncrementalIndex
from termloom.sources.table_set import TableSet
from termloom.streaming import demand, feeds, indexing, searching
from tests import brute_force
from tests.odd_tables import SECONDS_PER_DAY, timestamp_at, make_change
from tests.support import assert_same_rows, table_to_rows

DOCUMENTS = [("a", "red fish"), ("b", "fish fish"), ("c", None)]


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, tmp_path / "tables")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a runner that feeds a streaming job one batch at a time, restarting it for each.

    The first batch's checkpoint commit is deleted to simulate the job being killed just
    after its tables were committed. The restarted job must replay that batch.
    """

    def run(schema, batches, start_query):
        input_dir = str(tmp_path / "inbox")
        for batch_index, rows in enumerate(batches):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(input_dir)
            start_query(feeds.read_feed(spark, input_dir, schema)).awaitTermination()
            if batch_index == 0:
                for commit_file in ("0", ".0.crc"):
                    (
                        tmp_path / "tables" / "_checkpoint" / "commits" / commit_file
                    ).unlink()

    return run


def file(file_id, file_name, text):
    return file_id, "shelf", "folder", file_name, None, text


def test_counts_accumulate_across_batches(deliver, tables):
    batches = [
        [file(1, "a", "x x y"), file(2, "b", None)],
        [],
        [file(3, "a", "x " * 8)],
    ]
    deliver(
        feeds.FILE_SCHEMA,
        batches,
        lambda files: indexing.start_file_indexing(files, tables),
    )
    counts = table_to_rows(indexing.read_counts(tables))
    assert_same_rows(counts, [("x", "a", 10, 2.0), ("y", "a", 1, 1.0)])


def test_change_feed_updates_term_statistics(spark, deliver, tables):
    index = IncrementalIndex(spark, tables.path)
    files = [file(file_id, *document) for file_id, document in enumerate(DOCUMENTS)]
    index.create(spark.createDataFrame(files, feeds.FILE_SCHEMA))
    batches = [
        [
            make_change(1, 0, "delete", "a", None, 50),
            make_change(2, 7, "put", "b", "fish sea", 60),
        ],
        [make_change(3, 0, "put", "a", "too late", 40, SECONDS_PER_DAY)],
    ]
    deliver(
        feeds.CHANGE_SCHEMA,
        batches,
        lambda feed: indexing.start_index_updates(feed, index),
    )
    expected = [("fish", 1, 3, 2, math.log10(3)), ("sea", 1, 1, 2, math.log10(3))]
    assert_same_rows(table_to_rows(index.vocabulary()), expected)


def test_streamed_queries_are_answered_exactly_once(
    corpus_of, deliver, tables, tmp_path
):
    index_path = tmp_path / "index"
    write_index(corpus_of(DOCUMENTS), index_path)
    batches = [[(0, "fish"), (7, None)], [(1, "red fish")]]
    start_query = partial(searching.answer_queries, index=index_path, tables=tables)
    deliver(feeds.QUERY_SCHEMA, batches, start_query)
    postings = brute_force.postings(DOCUMENTS)
    rankings = [brute_force.ranking(postings, query) for query in ("fish", "red fish")]
    expected = [
        (query_id, *hit) for query_id, ranking in enumerate(rankings) for hit in ranking
    ]
    assert_same_rows(table_to_rows(tables.read("answers")), expected)


def test_redelivered_change_emits_one_alert(corpus_of, queries_of, deliver, tables):
    queries = queries_of(["fish new fish", "red", " "])
    searching.register_standing_queries(corpus_of(DOCUMENTS), queries, tables)
    change = make_change(1, 5, "put", "d", "new fish", 10)
    batches = [[change, change, make_change(2, 6, "put", "e", "fish", 20)], [change]]
    deliver(
        feeds.CHANGE_SCHEMA, batches, lambda feed: searching.emit_alerts(feed, tables)
    )
    score = 2 * math.log10(1 + 3 / 2) + math.log10(1 + 3 / 1)
    assert_same_rows(table_to_rows(tables.read("alerts")), [(0, 1, "d", score)])


def test_searched_terms_are_deduplicated_and_late_requests_stored_separately(
    corpus_of, deliver, tables
):
    demand.register_vocabulary(corpus_of(DOCUMENTS), tables)
    duplicate = (1, None, "fish fish new", timestamp_at(10), timestamp_at(11))
    batches = [
        [duplicate, duplicate],
        [
            duplicate,
            (2, 5, "fish", timestamp_at(20), timestamp_at(3620)),
            (3, 5, "red", timestamp_at(20), timestamp_at(3621)),
        ],
        [
            (
                4,
                5,
                "fish",
                timestamp_at(3 * SECONDS_PER_DAY),
                timestamp_at(3 * SECONDS_PER_DAY),
            )
        ],
    ]
    deliver(
        feeds.REQUEST_SCHEMA,
        batches,
        lambda log: demand.count_searched_terms(log, tables),
    )
    expected = [
        (timestamp_at(0), "fish", 2, True),
        (timestamp_at(0), "new", 1, False),
        (timestamp_at(3 * SECONDS_PER_DAY), "fish", 1, True),
    ]
    assert_same_rows(table_to_rows(demand.read_hourly_counts(tables)), expected)
    assert table_to_rows(tables.read("late_requests").select("request_id")) == [(3,)]


def test_out_of_order_requests_are_counted_exactly_once(corpus_of, deliver, tables):
    demand.register_vocabulary(corpus_of(DOCUMENTS), tables)
    days_by_batch = [[0, 9000], [3], [], [1], [7, 0]]
    batches = [
        [
            (
                n,
                5,
                "fish",
                timestamp_at(n * SECONDS_PER_DAY),
                timestamp_at(n * SECONDS_PER_DAY),
            )
            for n in days
        ]
        for days in days_by_batch
    ]
    deliver(
        feeds.REQUEST_SCHEMA,
        batches,
        lambda log: demand.count_searched_terms(log, tables),
    )
    expected = [
        (timestamp_at(day * SECONDS_PER_DAY), "fish", 1, True)
        for day in (0, 1, 3, 7, 9000)
    ]
    assert_same_rows(table_to_rows(demand.read_hourly_counts(tables)), expected)
