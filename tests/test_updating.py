import pyarrow.parquet as pq
import pytest

from termloom.filesystem import SharedPath
from termloom.jobs.serving import refresh_popular_results
from termloom.jobs.updating import IncrementalIndex, StoredCorpus, split_by_arrival
from termloom.sources import table_set
from termloom.sources.table_set import TableSet, merge_by_sum
from termloom.streaming.feeds import CHANGE_SCHEMA, FILE_SCHEMA
from tests import brute_force
from tests.odd_tables import make_change
from tests.support import assert_same_rows, table_to_rows

DOCUMENTS_BEFORE = [
    ("a", "red fish"),
    ("a", "red sea"),
    ("b", "blue fish"),
    ("c", None),
]
NEWER_CHANGES = [
    make_change(3, 0, "put", "b", "fish", 30),
    make_change(4, 2, "delete", "b", None, 40),
]
OLDER_CHANGES = [
    make_change(5, 2, "put", "b", "revived", 20, 50),
    make_change(6, 9, "put", "d", "sea sea", 10, 60),
]
DOCUMENTS_AFTER = [("b", "fish"), ("a", "red sea"), ("c", None), ("d", "sea sea")]


@pytest.fixture
def files(spark):
    rows = [
        (file_id, "s", "f", name, None, text)
        for file_id, (name, text) in enumerate(DOCUMENTS_BEFORE)
    ]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_interrupted_update_preserves_previous_version(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    with tables.create() as update:
        update.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), tables.update() as update:
        update.replace("numbers", spark.range(5))
        update.notes["done"] = True
        raise InterruptedError
    assert (tables.read("numbers").count(), tables.latest().notes) == (2, {})
    with pytest.raises(FileExistsError), tables.create():
        pass


def test_second_concurrent_commit_fails(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    with pytest.raises(FileExistsError), tables.update() as slow_update:
        with tables.update() as fast_update:
            fast_update.notes["writer"] = "fast"
        slow_update.notes["writer"] = "slow"
    assert tables.latest().notes == {"writer": "fast"}


def test_appended_segments_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_set, "SEGMENTS_PER_FOLD", 2)
    tables = TableSet(spark, tmp_path)
    df = spark.sql("SELECT 'a' AS key, 1L AS amount")
    for version in range(5):
        assert tables.latest().version == version
        with tables.update() as update:
            update.append("sums", df, merge_by_sum("amount"))
    assert len(tables.latest().folders()) == 2
    assert sorted(table_to_rows(tables.read("sums"))) == [("a", 1), ("a", 4)]


def test_corpus_merge_handles_late_and_duplicate_batches(spark, files, tmp_path):
    corpus = StoredCorpus(spark, tmp_path)
    corpus.create(files)
    corpus.merge(spark.createDataFrame(NEWER_CHANGES, CHANGE_SCHEMA))
    corpus.compact()
    corpus.merge(spark.createDataFrame(OLDER_CHANGES, CHANGE_SCHEMA))
    version = corpus.tables.latest().version
    corpus.merge(spark.createDataFrame(NEWER_CHANGES + OLDER_CHANGES, CHANGE_SCHEMA))
    assert corpus.tables.latest().version == version
    assert_same_rows(
        table_to_rows(corpus.read().select("file_name", "text")), DOCUMENTS_AFTER
    )


@pytest.mark.parametrize("with_statistics", [False, True])
def test_incremental_index_matches_full_rebuild(
    spark, files, tmp_path, with_statistics
):
    def assert_index_matches(documents):
        actual = index.read().postings.select("term", "doc_id", "tfidf")
        assert_same_rows(table_to_rows(actual), brute_force.weights(documents))
        ranking = brute_force.ranking(brute_force.postings(documents), "sea fish")
        assert_same_rows(
            table_to_rows(index.search("sea fish")), [hit[:2] for hit in ranking]
        )
        doc_freq = {
            term: len(postings)
            for term, postings in brute_force.postings(documents).items()
        }
        assert dict(table_to_rows(index.vocabulary().select("term", "df"))) == doc_freq

    index = IncrementalIndex(spark, tmp_path)
    index.create(files)
    if with_statistics:
        index.keep_statistics()
    with pytest.raises(InterruptedError), index.tables.update() as update:
        index.apply_within(update, spark.createDataFrame(NEWER_CHANGES, CHANGE_SCHEMA))
        raise InterruptedError
    assert_index_matches(DOCUMENTS_BEFORE)

    for batch in (NEWER_CHANGES, OLDER_CHANGES, NEWER_CHANGES):
        index.apply(spark.createDataFrame(batch, CHANGE_SCHEMA))
    assert index.tables.latest().version == 3 + with_statistics
    assert_index_matches(DOCUMENTS_AFTER)

    index.compact()
    assert index.tables.read("counts").count() == len(
        brute_force.counts(DOCUMENTS_AFTER)
    )
    assert_index_matches(DOCUMENTS_AFTER)


def test_read_reaggregates_only_changed_documents(spark, files, tmp_path, request):
    def get_reaggregated_doc_ids(counts):
        scratch_files = [
            file for file in counts.inputFiles() if str(tmp_path) not in file
        ]
        staged_df = spark.read.schema(counts.schema).parquet(*scratch_files)
        return {doc_id for _, doc_id, _ in table_to_rows(staged_df)}

    index = IncrementalIndex(spark, tmp_path)
    index.create(files)
    index.apply(
        spark.createDataFrame(
            [make_change(1, 2, "put", "b", "fish fish", 30)], CHANGE_SCHEMA
        )
    )
    expected = [("red", "a", 2), ("fish", "a", 1), ("sea", "a", 1), ("fish", "b", 2)]
    counts = index.read().counts
    assert get_reaggregated_doc_ids(counts) == {"b"}
    assert_same_rows(table_to_rows(counts), expected)

    request.getfixturevalue("nothing_fits")
    counts = index.read().counts
    assert get_reaggregated_doc_ids(counts) == {"a", "b"}
    assert_same_rows(table_to_rows(counts), expected)


@pytest.mark.parametrize(
    "rows", [NEWER_CHANGES + OLDER_CHANGES, NEWER_CHANGES[:1] * 4, []]
)
def test_split_by_arrival_emits_each_change_once_in_order(spark, rows):
    batches = split_by_arrival(spark.createDataFrame(rows, CHANGE_SCHEMA), 3)
    assert [row[0] for batch in batches for row in table_to_rows(batch)] == [
        row[0] for row in rows
    ]


@pytest.mark.usefixtures("many_partitions")
def test_file_and_term_lookups_can_skip_most_row_groups(spark, tmp_path):
    def get_scan_fraction(table, column, value):
        row_group_stats = []
        for uri in index.tables.read(table).inputFiles():
            footer = pq.read_metadata(uri.removeprefix("file://"))
            column_index = footer.schema.names.index(column)
            row_groups = map(footer.row_group, range(footer.num_row_groups))
            row_group_stats += [
                group.column(column_index).statistics for group in row_groups
            ]
        n_scanned = sum(
            stats.num_values
            for stats in row_group_stats
            if stats.min <= value <= stats.max
        )
        return n_scanned / sum(stats.num_values for stats in row_group_stats)

    text_expr = "concat_ws(' ', transform(sequence(1, 9), n -> 'w' || (id * n * 7 + n) % 997)) AS text"
    name_expr = "if(id % 3 = 0, 'index.html', string(id)) AS file_name"
    index = IncrementalIndex(spark, tmp_path)
    index.create(
        spark.range(3000).selectExpr("id * 7 % 3000 AS file_id", name_expr, text_expr)
    )
    index.apply(spark.createDataFrame(NEWER_CHANGES[:1], CHANGE_SCHEMA))
    for _ in range(2):
        assert 0 < get_scan_fraction("files", "file_id", 1000) < 0.35
        assert 0 < get_scan_fraction("counts", "term", "w400") < 0.35
        index.compact()


def test_publish_does_not_overwrite_after_stale_existence_check(
    spark, tmp_path, monkeypatch
):
    manifest = SharedPath(spark, tmp_path / "1.json")
    manifest.publish_json("first")
    monkeypatch.setattr(SharedPath, "exists", lambda path: False)
    with pytest.raises(FileExistsError):
        manifest.publish_json("second")
    assert manifest.read_json() == "first"


def test_refresh_overwrites_previous_popular_results(spark, corpus_of, tmp_path):
    tables = TableSet(spark, tmp_path)
    for query_text, expected in [("red", [("red", "a")]), ("blue", [("blue", "b")])]:
        log = spark.createDataFrame(
            [(1, query_text)], "request_id long, query_text string"
        )
        refresh_popular_results(corpus_of(DOCUMENTS_BEFORE), log, tables)
        assert (
            table_to_rows(tables.read("popular_results").select("query_text", "doc_id"))
            == expected
        )
