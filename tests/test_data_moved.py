"""Test that indexing jobs avoid unnecessary shuffles while still producing exact results."""

import math

import pytest

from termloom.jobs import indexing as jobs
from termloom.jobs import updating
from termloom.operators import (
    indexing,
    posting_lists,
    suggestions,
    versions,
    word_graph,
)
from termloom.plans import joins, partitioning
from termloom.plans.joins import BROADCAST_SETTING
from termloom.session import temporary_settings
from termloom.sources.corpus import Corpus
from termloom.streaming.feeds import CHANGE_SCHEMA, FILE_SCHEMA
from tests import brute_force
from tests.odd_tables import make_change
from tests.support import (
    assert_same_rows,
    physical_plan,
    table_to_rows,
    read_output_lines,
)

DOCUMENTS = [
    ("a", "red fish, red"),
    ("a", "red sea"),
    ("b", "fish é fish"),
    ("c", None),
    ("d", ""),
]
COUNTS = [(*pair, count) for pair, count in brute_force.counts(DOCUMENTS).items()]
FILES = [
    (file_id, "s", "f", name, None, text)
    for file_id, (name, text) in enumerate(DOCUMENTS)
]


@pytest.fixture
def shuffled_documents(monkeypatch):
    """Record the IDs of documents whose term counts are aggregated with a shuffle."""
    count_terms, doc_ids = indexing.count_terms, set()

    def spy_count_terms(tokens):
        doc_ids.update(doc_id for (doc_id,) in table_to_rows(tokens.select("doc_id")))
        return count_terms(tokens)

    monkeypatch.setattr(indexing, "count_terms", spy_count_terms)
    return doc_ids


def test_only_multi_row_documents_are_shuffled(corpus_of, shuffled_documents):
    postings = indexing.index_corpus(corpus_of(DOCUMENTS)).postings
    actual = table_to_rows(postings.select("term", "doc_id", "tfidf"))
    assert_same_rows(actual, brute_force.weights(DOCUMENTS))
    assert shuffled_documents == {"a"}


def test_rows_with_null_doc_id_are_aggregated(corpus_of):
    counts = indexing.count_corpus_terms(
        corpus_of([(None, "x x"), (None, "x"), ("a", "x")])
    )
    assert_same_rows(table_to_rows(counts), [("x", None, 3), ("x", "a", 1)])


def test_batch_looks_up_only_changed_documents(spark, tmp_path, monkeypatch):
    prefilter = updating.prefilter
    prefiltered_ids = []

    def spy_prefilter(*args):
        df = prefilter(*args)
        prefiltered_ids.append(set(table_to_rows(df.select("doc_id"))))
        return df

    text = " ".join(f"w{i}" for i in range(50))
    index = updating.IncrementalIndex(spark, tmp_path)
    files = [
        (file_id, "s", "f", name, None, text) for file_id, name in enumerate("abc")
    ]
    index.create(spark.createDataFrame(files, FILE_SCHEMA))
    index.keep_statistics()
    monkeypatch.setattr(updating, "prefilter", spy_prefilter)
    with temporary_settings(spark, {BROADCAST_SETTING: 500}):
        index.apply(
            spark.createDataFrame(
                [make_change(1, 1, "put", "b", "w0", 30)], CHANGE_SCHEMA
            )
        )
    assert prefiltered_ids == [{("b",)}]
    actual = dict(table_to_rows(index.vocabulary().select("term", "df")))
    assert actual == dict.fromkeys(text.split(), 2) | {"w0": 3}


def test_vocabulary_drift_counts_terms_without_shuffle(spark, shuffled_documents):
    changes = [
        make_change(1, 0, "put", "b", "fish new", 30),
        make_change(2, 9, "put", "e", "sea", 40),
    ]
    files = spark.createDataFrame(FILES, FILE_SCHEMA)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(versions, "count_terms", indexing.count_terms)
        drift = versions.vocabulary_drift(
            files, spark.createDataFrame(changes * 2, CHANGE_SCHEMA)
        )
    assert sorted(table_to_rows(drift)) == [
        (",", 1, 0),
        ("fish", 2, 1),
        ("new", 0, 1),
        ("sea", 1, 2),
    ]
    assert not shuffled_documents


def test_short_and_long_posting_lists_are_complete(corpus_of, monkeypatch):
    monkeypatch.setattr(posting_lists, "_MAX_SHORT_LIST", 1)
    index = posting_lists.build_inverted_index(
        indexing.count_corpus_terms(corpus_of(DOCUMENTS[1:]))
    )
    actual = sorted(table_to_rows(index.select("term", "df", "postings.doc_id")))
    assert actual == [
        ("fish", 1, ["b"]),
        ("red", 1, ["a"]),
        ("sea", 1, ["a"]),
        ("é", 1, ["b"]),
    ]
    index = posting_lists.build_inverted_index(
        indexing.count_corpus_terms(corpus_of(DOCUMENTS))
    )
    actual = table_to_rows(index.where("df > 1").select("term", "postings.doc_id"))
    assert actual == [("fish", ["a", "b"])]


def test_centrality_is_unchanged_when_only_top_words_are_broadcast(
    spark, corpus_of, shuffled_joins
):
    corpus = corpus_of([(str(n), f"hub w{n} w{n // 2} other") for n in range(20)])
    expected = table_to_rows(word_graph.word_centrality(corpus, iterations=2))
    with temporary_settings(spark, {BROADCAST_SETTING: 300}):
        assert_same_rows(
            table_to_rows(word_graph.word_centrality(corpus, iterations=2)), expected
        )
    assert not any("other" in columns for columns in shuffled_joins)


def test_short_and_long_posting_lists_are_split_into_blocks(
    corpus_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(posting_lists, "_MAX_SHORT_LIST", 3)
    corpus = corpus_of([("d", "x"), ("c", "x y"), ("a", "x y y"), ("b", "x y")])
    blocks = jobs.write_posting_blocks(corpus, tmp_path / "out", 2).drop("max_tfidf")
    long_list_blocks = [("x", 0, ["a", "b"], [1, 1]), ("x", 1, ["c", "d"], [1, 1])]
    assert sorted(table_to_rows(blocks)) == [
        *long_list_blocks,
        ("y", 0, ["a", "b"], [2, 1]),
        ("y", 1, ["c"], [1]),
    ]


def test_large_exports_use_more_sort_partitions(corpus_of, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "_CLUSTER_BYTES", 500)
    doc_ids = [f"d{i:03d}" for i in range(200)]
    jobs.export_tfidf(
        corpus_of([(doc_id, "x") for doc_id in doc_ids]), tmp_path / "out"
    )
    keys = [line.partition("\t")[0] for line in read_output_lines(tmp_path / "out")]
    assert keys == [f"x#####{doc_id}" for doc_id in doc_ids]
    assert len(list(tmp_path.glob("out/part-*"))) > 4


def test_large_indexes_use_more_sort_partitions(corpus_of, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "_CLUSTER_BYTES", 500)
    documents = [(f"d{i}", "x") for i in range(200)]
    index = jobs.write_index(corpus_of(documents), tmp_path / "out")
    assert_same_rows(table_to_rows(index), brute_force.weights(documents))
    assert len(index.inputFiles()) > 4


def test_incremental_index_create_shuffles_only_multi_row_documents(
    spark, tmp_path, shuffled_documents
):
    index = updating.IncrementalIndex(spark, tmp_path)
    index.create(spark.createDataFrame(FILES, FILE_SCHEMA))
    assert_same_rows(table_to_rows(index.tables.read("counts")), COUNTS)
    assert shuffled_documents == {"a"}


def test_term_frequency_export_shuffles_only_multi_row_documents(
    corpus_of, tmp_path, shuffled_documents
):
    actual = table_to_rows(
        jobs.export_term_frequencies(corpus_of(DOCUMENTS), tmp_path / "out")
    )
    assert_same_rows(
        actual, [(*pair, 1 + math.log10(count)) for *pair, count in COUNTS]
    )
    assert shuffled_documents == {"a"}


def test_suggestions_materialize_only_queried_patterns(spark, corpus_of, monkeypatch):
    measure, tables = suggestions.measure, []

    def spy_measure(df):
        tables.append(measure(df))
        return tables[-1]

    monkeypatch.setattr(suggestions, "measure", spy_measure)
    search_log = spark.createDataFrame([(1, "fosh")], ["request_id", "query_text"])
    with temporary_settings(spark, {BROADCAST_SETTING: 300}):
        actual = table_to_rows(
            suggestions.spelling_suggestions(corpus_of(DOCUMENTS), search_log)
        )
    assert actual == [("fosh", 1, "fish", 2)]
    assert [table.n_rows for table in tables if "suggestion" in table.rows.columns] == [
        1
    ]


def test_term_count_export_shuffles_only_multi_row_documents(
    corpus_of, tmp_path, shuffled_documents
):
    assert_same_rows(
        table_to_rows(jobs.export_term_counts(corpus_of(DOCUMENTS), tmp_path / "out")),
        COUNTS,
    )
    assert shuffled_documents == {"a"}


def test_normalize_vectors_avoids_sort_merge_join(spark, nothing_fits):
    rows = [("a", "x", 3.0), ("a", "y", 4.0)]
    postings = spark.createDataFrame(rows, ["doc_id", "term", "tfidf"])
    vectors = indexing.normalize_vectors(postings).select("term", "value")
    assert "SortMergeJoin" not in physical_plan(vectors)
    assert_same_rows(table_to_rows(vectors), [("x", 0.6), ("y", 0.8)])


@pytest.mark.parametrize(("n_splits", "n_deals"), [(4, 1), (1, 2)])
def test_texts_are_repartitioned_only_to_increase_parallelism(spark, n_splits, n_deals):
    df = spark.range(0, 40, 1, n_splits).selectExpr(
        "id % 39 AS doc_id", "'x x' AS text"
    )
    counts = indexing.count_corpus_terms(Corpus.from_table(df))
    assert physical_plan(counts).count("RoundRobinPartitioning") == n_deals
    assert_same_rows(
        table_to_rows(counts),
        [("x", doc_id, 2 if doc_id else 4) for doc_id in range(39)],
    )


def test_rare_term_postings_avoid_sort_merge_join(corpus_of, nothing_fits, monkeypatch):
    index = indexing.index_corpus(corpus_of(DOCUMENTS))
    stage = joins.stage
    plans = []

    def spy_stage(df, **options):
        plans.append(physical_plan(df))
        return stage(df, **options)

    monkeypatch.setattr(joins, "stage", spy_stage)
    actual = table_to_rows(index.postings.select("term", "doc_id", "tfidf"))
    assert_same_rows(actual, brute_force.weights(DOCUMENTS))
    assert plans and not any("SortMergeJoin" in plan for plan in plans)


@pytest.mark.parametrize(
    ("key", "is_shuffled"), [("39 - id", False), ("id * 7 % 40", True)]
)
def test_range_partitioning_skips_shuffle_for_disjoint_ranges(spark, key, is_shuffled):
    partitioned_df = partitioning.ensure_range_partitioned(
        spark.range(40).selectExpr(f"{key} AS key"), "key"
    )
    assert ("Exchange" in physical_plan(partitioned_df)) == is_shuffled
    partitions = sorted(partitioned_df.rdd.map(tuple).glom().collect())
    assert sum(partitions, []) == [(i,) for i in range(40)]


def test_batch_replaces_versions_without_shuffling_terms(spark, tmp_path, monkeypatch):
    index = updating.IncrementalIndex(spark, tmp_path)
    stage = joins.stage
    plans = []
    index.create(spark.createDataFrame(FILES, FILE_SCHEMA))

    def spy_stage(df, **options):
        if "terms" in df.columns:
            plans.append(physical_plan(df))
        return stage(df, **options)

    monkeypatch.setattr(joins, "stage", spy_stage)
    monkeypatch.setattr(updating, "stage", spy_stage)
    index.apply(
        spark.createDataFrame([make_change(1, 2, "put", "b", "new", 30)], CHANGE_SCHEMA)
    )
    assert plans and not any("hashpartitioning" in plan for plan in plans)
    expected = [("new", "b", 1), *(row for row in COUNTS if row[1] != "b")]
    assert_same_rows(table_to_rows(index.read().counts), expected)


def test_long_documents_are_normalized_without_shuffle_join(spark, shuffled_joins):
    rows = [("long", f"w{n}", 2.0) for n in range(16)] + [
        (f"d{n}", "x", 3.0) for n in range(9)
    ]
    postings = spark.createDataFrame(rows, ["doc_id", "term", "tfidf"])
    with temporary_settings(spark, {BROADCAST_SETTING: 100}):
        actual = table_to_rows(indexing.normalize_vectors(postings))
    assert_same_rows(
        actual, [(*row, 0.25 if row[0] == "long" else 1.0) for row in rows]
    )
    assert not shuffled_joins


def test_document_vectors_are_zstd_compressed(corpus_of, tmp_path):
    matrix = jobs.write_document_vectors(corpus_of(DOCUMENTS), tmp_path / "out")
    assert matrix.count() == len(COUNTS)
    assert all(file.endswith(".zstd.parquet") for file in matrix.inputFiles())
