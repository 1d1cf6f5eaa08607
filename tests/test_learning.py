"""Test model invariants on edge-case rows and model quality on the sample tables."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from termloom.learning import (
    classification,
    clustering,
    ranker,
    topics,
)
from termloom.operators.indexing import count_terms, tokenize
from tests import brute_force
from tests.support import assert_same_rows, data_folder, table_to_rows, run_sql

TWO_TOPIC_DOCUMENTS = [
    *(
        (f"sea{n}", text)
        for n, text in enumerate(["fish boat", "boat wave", "fish wave net"])
    ),
    *(
        (f"land{n}", text)
        for n, text in enumerate(["cow barn", "barn field", "cow field hay"])
    ),
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def is_sample(request):
    return request.param == "sample"


@pytest.fixture(scope="module")
def folder(is_sample, odd_folder):
    return data_folder("sf0.01") if is_sample else odd_folder


@pytest.fixture(scope="module")
def documents(folder):
    return table_to_rows(run_sql("SELECT file_name, text FROM corpus_files", folder))


@pytest.fixture(scope="module")
def word_matrix(documents):
    return brute_force.word_matrix(documents)


@pytest.fixture(scope="module")
def subjects(folder):
    return dict(
        table_to_rows(run_sql("SELECT file_name, subject FROM file_subjects", folder))
    )


def purity(assignments, labels):
    """Return the fraction of labelled documents that have their cluster's majority label."""
    label_counts = defaultdict(Counter)
    for doc_id, cluster in assignments.items():
        if labels.get(doc_id):
            label_counts[cluster][labels[doc_id]] += 1
    n_majority = sum(max(counts.values()) for counts in label_counts.values())
    return n_majority / sum(counts.total() for counts in label_counts.values())


def test_saved_centroids_assign_new_documents(corpus_of, tmp_path):
    model_path = tmp_path / "model"
    clusters = clustering.cluster_documents(
        corpus_of(TWO_TOPIC_DOCUMENTS), model_path, n_clusters=2
    )
    cluster_by_doc = {doc_id: cluster for doc_id, cluster, _ in table_to_rows(clusters)}
    counts = count_terms(tokenize(corpus_of([("x", "net unknown"), ("y", "hay")])))
    assignments = dict(table_to_rows(clustering.assign_clusters(counts, model_path)))
    assert assignments == {"x": cluster_by_doc["sea2"], "y": cluster_by_doc["land2"]}


def test_no_empty_clusters_with_many_duplicate_documents(corpus_of, tmp_path):
    texts = ["all the same"] * 2000 + [
        f"all the same {'again ' * n}" for n in range(1, 20)
    ]
    corpus = corpus_of([(str(i), text) for i, text in enumerate(texts)])
    clusters = clustering.cluster_documents(corpus, tmp_path / "model", n_clusters=12)
    assert {row[1] for row in table_to_rows(clusters)} == set(range(12))


def test_identical_texts_get_the_same_prediction(spark, corpus_of, tmp_path):
    texts = ["fish cow", "unknown", "", "wave hay hay"]
    documents = TWO_TOPIC_DOCUMENTS + [
        (f"{n} copy {copy}", texts[n]) for n in range(4) for copy in range(5)
    ]
    labels = [(doc_id, doc_id[:-1], False) for doc_id, _ in TWO_TOPIC_DOCUMENTS]
    labels_df = spark.createDataFrame(
        labels, "doc_id string, subject string, holdout boolean"
    )
    corpus = corpus_of(documents)
    actual = table_to_rows(
        classification.classify_documents(corpus, labels_df, tmp_path / "out")
    )
    assert (
        len(actual) == 20
        and len({(doc_id[0], predicted) for doc_id, predicted, _ in actual}) == 4
    )


@pytest.mark.parametrize("trained", [True, False])
def test_training_ignores_holdout_and_orphaned_labels(
    spark, corpus_of, tmp_path, trained
):
    labels = [("sea0", "sea", not trained), ("land0", "land", not trained)]
    labels += [("sea1", "land", True), ("land1", "land", True), ("gone", "air", False)]
    labels_df = spark.createDataFrame(
        labels, "doc_id string, subject string, holdout boolean"
    )
    result = classification.classify_documents(
        corpus_of(TWO_TOPIC_DOCUMENTS), labels_df, tmp_path / "out"
    )
    for doc_id, predicted, _ in table_to_rows(result):
        assert predicted == (doc_id[:-1] if trained else None)
    report = table_to_rows(pq.read_table(tmp_path / "out" / "report"))
    assert report == [(2, 0.5) if trained else (4, None)]


def test_ranker_falls_back_to_baseline_without_training_grades(
    spark, corpus_of, queries_of, tmp_path
):
    queries = queries_of(["fish"]).selectExpr("*", "true AS holdout")
    judgments = [(0, "sea0", 0), (0, "land0", 3)]
    grades = spark.createDataFrame(judgments, "query_id long, doc_id string, grade int")
    result = ranker.learn_to_rank(
        corpus_of(TWO_TOPIC_DOCUMENTS), queries, grades, tmp_path / "out"
    )
    predicted = dict(table_to_rows(result.select("doc_id", "predicted")))
    assert predicted == pytest.approx({"sea0": np.log10(1 + 6 / 2), "land0": 0})
    report = sorted(table_to_rows(pq.read_table(tmp_path / "out" / "report")))
    assert report == [("predicted", 1, 0), ("score", 1, 0)]


def test_ranker_beats_baseline_without_holdout_leakage(
    spark, corpus_of, queries_of, tmp_path
):
    # Assessors prefer a short text with both query terms to one keyword-stuffed with the first.
    templates = {
        "stuffed": "a{0} " * 200 + "pad " * 50,
        "apt": "a{0} b{0}",
        "other": "b{0} pad pad",
    }
    documents = [
        (f"{kind}{n}", text.format(n))
        for n in range(6)
        for kind, text in templates.items()
    ]
    queries = queries_of(f"a{n} b{n}" for n in range(6)).selectExpr(
        "*", "query_id > 3 AS holdout"
    )

    def fit_predict(output_dir, holdout_grades):
        query_grades = (
            (n, zip(templates, holdout_grades if n > 3 else (0, 3, 1)))
            for n in range(6)
        )
        judgments = [
            (n, f"{kind}{n}", grade)
            for n, pairs in query_grades
            for kind, grade in pairs
        ]
        grades = spark.createDataFrame(
            judgments, "query_id long, doc_id string, grade int"
        )
        result = ranker.learn_to_rank(
            corpus_of(documents), queries, grades, tmp_path / output_dir
        )
        return table_to_rows(result.select("doc_id", "predicted"))

    assert_same_rows(fit_predict("true", (0, 3, 1)), fit_predict("reversed", (3, 0, 2)))
    accuracy = {
        row[0]: row[2]
        for row in table_to_rows(pq.read_table(tmp_path / "true" / "report"))
    }
    assert accuracy["predicted"] == 1 and accuracy["score"] < 0.5


def test_topic_model_uses_both_common_and_rare_words(corpus_of, tmp_path):
    topic_texts = {"sea": "fish boat wave net", "land": "cow barn field hay"}
    documents = [
        (f"{name}{n}", text) for name, text in topic_texts.items() for n in range(20)
    ]
    documents += [("sea0", "krill"), ("rare", "krill once"), ("empty", None)]
    mixtures = topics.fit_topic_model(
        corpus_of(documents), tmp_path / "model", n_topics=2
    )
    dominant_topics = mixtures.where("weight > 0.9")
    topic_by_doc = {
        doc_id: topic for doc_id, topic, *_ in table_to_rows(dominant_topics)
    }
    assert topic_by_doc.keys() == dict(documents).keys() - {"empty"}
    assert all(
        (topic == topic_by_doc["land0"]) == name.startswith("land")
        for name, topic in topic_by_doc.items()
    )
    assert pq.read_table(tmp_path / "model" / "words").num_rows == 10
