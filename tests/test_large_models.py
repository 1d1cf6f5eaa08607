"""Test that models too large to broadcast stay correct without shuffling document-term entries."""

import numpy as np
import pytest

from termloom.learning import classification, clustering
from tests import brute_force
from tests.support import table_to_rows
from tests.test_learning import TWO_TOPIC_DOCUMENTS


@pytest.fixture(autouse=True)
def no_entries_are_salted(nothing_fits, shuffled_joins):
    yield
    assert not any({"doc_id", "term"} <= columns for columns in shuffled_joins)


def test_cluster_similarity_matches_centroid_cosine(corpus_of, tmp_path):
    actual = sorted(
        table_to_rows(
            clustering.cluster_documents(
                corpus_of(TWO_TOPIC_DOCUMENTS), tmp_path / "m", 2
            )
        )
    )
    _, _, matrix = brute_force.word_matrix(TWO_TOPIC_DOCUMENTS)
    cluster_ids = [row[1] for row in actual]
    centroids = (np.eye(2)[cluster_ids].T @ matrix)[cluster_ids]
    cosines = (matrix * centroids).sum(axis=1) / np.linalg.norm(centroids, axis=1)
    assert np.allclose([row[2] for row in actual], cosines)


def test_predict_subjects(spark, tmp_path):
    weights = [("fish", "sea", 2.0), ("fish", "land", 1.0), ("hay", "land", 3.0)]
    spark.createDataFrame(weights, ["term", "subject", "weight"]).write.save(
        f"{tmp_path}/weights"
    )
    class_counts = spark.createDataFrame(
        [("sea", 2), ("land", 1)], ["subject", "n_examples"]
    )
    class_counts.write.save(f"{tmp_path}/subjects")
    rows = [("fish", "a", 1), ("fish", "b", 1), ("hay", "b", 1)]
    counts = spark.createDataFrame(rows, ["term", "doc_id", "cnt"])
    predictions = classification.predict_subjects(
        counts, counts.select("doc_id").distinct(), tmp_path
    )
    assert sorted(table_to_rows(predictions)) == [("a", "sea"), ("b", "land")]


def test_centroids_are_written_without_extra_shuffle(
    spark, corpus_of, tmp_path, shuffled_joins
):
    clustering.cluster_documents(corpus_of(TWO_TOPIC_DOCUMENTS), tmp_path / "model", 2)
    centroids = spark.read.parquet(f"{tmp_path}/model/centres")
    assert centroids.columns == ["term", "centres", "df", "idf"]
    actual = table_to_rows(centroids.where("term = 'fish'").select("df", "idf"))
    assert actual == [(2, pytest.approx(np.log10(1 + 6 / 2)))]
    assert not any("centres" in columns for columns in shuffled_joins)
