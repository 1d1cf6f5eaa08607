"""Spherical k-means: cluster documents by the cosine similarity of their term vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.weights import quantize_score
from termloom.learning.latent import place_documents
from termloom.learning.vectors import WordMatrix, dense, weighted_sum
from termloom.operators.indexing import term_frequency
from termloom.plans.joins import Measured, join, measure
from termloom.plans.ordering import top_k
from termloom.plans.scratch import cleans_up_scratch, stage
from termloom.sources.corpus import Corpus
from termloom.sources.sinks import OutputFolder

_LATENT_ITERATIONS = 10


@cleans_up_scratch
def cluster_documents(
    corpus: Corpus,
    output: str,
    n_clusters: int = 12,
    max_misplaced: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Assign each non-empty document a ``cluster_id`` and its ``similarity`` to the centroid.

    On sparse vectors k-means stays close to its initialization, so it first runs on a few latent
    dimensions. It then iterates on the full matrix until the fraction of documents closer to
    another cluster is at most ``max_misplaced``. Each iteration increases the total similarity,
    which guarantees termination. Writes the ``centres`` and ``documents`` tables.
    """
    folder = OutputFolder(corpus.texts.sparkSession, output)
    with WordMatrix.of(corpus) as matrix:
        # Use one extra dimension, since the first only captures terms common to all documents.
        assignments = compute_latent_clusters(matrix, n_clusters, n_clusters + 1, seed)
        while assignments is not None:
            members = measure(assignments)
            centroids = _compute_centroids(matrix, members, n_clusters)
            cosines = matrix.tiles.sum_by("doc_id", n_clusters, centroids)
            scored_docs = cosines.selectExpr("doc_id", "vector AS cosines").join(
                members.rows, "doc_id"
            )
            scored_docs = stage(
                scored_docs.withColumn("similarity", F.get("cosines", "cluster_id"))
            )
            assignments = _reassign_clusters(scored_docs, n_clusters, max_misplaced)
    centroids = centroids.selectExpr("term", "vector AS centres", "df", "scale AS idf")
    folder.write_table(centroids, "centres")
    return folder.write_table(
        scored_docs.select("doc_id", "cluster_id", "similarity"), "documents"
    )


def assign_clusters(counts: DataFrame, model_path: str) -> DataFrame:
    """Assign each new document with an in-vocabulary term to the nearest saved centroid."""
    centroids = counts.sparkSession.read.parquet(f"{model_path}/centres")
    n_clusters = centroids.agg(F.max(F.array_size("centres"))).first()[0] or 0
    idf_weighted = F.transform("centres", lambda value: value * F.col("idf")).alias(
        "centres"
    )
    entries = term_frequency(counts).withColumnRenamed("tf", "value")
    similarities = _compute_cosine_similarities(
        entries, measure(centroids.select("term", idf_weighted)), n_clusters
    )
    return similarities.select("doc_id", _nearest_cluster_id().alias("cluster_id"))


def compute_latent_clusters(
    matrix: WordMatrix, n_clusters: int, n_dimensions: int, seed: int
) -> DataFrame:
    """Compute an approximate ``cluster_id`` per document, used to initialize exact methods."""
    if not matrix.vocabulary.n_rows:
        return matrix.counts.select("doc_id", F.lit(0).alias("cluster_id"))
    # K-means samples its initial centroids by row position, so sort to be independent of tiling.
    documents = stage(
        place_documents(matrix, n_dimensions, seed).rows.orderBy("doc_id")
    )
    vectors = documents.select("doc_id", array_to_vector("coordinates").alias("vector"))
    features = Normalizer(inputCol="vector", outputCol="features").transform(vectors)
    model = KMeans(k=n_clusters, maxIter=_LATENT_ITERATIONS, seed=seed).fit(features)
    return model.transform(features).select(
        "doc_id", F.col("prediction").alias("cluster_id")
    )


def _compute_centroids(
    matrix: WordMatrix, members: Measured, n_clusters: int
) -> DataFrame:
    """Return, per ``term``, a ``vector`` of its weight in each L2-normalized cluster centroid."""
    cluster_ids = range(n_clusters)
    one_hot = dense(
        [F.col("cluster_id") == cluster_id for cluster_id in cluster_ids]
    ).alias("vector")
    sums = stage(
        matrix.tiles.sum_by("term", n_clusters, members.rows.select("doc_id", one_hot))
    )
    values = [F.col("vector")[cluster_id] for cluster_id in cluster_ids]
    norms = sums.agg(*(F.sqrt(F.sum(value * value)) for value in values)).first()
    normalized = [value / (norm or 1) for value, norm in zip(values, norms)]
    return sums.withColumn("vector", dense(normalized))


def _compute_cosine_similarities(
    entries: DataFrame, centroids: Measured, n_clusters: int
) -> DataFrame:
    cosines = weighted_sum("centres", "value", n_clusters).alias("cosines")
    return join(entries, centroids, "term").groupBy("doc_id").agg(cosines)


def _nearest_cluster_id() -> Column:
    return (F.array_position("cosines", F.array_max("cosines")) - 1).cast("int")


def _reassign_clusters(
    scored_docs: DataFrame, n_clusters: int, max_misplaced: float
) -> DataFrame | None:
    """Return improved cluster assignments, or None if the current ones have converged."""
    misplaced_count = F.count_if(F.array_max("cosines") > F.col("similarity") + 1e-12)
    cluster_stats = (
        scored_docs.groupBy("cluster_id").agg(F.count("*"), misplaced_count).collect()
    )
    empty_cluster_ids = sorted(
        set(range(n_clusters)) - {cluster_id for cluster_id, _, _ in cluster_stats}
    )
    if (
        empty_cluster_ids
        and (reassigned := _fill_empty_clusters(scored_docs, empty_cluster_ids))
        is not None
    ):
        return reassigned
    if (
        sum(
            n_misplaced - max_misplaced * size for _, size, n_misplaced in cluster_stats
        )
        > 0
    ):
        return scored_docs.select("doc_id", _nearest_cluster_id().alias("cluster_id"))
    return None


def _fill_empty_clusters(
    scored_docs: DataFrame, empty_cluster_ids: list[int]
) -> DataFrame | None:
    """Move the documents least similar to their centroids into the empty clusters.

    Returns None if every document already matches its centroid exactly.
    """
    candidates = scored_docs.where(quantize_score(1 - F.col("similarity")) > 0)
    least_similar = top_k(candidates, len(empty_cluster_ids), ["similarity", "doc_id"])
    new_cluster_id = F.element_at(
        F.lit(empty_cluster_ids), F.col("rank").cast("int")
    ).alias("new_home")
    reassignments = measure(least_similar.select("doc_id", new_cluster_id))
    if not reassignments.n_rows:
        return None
    joined = join(scored_docs, reassignments, "doc_id", "left")
    return joined.select(
        "doc_id", F.coalesce("new_home", "cluster_id").alias("cluster_id")
    )
