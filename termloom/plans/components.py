"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import Measured, join, measure
from termloom.plans.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in undirected ``source``/``target`` edges.

    Nodes are integers, and a component's ID is an arbitrary one of its nodes. Each iteration
    randomises the node order and merges each node into its lowest-ordered neighbour. This removes
    a constant fraction of the nodes for any graph topology, so the number of iterations is
    logarithmic in the size of a component rather than proportional to its diameter.
    """
    remaining = measure(_simplify_edges(edges))
    labels = None
    for seed in count():
        merges = _min_hash_neighbours(remaining.rows, seed)
        labels = (
            merges.rows
            if labels is None
            else _relabel_nodes(labels, "component", merges)
        )
        if not merges.small:
            labels = stage(labels)
        merged = _relabel_nodes(
            _relabel_nodes(remaining.rows, "source", merges), "target", merges
        )
        remaining = measure(_simplify_edges(merged))
        if not remaining.n_rows:
            return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = "source", "target"
    normalised = edges.select(F.least(*endpoints), F.greatest(*endpoints)).toDF(
        *endpoints
    )
    return normalised.where(F.col("source") != F.col("target")).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> Measured:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    source_is_min = F.xxhash64(F.lit(seed), "source") < F.xxhash64(
        F.lit(seed), "target"
    )
    min_endpoint = (
        F.when(source_is_min, F.col("source")).otherwise(F.col("target")).alias("first")
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"), min_endpoint
    )
    representative = F.min_by("first", F.xxhash64(F.lit(seed), "first"))
    return measure(candidates.groupBy("node").agg(representative.alias("component")))


def _relabel_nodes(rows: DataFrame, column: str, merges: Measured) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    mapping = merges.select(
        F.col("node").alias(column), F.col("component").alias("merged")
    )
    mapped = join(rows, mapping, column, "left").withColumn(
        column, F.coalesce("merged", column)
    )
    return mapped.select(rows.columns)
