"""Word co-occurrence within lines, and word centrality in the co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions import text
from termloom.functions.weights import ranking_order
from termloom.plans.joins import (
    most_frequent_condition,
    join,
    skew_join,
    measure,
    repeated_join,
)
from termloom.plans.ordering import top_k
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus


def word_pairs(corpus: Corpus, reach: int) -> DataFrame:
    """Count co-occurrences (``n_pairs``) of ``word`` and a different ``other`` within ``reach``.

    Pairs are generated within each line's row and counted in one direction only; the result
    contains both directions.
    """
    lines = corpus.texts.select(F.explode(text.lines(F.col("text"))).alias("line"))
    tokens = lines.select(text.words(F.col("line")).alias("words")).select(
        "words", F.posexplode_outer("words").alias("place", "first")
    )
    next_words = F.explode(F.slice("words", F.col("place") + 2, reach)).alias("second")
    pairs = tokens.select("first", next_words).where(F.col("first") != F.col("second"))
    keys = F.least("first", "second").alias("word"), F.greatest(
        "first", "second"
    ).alias("other")
    pair_counts = stage(
        pairs.groupBy(*keys).agg(F.count("*").alias("n_pairs")), compact=True
    )
    return pair_counts.union(pair_counts.select("other", "word", "n_pairs"))


def related_words(
    corpus: Corpus, limit: int = 5, reach: int = 3, min_pairs: int = 5
) -> DataFrame:
    """Return each word's top related words by pointwise mutual information (``pmi``, base 10).

    Pairs seen fewer than ``min_pairs`` times count towards the totals but are not ranked,
    since rare pairs can have a high PMI by chance.
    """
    pairs = word_pairs(corpus, reach)
    totals = measure(_weighted_degrees(pairs))
    other_totals = totals.select(
        F.col("word").alias("other"), F.col("strength").alias("of_other")
    )
    frequent_pairs = pairs.where(F.col("n_pairs") >= min_pairs)
    grand_total = totals.rows.agg(F.sum("strength").cast("double")).scalar()
    pmi = F.log10(
        F.col("n_pairs") * grand_total / (F.col("strength") * 1.0 * F.col("of_other"))
    )
    with_totals = join(join(frequent_pairs, totals, "word"), other_totals, "other")
    scored = with_totals.select("word", "other", "n_pairs", pmi.alias("pmi"))
    return top_k(scored, limit, ranking_order("pmi", "other"), ["word"])


def word_centrality(
    corpus: Corpus, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank on adjacent words, returning ``word``, ``strength``, ``centrality``.

    Words are assigned IDs once, so the iterations join and aggregate on integers. Hubs (the words
    with the highest weighted degree) get odd IDs and their ranks are broadcast, so only the few
    edges of the remaining words are shuffled.
    """
    pairs = word_pairs(corpus, reach=1)
    degrees = measure(
        _weighted_degrees(pairs).withColumn("node", F.monotonically_increasing_id())
    )
    node_id = 2 * F.col("node") + most_frequent_condition(
        degrees.rows, "strength"
    ).cast("long")
    words = degrees.select("word", "strength", node_id.alias("node"))
    renames = {"word": "other", "strength": "of_other", "node": "target"}
    targets = words.select(*(F.col(old).alias(new) for old, new in renames.items()))
    edge_weight = (F.col("n_pairs") / F.col("strength")).alias("share")
    sources = skew_join(pairs, words, ["word"], "strength").select(
        "node", "other", edge_weight
    )
    with_targets = skew_join(sources, targets, ["other"], "of_other")
    edges = stage(with_targets.select("node", "target", "share"), compact=True)

    uniform_rank = 1 / max(words.n_rows, 1)
    ranks = words.select("node", F.lit(uniform_rank).alias("centrality"))
    incoming_rank = F.sum(F.col("centrality") * F.col("share"))
    centrality = ((1 - damping) * uniform_rank + damping * incoming_rank).alias(
        "centrality"
    )
    is_hub = F.col("node") % 2 == 1
    with repeated_join(edges.where(~is_hub), ranks, "node") as join_non_hub_edges:
        for _ in range(iterations):
            contributions = edges.join(F.broadcast(ranks.rows.where(is_hub)), "node")
            if not words.small:
                contributions = contributions.unionByName(
                    join_non_hub_edges(ranks.where(~is_hub))
                )
            by_target = contributions.groupBy(F.col("target").alias("node"))
            ranks = measure(by_target.agg(centrality))
    return join(words.rows, ranks, "node").select("word", "strength", "centrality")


def _weighted_degrees(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("word").agg(F.sum("n_pairs").alias("strength"))
