"""Evaluate rankings against relevance judgments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.weights import ranking_order, quantize_score
from termloom.plans.ordering import number_rows, top_k
from termloom.plans.scratch import stage


def get_max_grades(judgments: DataFrame) -> DataFrame:
    """Return the highest ``grade`` across assessors for each ``query_id`` and ``doc_id``."""
    graded = judgments.where(F.col("grade").isNotNull())
    grouped = graded.groupBy("query_id", F.col("file_name").alias("doc_id"))
    return grouped.agg(F.max("grade").alias("grade"))


def evaluate_ranking(
    ranking: DataFrame, grades: DataFrame, cutoff: int = 10
) -> DataFrame:
    """Compute precision at ``cutoff``, reciprocal rank and average precision per query.

    Documents graded above 0 are relevant, and count even if they were not retrieved.
    Queries without a relevant document are omitted.
    """
    join_keys = ["query_id", "doc_id"]
    relevant = stage(grades.where(F.col("grade") > 0).select(join_keys))
    hits = ranking.select(*join_keys, "rank").join(relevant, join_keys, "semi")
    numbered_hits = number_rows(
        stage(hits.drop("doc_id")), ["rank"], ["query_id"], name="n_found"
    )
    hit_stats = numbered_hits.groupBy("query_id").agg(
        F.count_if(F.col("rank") <= cutoff).alias("n_early"),
        F.max(1 / F.col("rank")).alias("reciprocal_rank"),
        F.sum(F.col("n_found") / F.col("rank")).alias("precisions"),
    )
    relevant_counts = relevant.groupBy("query_id").agg(F.count("*").alias("n_relevant"))
    return (
        relevant_counts.join(hit_stats, "query_id", "left")
        .fillna(0)
        .select(
            *relevant_counts.columns,
            (F.col("n_early") / cutoff).alias(f"precision_{cutoff}"),
            "reciprocal_rank",
            (F.col("precisions") / F.col("n_relevant")).alias("average_precision"),
        )
    )


def ndcg(rankings: DataFrame, grades: DataFrame, cutoff: int = 10) -> DataFrame:
    """Compute normalised discounted cumulative gain per ``ranker`` and query it has results for.

    Grade g at rank r contributes (2^g - 1) / log2(1 + r). Unjudged results have zero gain, so
    ``n_judged`` indicates how reliable the metric is. Queries without a document graded
    above 0 are omitted.
    """
    dcg = F.coalesce(
        F.sum((F.pow(2, "grade") - 1) / F.log2(1 + F.col("rank"))), F.lit(0.0)
    )
    staged_grades = stage(grades)
    ideal_ranking = top_k(
        staged_grades.where(F.col("grade") > 0),
        cutoff,
        ranking_order("grade"),
        ["query_id"],
    )
    ideal_dcg = ideal_ranking.groupBy("query_id").agg(dcg.alias("most"))
    graded = rankings.where(F.col("rank") <= cutoff).join(
        staged_grades, ["query_id", "doc_id"], "left"
    )
    ranker_dcg = graded.groupBy("ranker", "query_id").agg(
        F.count("grade").alias("n_judged"), dcg.alias("gain")
    )
    normalised = (F.col("gain") / F.col("most")).alias("ndcg")
    return ranker_dcg.join(ideal_dcg, "query_id").select(
        "ranker", "query_id", "n_judged", normalised
    )


def pairwise_accuracy(graded: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Compute each score column's accuracy on differently graded document pairs within a query.

    Returns one row per ``ranker`` with ``n_comparisons`` and ``share_right``; ties count as half.
    Document pairs are never materialised. For each pair of grades, the rank sum of the higher-graded
    documents gives the number of correctly ordered pairs, as in the Mann-Whitney U test. Assumes
    few distinct grades.
    """
    scored = graded.unpivot(
        ["query_id", "grade"], list(score_columns), "ranker", "value"
    )
    grades = [row[0] for row in graded.select("grade").distinct().collect()]
    other_grades = F.explode(
        F.array_remove(F.lit(grades).cast("array<int>"), F.col("grade"))
    )
    comparisons = scored.withColumn("rival", other_grades).select(
        "ranker",
        "query_id",
        F.least("grade", "rival").alias("low"),
        F.greatest("grade", "rival").alias("high"),
        quantize_score(F.col("value")).alias("value"),
        (F.col("grade") > F.col("rival")).alias("is_better"),
        # Rank each grade pair twice, breaking ties once in each direction.
        F.explode(F.lit([True, False])).alias("better_wins_ties"),
    )
    group_keys = ["ranker", "query_id", "low", "high", "better_wins_ties"]
    ranked = number_rows(
        comparisons,
        ["value", F.col("is_better") == F.col("better_wins_ties")],
        group_keys,
    )

    n_better = F.count_if("is_better")
    n_worse = F.count_if(~F.col("is_better"))
    rank_sum = F.sum(F.when(F.col("is_better"), F.col("rank")).otherwise(0))
    pair_counts = ranked.groupBy(group_keys).agg(
        (rank_sum - n_better * (n_better + 1) / 2).alias("n_right"),
        (n_better * n_worse).alias("n_comparisons"),
    )
    return pair_counts.groupBy("ranker").agg(
        (F.sum("n_comparisons") / 2).cast("long").alias("n_comparisons"),
        F.try_divide(F.sum("n_right"), F.sum("n_comparisons")).alias("share_right"),
    )
