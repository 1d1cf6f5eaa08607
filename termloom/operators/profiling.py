"""Exact collection statistics for planning an index build.

The ``files`` input has ``shelf``, ``file_name``, ``modified_at`` and ``text`` columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions import text
from termloom.functions.dates import utc_date
from termloom.operators.indexing import count_terms, tokenize
from termloom.plans.partitioning import repartition_if_few_splits
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus


def corpus_size(files: DataFrame) -> DataFrame:
    """Return one row with ``n_files``, ``n_docs`` and ``n_empty_docs`` (those with no terms)."""
    documents = files.groupBy("file_name").agg(
        F.count("*").alias("n_files"),
        F.bool_or(text.has_terms(F.col("text"))).alias("has_terms"),
    )
    return documents.agg(
        F.coalesce(F.sum("n_files"), F.lit(0)).alias("n_files"),
        F.count("*").alias("n_docs"),
        F.count_if(~F.col("has_terms")).alias("n_empty_docs"),
    )


def profile_shelves(files: DataFrame) -> DataFrame:
    """Count files, documents, tokens, terms and postings per shelf, plus a null-shelf total row."""
    counts = stage(
        count_terms(tokenize(Corpus.from_table(files, "file_name", scope=["shelf"])))
    )
    overall_counts = counts.groupBy("term", "doc_id").agg(F.sum("cnt").alias("cnt"))
    overall_profile = _compute_profile(files, stage(overall_counts), by=[])
    return _compute_profile(files, counts, by=["shelf"]).unionByName(
        overall_profile, allowMissingColumns=True
    )


def posting_length_histogram(counts: DataFrame) -> DataFrame:
    """Count terms, postings and tokens per ``min_df``, the df rounded down to a power of two.

    ``share_from_here`` is the fraction of postings saved by dropping terms with ``df >= min_df``.
    """
    term_stats = counts.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("cnt").alias("n_tokens")
    )
    # Bit length is exact, whereas a floating-point logarithm may fall just below an integer.
    min_df = F.pow(2, F.length(F.bin("df")) - 1).cast("long").alias("min_df")
    buckets = term_stats.groupBy(min_df).agg(
        F.count("*").alias("n_terms"),
        F.sum("df").alias("n_postings"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # Unpartitioned windows are safe here: there is only one row per power of two.
    cumulative_postings = F.sum("n_postings").over(Window.orderBy(F.desc("min_df")))
    total_postings = F.sum("n_postings").over(Window.partitionBy())
    return buckets.withColumn("share_from_here", cumulative_postings / total_postings)


def vocabulary_growth(files: DataFrame) -> DataFrame:
    """Count files, tokens, terms and new terms per UTC month, with cumulative vocabulary size."""
    month = F.trunc(utc_date(F.col("modified_at")), "month").alias("month_start")
    dated_files = files.where(F.col("modified_at").isNotNull()).select(month, "text")
    term = F.explode(text.terms(F.col("text"))).alias("term")
    monthly_counts = stage(
        repartition_if_few_splits(dated_files)
        .select("month_start", term)
        .groupBy("month_start", "term")
        .count()
    )
    first_seen = monthly_counts.groupBy("term").agg(
        F.min("month_start").alias("month_start")
    )
    monthly_metrics = _combine_metrics(
        ["month_start"],
        dated_files.groupBy("month_start").agg(F.count("*").alias("n_files")),
        monthly_counts.groupBy("month_start").agg(
            F.sum("count").alias("n_tokens"), F.count("*").alias("n_terms")
        ),
        first_seen.groupBy("month_start").agg(F.count("*").alias("n_new_terms")),
    )
    # An unpartitioned window is safe here: there is only one row per month.
    cumulative_terms = F.sum("n_new_terms").over(Window.orderBy("month_start"))
    return monthly_metrics.withColumn("vocabulary_size", cumulative_terms)


def _compute_profile(files: DataFrame, counts: DataFrame, by: list[str]) -> DataFrame:
    doc_stats = counts.groupBy(*by, "doc_id").agg(
        F.sum("cnt").alias("n_tokens"), F.count("*").alias("n_postings")
    )
    metrics = _combine_metrics(
        by,
        files.groupBy(*by).agg(
            F.count("*").alias("n_files"),
            F.count_if(~text.has_terms(F.col("text"))).alias("n_empty_files"),
            F.count_distinct("file_name").alias("n_docs"),
        ),
        counts.groupBy(*by).agg(F.count_distinct("term").alias("n_terms")),
        doc_stats.groupBy(*by).agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_postings").alias("n_postings"),
            F.max("n_tokens").alias("max_doc_tokens"),
        ),
    )
    size_columns = "n_tokens", "n_terms", "n_postings", "max_doc_tokens"
    return metrics.select(*by, "n_files", "n_empty_files", "n_docs", *size_columns)


def _combine_metrics(
    keys: list[str], first: DataFrame, *others: DataFrame
) -> DataFrame:
    """Merge metric DataFrames on ``keys``, filling missing metrics with zero."""
    unioned = first
    for other in others:
        unioned = unioned.unionByName(other, allowMissingColumns=True)
    metric_columns = [column for column in unioned.columns if column not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in metric_columns)
    )
