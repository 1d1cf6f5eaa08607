"""Shortcuts that run the two most common jobs on folders of plain or compressed text."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.indexing import export_tfidf
from termloom.jobs.searching import export_ranking
from termloom.plans.scratch import cleans_up_scratch
from termloom.sources.sinks import raise_if_exists
from termloom.sources.text_files import Paths, read_text_files


@cleans_up_scratch
def index_folders(
    spark: SparkSession, inputs: Paths, output: str, with_counts: bool = False
) -> DataFrame:
    """Write a TF-IDF index of the input files and report any that failed to decompress."""
    raise_if_exists(spark, output)
    return export_tfidf(read_text_files(spark, inputs).corpus(), output, with_counts)


@cleans_up_scratch
def rank_folders(
    spark: SparkSession, inputs: Paths, query: str, output: str
) -> DataFrame:
    """Write a query's ranked hits and report any input files that failed to decompress."""
    raise_if_exists(spark, output)
    return export_ranking(read_text_files(spark, inputs).corpus(), query, output)
