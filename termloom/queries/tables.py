"""Readers for the input tables of the built-in queries. See the README for their schemas."""

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.corpus import Corpus


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(spark: SparkSession, data_dir: str, *scope: str) -> Corpus:
    """Read ``corpus_files`` as a corpus, treating files with the same name as one document."""
    return Corpus.from_table(
        read_table(spark, data_dir, "corpus_files"), "file_name", scope=scope
    )
