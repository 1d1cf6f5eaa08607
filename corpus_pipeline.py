"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but
the last preserve their input columns. Null and empty texts are dropped in the first stage, but
every stage handles them, as well as duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import queries
from termloom.llm.decontamination import drop_contaminated
from termloom.llm.quality_rules import filter_quality
from termloom.llm.repeats import remove_repeats
from termloom.llm.simhash import drop_near_duplicates
from termloom.plans.scratch import cleans_up_scratch, stage
from termloom.queries.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_quality(docs)


def drop_simhash_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated substrings and recompute ``n_chars``. No document is dropped."""
    cleaned = remove_repeats(docs, queries.REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's position in the training sequences."""
    return queries.packing_report(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", drop_simhash_duplicates),
    ("suffix_array_dedup", remove_repeated_substrings),
    ("benchmark_decontamination", decontaminate),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""

    @cleans_up_scratch
    def run_stage(stage_fn, docs: DataFrame) -> DataFrame:
        return stage(stage_fn(spark, docs, sf_dir))

    @cleans_up_scratch
    def run_all_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage_fn in STAGES:
            docs = run_stage(stage_fn, docs)
        return docs

    return run_all_stages()
