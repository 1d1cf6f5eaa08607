"""Jobs that read text exports, for collections whose source files are no longer available.

Posting lines have an ``export_dir`` column and hit lines a ``run_dir`` column, and come from a
table or from ``read_export_folders``. Invalid lines are quarantined with their source folder.
Keys are deduplicated within a folder by keeping the maximum value, so line order never matters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions import records
from termloom.jobs.searching import write_ranking
from termloom.operators import scoring
from termloom.operators.indexing import build_index_from_counts
from termloom.plans.joins import join, measure, prefilter
from termloom.plans.ordering import row_index_in_partition, sorted_with_row_numbers
from termloom.plans.scratch import cleans_up_scratch, stage
from termloom.sources.exports import (
    invalid_lines,
    parse_hits,
    parse_postings,
    valid_rows,
)
from termloom.sources.sinks import QUARANTINE, RUNS, OutputFolder, raise_if_exists


def load_postings(lines: DataFrame, output: str) -> DataFrame:
    """Write valid posting lines as a typed table and return all lines, flagged by validity."""
    return _load_parsed_lines(parse_postings(lines), output)


def load_hits(lines: DataFrame, output: str) -> DataFrame:
    """Write valid hit lines as a typed table and return all lines, flagged by validity."""
    return _load_parsed_lines(parse_hits(lines), output)


@cleans_up_scratch
def compute_tfidf_from_export(lines: DataFrame, output: str) -> DataFrame:
    """Write TF-IDF weights from term frequencies, treating each export as its own collection."""
    folder = OutputFolder(lines.sparkSession, output)
    valid = valid_rows(_quarantine(parse_postings(lines), folder))
    frequencies = valid.groupBy("export_dir", "term", "doc_id").agg(
        F.max("value").alias("tf")
    )
    postings = build_index_from_counts(frequencies, scope=["export_dir"]).postings
    return folder.write_table(postings.select("export_dir", "term", "doc_id", "tfidf"))


@cleans_up_scratch
def merge_counts(lines: DataFrame, output: str) -> DataFrame:
    """Sum term counts across exports and write them with collection-wide TF-IDF weights."""
    folder = OutputFolder(lines.sparkSession, output)
    valid = valid_rows(
        _quarantine(parse_postings(lines, records.COUNT_PATTERN), folder)
    )
    export_counts = valid.groupBy("export_dir", "term", "doc_id").agg(
        F.max("value").alias("value")
    )
    total_count = F.sum(F.col("value").cast("long")).alias("cnt")
    postings = build_index_from_counts(
        export_counts.groupBy("term", "doc_id").agg(total_count)
    ).postings
    return folder.write_table(postings.select("term", "doc_id", "cnt", "tfidf"))


@cleans_up_scratch
def search_weights(lines: DataFrame, queries: DataFrame, output: str) -> DataFrame:
    """Write the hits for a table of queries, treating all exported weights as one index."""
    folder = OutputFolder(lines.sparkSession, output)
    query_terms = scoring.count_query_terms(queries)
    candidates = prefilter(
        valid_rows(_quarantine(parse_postings(lines), folder)), query_terms, "term"
    )
    postings = candidates.groupBy("term", "doc_id").agg(F.max("value").alias("tfidf"))
    return folder.write_table(scoring.score_queries(postings, query_terms))


@cleans_up_scratch
def export_weighted_hits(lines: DataFrame, query: str, output: str) -> DataFrame:
    """Write a query's hit lines sorted by ``doc_id``, treating all exports as one index."""
    folder = OutputFolder(lines.sparkSession, output)
    valid = valid_rows(_quarantine(parse_postings(lines), folder))
    postings = valid.groupBy("term", "doc_id").agg(F.max("value").alias("tfidf"))
    hits = stage(scoring.score_query(postings, query))
    folder.write_hits(hits, "doc_id")
    return hits


def export_weighted_ranking(lines: DataFrame, query: str, output: str) -> DataFrame:
    """Run ``export_weighted_hits`` into the ``hits`` subfolder, then rank it into ``ranking``.

    The ranking is built only from the written lines. Hits whose document id cannot be
    serialized are returned with a null ``rank``.
    """
    spark = lines.sparkSession
    raise_if_exists(spark, output)
    hits = export_weighted_hits(lines, query, f"{output}/hits")
    parsed_hit = records.parse_hit_line(F.col("value"), number=".+")
    written_hits = (
        spark.read.text(f"{output}/hits")
        .select(parsed_hit.alias("hit"))
        .select("hit.*")
    )
    ranking = write_ranking(written_hits, OutputFolder(spark, f"{output}/ranking"))
    invalid_id_hits = hits.where(~records.is_valid_hit_doc_id(F.col("doc_id")))
    return ranking.unionByName(invalid_id_hits, allowMissingColumns=True)


@cleans_up_scratch
def rank_hits(lines: DataFrame, output: str) -> DataFrame:
    """Write hit lines sorted by run, then by descending score.

    Runs share the output files, and a large run spans several. The ``_runs`` table records each
    run's line ranges: ``n_lines`` lines at offset ``n_before`` in the file numbered ``part``.
    Scores are parsed rather than summed, so they are compared without quantization.
    """
    folder = OutputFolder(lines.sparkSession, output)
    valid = valid_rows(_quarantine(parse_hits(lines), folder))
    hits = valid.groupBy("run_dir", "doc_id").agg(F.max("score").alias("score"))
    with sorted_with_row_numbers(
        hits, ["run_dir", F.desc("score"), "doc_id"], "position"
    ) as sorted_hits:
        line_offsets = sorted_hits.where(
            records.is_valid_hit_doc_id(F.col("doc_id"))
        ).select(
            "run_dir",
            F.spark_partition_id().alias("part"),
            row_index_in_partition().alias("place"),
        )
        range_aggs = F.min("place").alias("n_before"), F.count("*").alias("n_lines")
        folder.set_aside(line_offsets.groupBy("run_dir", "part").agg(*range_aggs), RUNS)
        folder.write_hits(sorted_hits)
        numbered_hits = stage(sorted_hits)
    run_starts = measure(
        numbered_hits.groupBy("run_dir").agg(F.min("position").alias("first"))
    )
    rank = (F.col("position") - F.col("first") + 1).alias("rank")
    return join(numbered_hits, run_starts, "run_dir").select(*hits.columns, rank)


def _load_parsed_lines(parsed: DataFrame, output: str) -> DataFrame:
    folder = OutputFolder(parsed.sparkSession, output)
    staged = _quarantine(parsed, folder)
    folder.write_table(valid_rows(staged))
    return staged


def _quarantine(parsed: DataFrame, folder: OutputFolder) -> DataFrame:
    """Quarantine invalid lines and return all rows, materialized to avoid parsing them twice."""
    staged = stage(parsed)
    folder.set_aside(invalid_lines(staged), QUARANTINE)
    return staged
