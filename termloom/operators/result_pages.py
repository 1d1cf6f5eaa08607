"""Facet counts and snippets for search result pages.

Both operate on individual files, which have ``file_id``, ``file_name`` and ``text`` columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions import text
from termloom.functions.dates import utc_date
from termloom.operators import scoring
from termloom.operators.indexing import index_corpus
from termloom.plans.joins import join, measure, prefilter
from termloom.plans.ordering import top_k
from termloom.plans.partitioning import repartition_if_few_splits
from termloom.sources.corpus import Corpus


def file_facets() -> dict[str, Column]:
    """Return the standard file facets: shelf, file extension and UTC modification year."""
    file_name = F.col("file_name")
    year = F.year(utc_date(F.col("modified_at"))).cast("string")
    return {
        "shelf": F.col("shelf"),
        "extension": F.when(
            file_name.contains("."), F.substring_index(file_name, ".", -1)
        ).otherwise(""),
        "year": F.coalesce(year, F.lit("unknown")),
    }


def count_facets(
    files: DataFrame, queries: DataFrame, facets: Mapping[str, Column]
) -> DataFrame:
    """Count files matching any query term as ``n_files``, per query, ``facet`` and ``facet_value``."""
    facet_columns = [value.cast("string").alias(name) for name, value in facets.items()]
    file_terms = repartition_if_few_splits(files).select(
        F.col("file_id").alias("doc_id"), *facet_columns, "text"
    )
    file_terms = file_terms.withColumn(
        "term", F.explode(text.distinct_terms(F.col("text")))
    ).drop("text")
    matches = scoring.match(file_terms, scoring.count_query_terms(queries))
    matching_files = matches.select("query_id", "doc_id", *facets).distinct()
    unpivoted = matching_files.unpivot("query_id", list(facets), "facet", "facet_value")
    return unpivoted.groupBy("query_id", "facet", "facet_value").agg(
        F.count("*").alias("n_files")
    )


def hit_snippets(files: DataFrame, queries: DataFrame, limit: int = 3) -> DataFrame:
    """Return each query's top documents, with the line containing the most distinct query terms.

    Ties are broken by lowest ``file_id`` and ``line_no``. Lines are ranked without their text,
    which is joined back afterwards as the ``snippet`` of each selected line.
    """
    terms = scoring.count_query_terms(queries)
    index = index_corpus(Corpus.from_table(files, "file_name"), needed=terms)
    hits = scoring.rank(
        scoring.score_queries(index.postings, terms), limit, ["query_id"]
    )
    hit_terms = measure(
        join(hits.drop("score"), terms.select("query_id", "term"), "query_id")
    )

    texts = repartition_if_few_splits(files).select(
        F.col("file_name").alias("doc_id"), "file_id", "text"
    )
    numbered_lines = F.posexplode(text.lines(F.col("text"))).alias("line_index", "line")
    lines = prefilter(texts, hit_terms, "doc_id").select(
        "doc_id", "file_id", numbered_lines
    )
    line_terms = lines.withColumn(
        "term", F.explode(text.distinct_terms(F.col("line")))
    ).drop("line")
    hit_keys = ["query_id", "doc_id", "rank"]
    matches = join(
        prefilter(line_terms, hit_terms, "doc_id", "term"),
        hit_terms,
        ["doc_id", "term"],
    )
    coverage = matches.groupBy(*hit_keys, "file_id", "line_index").count()
    top_lines = top_k(
        coverage, 1, [F.desc("count"), "file_id", "line_index"], hit_keys, name="place"
    )

    snippet_locations = measure(top_lines.select(*hit_keys, "file_id", "line_index"))
    lines = prefilter(files, snippet_locations, "file_id").select(
        "file_id", numbered_lines
    )
    line_no = (F.col("line_index") + 1).cast("long").alias("line_no")
    snippets = join(lines, snippet_locations, ["file_id", "line_index"])
    return snippets.select(
        *hit_keys, "file_id", line_no, F.col("line").alias("snippet")
    )
