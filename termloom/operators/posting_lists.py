"""Build per-term posting lists and assign term IDs for a sparse matrix representation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions import weights
from termloom.operators.indexing import (
    Index,
    count_documents,
    document_frequency,
    term_frequency,
)
from termloom.plans.joins import join, measure
from termloom.plans.ordering import number_rows
from termloom.plans.partitioning import partitions_to_fit_memory
from termloom.plans.scratch import stage

_ASSEMBLY_BLOCK_SIZE = 1 << 14

# Posting lists up to this length are sorted in one task. Longer ones are split across tasks.
_MAX_SHORT_LIST = 1 << 19


def build_posting_blocks(
    counts: DataFrame, doc_ids: DataFrame, block_size: int = 128
) -> DataFrame:
    """Split each term's posting list, sorted by ``doc_id``, into blocks small enough to serve.

    Returns one row per ``term`` and ``block_no``, with the block's ``doc_ids``, their ``counts``
    and ``max_tfidf``, which lets readers skip blocks that cannot affect the top-k results.
    """
    rare_counts, frequent_counts = _split_by_posting_length(counts)
    block_starts = F.sequence(F.lit(1), F.size("postings"), F.lit(block_size))
    slices = F.transform(
        block_starts, lambda start: F.slice("postings", start, block_size)
    )
    block = F.posexplode(slices).alias("block_no", "postings")
    rare_blocks = _aggregate_posting_lists(rare_counts, "cnt").select(
        "term", "df", block
    )
    blocks = _aggregate_posting_blocks(frequent_counts, "cnt", block_size).unionByName(
        rare_blocks
    )
    idf = weights.idf(count_documents(doc_ids), F.col("df"))
    return blocks.select(
        "term",
        "block_no",
        F.col("postings.doc_id").alias("doc_ids"),
        F.col("postings.cnt").alias("counts"),
        (idf * weights.tf(F.array_max("postings.cnt"))).alias("max_tfidf"),
    )


def build_inverted_index(counts: DataFrame) -> DataFrame:
    """Return ``term``, ``df`` and ``postings``, an array of ``doc_id`` and ``tf`` sorted by ID.

    Long lists are sorted and collected in blocks, so the final per-term task only concatenates.
    Each list must still fit in one row, and Spark limits rows to 2 GB, or some tens
    of millions of documents. Use ``build_posting_blocks`` for larger collections.
    """
    rare_counts, frequent_counts = _split_by_posting_length(counts)
    blocks = _aggregate_posting_blocks(
        term_frequency(frequent_counts), "tf", _ASSEMBLY_BLOCK_SIZE
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block_no", "postings")))
    long_lists = blocks.groupBy("term", "df").agg(
        F.flatten(sorted_blocks["postings"]).alias("postings")
    )
    return long_lists.unionByName(
        _aggregate_posting_lists(term_frequency(rare_counts), "tf")
    )


def assign_term_ids(index: Index) -> Index:
    """Assign each term a sequential, zero-based ``term_id`` in code point order."""
    numbered = number_rows(index.vocabulary.rows, ["term"], index.scope, "term_id")
    vocabulary = measure(numbered.withColumn("term_id", F.col("term_id") - 1))
    return Index(index.counts, vocabulary, index.scope)


def _split_by_posting_length(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the counts into terms with short posting lists and the few with long ones."""
    staged_counts = stage(counts, compact=True)
    frequent_terms = measure(
        document_frequency(staged_counts).where(F.col("df") > _MAX_SHORT_LIST)
    )
    return join(staged_counts, frequent_terms, "term", "anti"), join(
        staged_counts, frequent_terms, "term", "semi"
    )


def _aggregate_posting_lists(rows: DataFrame, value: str) -> DataFrame:
    by_term = rows.repartition(partitions_to_fit_memory(rows), "term").groupBy("term")
    return by_term.agg(_in_order(value)).withColumn(
        "df", F.size("postings").cast("long")
    )


def _aggregate_posting_blocks(rows: DataFrame, value: str, size: int) -> DataFrame:
    numbered = number_rows(
        rows.select("term", "doc_id", value), ["doc_id"], ["term"], "n", "df"
    )
    block_no = F.floor((F.col("n") - 1) / size).alias("block_no")
    return numbered.groupBy("term", "df", block_no).agg(_in_order(value))


def _in_order(value: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("doc_id", value))).alias("postings")
