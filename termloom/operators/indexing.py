"""Build term counts, document frequencies and TF-IDF weights from text."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions import text, weights
from termloom.plans.joins import (
    Measured,
    join,
    skew_join,
    measure,
    prefilter,
    build_key_uniqueness_filters,
)
from termloom.plans.partitioning import is_evenly_partitioned
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus

Splitter = Callable[[Column], Column]

# For up to this many terms, one scan per term is cheaper than tokenizing the text.
_MAX_TERM_SCANS = 6

# Above this many query terms, a token filter is not selective enough: count first, then filter.
_MAX_FILTERED_TERMS = 10_000


@dataclass(frozen=True)
class Index:
    """Materialized term counts and the statistics needed to compute TF-IDF weights.

    Attributes:
        counts: ``term``, ``doc_id`` and ``cnt`` or ``tf``, one row per term-document pair.
        vocabulary: ``term``, ``df``, ``n_docs`` and ``idf``, one row per term.
        scope: Additional key columns in both tables that identify the collection.
    """

    counts: DataFrame
    vocabulary: Measured
    scope: tuple[str, ...] = ()

    @cached_property
    def postings(self) -> DataFrame:
        """The counts joined to their term statistics, with ``tf`` and ``tfidf``.

        If the vocabulary is too large to broadcast, only its most frequent terms are broadcast.
        They account for most postings, so only the postings of rare terms are shuffled, and
        only once: the result is always cheap to reread.
        """
        joined = skew_join(self.counts, self.vocabulary, [*self.scope, "term"], "df")
        if "tf" not in joined.columns:
            joined = term_frequency(joined)
        return joined.withColumn("tfidf", F.col("idf") * F.col("tf"))


def tokenize(corpus: Corpus, split: Splitter = text.terms) -> DataFrame:
    """Split the corpus into one ``doc_id`` and ``term`` row per token."""
    term = F.explode(split(F.col("text"))).alias("term")
    return corpus.texts.select(*corpus.scope, "doc_id", term)


def count_terms(tokens: DataFrame) -> DataFrame:
    """Count tokens per ``term`` and ``doc_id`` as ``cnt``.

    Tokens are aggregated map-side and the shuffle key includes both columns,
    so neither a frequent term nor a very large document causes skew.
    """
    scope = [column for column in tokens.columns if column not in ("term", "doc_id")]
    return tokens.groupBy(*scope, "term", "doc_id").agg(F.count("*").alias("cnt"))


def count_corpus_terms(corpus: Corpus, split: Splitter = text.terms) -> DataFrame:
    """Compute ``count_terms`` for a corpus, shuffling only the tokens of multi-row documents.

    Single-row documents are counted by run-length encoding their sorted terms. This needs no
    memory beyond the row, so they are repartitioned only if cores would otherwise be idle.
    """
    if not corpus.id_per_text:
        return count_terms(tokenize(corpus, split))
    filter_unique, filter_duplicates = build_key_uniqueness_filters(corpus.doc_ids)
    skip_repartition = corpus.undealt is not None and is_evenly_partitioned(
        corpus.undealt
    )
    single_row_docs = filter_unique(
        corpus.undealt if skip_repartition else corpus.texts
    )
    multi_row_docs = filter_duplicates(corpus.texts)
    terms, run_ends = F.col("_terms"), F.col("_ends")

    def mark_run_end(term: Column, position: Column) -> Column:
        return F.when(term == F.get(terms, position + 1), 0).otherwise(position + 1)

    def encode_run(end: Column, run_index: Column) -> Column:
        length = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
        return F.struct(
            F.get(terms, end - 1).alias("term"), length.cast("long").alias("cnt")
        )

    with_sorted_terms = single_row_docs.withColumn(
        "_terms", F.sort_array(split(F.col("text")))
    )
    with_run_ends = with_sorted_terms.withColumn(
        "_ends", F.array_remove(F.transform(terms, mark_run_end), 0)
    )
    single_row_counts = with_run_ends.select(
        *corpus.scope, "doc_id", F.inline(F.transform(run_ends, encode_run))
    )
    return count_terms(
        tokenize(replace(corpus, texts=multi_row_docs), split)
    ).unionByName(single_row_counts)


def count_selected_terms(corpus: Corpus, terms: Iterable[str]) -> DataFrame:
    """Compute ``count_terms`` for a small set of terms known at planning time."""
    unique_terms = sorted(set(terms))
    if not 0 < len(unique_terms) <= _MAX_TERM_SCANS:
        return count_terms(tokenize(corpus).where(F.col("term").isin(unique_terms)))
    occurrences = F.array(
        *(text.count_occurrences(F.col("text"), term) for term in unique_terms)
    )
    term_counts = F.explode(F.map_from_arrays(F.lit(unique_terms), occurrences)).alias(
        "term", "cnt"
    )
    partial_counts = corpus.texts.select(*corpus.scope, "doc_id", term_counts).where(
        F.col("cnt") > 0
    )
    return partial_counts.groupBy(*corpus.scope, "term", "doc_id").agg(
        F.sum("cnt").alias("cnt")
    )


def term_frequency(counts: DataFrame) -> DataFrame:
    """Add the log-scaled term frequency ``tf`` to the counts."""
    return counts.withColumn("tf", weights.tf(F.col("cnt")))


def document_frequency(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the documents containing each ``term`` as ``df``."""
    return counts.groupBy(*scope, "term").agg(F.count("*").alias("df"))


def count_documents(doc_ids: DataFrame) -> Column:
    """Return the document count as a scalar subquery, usable in expressions on any DataFrame."""
    return doc_ids.agg(F.count_distinct("doc_id")).scalar()


def with_idf(
    frequencies: DataFrame, doc_ids: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_docs``, the size of each term's collection, and ``idf`` to rows with a ``df``."""
    if scope:
        doc_counts = doc_ids.groupBy(*scope).agg(
            F.count_distinct("doc_id").alias("n_docs")
        )
        with_n_docs = join(frequencies, measure(doc_counts), scope)
    else:
        with_n_docs = frequencies.withColumn("n_docs", count_documents(doc_ids))
    return with_n_docs.withColumn("idf", weights.idf(F.col("n_docs"), F.col("df")))


def build_index_from_counts(
    counts: DataFrame,
    doc_ids: DataFrame | None = None,
    scope: Sequence[str] = (),
    stored: bool = False,
) -> Index:
    """Materialize the counts, unless already ``stored``, and compute their term statistics.

    ``doc_ids`` lists all documents in the collection. If omitted, the collection defaults
    to the documents that appear in ``counts``.
    """
    counts = counts if stored else stage(counts, compact=True)
    documents = counts if doc_ids is None else doc_ids
    vocabulary = with_idf(document_frequency(counts, scope), documents, scope)
    return Index(counts, measure(vocabulary), tuple(scope))


def index_corpus(
    corpus: Corpus, split: Splitter = text.terms, needed: Measured | None = None
) -> Index:
    """Index a corpus in a single pass over its text.

    If ``needed`` is given, terms missing from its ``term`` column may be filtered out
    before the first shuffle. This does not affect the weights of the remaining terms.
    """
    if needed is None:
        counts = count_corpus_terms(corpus, split)
    elif needed.n_rows > _MAX_FILTERED_TERMS:
        distinct_terms = measure(needed.rows.select("term").distinct())
        counts = prefilter(count_corpus_terms(corpus, split), distinct_terms, "term")
    else:
        counts = count_terms(prefilter(tokenize(corpus, split), needed, "term"))
    return build_index_from_counts(counts, corpus.doc_ids, corpus.scope)


def compute_vector_norms(postings: DataFrame, *extra_aggs: Column) -> Measured:
    """Compute the L2 ``norm`` of the TF-IDF weights per ``doc_id``, plus any ``extra_aggs``."""
    sum_of_squares = F.sum(F.col("tfidf") * F.col("tfidf"))
    return measure(
        postings.groupBy("doc_id").agg(
            F.sqrt(sum_of_squares).alias("norm"), *extra_aggs
        )
    )


def normalize_vectors(postings: DataFrame) -> DataFrame:
    """Add ``value``, the TF-IDF weight L2-normalized per document.

    If the norms are too large to broadcast, only those of the longest documents are broadcast.
    """
    norms = compute_vector_norms(postings, F.count("*").alias("_size"))
    if (norms_only := measure(norms.rows.drop("_size"))).small:
        with_norms = join(postings, norms_only, "doc_id")
    else:
        with_norms = skew_join(postings, norms, ["doc_id"], "_size", read_once=True)
    return with_norms.withColumn("value", F.col("tfidf") / F.col("norm")).drop(
        "norm", "_size"
    )
