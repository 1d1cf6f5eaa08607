"""Boolean, phrase, prefix and case-insensitive search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions import text
from termloom.operators import scoring
from termloom.operators.indexing import (
    count_terms,
    index_corpus,
    build_index_from_counts,
    tokenize,
)
from termloom.plans.joins import Measured, join, measure, prefilter
from termloom.sources.corpus import Corpus


def boolean_search(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """Return the documents satisfying all space-separated clauses of a query, with a ``score``.

    A clause ``-x`` excludes the term ``x``. Any other clause requires at least one of its
    ``|``-separated terms, and every matching term adds to the score. A query with only
    negated clauses has no hits.
    """

    def is_negated(clause: Column) -> Column:
        return clause.startswith("-") & (clause != "-")

    query_clauses = text.query_terms(F.col("query_text"))
    clause = F.col("clause")
    n_required = F.array_size(F.filter(query_clauses, lambda c: ~is_negated(c))).alias(
        "n_required"
    )
    clauses = queries.select(
        "query_id", n_required, F.posexplode(query_clauses).alias("number", "clause")
    )
    negated_terms = F.when(is_negated(clause), F.array(F.substr(clause, F.lit(2))))
    term = F.explode(negated_terms.otherwise(F.split(clause, r"\|"))).alias("term")
    terms = measure(
        clauses.select(
            "query_id",
            "n_required",
            "number",
            is_negated(clause).alias("forbids"),
            term,
        )
    )

    matches = scoring.match(index_corpus(corpus, needed=terms).postings, terms)
    matched_clauses = matches.groupBy(
        "query_id", "doc_id", "n_required", "number", "forbids"
    ).agg(F.sum("tfidf").alias("score"))
    is_hit = ~F.bool_or("forbids") & (F.count("*") == F.max("n_required"))
    hits = matched_clauses.groupBy("query_id", "doc_id").agg(
        F.sum("score").alias("score"), is_hit.alias("hit")
    )
    return hits.where("hit").drop("hit")


def phrase_search(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """Return the documents in which a query's terms appear consecutively on one line.

    Each phrase is counted (``n_matches``) and weighted (``score``) as if it were one term.
    Phrases are matched during the text scan, so no token positions are shuffled.
    """

    def build_phrase_key(terms: Column) -> Column:
        # Terms may contain spaces, so prefix the term count to keep phrase keys distinct.
        return F.concat_ws(" ", F.array_size(terms), terms).alias("term")

    query_terms = text.query_terms(F.col("query_text"))
    first_and_length = F.get(query_terms, 0).alias("first"), F.array_size(
        query_terms
    ).alias("length")
    query_phrases = queries.select(
        "query_id", build_phrase_key(query_terms), *first_and_length
    )
    phrases = measure(query_phrases.where(F.col("length") > 0))

    lines = corpus.texts.select(
        "doc_id", F.explode(text.lines(F.col("text"))).alias("line")
    )
    positions = lines.select("doc_id", text.terms(F.col("line")).alias("terms")).select(
        "doc_id", "terms", F.posexplode_outer("terms").alias("start", "first")
    )
    if phrases.small:
        phrase_starts = phrases.distinct("first", "length")
        spans = join(prefilter(positions, phrases, "first"), phrase_starts, "first")
    else:
        spans = positions.withColumn(
            "length", F.explode(_distinct_lengths(phrases, F.col("length")))
        )
    valid_spans = spans.where(F.col("start") + F.col("length") <= F.array_size("terms"))
    ngrams = valid_spans.select(
        "doc_id", build_phrase_key(F.slice("terms", F.col("start") + 1, "length"))
    )

    index = build_index_from_counts(
        count_terms(prefilter(ngrams, phrases, "term")), corpus.doc_ids
    )
    return join(index.postings, phrases.select("query_id", "term"), "term").select(
        "query_id",
        "doc_id",
        F.col("cnt").alias("n_matches"),
        F.col("tfidf").alias("score"),
    )


def prefix_search(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """Run a TF-IDF search, expanding ``prefix*`` to all indexed terms starting with ``prefix``."""
    term = F.col("term")
    is_wildcard = term.endswith("*") & (term != "*")
    prefix = F.when(is_wildcard, F.left(term, F.length(term) - 1)).otherwise(term)
    query_terms = scoring.split_queries(queries)
    prefixes = measure(
        query_terms.select(
            "query_id", prefix.alias("stem"), is_wildcard.alias("is_open")
        )
    )
    prefix_lengths = _distinct_lengths(
        prefixes.where(F.col("is_open")), F.length("stem")
    )

    def build_filter_key(column: str) -> Column:
        """Return the leading characters that a term must share with any prefix it matches."""
        return F.coalesce(F.left(column, F.array_min(prefix_lengths)), column).alias(
            "opening"
        )

    tokens = tokenize(corpus).select("*", build_filter_key("term"))
    candidates = prefilter(
        tokens, prefixes.select(build_filter_key("stem")), "opening"
    ).drop("opening")
    index = build_index_from_counts(count_terms(candidates), corpus.doc_ids)

    vocabulary = index.vocabulary.rows
    term_prefixes = F.array_distinct(
        F.transform(prefix_lengths, lambda length: F.left(term, length))
    )
    lookup_keys = vocabulary.select(
        term, term.alias("stem"), F.lit(False).alias("is_open")
    ).union(vocabulary.select(term, F.explode(term_prefixes), F.lit(True)))
    expanded = join(lookup_keys, prefixes, ["stem", "is_open"]).groupBy(
        "query_id", "term"
    )
    terms = measure(expanded.agg(F.count("*").alias("repeats")))
    return scoring.score_queries(index.postings, terms)


def case_folded_search(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """Run a TF-IDF search with query and document terms lowercased before counting.

    Text is tokenized first because lowercasing can add combining marks, which would split a word.
    """
    lowercase_term = F.lower("term").alias("term")
    grouped_terms = scoring.split_queries(queries).groupBy("query_id", lowercase_term)
    terms = measure(grouped_terms.agg(F.count("*").alias("repeats")))
    tokens = prefilter(tokenize(corpus).select("doc_id", lowercase_term), terms, "term")
    return scoring.score_queries(
        build_index_from_counts(count_terms(tokens), corpus.doc_ids).postings, terms
    )


def _distinct_lengths(table: Measured, length: Column) -> Column:
    """Collect the distinct lengths into a literal array.

    The result is small, since n distinct lengths require an input of size about n^2/2 or more.
    """
    lengths = table.rows.select(length).distinct().collect()
    return F.array(*(F.lit(row[0]) for row in lengths)).cast("array<int>")
