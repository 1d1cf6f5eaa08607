"""Query suggestions: prefix autocompletion and spelling correction for unknown terms."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions import text
from termloom.operators.indexing import count_corpus_terms, document_frequency
from termloom.operators.query_log import distinct_requests
from termloom.plans.joins import join, measure, prefilter
from termloom.plans.ordering import top_k
from termloom.plans.scratch import stage
from termloom.sources.corpus import Corpus

# Single-character wildcard in patterns. It cannot occur in words or query terms.
_GAP = " "

# A term's patterns take space quadratic in its length, so longer terms are matched without them.
_MAX_PATTERN_LENGTH = 48


def word_completions(
    corpus: Corpus, limit: int = 5, max_prefix_length: int = 5
) -> DataFrame:
    """Return the top words by document frequency per ``prefix``, up to ``max_prefix_length``."""
    words = document_frequency(count_corpus_terms(corpus, text.words))
    lengths = F.explode(
        F.sequence(F.lit(1), F.least(F.length("term"), F.lit(max_prefix_length)))
    )
    prefixes = words.withColumn("typed", lengths).select(
        F.left("term", "typed").alias("prefix"), F.col("term").alias("word"), "df"
    )
    return top_k(prefixes, limit, [F.desc("df"), "word"], ["prefix"])


def spelling_suggestions(corpus: Corpus, log: DataFrame) -> DataFrame:
    """Suggest a correction for each logged term that is missing from the corpus.

    The suggestion is the word with the highest document frequency at edit distance 1. An edit
    inserts, deletes or substitutes a character, or transposes two adjacent characters.
    """
    vocabulary = stage(document_frequency(count_corpus_terms(corpus)))
    term = F.explode(F.array_distinct(text.query_terms(F.col("query_text")))).alias(
        "term"
    )
    query_terms = distinct_requests(log, "query_text").select(term)
    request_counts = query_terms.groupBy("term").agg(F.count("*").alias("n_requests"))
    unknown = stage(request_counts.join(vocabulary, "term", "anti"))
    words = vocabulary.where(text.is_word(F.col("term")))

    length = F.length("term")
    is_short = length <= _MAX_PATTERN_LENGTH
    short = _candidates_by_pattern(
        unknown.where(is_short), words.where(length <= _MAX_PATTERN_LENGTH + 1)
    )
    long = _candidates_by_halves(
        unknown.where(~is_short), words.where(length >= _MAX_PATTERN_LENGTH)
    )
    return unknown.join(_best_suggestions(short.union(long), "term"), "term", "left")


def _candidates_by_pattern(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Find candidates for short terms, which overlap too much for pairwise comparison.

    Each word is indexed by itself and by each of its single-wildcard patterns, keeping only the
    best word per pattern. Each term then looks up the few patterns that are one edit away.
    """
    term_patterns = measure(
        _explode_patterns(terms, _edit_suffixes).select("term", "pattern")
    )
    word_index = prefilter(
        _explode_patterns(words, _wildcard_suffixes), term_patterns, "pattern"
    )
    candidates = _best_suggestions(
        word_index.withColumnRenamed("term", "suggestion"), "pattern"
    )
    matched = measure(candidates.join(term_patterns.rows, "pattern", "semi"))
    return join(term_patterns.rows, matched, "pattern").select(
        "term", "suggestion", "df"
    )


def _candidates_by_halves(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Find candidates for long terms by joining on halves, as one edit leaves a half unchanged."""

    def hash_halves(rows: DataFrame, tolerance: int) -> DataFrame:
        term_length = F.length("term")
        length = F.col("length")
        lengths = F.explode(
            F.sequence(term_length - tolerance, term_length + tolerance)
        )
        half_length = F.floor(length / 2).cast("int") - 1
        halves = F.posexplode(
            F.array(F.left("term", half_length), F.right("term", half_length))
        )
        exploded = rows.withColumn("length", lengths).select(
            "*", halves.alias("end", "half")
        )
        return exploded.select(
            *rows.columns, F.xxhash64(length, "end", "half").alias("half")
        )

    candidates = hash_halves(words, tolerance=0).withColumnRenamed("term", "suggestion")
    pairs = join(
        candidates, measure(hash_halves(terms.select("term"), tolerance=1)), "half"
    )
    matches = pairs.where(_is_one_edit_apart(F.col("term"), F.col("suggestion")))
    return matches.select("term", "suggestion", "df")


def _is_one_edit_apart(one: Column, other: Column) -> Column:
    """Binary search for the first mismatch of two different strings, then test each edit there."""

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        is_equal = F.substr(one, prefix_len + 1, step) == F.substr(
            other, prefix_len + 1, step
        )
        return F.when(is_equal, prefix_len + step).otherwise(prefix_len)

    def matches_any_edit(prefix_len: Column) -> Column:
        def match(
            offset: int, other_offset: int, length: Column | None = None
        ) -> Column:
            start = prefix_len + 1 + offset
            other_start = prefix_len + 1 + other_offset
            return F.substr(one, start, length) == F.substr(other, other_start, length)

        is_transposed = match(0, 1, F.lit(1)) & match(1, 0, F.lit(1)) & match(2, 2)
        return match(1, 1) | match(1, 0) | match(0, 1) | is_transposed

    steps = F.lit([1 << power for power in reversed(range(30))])
    return F.aggregate(steps, F.lit(0), extend_prefix, matches_any_edit)


def _best_suggestions(candidates: DataFrame, key: str) -> DataFrame:
    return top_k(candidates, 1, [F.desc("df"), "suggestion"], [key]).select(
        key, "suggestion", "df"
    )


def _explode_patterns(
    terms: DataFrame, suffix_fn: Callable[[Column], list[Column]]
) -> DataFrame:
    """Split each term at every position and emit one ``pattern`` per replacement suffix."""
    splits = terms.withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("term"))))
    head = F.left("term", "cut")
    tail = F.substr("term", F.col("cut") + 1)
    edits = splits.withColumn("ending", F.explode(F.array(*suffix_fn(tail)))).dropna(
        subset="ending"
    )
    return edits.select(*terms.columns, F.concat(head, "ending").alias("pattern"))


def _wildcard_suffixes(tail: Column) -> list[Column]:
    """Replace the first character of ``tail`` with the wildcard; leave an empty tail unchanged."""
    return [F.when(tail == "", tail).otherwise(F.overlay(tail, F.lit(_GAP), 1))]


def _edit_suffixes(tail: Column) -> list[Column]:
    first = F.left(tail, F.lit(1))
    rest = F.when(tail != "", F.substr(tail, F.lit(2)))
    inserted = F.concat(F.lit(_GAP), tail)
    substituted = F.concat(F.lit(_GAP), rest)
    transposed = F.when(rest != "", F.overlay(rest, first, 2, 0))
    return [inserted, substituted, rest, transposed]
