"""Term weighting functions and score quantization for ranking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_SCALE = 1_000_000

# Scores that differ by more than this never tie.
SCORE_TOLERANCE = 2 / SCORE_SCALE

BM25_K1 = 1.2
BM25_B = 0.75


def tf(count: Column) -> Column:
    """Compute log-scaled term frequency, which is 1 for a single occurrence."""
    return 1 + F.log10(count)


def idf(n_docs: Column, doc_freq: Column) -> Column:
    """Compute smoothed inverse document frequency: log10(2) for a term in every document."""
    return F.log10(1 + n_docs / doc_freq)


def bm25(
    count: Column, n_docs: Column, doc_freq: Column, relative_length: Column
) -> Column:
    """Compute the Okapi BM25 weight. ``relative_length`` is document length over mean length."""
    idf_weight = F.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    return idf_weight * (BM25_K1 + 1) * count / (count + length_norm)


def quantize_score(score: Column) -> Column:
    """Return a sort key under which scores that are equal to six decimal places tie.

    Floating-point sums depend on the order in which partitions are merged, so ranking by
    raw scores would order tied documents nondeterministically.
    """
    return F.rint(score * SCORE_SCALE)


def ranking_order(score: str = "score", tie_break: str = "doc_id") -> list[Column]:
    """Return the sort keys for a ranking: quantized score descending, then ``tie_break``."""
    return [quantize_score(F.col(score)).desc(), F.col(tie_break)]
