"""Test that each approximate query stays within its documented error bound."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from termloom.operators import sketches
from termloom.operators.indexing import tokenize
from termloom.queries import estimates
from termloom.sources.corpus import Corpus
from tests import brute_force
from tests.support import data_folder, table_to_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else data_folder("sf0.01")


@pytest.fixture(scope="module")
def documents(folder):
    return table_to_rows(run_sql("SELECT file_name, text FROM corpus_files", folder))


@pytest.fixture(scope="module")
def postings(documents):
    return brute_force.postings(documents)


@pytest.fixture(scope="module")
def logged(folder, postings):
    """Map each distinct non-null query in the search log to its full, exact ranking."""
    texts = table_to_rows(run_sql("SELECT DISTINCT query_text FROM search_log", folder))
    return {
        text: brute_force.ranking(postings, text)
        for (text,) in texts
        if text is not None
    }


def test_approx_vocabulary_size(spark, folder):
    files = table_to_rows(
        run_sql("SELECT shelf, file_name, text FROM corpus_files", folder)
    )
    actual = table_to_rows(estimates.approx_vocabulary_size(spark, folder))
    assert Counter(row[0] for row in actual) == Counter(
        {None, *(file[0] for file in files)}
    )
    for shelf, n_tokens, n_terms, n_postings in actual:
        counts = brute_force.counts(
            file[1:] for file in files if shelf in (None, file[0])
        )
        assert n_tokens == counts.total()
        assert n_terms == pytest.approx(len({term for term, _ in counts}), rel=0.05)
        assert n_postings == pytest.approx(len(counts), rel=0.05)


def test_approx_idf(spark, folder, documents, postings):
    actual = table_to_rows(estimates.approx_idf(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(postings)
    assert {row[1] for row in actual} == {len(dict(documents))}
    for term, n_docs, doc_freq, idf in actual:
        assert (
            abs(doc_freq - len(postings[term])) <= 0.1 * len(postings[term])
            and doc_freq <= n_docs
        )
        assert math.isclose(idf, math.log10(1 + n_docs / doc_freq))


def test_approx_frequent_terms(spark, folder, documents):
    counts = Counter(term for _, text in documents for term in brute_force.terms(text))
    total = counts.total()
    actual = table_to_rows(estimates.approx_frequent_terms(spark, folder))
    assert {row[0] for row in actual} >= {
        term for term, n in counts.items() if n >= total / 1000
    }
    for term, estimate, n_tokens in actual:
        assert n_tokens == total
        assert abs(estimate - counts[term]) <= total / 2000 <= counts[term]


def test_approx_hit_counts(spark, folder, postings, logged):
    actual = table_to_rows(estimates.approx_hit_counts(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(logged)
    for text, n_known_terms, n_hits in actual:
        assert n_known_terms == len(set(text.split(" ")) & postings.keys())
        assert n_hits == pytest.approx(len(logged[text]), rel=0.1)


def test_approx_score_quantiles(spark, folder, postings):
    queries = table_to_rows(
        run_sql("SELECT query_id, query_text FROM saved_queries", folder)
    )
    rankings = {
        query_id: brute_force.ranking(postings, text or "")
        for query_id, text in queries
    }
    actual = table_to_rows(estimates.approx_score_quantiles(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(filter(rankings.get, rankings))
    for query_id, n_hits, max_score, *percentiles in actual:
        scores = sorted(score for _, score, _ in rankings[query_id])
        assert (n_hits, max_score) == (len(scores), pytest.approx(scores[-1]))
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = math.floor((quantile - 0.01) * n_hits)
            max_rank = math.ceil((quantile + 0.01) * n_hits)
            assert pytest.approx(value) in scores[max(min_rank - 1, 0) : max_rank]


def test_approx_top_hits(spark, folder, logged):
    actual = defaultdict(dict)
    for text, rank, doc_id, score in table_to_rows(
        estimates.approx_top_hits(spark, folder)
    ):
        actual[text][doc_id] = score
        assert score >= 0.9 * logged[text][rank - 1][1] - 1e-9
    for text, ranking in logged.items():
        assert len(actual[text]) == min(10, len(ranking))
        exact_scores = {
            doc_id: score for doc_id, score, _ in ranking if doc_id in actual[text]
        }
        assert actual[text] == pytest.approx(exact_scores)


def test_approx_nearest_documents(spark, folder, documents):
    doc_ids, _, matrix = brute_force.word_matrix(documents)
    cosines = matrix @ matrix.T - np.eye(len(doc_ids))
    actual = table_to_rows(estimates.approx_nearest_documents(spark, folder))
    assert (
        len({(row[0], row[2]) for row in actual})
        == len({row[:2] for row in actual})
        == len(actual)
    )
    for doc_id, rank, other_id, similarity in actual:
        assert 1 <= rank <= 5 and similarity > 0
        assert math.isclose(
            similarity, cosines[doc_ids.index(doc_id), doc_ids.index(other_id)]
        )
    for doc_id in {row[0] for row in actual}:
        neighbors = sorted(
            (row for row in actual if row[0] == doc_id), key=lambda row: row[1]
        )
        assert [row[1] for row in neighbors] == list(range(1, len(neighbors) + 1))
        assert neighbors == sorted(
            neighbors, key=lambda row: (-round(row[3], 6), row[2])
        )
    assert sum(row[3] for row in actual) >= 0.85 * np.sort(cosines)[:, -5:].sum()


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    text_expr = (
        "concat('all only', id, ' also', id, if(id % 250 = 0, ' some', '')) AS text"
    )
    corpus = Corpus.from_table(
        spark.range(100_000).selectExpr("id AS doc_id", text_expr)
    )
    frequent_terms = {
        term: count for term, count, _ in table_to_rows(sketches.frequent_terms(corpus))
    }
    assert frequent_terms == pytest.approx({"all": 100_000, "some": 400}, abs=150)

    sketch_df = sketches.sketch_documents(tokenize(corpus).where("term = 'all'"))
    assert len(sketch_df.first()["documents"]) < 4096
    estimate = sketches.estimate_idf(sketch_df.union(sketch_df), corpus.doc_ids).first()
    assert estimate["approx_df"] == pytest.approx(100_000, rel=0.1)
