"""Small hand-computed test cases for operator behaviour that is easy to get wrong."""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termloom.operators import matching, posting_lists, query_log, suggestions, versions
from termloom.operators.indexing import count_terms, tokenize
from termloom.streaming.feeds import CHANGE_SCHEMA, FILE_SCHEMA, REQUEST_SCHEMA
from tests.odd_tables import SECONDS_PER_DAY, timestamp_at, make_change
from tests.support import assert_same_rows, table_to_rows

DOCUMENTS = [
    ("a", "red fish"),
    ("b", "red, fish\nred\nfish"),
    ("c", "Blue fin"),
    ("d", "o o o"),
]


@pytest.fixture
def log_of(spark):
    """Return a factory that builds a query log from (user_id, query_text, seconds) tuples."""

    def make_log(requests):
        rows = [
            (n, *fields, timestamp_at(seconds), timestamp_at(seconds))
            for n, (*fields, seconds) in enumerate(requests)
        ]
        return spark.createDataFrame(rows, REQUEST_SCHEMA)

    return make_log


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (
            matching.boolean_search,
            {"red fish -,": "a", "fish|fin": "abc", "red fin": "", "-o": ""},
        ),
        (matching.phrase_search, {"red fish": "a", "red , fish": "b", "fish red": ""}),
        (matching.prefix_search, {"fi*": "abc", "fish*": "ab", "fi": "", "*": ""}),
        (matching.case_folded_search, {"BLUE": "c", "Red o": "abd"}),
    ],
)
def test_search_returns_matching_documents(corpus_of, queries_of, search, expected):
    hits = search(corpus_of(DOCUMENTS), queries_of(expected)).select(
        "query_id", "doc_id"
    )
    expected_rows = [
        (query_id, doc_id)
        for query_id, ids in enumerate(expected.values())
        for doc_id in ids
    ]
    assert_same_rows(table_to_rows(hits), expected_rows)


def test_phrase_search_counts_overlapping_matches(corpus_of, queries_of):
    hits = matching.phrase_search(corpus_of(DOCUMENTS), queries_of(["o o"]))
    assert table_to_rows(hits.select("doc_id", "n_matches")) == [("d", 2)]


def test_suggestions_match_brute_force_edit_search(corpus_of, log_of):
    rng, alphabet = random.Random(2), "abA\U00010400"

    def random_word():
        return "".join(rng.choices(alphabet, k=rng.randint(1, 5)))

    def generate_edits(term):
        for head, tail in ((term[:i], term[i:]) for i in range(len(term) + 1)):
            yield from (head + tail[1:], head + tail[1:2] + tail[:1] + tail[2:])
            yield from (
                head + letter + rest for letter in alphabet for rest in (tail, tail[1:])
            )

    texts = [random_word() for _ in range(80)]
    query_terms = {random_word() for _ in range(300)}
    doc_freq, expected = Counter(texts), []
    for term in query_terms - doc_freq.keys():
        best = min(
            doc_freq.keys() & generate_edits(term),
            key=lambda word: (-doc_freq[word], word),
            default=None,
        )
        expected.append((term, 1, best, doc_freq.get(best)))
    corpus = corpus_of([(str(i), text) for i, text in enumerate(texts)])
    result = suggestions.spelling_suggestions(
        corpus, log_of((None, term, 0) for term in query_terms)
    )
    assert_same_rows(table_to_rows(result), expected)


def test_rewrite_requires_consecutive_requests_by_same_user_within_time_limit(
    corpus_of, log_of
):
    at_time_limit = [(1, "rde", 0), (1, "red", 120)]
    past_time_limit = [(2, "fsh", 0), (2, "fish", 120.001)]
    non_consecutive = [(3, "fni", 0), (3, None, 1), (3, "fin", 2)]
    different_users = [(4, "oo", 0), (5, "o", 1), (None, "oo", 2), (None, "o", 3)]
    log = log_of(at_time_limit + past_time_limit + non_consecutive + different_users)
    assert table_to_rows(query_log.query_rewrites(corpus_of(DOCUMENTS), log)) == [
        ("rde", "red", 1, 1)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_long_posting_list_is_complete_and_sorted(spark):
    counts = spark.range(40_000).selectExpr("'x' AS term", "id AS doc_id", "1L AS cnt")
    (actual,) = table_to_rows(
        posting_lists.build_inverted_index(counts).select(
            "df", F.col("postings.doc_id")
        )
    )
    assert actual == (40_000, list(range(40_000)))


def test_only_last_posting_block_is_partial(corpus_of):
    corpus = corpus_of([(doc_id, "x") for doc_id in "ecadb"])
    blocks = posting_lists.build_posting_blocks(
        count_terms(tokenize(corpus)), corpus.doc_ids, 2
    )
    expected = [(0, ["a", "b"]), (1, ["c", "d"]), (2, ["e"])]
    assert sorted(table_to_rows(blocks.select("block_no", "doc_ids"))) == expected


def test_change_at_midnight_is_visible_from_next_as_of_date(spark):
    files = spark.createDataFrame([(1, "s", "f", "old", None, "x")], FILE_SCHEMA)
    changes = spark.createDataFrame(
        [make_change(1, 1, "put", "new", "x", SECONDS_PER_DAY)], CHANGE_SCHEMA
    )
    dates = [datetime.date(2025, 1, day) for day in (2, 3)]
    hits = versions.search_as_of(files, changes, "x", dates).select("as_of", "doc_id")
    assert sorted(table_to_rows(hits)) == list(zip(dates, ["old", "new"]))


def test_suggestions_for_long_terms(corpus_of, log_of):
    words = [
        "".join(random.Random(n).choices("abcé", k=n))
        for n in (47, 48, 49, 50, 100_000)
    ]
    expected = {}
    for word in words:
        for head, tail in ((word[:i], word[i:]) for i in (0, len(word) // 2 - 1, -2)):
            edited_tails = [
                "x" + tail,
                "x" + tail[1:],
                tail[1:],
                tail[1::-1] + tail[2:],
                tail + "x",
            ]
            expected |= {
                head + suffix: word for suffix in edited_tails if suffix != tail
            }
            expected[head + "xx" + tail[2:]] = None
    corpus = corpus_of([(str(i), word) for i, word in enumerate(words)])
    result = suggestions.spelling_suggestions(
        corpus, log_of((None, term, 0) for term in expected)
    )
    assert dict(table_to_rows(result.select("term", "suggestion"))) == expected
