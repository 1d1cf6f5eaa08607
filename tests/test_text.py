import random

import pytest
from pyspark.sql import functions as F

from termloom.functions import records, text
from tests import brute_force
from tests.support import table_to_rows

TERM_CASES = {
    "Hello, world!": ["Hello", ",", "world", "!"],
    "don't stop": ["don", "'", "t", "stop"],
    "a , ; b": ["a", ", ;", "b"],
    "3.14 foo_bar e-mail": ["3", ".", "14", "foo_bar", "e", "-", "mail"],
    "  lead and trail  ": ["lead", "and", "trail"],
    "  (x), y.  ": ["  (", "x", "),", "y", ".  "],
    "   ": ["   "],
    "": [],
    "café Über": ["café", "Über"],
    "cafe\u0301s": ["cafe", "\u0301", "s"],
    "a,\t;b": ["a", ",\t;", "b"],
    "end.\n(next\r\n \rlast": ["end", ".", "(", "next", " ", "last"],
    "a\u00a0b\u2028c": ["a", "\u00a0", "b", "\u2028", "c"],
}


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(1)
    alphabet = "aab_7٣éж\U00010400\u0301\U0001f41f²   \t\v\f\r\n\n.,#\x85\u00a0\u2028"
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)]


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return [
        row[0]
        for row in table_to_rows(df.select(column_fn(F.col("text")).alias("result")))
    ]


def test_tokenizes_known_cases(spark):
    assert apply(spark, text.terms, TERM_CASES) == list(TERM_CASES.values())


@pytest.mark.parametrize("unit", ["terms", "words", "lines"])
def test_tokenization_matches_python_reference(spark, random_texts, unit):
    actual = apply(spark, getattr(text, unit), random_texts)
    assert [tokens or [] for tokens in actual] == list(
        map(getattr(brute_force, unit), random_texts)
    )


@pytest.mark.parametrize("term", ["a", "aa", "\U00010400", ".", "a.", "(", "\\E["])
def test_count_occurrences_matches_tokenization(spark, random_texts, term):
    actual = apply(
        spark, lambda column: text.count_occurrences(column, term), random_texts
    )
    assert actual == [brute_force.terms(value).count(term) for value in random_texts]


def test_tokenizes_very_long_character_runs(spark):
    spaces = " " * 500_000
    symbols = ".\U0001f41f " * 200_000
    texts = [
        spaces + "a",
        "a" + spaces,
        symbols + "a",
        "." + spaces + "a",
        "a\U00010400" * 200_000,
    ]
    assert apply(spark, text.terms, texts) == [
        brute_force.terms(value) for value in texts
    ]


def test_queries_split_on_spaces_only(spark):
    query = "  don't a\tb  a\tb fish, "
    expected = ["don't", "a\tb", "a\tb", "fish,"]
    assert text.split_query(query) == expected
    assert apply(spark, text.query_terms, [query]) == [expected]


def test_posting_lines_round_trip_for_valid_doc_ids(spark):
    terms = [".###", "#####", ",\t;", " ", "="]
    doc_ids = ["a b", "n#1", "ends####", "k=v", "#lead", "a#####b", "a\tb", "a\nb"]
    rows = [(term, doc_id, 1 / 3e9) for term in terms for doc_id in doc_ids]
    df = spark.createDataFrame(rows, "term string, doc_id string, value double")
    line = records.format_posting_line(*map(F.col, df.columns))
    valid_df = df.where(records.is_valid_posting_doc_id(F.col("doc_id")))
    parsed_df = valid_df.select(
        records.parse_posting_line(line).alias("fields")
    ).select("fields.*")
    assert table_to_rows(parsed_df) == [row for row in rows if row[1] in doc_ids[:4]]
