import random

import pytest

from termloom.llm import queries
from termloom.llm.decontamination import PositionalIndex, drop_contaminated
from termloom.llm.frames import ROW_KEY
from tests.llm import brute_force, samples
from tests.support import assert_matches_sql, assert_same_rows, table_to_rows

ITEM_SCHEMA = "item_id long, text string"


def random_texts(n_texts, lengths, seed):
    """Generate texts from a tiny vocabulary so that exact and near phrase matches are common."""
    rng = random.Random(seed)
    texts = (
        " ".join(rng.choices("aAbcdef", k=rng.choice(lengths))) for _ in range(n_texts)
    )
    return list(enumerate(texts))


DOCS = random_texts(150, range(40), seed=0)


@pytest.fixture(scope="module")
def stored_index(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("positions") / "index"
    PositionalIndex.build(
        spark.createDataFrame(DOCS, ["doc_id", "text"]), path, segment_bytes=500
    )
    return PositionalIndex.open(spark, path)


def test_benchmark_overlap_matches_sql(spark, folder):
    result = queries.benchmark_overlap(spark, folder)
    assert_matches_sql(result, queries.BENCHMARK_OVERLAP_SQL, folder)


@pytest.mark.parametrize(
    "window, slop, block_bytes", [(4, 0, 300), (5, 1, 9999), (6, 4, 9999)]
)
def test_phrase_and_proximity_search_match_brute_force(
    spark, stored_index, window, slop, block_bytes
):
    items = random_texts(8, [0, 3, 5, 6, 9], seed=1) + [(8, "a b unknown c d e")]
    result = stored_index.search(
        spark.createDataFrame(items, ITEM_SCHEMA), window, slop, block_bytes
    )
    expected = brute_force.overlap(DOCS, items, window, slop)
    assert 10 < sum(row[2] > 0 for row in expected) < 140
    assert_same_rows(table_to_rows(result.drop(*ROW_KEY)), expected)


def test_empty_benchmark_has_no_matches(spark, stored_index):
    result = stored_index.search(spark.createDataFrame([], ITEM_SCHEMA))
    assert_same_rows(
        table_to_rows(result.drop(*ROW_KEY)), brute_force.overlap(DOCS, [], 10)
    )


def test_only_contaminated_rows_are_dropped(spark, docs_of, nothing_fits):
    rows = samples.EDGE_CASE_TEXTS + [(21, samples.QUESTION), (None, samples.QUESTION)]
    items = samples.EDGE_CASE_TABLES["benchmark"]
    docs = samples.with_conflicting_columns(docs_of(rows))
    result = drop_contaminated(
        docs, spark.createDataFrame(items, ITEM_SCHEMA)
    ).toArrow()
    assert result.column_names == docs.columns
    samples.assert_conflicting_columns_preserved(result)
    expected = [
        row
        for row, overlap in zip(rows, brute_force.overlap(rows, items, 10))
        if not overlap[2]
    ]
    assert_same_rows(table_to_rows(result.select(["doc_id", "text"])), expected)
