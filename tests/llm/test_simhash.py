import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from termloom.llm import covering_code, queries, simhash
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, table_to_rows


def group_by_component(docs):
    """Group documents by connected component, as lists of (doc_id, text, fingerprint)."""
    fingerprints = [brute_force.simhash(text) for _, text in docs]
    groups = defaultdict(list)
    for (doc_id, text), fingerprint, label in zip(
        docs, fingerprints, brute_force.components(fingerprints, 2)
    ):
        groups[label].append((doc_id, text, fingerprint))
    return list(groups.values())


def min_doc_id(group):
    return min((doc_id for doc_id, *_ in group if doc_id is not None), default=None)


def test_every_word_has_an_anchor_within_the_covering_radius():
    words = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    anchors = covering_code.find_home_anchors(words)
    assert not covering_code.compute_syndromes(anchors).any()
    assert np.bitwise_count(words ^ anchors).max() == covering_code.COVERING_RADIUS
    assert (
        len(set(covering_code.hamming_ball(2)))
        == len(covering_code.hamming_ball(2))
        == 1 + 64 + 2016
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_long_texts_are_fingerprinted_without_truncation(width):
    for text in (
        samples.generate_text(30_000, 0),
        "a " * 100_000,
        "x" * 200_000 + " y",
        " " * 70_000,
    ):
        assert simhash.fingerprint(text.encode(), width) == brute_force.simhash(
            text, width
        )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_similar_pairs_match_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    values = {0, 1, 3, -1, -(2**63)}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(40):
            value ^= 1 << rng.randrange(64)
            values.add(value - 2**63)
    df = spark.createDataFrame(
        [(value,) for value in [*values, 0, 0]], "fingerprint long"
    )
    similar_pairs = [
        tuple(sorted(pair))
        for pair in table_to_rows(simhash.find_similar_pairs(df, distance))
    ]
    all_pairs = combinations(sorted(values), 2)
    assert sorted(similar_pairs) == [
        (a, b) for a, b in all_pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_near_duplicates_matches_brute_force(spark, folder):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id(group))
        for group in group_by_component(samples.read_texts(folder))
        for doc_id, _, fingerprint in group
    ]
    assert_same_rows(table_to_rows(queries.near_duplicates(spark, folder)), expected)


def test_drop_near_duplicates_keeps_one_row_per_component(docs_of, nothing_fits):
    rows = samples.EDGE_CASE_TEXTS + [
        (100 + i, "a third of all rows") for i in range(15)
    ]
    docs = samples.with_conflicting_columns(docs_of(rows))
    deduplicated = simhash.drop_near_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns
    samples.assert_conflicting_columns_preserved(deduplicated)
    result_rows = table_to_rows(deduplicated.select(["doc_id", "text"]))
    for group in group_by_component(rows):
        members = {(doc_id, text) for doc_id, text, _ in group}
        assert [row[0] for row in result_rows if row in members] == [min_doc_id(group)]
