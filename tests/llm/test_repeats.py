import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import queries, repeats
from termloom.llm.arrays import flatten
from termloom.llm.segments import split_into_segments
from termloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, table_to_rows

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40).map(bytes)
repetitive_bytes = st.builds(
    lambda a, n, b: a * n + b + a,
    small_alphabet_bytes,
    st.integers(0, 12),
    small_alphabet_bytes,
)


@settings(deadline=None, derandomize=True)
@given(repetitive_bytes | st.binary())
def test_suffix_array_and_lcp_match_naive_sort(text):
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        compute_permuted_lcp(symbols, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


def test_suffix_array_sorts_large_shard_in_batches():
    text = np.frombuffer(
        (samples.generate_text(50_000, 0) * 2 + "ab" * 3000).encode(), np.uint8
    )
    suffix_array = build_suffix_array(text)
    ranks = np.zeros(len(text) + 1, np.int64)
    ranks[suffix_array] = np.arange(1, len(text) + 1)
    # Suffixes are sorted if and only if (first symbol, rank of the remainder) strictly increases.
    assert (
        np.diff(text[suffix_array].astype(np.int64) << 32 | ranks[suffix_array + 1]) > 0
    ).all()


@pytest.mark.parametrize("window, anchor", [(1, 1), (12, 3), (12, 12), (200, 48)])
def test_each_window_maps_to_one_segment_with_content_defined_key(window, anchor):
    texts = [
        b"",
        samples.generate_text(12_000, 0).encode() * 2,
        b"x" * 3000,
        b"short",
        b"ab" * 150,
    ]
    keys_by_window, positions = defaultdict(set), []
    for row, start, stop, key, _ in zip(
        *split_into_segments(flatten(pa.array(texts)), window, anchor)
    ):
        for offset in range(start, stop):
            keys_by_window[texts[row][offset : offset + window]].add(key)
            positions.append((row, offset))
    assert positions == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]
    assert all(len(keys) == 1 for keys in keys_by_window.values())


def test_repeated_substrings_matches_brute_force(spark, folder):
    docs = samples.read_texts(folder)
    sizes = [len((text or "").encode()) for _, text in docs]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for size, (doc_id, spans, remaining) in zip(
            sizes, brute_force.repeats(docs, 200)
        )
    ]
    assert_same_rows(
        table_to_rows(queries.repeated_substrings(spark, folder)), expected
    )


@pytest.mark.parametrize("shard_bytes", [400, 3200])
def test_find_repeats_splits_skewed_keys_without_broadcast(
    docs_of, nothing_fits, shard_bytes
):
    rng = random.Random(0)

    def generate_noise() -> str:
        return "".join(rng.choices("abcé", k=rng.randint(0, 40)))

    common_phrases = [
        "a line in most texts",
        "a passage that is longer than the window",
        "",
    ]
    docs = [
        (doc_id, generate_noise() + rng.choice(common_phrases) + generate_noise())
        for doc_id in range(400)
    ]
    result = repeats.find_repeats(
        docs_of(docs), min_length=25, shard_bytes=shard_bytes
    ).drop("text")
    assert_same_rows(table_to_rows(result), brute_force.repeats(docs, 25))


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(docs_of):
    docs = samples.with_conflicting_columns(docs_of(samples.EDGE_CASE_TEXTS))
    cleaned = repeats.remove_repeats(docs).toArrow()
    assert cleaned.column_names == docs.columns
    samples.assert_conflicting_columns_preserved(cleaned)
    expected = brute_force.remove_repeated_spans(samples.EDGE_CASE_TEXTS, 200)
    assert_same_rows(table_to_rows(cleaned.select(["doc_id", "text"])), expected)
