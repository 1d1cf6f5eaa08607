import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termloom.llm import packing, queries, tokenizing
from termloom.llm.tokenizing import Encoder, tokenize_pieces
from tests.llm import samples
from tests.support import assert_same_rows, table_to_rows

histograms = st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8)
edge_case_tokens = st.sampled_from(
    [*"aZ .,!#'s5é\n\x0b\x1c\u0301\u0338\xa0Σ", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(samples.tokenizer_file())


@pytest.fixture(scope="module")
def word_encoder():
    return Encoder(Path(samples.tokenizer_file()).read_text(), by_word=True)


def encode_token_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def sequence_lengths(placements):
    """Assert that the pieces in each sequence are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.text() | st.lists(edge_case_tokens).map("".join), min_size=1))
def test_word_encoding_matches_full_text_encoding(tokenizer, word_encoder, texts):
    encoded = word_encoder.encode(pa.array(texts, pa.binary())).to_arrow().to_pylist()
    assert encoded == [
        encode_token_ids(tokenizer, text)[:-1].tobytes() for text in texts
    ]


def test_full_cache_does_not_change_token_ids(tokenizer, word_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    for text in (samples.generate_text(300, seed) for seed in range(5)):
        encoded = word_encoder.encode(pa.array([text], pa.binary()))
        assert (
            encoded.data.tobytes() == encode_token_ids(tokenizer, text)[:-1].tobytes()
        )


@settings(deadline=None, derandomize=True)
@given(histograms, st.integers(0, 80))
def test_subset_sum_is_optimal(available, capacity):
    sums = {0}
    for length in Counter(available).elements():
        sums |= {total + length for total in sums if total + length <= capacity}
    subset = packing.solve_subset_sum(available, capacity)
    assert subset <= Counter(available) and sum(subset.elements()) == max(sums)


@settings(deadline=None, derandomize=True)
@given(histograms, st.sampled_from([1, 10**12]))
def test_plan_is_compact_and_uses_each_piece_once(histogram, scale):
    histogram = {length: count * scale for length, count in histogram.items()}
    used = Counter()
    plan = list(packing.plan_patterns(histogram, 30))
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 30
        used.update({length: count * repeats for length, count in pattern.items()})
    assert used == Counter(histogram) and len(plan) <= 4 * len(histogram)


def test_placement_index_limits_join_fanout_for_skewed_lengths():
    histogram = dict.fromkeys(range(1100, 2000), 1000) | {7: 450_000}
    placements = list(packing.plan_placements(histogram, 2048))
    strides, entries = packing.index_placements(placements)
    n_candidates = sum(strides[length] for _, length, *_ in entries)
    assert (
        n_candidates
        <= 2 * sum(histogram.values())
        < sum(histogram[p.length] for p in placements)
    )


def test_packed_documents_packs_each_token_once_with_low_padding(
    spark, folder, tokenizer
):
    rows = table_to_rows(queries.packed_documents(spark, folder))
    expected = []
    for doc_id, text in samples.read_texts(folder):
        ids = encode_token_ids(tokenizer, text)
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    assert_same_rows([row[:5] for row in rows], expected)
    lengths = sequence_lengths([(row[5], row[6], row[2]) for row in rows])
    assert max(lengths, default=0) <= 2048
    assert len(lengths) <= math.ceil(1.005 * sum(lengths) / 2048)


def test_sequences_round_trip_token_ids_with_custom_tokenizer(docs_of):
    tokenizer_path = samples.tokenizer_file("byte_bpe_50k.json")
    texts = [None, samples.PASSAGE, " a  b\n"]
    docs = docs_of(enumerate(texts))
    with pytest.raises(ValueError, match="by_word"):
        tokenize_pieces(docs, tokenizer_path, 1, by_word=True)
    packed = packing.pack_pieces(
        tokenize_pieces(docs, tokenizer_path, 1, piece_tokens=20), 64
    )
    sequence_rows = table_to_rows(packing.build_sequences(packed, 64, pad_id=9))
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4") for sequence_id, ids, *_ in sequence_rows
    }
    for sequence_id, _, n_tokens, _ in sequence_rows:
        n_pads = 0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        assert sequences[sequence_id][n_tokens:].tolist() == [9] * n_pads
    restored = defaultdict(list)
    for doc_id, _, length, *_, sequence_id, offset in sorted(table_to_rows(packed)):
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    assert list(restored.values()) == [
        encode_token_ids(reference_tokenizer, text).tolist() for text in texts
    ]


def test_pack_pieces_handles_skewed_lengths_and_conflicting_columns(
    spark, many_partitions
):
    length_expr = "if(id % 3 = 0, 11, id % 16 + 1) AS length"
    pieces = spark.range(3000).selectExpr(
        "null AS doc_id", "0 AS start", length_expr, "'x' AS offset"
    )
    packed = packing.pack_pieces(samples.with_conflicting_columns(pieces), 32).toArrow()
    samples.assert_conflicting_columns_preserved(packed)
    lengths = sequence_lengths(
        table_to_rows(packed.select(["sequence_id", "offset", "length"]))
    )
    assert len(packed) == 3000 and max(lengths) == 32
    with pytest.raises(ValueError, match="1 to 15"):
        packing.pack_pieces(pieces, 15)
