"""Test the packed document encoding used to compute cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from termloom.operators import packed_documents


def test_varint_encoding_round_trips_small_and_large_values():
    word_ids = [[128, 1, 1 << 40], [127], [5, 16_389]]
    counts = [[1, 128, 1 << 33], [127], [2, 1]]
    encoded = packed_documents._encode_varints(pa.array(word_ids), pa.array(counts))
    row_indices, decoded_ids, tf = packed_documents._decode_varints(encoded)
    assert row_indices.tolist() == [0, 0, 0, 1, 2, 2]
    assert decoded_ids.tolist() == [1, 128, 1 << 40, 127, 5, 16_389]
    assert np.array_equal(tf, 1 + np.log10([128, 1, 1 << 33, 127, 2, 1]))
