"""A 64-bit covering code: the Hamming code of length 63 plus one unconstrained bit.

The syndrome of a word is the XOR of the positions of its set bits. Words with syndrome 0 are
the codewords, called anchors here. Flipping the bit at the position given by a nonzero syndrome
yields the nearest codeword (the word's home anchor), so the covering radius is 1.
"""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

COVERING_RADIUS = 1
SYNDROME_BITS = 6

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_PARITY_MASKS = np.array(
    [_BIT_MASKS[np.arange(64) >> row & 1 == 1].sum() for row in range(6)]
)


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    parities = (np.bitwise_count(words & mask) & 1 for mask in _PARITY_MASKS)
    return sum(parity << row for row, parity in enumerate(parities)).astype(np.uint64)


def syndrome_column(word: Column) -> Column:
    masks = _PARITY_MASKS.view(np.int64).tolist()
    parities = (F.bit_count(word.bitwiseAND(F.lit(mask))) % 2 for mask in masks)
    return reduce(
        operator.add, (F.shiftleft(parity, row) for row, parity in enumerate(parities))
    )


def find_home_anchors(words: np.ndarray) -> np.ndarray:
    """Decode each word to its nearest codeword (anchor), which is within the covering radius."""
    syndromes = compute_syndromes(words)
    return words ^ (syndromes > 0).astype(np.uint64) << syndromes


def hamming_ball(radius: int) -> np.ndarray:
    """Return all 64-bit words with at most ``radius`` set bits.

    Those with the same syndrome as a given word are exactly the XOR masks that map it to the
    anchors within ``radius``.
    """
    words = np.zeros(1, np.uint64)
    words_by_weight = [words]
    for _ in range(radius):
        words = (words[:, None] | _BIT_MASKS)[words[:, None] < _BIT_MASKS]
        words_by_weight.append(words)
    return np.concatenate(words_by_weight)
