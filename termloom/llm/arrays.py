"""Executor-side helpers for processing text batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

WHITESPACE = b" \t\n\x0b\x0c\r"
# ASCII letters and digits, plus every byte of a non-ASCII character.
ALPHANUMERIC = bytes(
    byte for byte in range(256) if byte > 127 or bytes([byte]).isalnum()
)
NON_WHITESPACE = bytes(byte for byte in range(256) if byte not in WHITESPACE)

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Texts(NamedTuple):
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def flatten(values: pa.Array) -> Texts:
    """Return a ``Texts`` view of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def blocks(values: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``n_bytes`` plus one value, to bound task memory."""
    if len(values):
        starts = flatten(values).offsets[:-1] + np.arange(len(values))
        boundaries = [*find_run_starts(starts // n_bytes).tolist(), len(values)]
        yield from map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Batches:
    """Split record batches into ``blocks`` based on the byte size of ``column``.

    Unused Arrow memory is released to the OS after each block. Python workers are reused across
    tasks and would otherwise hold on to that memory for all later jobs.
    """
    for batch in batches:
        for block in blocks(batch[column], n_bytes):
            yield batch[block]
            pa.default_memory_pool().release_unused()


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(
    texts: Texts, word_bytes: bytes, breaks: np.ndarray | None = None
) -> tuple[Texts, np.ndarray]:
    """Tokenize into maximal runs of ``word_bytes``; return the words and per-text word offsets.

    Words are also split before each position in ``breaks``.
    """
    in_word = byte_membership_mask(texts.data, word_bytes)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    if breaks is not None:
        continues_word[breaks] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = Texts(texts.data[in_word], sizes_to_offsets(ends - starts + 1))
    return words, np.searchsorted(starts, texts.offsets)


def hash_words(words: Texts) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty string."""
    n_chunks = (np.diff(words.offsets) + 7) // 8
    word_idx, chunk_idx = expand_runs(n_chunks)
    starts = words.offsets[word_idx] + 8 * chunk_idx
    chunks = keep_low_bytes(
        sliding_uint64(words.data)[starts], words.offsets[word_idx + 1] - starts
    )
    return sum_runs(
        mix64(mix64(chunks) + chunk_idx.view(np.uint64)), sizes_to_offsets(n_chunks)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Left-shift each value to discard all but its lowest ``n_bytes`` bytes (``n_bytes`` >= 1)."""
    return values << (8 * np.maximum(8 - n_bytes, 0)).astype(np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer that maps similar inputs to dissimilar outputs."""
    mixed = values * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum values between consecutive offsets, which must span all values. Empty runs sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums
