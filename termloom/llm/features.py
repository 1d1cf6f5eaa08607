"""Feature extraction for the text classifiers: hashed words and surface statistics."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termloom.llm import arrays
from termloom.llm.arrays import Texts, expand_runs, sizes_to_offsets, find_run_starts

N_HASH_BUCKETS = 1 << 20
FEATURE_SCHEMA = "slots array<int>, values array<float>, dense array<float>"

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&|<>@^~=+_/\\",
    b"\n",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_NOT_LINE_FEED = bytes(byte for byte in range(256) if byte != ord("\n"))
N_STATISTICS = len(_BYTE_CLASSES) + 7


class Rows(NamedTuple):
    """Feature rows: a CSR matrix (``slots``, ``values``, ``offsets``) and a ``dense`` matrix."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    dense: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The row index of each sparse value."""
        return _offsets_to_row_indices(self.offsets)

    def take(self, indices: np.ndarray) -> "Rows":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        row_indices, positions = expand_runs(sizes)
        entry_indices = self.offsets[indices][row_indices] + positions
        sparse = (
            self.slots[entry_indices],
            self.values[entry_indices],
            sizes_to_offsets(sizes),
        )
        return Rows(*sparse, self.dense[indices])

    def to_arrow(self) -> pa.Array:
        dense_offsets = np.arange(len(self.dense) + 1) * self.dense.shape[1]
        list_arrays = [
            pa.ListArray.from_arrays(self.offsets, self.slots.astype(np.int32)),
            pa.ListArray.from_arrays(self.offsets, self.values.astype(np.float32)),
            pa.ListArray.from_arrays(
                dense_offsets, self.dense.astype(np.float32).ravel()
            ),
        ]
        return pa.StructArray.from_arrays(list_arrays, ["slots", "values", "dense"])

    @classmethod
    def from_arrow(cls, rows: pa.StructArray, n_dense: int) -> "Rows":
        slots, values, dense = (field.flatten().to_numpy() for field in rows.flatten())
        offsets = sizes_to_offsets(rows.field("slots").value_lengths().to_numpy())
        return cls(slots, values, offsets, dense.reshape(len(rows), n_dense))


class Words(NamedTuple):
    """Hashes of the lowercased words in a batch of texts, with per-text ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, alphabet: bytes = arrays.ALPHANUMERIC) -> "Words":
        words, offsets = arrays.split_words(texts.lower(), alphabet)
        return cls(arrays.hash_words(words), offsets)

    def count(self, n_slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct hash buckets, their word counts, and per-text offsets."""
        slots = (self.hashes >> np.uint64(32)).view(np.int64) % n_slots
        keys = _offsets_to_row_indices(self.offsets) << 32 | slots
        keys.sort()
        run_starts = find_run_starts(keys)
        counts = np.diff(run_starts, append=len(keys))
        return (
            keys[run_starts] & 0xFFFFFFFF,
            counts,
            run_starts.searchsorted(self.offsets),
        )

    def repeated_share(self) -> np.ndarray:
        """Return the fraction of each text's words that duplicate an earlier word."""
        n_words = np.diff(self.offsets)
        n_distinct = np.diff(self.count(1 << 32)[2])
        return (n_words - n_distinct) / np.maximum(n_words, 1)

    def with_predecessors(self) -> "Words":
        """Build n-gram hashes by combining each hash with the previous one in the same text."""
        previous_hashes = np.append(np.uint64(0), arrays.mix64(self.hashes))
        previous_hashes[self.offsets] = 0
        return self._replace(hashes=arrays.mix64(self.hashes + previous_hashes[:-1]))


def compute_text_statistics(texts: Texts, words: Words) -> np.ndarray:
    """Return ``N_STATISTICS`` features per text: lengths, repetition and byte class frequencies."""
    lines = Words.of(texts, _NOT_LINE_FEED)
    n_bytes, n_words, n_lines = (
        np.diff(ragged.offsets) for ragged in (texts, words, lines)
    )
    n_classes = len(_BYTE_CLASSES) + 1
    class_ids = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    classified_positions = np.flatnonzero(class_ids > 0)
    bin_ids = (
        _offsets_to_row_indices(classified_positions.searchsorted(texts.offsets))
        * n_classes
        + class_ids[classified_positions]
    )
    class_counts = np.bincount(bin_ids, minlength=len(n_bytes) * n_classes).reshape(
        -1, n_classes
    )[:, 1:]
    bigrams = words.with_predecessors()
    lengths = n_words, n_bytes / (n_words + 1), n_words / (n_lines + 1)
    repetition_units = words, bigrams, bigrams.with_predecessors(), lines
    class_features = np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None])
    return np.column_stack(
        [
            *map(np.log1p, lengths),
            *map(Words.repeated_share, repetition_units),
            class_features,
        ]
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
