"""Build and intersect the positional posting lists of a single index segment.

A segment holds a few megabytes of whole documents, with positions numbered consecutively across
them. Each document begins with a sentinel position, which is indexed under the empty term.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termloom.llm import arrays
from termloom.llm.arrays import Texts, expand_runs, sizes_to_offsets, find_run_starts

DOCUMENT_START = b""
_START_TERM, _NO_TERM = 0, -1
_GAP_TYPE = np.dtype("<u4")
_CANDIDATE_BATCH_SIZE = 1 << 18


class Phrases(NamedTuple):
    """Query phrases. Each row of ``terms`` holds indices into ``vocabulary``, padded with -1.

    ``items`` gives the item each phrase came from. Term 0 marks the start of a document.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray


class Passages(NamedTuple):
    """Word ranges, ``start`` to ``stop``, that match an ``item``.

    ``document`` identifies the containing document by its start position in the segment.
    """

    document: np.ndarray
    item: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the term id at each position, and the per-text offsets."""
    words, offsets = arrays.split_words(
        arrays.flatten(texts).lower(), arrays.ALPHANUMERIC
    )
    words = words.to_arrow().dictionary_encode()
    vocabulary = pa.concat_arrays([pa.array([DOCUMENT_START]), words.dictionary])
    terms = np.insert(words.indices.to_numpy() + 1, offsets[:-1], _START_TERM)
    return vocabulary, terms, offsets + np.arange(len(offsets))


def build_posting_lists(terms: np.ndarray) -> pa.Array:
    """Return the sorted positions of each term id as a delta-encoded binary posting list."""
    postings = terms.astype(np.int64) << 32 | np.arange(len(terms))
    postings.sort()
    positions = postings.astype(_GAP_TYPE)
    offsets = sizes_to_offsets(np.bincount(terms))
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return Texts(gaps.view(np.uint8), offsets * _GAP_TYPE.itemsize).to_arrow()


def extract_phrases(texts: pa.Array, items: np.ndarray, window: int) -> Phrases:
    """Extract each item's distinct n-grams of ``window`` words.

    A shorter text yields a single phrase, provided it has at least one word.
    """
    vocabulary, terms, offsets = dictionary_encode_words(texts)
    n_words = np.diff(offsets) - 1
    text_indices, starts = expand_runs(np.maximum(n_words - window + 1, n_words > 0))
    rows = np.full((len(text_indices), window + 1), _NO_TERM, np.int32)
    rows[:, 0] = items[text_indices]
    for word_index in range(window):
        in_bounds = word_index < n_words[text_indices]
        rows[in_bounds, word_index + 1] = terms[
            (offsets[text_indices] + 1 + starts + word_index)[in_bounds]
        ]
    rows = np.unique(rows, axis=0)
    return Phrases(vocabulary, rows[:, 1:], rows[:, 0])


class IndexSegment:
    """One segment's posting lists for the query terms, in ascending term order."""

    def __init__(self, terms: np.ndarray, posting_lists: pa.Array, n_terms: int):
        gaps = arrays.flatten(posting_lists)
        offsets = gaps.offsets // _GAP_TYPE.itemsize
        prefix_sums = sizes_to_offsets(gaps.data.view(_GAP_TYPE))
        bases = (terms.astype(np.int64) << 32) - prefix_sums[offsets[:-1]]
        # Pack (term, position) into one sorted array so one searchsorted call covers many lists.
        postings = prefix_sums[1:] + np.repeat(bases, np.diff(offsets))
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        self._sizes = np.zeros(n_terms + 1, np.int64)
        self._sizes[terms] = np.diff(offsets)
        self._firsts = sizes_to_offsets(self._sizes)
        self._sizes[_NO_TERM] = len(self._postings)
        self._documents = postings[: self._sizes[_START_TERM]]

    def search(self, phrases: Phrases, slop: int) -> Iterator[Passages]:
        """Find each phrase's words in order, with at most ``slop`` other words between them.

        Overlapping matches of an item are usually, but not always, merged into one passage.
        """
        batch_size = _CANDIDATE_BATCH_SIZE // phrases.terms.shape[1] + 1
        for offset in range(0, len(phrases.terms), batch_size):
            terms = phrases.terms[offset : offset + batch_size]
            items = phrases.items[offset : offset + batch_size]
            rarest_first = np.argsort(self._sizes[terms], axis=1)
            for phrase_ids, starts in self._candidates(terms, rarest_first[:, 0], slop):
                for word_indices in rarest_first.T[1:]:
                    term_ids = terms[phrase_ids, word_indices[phrase_ids]]
                    min_positions = starts + word_indices[phrase_ids]
                    is_match = (term_ids == _NO_TERM) | (
                        self._next(term_ids, min_positions) <= min_positions + slop
                    )
                    phrase_ids = phrase_ids[is_match]
                    starts = starts[is_match]
                phrase_ids, starts, stops = self._in_order(
                    terms, phrase_ids, starts, slop
                )
                if len(phrase_ids):
                    yield self._merge(items[phrase_ids], starts, stops)

    def _next(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``.

        If there is none, the result is greater than every valid position.
        """
        base = terms.astype(np.int64) << 32
        return self._postings[self._postings.searchsorted(base + min_positions)] - base

    def _candidates(
        self, terms: np.ndarray, rarest_indices: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (phrase, start) candidates from each phrase's rarest term."""
        rarest_terms = terms[np.arange(len(terms)), rarest_indices]
        batch_ids = (
            sizes_to_offsets(self._sizes[rarest_terms] * (slop + 1))[:-1]
            // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(np.arange(len(terms)), find_run_starts(batch_ids)[1:]):
            row_indices, candidate_indices = expand_runs(
                self._sizes[rarest_terms[batch]] * (slop + 1)
            )
            phrase_ids, (posting_indices, n_skipped) = batch[row_indices], np.divmod(
                candidate_indices, slop + 1
            )
            positions = (
                self._postings[self._firsts[rarest_terms[phrase_ids]] + posting_indices]
                & 0xFFFFFFFF
            )
            starts = positions - rarest_indices[phrase_ids] - n_skipped
            yield phrase_ids[starts > 0], starts[starts > 0]

    def _in_order(
        self, terms: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the candidates that match in order from their start, within a single document.

        Each word is matched greedily at its earliest possible position.
        """
        stops = starts
        for word_index, column in enumerate(terms.T):
            term_ids = column[phrase_ids]
            stops = (
                np.where(term_ids == _NO_TERM, stops - 1, self._next(term_ids, stops))
                + 1
            )
            within_slop = stops - starts <= word_index + 1 + (slop if word_index else 0)
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
            stops = stops[within_slop]
        same_document = self._documents.searchsorted(
            starts
        ) == self._documents.searchsorted(stops)
        return phrase_ids[same_document], starts[same_document], stops[same_document]

    def _merge(
        self, items: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Passages:
        base = items.astype(np.int64) << 32
        start_keys = np.sort(base + starts)
        stop_keys = np.sort(base + stops)
        is_disjoint = start_keys[1:] > stop_keys[:-1]
        start_keys = start_keys[np.append(True, is_disjoint)]
        stop_keys = stop_keys[np.append(is_disjoint, True)]
        items, starts = np.divmod(start_keys, 1 << 32)
        document_starts = self._documents[self._documents.searchsorted(starts) - 1]
        starts -= document_starts + 1
        return Passages(document_starts, items, starts, starts + stop_keys - start_keys)
