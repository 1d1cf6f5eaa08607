"""Suffix array and longest common prefix (LCP) construction for a single shard.

The suffix array is built by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and the permuted
LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009). The text is
terminated by a virtual sentinel that is smaller than every other symbol.
"""

import numpy as np

from termloom.llm.arrays import sliding_uint64, sizes_to_offsets, find_run_starts

_EMPTY = -1
_MIN_WAVE, _MAX_WAVE = 1 << 7, 1 << 15


def build_suffix_array(text: np.ndarray, alphabet_size: int = 256) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be below ``alphabet_size``."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(text, is_s_type, alphabet_size)
    suffix_array = buckets.induce(lms_positions)
    if len(lms_positions) < 2:
        return suffix_array
    # At this point the leftmost S-type (LMS) suffixes are sorted only by their LMS substrings.
    lms_indices = np.cumsum(is_lms, dtype=np.int32) - 1
    lms_order = lms_indices[suffix_array[is_lms[suffix_array]]]
    del suffix_array, lms_indices
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if (n_ranks := int(ranks.max()) + 1) < len(ranks):
        lms_order = build_suffix_array(ranks, n_ranks)
    return buckets.induce(lms_positions[lms_order])


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length in bytes with its suffix array predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is reducible: it is the previous
    position's value minus one. Only irreducible values are computed by direct comparison.
    """
    size = len(text)
    positions = np.arange(size, dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text[predecessors[1:] - 1]
    )
    left = positions[~is_reducible]
    right = predecessors[~is_reducible]
    match_ends = np.zeros(size, np.int32)
    match_ends[left] = left + _common_prefix_lengths(
        text, left, right, size - np.maximum(left, right)
    )
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols shares a type."""
    run_starts = find_run_starts(text)
    symbols = text[run_starts]
    is_s_type_run = np.append(symbols[:-1] < symbols[1:], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


class _Buckets:
    """Suffix array buckets by first symbol, each holding L-type suffixes followed by S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, alphabet_size: int):
        self._text = text
        self._borders = sizes_to_offsets(np.bincount(text, minlength=alphabet_size))
        s_type_counts = np.bincount(text[is_s_type], minlength=alphabet_size)
        sub_bucket_sizes = np.column_stack(
            [np.diff(self._borders) - s_type_counts, s_type_counts]
        ).ravel()
        self._is_smaller_slot = np.repeat(
            np.tile([False, True], alphabet_size), sub_bucket_sizes
        )
        # For each position, the preceding symbol if its suffix has the given type, else _EMPTY.
        symbols = text.astype(np.int16 if alphabet_size < 1 << 15 else np.int32)
        self._larger_before = np.insert(np.where(is_s_type, _EMPTY, symbols), 0, _EMPTY)
        self._smaller_before = np.insert(
            np.where(is_s_type, symbols, _EMPTY), 0, _EMPTY
        )

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of the LMS suffixes in each bucket."""
        size = len(self._text)
        heads = self._borders[:-1].copy()
        tails = size - self._borders[1:]
        # Suffix 0 induces nothing, so it is a safe placeholder for slots that the first scan skips.
        suffix_array = self._is_smaller_slot.astype(np.int32) + _EMPTY
        for stop in range(len(lms_suffixes), 0, -_MAX_WAVE):
            batch = lms_suffixes[max(stop - _MAX_WAVE, 0) : stop][::-1]
            _append_to_buckets(suffix_array[::-1], tails, batch, self._text[batch])
        _append_to_buckets(suffix_array, heads, np.array([size - 1]), self._text[-1:])
        _induce_sort(suffix_array, heads, self._larger_before)
        suffix_array[self._is_smaller_slot] = _EMPTY
        reversed_array = suffix_array[::-1].copy()
        _induce_sort(reversed_array, size - self._borders[1:], self._smaller_before)
        return reversed_array[::-1]


def _induce_sort(
    suffix_array: np.ndarray, heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Scan ``suffix_array`` left to right, appending each suffix's text predecessor to its bucket.

    Predecessors are only written to empty slots, so all slots up to the next empty one are final
    and can be processed as one vectorized batch (a wave). For short batches, as in periodic text,
    a scalar loop is faster.
    """
    suffix_view, heads_view, symbols_view = map(
        memoryview, (suffix_array, heads, preceding_symbols)
    )
    position, lookahead = 0, _MAX_WAVE
    while position < len(suffix_array):
        batch = suffix_array[position : position + lookahead]
        min_index = batch.argmin()
        if batch[min_index] == _EMPTY:
            batch = batch[:min_index]
        lookahead = min(2 * len(batch) + 16 * _MIN_WAVE, _MAX_WAVE)
        if len(batch) < _MIN_WAVE:
            for suffix in suffix_view[position : position + _MIN_WAVE]:
                if (symbol := symbols_view[suffix]) >= 0:
                    suffix_view[heads_view[symbol]] = suffix - 1
                    heads_view[symbol] += 1
            position += _MIN_WAVE
        else:
            symbols = preceding_symbols.take(batch)
            inducing_indices = (symbols >= 0).nonzero()[0]
            _append_to_buckets(
                suffix_array,
                heads,
                batch[inducing_indices] - 1,
                symbols[inducing_indices],
            )
            position += len(batch)


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    suffixes: np.ndarray,
    symbols: np.ndarray,
):
    """Write up to ``_MAX_WAVE`` suffixes, in order, to the next free slots of their buckets."""
    indices = np.arange(len(suffixes))
    sort_keys = symbols.astype(np.int64) << 16 | indices
    sort_keys.sort()
    buckets = sort_keys >> 16
    first_indices = find_run_starts(buckets)
    heads[buckets[first_indices]] -= first_indices
    slots = heads[buckets] + indices
    suffix_array[slots] = suffixes[sort_keys & 0xFFFF]
    last_indices = first_indices - 1
    heads[buckets[last_indices]] = slots[last_indices] + 1


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    # The last substring contains the sentinel, so it is always unique.
    lengths = np.append(np.diff(lms_positions) + 1, 0)[lms_order] * text.itemsize
    starts = lms_positions[lms_order] * text.itemsize
    is_equal = lengths[1:] == lengths[:-1]
    candidate_lengths = lengths[1:][is_equal]
    prefix_lengths = _common_prefix_lengths(
        text.view(np.uint8),
        starts[1:][is_equal],
        starts[:-1][is_equal],
        candidate_lengths,
    )
    is_equal[is_equal.copy()] = prefix_lengths == candidate_lengths
    ranks = np.zeros(len(lms_order), np.int32)
    ranks[lms_order[1:]] = np.cumsum(~is_equal, dtype=np.int32)
    return ranks


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at ``limits``."""
    words = sliding_uint64(data)
    lengths = np.zeros(len(left), np.int32)
    active_pairs, offset = np.flatnonzero(limits), 0
    while len(active_pairs):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lengths[active_pairs] += (
            np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
        )
        offset += 8
        active_pairs = active_pairs[(diff_bits == 0) & (limits[active_pairs] > offset)]
    return np.minimum(lengths, limits)
