"""Split texts into segments so that identical windows always fall in segments with the same key.

A window's key is the minimum hash over its fixed-length substrings. That substring is its anchor,
or minimizer (Roberts et al., 2004). Adjacent windows usually share an anchor and form one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from termloom.llm.arrays import (
    Texts,
    sliding_uint64,
    expand_runs,
    keep_low_bytes,
    mix64,
)

_CHUNK_WINDOWS = 1 << 16
_MAX_SEGMENT_WINDOWS = 1 << 10


class Segments(NamedTuple):
    """Segment ``i`` contains the windows starting at ``start[i]:stop[i]`` in text ``row[i]``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray
    anchor_recurs: np.ndarray


def split_into_segments(texts: Texts, window: int, anchor: int) -> Segments:
    """Assign every window of every text to exactly one segment."""
    empty = Segments(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))
    segments = Segments(
        *map(np.concatenate, zip(empty, *_iter_segment_chunks(texts, window, anchor)))
    )
    # Cap the segment length, since periodic text can keep the same key indefinitely.
    segment_indices, part_indices = expand_runs(
        -((segments.start - segments.stop) // _MAX_SEGMENT_WINDOWS)
    )
    parts = Segments(*(values[segment_indices] for values in segments))
    start = parts.start + part_indices * _MAX_SEGMENT_WINDOWS
    return parts._replace(
        start=start, stop=np.minimum(start + _MAX_SEGMENT_WINDOWS, parts.stop)
    )


def _iter_segment_chunks(texts: Texts, window: int, anchor: int) -> Iterator[Segments]:
    """Yield segments, processing the bytes in chunks that fit in the CPU cache."""
    data, offsets = texts
    text_boundaries = np.union1d(offsets, offsets - window + 1)
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_WINDOWS):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + window - 1], anchor
        )
        anchor_positions = _rolling_argmin(hashes, window - anchor + 1)
        keys = hashes.view(np.int64)[anchor_positions]
        is_split = np.ones(len(keys) + 1, bool)
        is_split[1:-1] = keys[1:] != keys[:-1]
        is_split[
            text_boundaries[
                slice(
                    *text_boundaries.searchsorted(
                        [chunk_start, chunk_start + len(keys)]
                    )
                )
            ]
            - chunk_start
        ] = True
        splits = np.flatnonzero(is_split)
        row = offsets.searchsorted(splits[:-1] + chunk_start, "right") - 1
        within_text = splits[:-1] + chunk_start + window <= offsets[row + 1]
        row = row[within_text]
        start = splits[:-1][within_text]
        stop = splits[1:][within_text]
        shift = chunk_start - offsets[row]
        anchor_recurs = anchor_positions[start] != anchor_positions[stop - 1]
        yield Segments(row, start + shift, stop + shift, keys[start], anchor_recurs)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = mix64(keep_low_bytes(sliding_uint64(data)[: len(data) - width + 1], width))
    while step := min(width, length - width):
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        width += step
    return hashes


def _rolling_argmin(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the first argmin in each window of ``length`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, length - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & index_mask).view(np.int64)
