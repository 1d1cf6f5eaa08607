"""Exact substring deduplication using sharded suffix arrays.

A window is a substring of ``min_length`` bytes. A single suffix array cannot cover a whole corpus,
so the texts are partitioned by content, which puts identical windows in the same shard:

1. Split the texts into keyed segments and shuffle only the keys. If a key occurs once, all
   windows in its segment are unique. This resolves most of a corpus.
2. Shuffle the remaining segments with their bytes, then deduplicate and count them. Segments
   of a hot key that is too large for one shard are split again using longer anchors.
3. Group identical windows in each shard using its suffix array and longest common prefix (LCP)
   array. A window is unique if it is the only one in its group.

Only unique windows are mapped back to their documents; all others are repeats. A passage shared
by a billion documents is therefore pre-aggregated before every shuffle and never joined back.
Hashes are used only for partitioning, so key collisions add work but do not affect the result.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import Batches, flatten, find_run_starts, split_batches
from termloom.llm.frames import (
    ROW_KEY,
    column,
    row_key,
    unnest_input_columns,
    utf8_bytes,
    nest_input_columns,
)
from termloom.llm.segments import split_into_segments
from termloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from termloom.plans.joins import Measured, join, measure
from termloom.plans.partitioning import shuffle_partitions, repartition_if_few_files
from termloom.plans.scratch import cleans_up_scratch, stage

# Anchor lengths as fractions of the window length. At 1.0, each key identifies a single window.
_ANCHOR_FRACTIONS = (0.24, 0.64, 0.92, 1.0)
_BATCH_BYTES = 4 << 20
_KEYS_PER_SHARD = 2
_SEPARATOR = 0xFF

_RANGES_SCHEMA = "id_hash long, text_hash long, start long, stop long"
_KEYED_RANGES_SCHEMA = f"{_RANGES_SCHEMA}, key long, copies long"
_SEGMENTS_SCHEMA = (
    "id_hash long, text_hash long, start long, bytes binary, key long, copies long"
)


@cleans_up_scratch
def find_repeats(
    docs: DataFrame,
    min_length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``repeated_spans`` (maximal ``start`` to ``stop`` byte ranges) and ``kept_bytes``.

    A byte of the UTF-8 text is repeated if it falls in a window that also occurs at another
    position, in the same document or a different one. Every occurrence is marked, including the
    first, so duplicate texts and rows keep no bytes. Null texts, empty texts and texts shorter
    than a window have no spans. Each task needs about 60 times ``shard_bytes`` of memory.
    """
    if min_length < 1:
        raise ValueError(f"min_length must be positive, got {min_length}")
    anchor_lengths = sorted(
        {max(round(fraction * min_length), 1) for fraction in _ANCHOR_FRACTIONS}
    )
    nested_df = nest_input_columns(docs, *row_key(id_column, text_column))
    text = F.coalesce(F.col("row")[text_column].cast("binary"), F.lit(b""))
    texts = docs.select(
        *row_key(id_column, text_column), utf8_bytes(text_column).alias("bytes")
    )
    texts = repartition_if_few_files(texts.where(F.length("bytes") >= min_length))

    resolved_ranges = _merge_ranges_by_document(
        _find_unique_key_ranges(texts, min_length, anchor_lengths[0])
    )
    passages = _get_unresolved_passages(texts, resolved_ranges, min_length)
    shards = _partition_segments(passages, min_length, anchor_lengths, shard_bytes)
    shard_ranges = shards.mapInArrow(
        partial(_search_shards, min_length, shard_bytes), _RANGES_SCHEMA
    )
    unique_ranges = _merge_ranges_by_document(
        shard_ranges.union(resolved_ranges.rows.select(*ROW_KEY, F.inline("unique")))
    )

    text_length = F.length(text).cast("long")
    annotated_df = join(nested_df, unique_ranges, ROW_KEY, "left").withColumn(
        "kept", _retained_spans(text_length, min_length)
    )
    kept_bytes = _concatenate(_map_spans(text, F.col("kept"), _slice_bytes)).cast(
        "binary"
    )
    return unnest_input_columns(
        annotated_df,
        {
            "repeated_spans": _complement_spans(F.col("kept"), text_length),
            "kept_bytes": kept_bytes,
        },
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, keeping all rows and columns.

    Characters partially covered by a span are also removed, so texts remain valid UTF-8. Texts
    without repeats, including nulls, are unchanged. A fully repeated text becomes empty.
    """
    nested_df = nest_input_columns(
        docs, column(id_column).alias("doc_id"), column(text_column).alias("text")
    )
    nested_df = nested_df.withColumn(
        "row", F.col("row").withField(f"`{text_column}`", F.lit(""))
    )
    text = utf8_bytes("text")
    repeated_spans = F.col("repeated_spans")
    retained_spans = _complement_spans(repeated_spans, F.length(text).cast("long"))
    fragments = _map_spans(text, retained_spans, _slice_whole_characters)
    cleaned_text = F.when(F.size(repeated_spans) == 0, F.col("text")).otherwise(
        _concatenate(fragments)
    )
    row = F.col("row").withField(f"`{text_column}`", cleaned_text)
    return unnest_input_columns(
        find_repeats(nested_df, min_length).select(row.alias("row"))
    )


def _find_unique_key_ranges(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    keyed_ranges = texts.mapInArrow(
        partial(_emit_keyed_ranges, window, anchor), _KEYED_RANGES_SCHEMA
    )
    return _sum_copies(keyed_ranges, "key").where(F.col("copies") == 1)


def _sum_copies(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` by key. The other columns are only meaningful where the sum is 1."""
    other_aggs = (
        F.min(name).alias(name) for name in df.columns if name not in (*keys, "copies")
    )
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *other_aggs)


def _merge_ranges_by_document(ranges: DataFrame) -> Measured:
    """Collect disjoint ranges into a sorted ``unique`` array per document, merging adjacent ones."""
    endpoint_aggs = F.collect_list("start").alias("starts"), F.collect_list(
        "stop"
    ).alias("stops")
    endpoints_df = ranges.repartition(*ROW_KEY).groupBy(*ROW_KEY).agg(*endpoint_aggs)
    starts = F.sort_array(F.array_except("starts", "stops"))
    stops = F.sort_array(F.array_except("stops", "starts"))
    return measure(
        endpoints_df.select(
            *ROW_KEY, F.zip_with(starts, stops, _make_span).alias("unique")
        )
    )


def _get_unresolved_passages(
    texts: DataFrame, resolved_ranges: Measured, window: int
) -> DataFrame:
    """Return the passages whose windows are not yet known to be unique."""

    def extract_passage(text: Column, window_range: Column) -> Column:
        byte_span = _make_span(
            window_range["start"], window_range["stop"] + (window - 1)
        )
        return F.struct(
            window_range["start"].alias("start"),
            _slice_bytes(text, byte_span).alias("bytes"),
        )

    unresolved_ranges = _complement_spans(
        F.col("unique"), F.length("bytes").cast("long") - (window - 1)
    )
    passages = F.inline(_map_spans(F.col("bytes"), unresolved_ranges, extract_passage))
    copies = F.lit(1).alias("copies")
    return join(texts, resolved_ranges, ROW_KEY, "left").select(
        *ROW_KEY, passages, copies
    )


def _partition_segments(
    passages: DataFrame, window: int, anchor_lengths: list[int], shard_bytes: int
) -> DataFrame:
    """Return distinct segments, partitioned and sorted by key, with at most half a shard per key."""
    segment_dfs = []
    for anchor in anchor_lengths:
        raw_segments = passages.mapInArrow(
            partial(_segment_passages, window, anchor), _SEGMENTS_SCHEMA
        )
        segments = stage(_sum_copies(raw_segments, "key", "bytes"))
        key_sizes = segments.groupBy("key").agg(F.sum(F.length("bytes")).alias("load"))
        hot_keys = measure(
            key_sizes.where(F.col("load") > shard_bytes / _KEYS_PER_SHARD).select("key")
        )
        if not hot_keys.n_rows or anchor == window:
            segment_dfs.append(segments)
            break
        segment_dfs.append(join(segments, hot_keys, "key", "anti"))
        passages = join(segments, hot_keys, "key", "semi")
    segments = reduce(DataFrame.unionByName, segment_dfs)
    n_partitions = shuffle_partitions(passages.sparkSession)
    return segments.repartition(n_partitions, "key").sortWithinPartitions("key")


def _make_span(start: Column, stop: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), stop.cast("long").alias("stop"))


def _drop_empty_spans(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["start"] < span["stop"])


def _complement_spans(spans: Column, end: Column) -> Column:
    """Return the gaps in sorted, disjoint spans between 0 and ``end``. Null is treated as empty."""
    starts = F.array_prepend(
        F.coalesce(spans["stop"], F.array()), F.lit(0).cast("long")
    )
    stops = F.array_append(F.coalesce(spans["start"], F.array()), end)
    return _drop_empty_spans(F.zip_with(starts, stops, _make_span))


def _retained_spans(text_length: Column, window: int) -> Column:
    """Return the spans of bytes that are covered only by unique windows."""

    def to_retained_span(window_range: Column) -> Column:
        start = F.when(
            window_range["start"] > 0, window_range["start"] + (window - 1)
        ).otherwise(0)
        stop = F.when(
            window_range["stop"] + (window - 1) < text_length, window_range["stop"]
        ).otherwise(text_length)
        return _make_span(start, stop)

    full_span = F.array(_make_span(F.lit(0), text_length))
    return _drop_empty_spans(
        F.when(text_length < window, full_span).otherwise(
            F.transform("unique", to_retained_span)
        )
    )


def _map_spans(
    text: Column, spans: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn`` to each span. Binding the text to a lambda variable avoids per-span copies."""
    return F.transform(
        F.array(text), lambda data: F.transform(spans, partial(slice_fn, data))
    )[0]


def _concatenate(fragments: Column) -> Column:
    return F.concat_ws("", fragments.cast("array<string>"))


def _slice_bytes(text: Column, span: Column) -> Column:
    start = span["start"].cast("int")
    stop = span["stop"].cast("int")
    return F.substring(text, start + 1, stop - start)


def _slice_whole_characters(text: Column, span: Column) -> Column:
    """Return the bytes of a span, dropping partial UTF-8 characters at either end."""

    def align_to_char_boundary(position: Column, step: int) -> Column:
        def skip_continuation_byte(offset: Column, _: Column) -> Column:
            is_continuation = _slice_bytes(
                text, _make_span(offset, offset + 1)
            ).between(b"\x80", b"\xbf")
            return F.when(is_continuation, offset + step).otherwise(offset)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(3)), position, skip_continuation_byte
        )

    return _slice_bytes(
        text,
        _make_span(
            align_to_char_boundary(span["start"], 1),
            align_to_char_boundary(span["stop"], -1),
        ),
    )


def _emit_keyed_ranges(window: int, anchor: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "bytes", _BATCH_BYTES):
        segments = split_into_segments(flatten(batch["bytes"]), window, anchor)
        # A segment with a repeated anchor may contain the same window twice.
        copies = 1 + segments.anchor_recurs.astype(np.int64)
        yield _rows(
            batch,
            segments.row,
            start=segments.start,
            stop=segments.stop,
            key=segments.key,
            copies=copies,
        )


def _segment_passages(window: int, anchor: int, batches: Batches) -> Batches:
    # Segments overlap more as the anchor gets longer, so shrink the input batches to compensate.
    batch_bytes = max(_BATCH_BYTES * (window - anchor + 1) // (2 * window), 1)
    for batch in split_batches(batches, "bytes", batch_bytes):
        passages = flatten(batch["bytes"])
        segments = split_into_segments(passages, window, anchor)
        data, base_offsets = passages.data.tobytes(), passages.offsets[segments.row]
        spans = zip(
            (base_offsets + segments.start).tolist(),
            (base_offsets + segments.stop + window - 1).tolist(),
        )
        yield _rows(
            batch,
            segments.row,
            start=batch["start"].to_numpy()[segments.row] + segments.start,
            bytes=pa.array([data[start:stop] for start, stop in spans], pa.binary()),
            key=segments.key,
            copies=batch["copies"].to_numpy().astype(np.int64)[segments.row],
        )


def _search_shards(window: int, shard_bytes: int, batches: Batches) -> Batches:
    for shard in _group_into_shards(batches, shard_bytes):
        segments = flatten(shard["bytes"])
        text = np.insert(segments.data, segments.offsets[1:], _SEPARATOR)
        lengths = np.diff(segments.offsets)
        segment_starts = segments.offsets[:-1] + np.arange(len(lengths))
        # Copy count of the window at each position, capped at 2; 0 where no window starts.
        run_values = np.column_stack(
            [np.minimum(shard["copies"], 2), np.zeros_like(lengths)]
        )
        run_lengths = np.column_stack(
            [lengths - window + 1, np.full_like(lengths, window)]
        )
        copies = np.repeat(run_values.ravel().astype(np.uint8), run_lengths.ravel())

        is_unique = _find_unique_windows(text, copies, window)
        start, stop = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        row_indices = segment_starts.searchsorted(start, "right") - 1
        shift = shard["start"].to_numpy()[row_indices] - segment_starts[row_indices]
        yield _rows(shard, row_indices, start=start + shift, stop=stop + shift)


def _find_unique_windows(
    text: np.ndarray, copies: np.ndarray, window: int
) -> np.ndarray:
    """Flag unique windows. Duplicates are adjacent in the suffix array, with LCP >= ``window``."""
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(text, suffix_array) < window)[suffix_array]
    )
    group_counts = np.add.reduceat(copies[suffix_array], group_starts, dtype=np.int32)
    is_singleton = np.empty(len(text), bool)
    is_singleton[suffix_array] = np.repeat(
        group_counts == 1, np.diff(group_starts, append=len(text))
    )
    return is_singleton & (copies == 1)


def _group_into_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Regroup key-sorted segments into shards without splitting a key across shards."""
    buffered, n_bytes = [], 0
    for batch in split_batches(batches, "bytes", max(shard_bytes // 8, 1)):
        n_bytes += len(flatten(batch["bytes"]).data)
        if n_bytes >= shard_bytes and (
            last_key_start := find_run_starts(batch["key"].to_numpy())[-1]
        ):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered, batch = [], batch[last_key_start:]
            n_bytes = len(flatten(batch["bytes"]).data)
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _rows(source: pa.RecordBatch, row_indices: np.ndarray, **columns) -> pa.RecordBatch:
    """Build a batch from the row keys of ``source`` at ``row_indices``, followed by ``columns``."""
    return pa.record_batch(
        {name: source[name].take(row_indices) for name in ROW_KEY} | columns
    )
