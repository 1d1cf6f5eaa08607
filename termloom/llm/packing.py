"""Pack pieces into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so planning needs only a length histogram, whose size
is bounded by the sequence capacity regardless of corpus size. The plan is a list of patterns with
repeat counts. Each piece gets a row number within its length, which determines its pattern,
sequence and offset.

A common length can appear in most patterns. To limit join fan-out, each length's row numbers are
split into equal-width buckets (the ``stretch`` column), and a piece is joined only to the
patterns that overlap its bucket.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.frames import (
    add_group_row_number,
    unnest_input_columns,
    nest_input_columns,
)
from termloom.llm.tokenizing import ID_TYPE
from termloom.plans.joins import join, measure


class Placement(NamedTuple):
    """A pattern's assignment of consecutively numbered, equal-length pieces to sequences."""

    length: int
    first_number: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Every row is placed exactly once,
    including duplicates and rows with null ids. Pieces of equal length are assigned in a
    deterministic pseudorandom order. Raises ``ValueError`` if a length is outside 1 to
    ``capacity``. Pieces just over half the capacity cannot share a sequence, so use shorter
    pieces if most are that size.
    """
    length = F.col("length").cast("long").alias("length")
    nested_df = nest_input_columns(
        pieces, length, F.xxhash64("doc_id", "start").alias("order")
    ).fillna({"length": 0})
    numbered_df = add_group_row_number(nested_df, "length", ["order"], "number")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(numbered_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )

    strides, plan_rows = index_placements(list(plan_placements(histogram, capacity)))
    plan = measure(
        _create_dataframe(pieces.sparkSession, plan_rows, "stretch", *Placement._fields)
    )
    # Safe to broadcast: one row per length, so at most ``capacity`` rows.
    strides_df = F.broadcast(
        _create_dataframe(pieces.sparkSession, strides.items(), "length", "stride")
    )
    bucketed_df = numbered_df.join(strides_df, "length").withColumn(
        "stretch", F.expr("number DIV stride")
    )
    index_in_placement = F.col("number") - F.col("first_number")
    placed_df = join(bucketed_df, plan, ["length", "stretch"]).withColumn(
        "turn", index_in_placement
    )
    placed_df = placed_df.where(
        (F.col("turn") >= 0) & (F.col("turn") < F.col("n_pieces"))
    )
    sequence_id = F.expr("first_sequence + turn DIV per_sequence")
    offset = F.expr("first_offset + turn % per_sequence * length")
    return unnest_input_columns(
        placed_df, {"sequence_id": sequence_id, "offset": offset}
    )


def build_sequences(
    packed_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece ``offsets``.

    Sequences whose length is a power of two can be batched as is, so they are not padded.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    pad_hex = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex())
    n_pad_tokens = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(F.repeat(pad_hex, n_pad_tokens.cast("int")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", F.concat(ids, padding).alias("ids"), "n_tokens", offsets
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of lengths) and the number of sequences it fills.

    A pattern consists of the longest remaining piece and the pieces that best fill the remaining
    capacity. It stays optimal while enough pieces of its lengths remain, so it is repeated until
    they run out.
    """
    remaining = +Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths with the largest sum that does not exceed ``capacity``.

    Lengths listed earlier in ``available`` are preferred. ``reachable`` is a bitset in which bit
    ``n`` is set if some subset of the pieces seen so far sums to ``n``. Each length's count is
    split into groups of 1, 2, 4 and so on (binary splitting), which can form any smaller count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        n_usable = min(count, capacity // length)
        group_size = 1
        while n_usable:
            group_size = min(group_size, n_usable)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            n_usable = n_usable - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_placements(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Assign patterns to consecutive sequences, with the longest pieces first in each sequence."""
    n_placed, sequence_id = Counter(), 0
    for pattern, repeats in plan_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield Placement(
                length, n_placed[length], count * repeats, count, sequence_id, offset
            )
            n_placed[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def index_placements(
    placements: Sequence[Placement],
) -> tuple[dict[int, int], list[tuple[int, ...]]]:
    """Return the bucket width per length, and one row per overlapping (bucket, placement) pair.

    Each length has about as many buckets as placements, so on average a piece joins to at most
    two placements.
    """
    n_placements = Counter(placement.length for placement in placements)
    n_pieces = Counter()
    for placement in placements:
        n_pieces[placement.length] += placement.n_pieces
    strides = {
        length: n_pieces[length] // n_placements[length] for length in n_placements
    }

    def get_buckets(placement: Placement) -> range:
        stride = strides[placement.length]
        last_number = placement.first_number + placement.n_pieces - 1
        return range(placement.first_number // stride, last_number // stride + 1)

    return strides, [
        (bucket, *placement)
        for placement in placements
        for bucket in get_buckets(placement)
    ]


def _create_dataframe(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], *names: str
) -> DataFrame:
    schema = pa.schema([(name, pa.int64()) for name in names])
    records = [dict(zip(names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
