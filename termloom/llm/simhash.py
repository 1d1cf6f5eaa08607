"""Near-duplicate detection with SimHash and an anchor-point similarity join (Afrati et al., 2012).

Each distinct fingerprint is assigned a home anchor in a covering code and probes every anchor
within the covering radius plus the maximum Hamming distance. It therefore finds all its neighbors
at their home anchors. Duplicate fingerprints are removed first, and at most 64 distinct ones share
a home anchor regardless of the data, so no anchor can become a hot key.

Anchors with the same low bits form a cell, which is processed by one task. A fingerprint is
shuffled once per cell and expanded to that cell's anchors locally, cutting the shuffle by 5/6.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm import covering_code
from termloom.llm.arrays import Batches, expand_runs
from termloom.llm.frames import (
    ROW_KEY,
    blockwise_udf,
    column,
    row_key,
    unnest_input_columns,
    utf8_bytes,
    nest_input_columns,
)
from termloom.plans.components import connected_components
from termloom.plans.joins import join, measure
from termloom.plans.partitioning import shuffle_partitions, repartition_if_few_files
from termloom.plans.scratch import cleans_up_scratch, stage

HASH_SEED = 42

_CELL_MASK = (1 << 16) - 1
_MAX_DISTANCE = 3
_CHUNK_BYTES = 1 << 16
_PROBE_BATCH_SIZE = 1 << 18
_WORD_END = re.compile(rb"\s|\Z")


@cleans_up_scratch
def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest ID in the connected component, and is null only if all its IDs are null. Texts
    without words, including nulls, have fingerprint 0 and are linked like any other text.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    min_id = F.min("doc_id").alias("first")
    components = members.groupBy("component").agg(min_id, F.count("*").alias("n"))
    representatives = measure(components.where(F.col("n") > 1).drop("n"))
    component_id = F.coalesce("first", "doc_id").alias("component_id")
    return join(members, representatives, "component", "left").select(
        "doc_id", "fingerprint", component_id
    )


@cleans_up_scratch
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per connected component, with its columns unchanged.

    The row with the smallest ID is kept, with nulls ordered last. If several rows tie, only one
    is kept, even if they are exact duplicates.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY)
    components = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    candidates = join(
        members, measure(components.where(F.col("n") > 1)), "component"
    ).groupBy(*ROW_KEY)
    winner_counts = candidates.agg(
        F.count_if(sort_key == F.col("first")).alias("n_winners")
    )
    dropped_or_tied = measure(winner_counts.where(F.col("n_winners") != 1))

    annotated_df = join(
        nest_input_columns(docs, *row_key(id_column, text_column)),
        dropped_or_tied,
        ROW_KEY,
        "left",
    )
    deduplicated_df = annotated_df.where(F.isnull("n_winners")).select("row")
    if not dropped_or_tied.rows.where(F.col("n_winners") > 1).isEmpty():
        tied_groups = annotated_df.where(F.col("n_winners") > 1).groupBy(*ROW_KEY)
        deduplicated_df = deduplicated_df.union(
            tied_groups.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
                "row"
            )
        )
    return unnest_input_columns(deduplicated_df)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the unsigned 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Repeated shingles are counted
    once per occurrence.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles))


def find_similar_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return a ``source``, ``target`` row per pair of distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {_MAX_DISTANCE}, got {max_distance}"
        )
    spark = fingerprints.sparkSession
    route_keys = np.unique(
        _encode_route_keys(
            covering_code.hamming_ball(covering_code.COVERING_RADIUS + max_distance)
        )
    )
    steps, syndromes = np.divmod(
        route_keys.astype(np.int32), 1 << covering_code.SYNDROME_BITS
    )
    # The covering code bounds this table to a few thousand rows, so it is safe to broadcast.
    cell_steps = spark.createDataFrame(pa.table({"syndrome": syndromes, "step": steps}))

    fingerprint_col = F.col("fingerprint")
    syndrome = F.col("syndrome")
    step = F.col("step")
    distinct_df = (
        fingerprints.select(fingerprint_col)
        .distinct()
        .repartition(shuffle_partitions(spark), fingerprint_col)
    )
    syndromes_df = distinct_df.withColumn(
        "syndrome", covering_code.syndrome_column(fingerprint_col)
    )
    home_flip_mask = F.call_function("shiftleft", (syndrome > 0).cast("long"), syndrome)
    replicated_df = syndromes_df.join(F.broadcast(cell_steps), "syndrome").select(
        fingerprint_col,
        fingerprint_col.bitwiseAND(_CELL_MASK)
        .cast("int")
        .bitwiseXOR(step)
        .alias("cell"),
        (step != home_flip_mask.bitwiseAND(_CELL_MASK)).alias("away"),
    )
    partitioned_df = replicated_df.repartition(
        shuffle_partitions(spark), "cell"
    ).sortWithinPartitions("away")
    return partitioned_df.mapInArrow(
        partial(_compare_at_anchors, max_distance), "source long, target long"
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and ``component`` (a member fingerprint)."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")
    fingerprint_col = blockwise_udf(
        partial(_compute_fingerprints, shingle_words), "long"
    )(utf8_bytes(text_column))
    key_columns = column(id_column).alias("doc_id"), *row_key(id_column, text_column)
    fingerprints = stage(
        repartition_if_few_files(docs).select(
            *key_columns, fingerprint_col.alias("fingerprint")
        )
    )
    labels = connected_components(find_similar_pairs(fingerprints, max_distance))
    component_lookup = measure(labels.withColumnRenamed("node", "fingerprint"))
    members = join(fingerprints, component_lookup, "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    return members if component_lookup.small else stage(members)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
    return pa.array(np.array(fingerprints, np.uint64).view(np.int64))


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in chunks to bound memory and keep per-chunk bit counts within 16 bits."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        stop = _WORD_END.search(text, start + _CHUNK_BYTES).end()
        words += text[start:stop].split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            words, has_shingles = words[len(words) - shingle_words + 1 :], True
        start = stop
    if words and not has_shingles:
        yield iter([b" ".join(words)])


def _encode_route_keys(
    differences: np.ndarray, steps: np.ndarray | None = None
) -> np.ndarray:
    """Pack a cell step (the XOR of two cells) and a syndrome into a single integer key."""
    steps = differences if steps is None else steps
    cell_bits = (steps & np.uint64(_CELL_MASK)) << np.uint64(
        covering_code.SYNDROME_BITS
    )
    return cell_bits | covering_code.compute_syndromes(differences)


def _compare_at_anchors(max_distance: int, batches: Batches) -> Batches:
    """Yield the similar fingerprint pairs in one partition by joining on anchor.

    Rows in their home cell (about 1%) must come first and are buffered as the build side. The
    remaining rows are streamed.
    """
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["away"].true_count:
            break
    build_chunks = [
        batch["fingerprint"].to_numpy()[: batch["away"].false_count]
        for batch in buffered
    ]
    build_fingerprints = np.concatenate([np.zeros(0, np.int64), *build_chunks]).view(
        np.uint64
    )
    build_fingerprints = build_fingerprints[
        np.argsort(covering_code.find_home_anchors(build_fingerprints))
    ]
    home_anchors = covering_code.find_home_anchors(build_fingerprints)

    for probe_fingerprints, anchors in _iter_anchor_probes(
        chain(buffered, batches), covering_code.COVERING_RADIUS + max_distance
    ):
        probe_indices, build_indices = _find_equal_pairs(anchors, home_anchors)
        source = build_fingerprints[build_indices]
        target = probe_fingerprints[probe_indices]
        is_match = (source < target) & (
            np.bitwise_count(source ^ target) <= max_distance
        )
        edges = {
            "source": source[is_match].view(np.int64),
            "target": target[is_match].view(np.int64),
        }
        yield pa.record_batch(edges)


def _iter_anchor_probes(
    batches: Batches, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row's fingerprint with every anchor in the row's cell that is within ``radius``."""
    differences = covering_code.hamming_ball(radius)
    differences = differences[np.argsort(_encode_route_keys(differences))]
    n_anchors = np.bincount(_encode_route_keys(differences).view(np.int64)).astype(
        np.int16
    )
    route_stops = np.cumsum(n_anchors, dtype=np.int32)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        route_keys = _encode_route_keys(
            fingerprints, fingerprints ^ batch["cell"].to_numpy().astype(np.uint64)
        )
        n_chunks = n_anchors[route_keys].sum() // _PROBE_BATCH_SIZE + 1
        for chunk in np.array_split(np.arange(len(fingerprints)), n_chunks):
            row_indices, anchor_offsets = expand_runs(n_anchors[route_keys[chunk]])
            probe_fingerprints = fingerprints[chunk][row_indices]
            yield probe_fingerprints, probe_fingerprints ^ differences[
                route_stops[route_keys[chunk]][row_indices] - 1 - anchor_offsets
            ]


def _find_equal_pairs(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``(i, j)`` for which ``values[i] == sorted_values[j]``."""
    run_starts = sorted_values.searchsorted(values)
    matched = np.flatnonzero(
        np.append(sorted_values, np.uint64(0))[run_starts] == values
    )
    match_indices, run_offsets = expand_runs(
        sorted_values.searchsorted(values[matched], "right") - run_starts[matched]
    )
    return matched[match_indices], run_starts[matched][match_indices] + run_offsets
