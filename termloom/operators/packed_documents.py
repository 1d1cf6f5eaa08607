"""Compress document vectors to a few bytes per word so they can be shuffled for comparison.

Word IDs are assigned by descending ``df``. This keeps the deltas between a document's IDs small
and lets ``idf`` be looked up by ID, so a row stores only deltas and counts. Long documents are
split into pieces by word ID modulo the piece count, which bounds row and task size.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from termloom.operators.indexing import Index
from termloom.plans.joins import Measured, join, measure
from termloom.plans.ordering import number_rows
from termloom.plans.partitioning import partitions_for

# Pickle the helpers below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PIECE_WORDS = 1 << 16
_BATCH_WORDS = 1 << 20
_TASK_BYTES = 8 << 20
_HOST_KEY_COLUMNS = ["other", "piece", "lot"]


def assign_word_ids(index: Index) -> Index:
    """Add the ``word`` IDs needed for packing, by descending ``df`` with ties broken by hash."""
    order = [F.desc("df"), F.xxhash64("term"), "term"]
    numbered = number_rows(index.vocabulary.rows, order, name="word")
    return replace(index, vocabulary=measure(numbered))


@dataclass(frozen=True)
class PackedDocuments:
    """Compressed document vectors, limited to words that occur in at least two documents.

    Attributes:
        pieces: ``doc``, ``norm``, ``piece``, ``n_pieces`` (a power of two) and ``packed``.
        firsts: The first word ID for each distinct ``df``. There are fewer than
            sqrt(2 * number of postings) entries.
        idfs: The ``idf`` of the word ID range starting at each entry of ``firsts``.
    """

    pieces: Measured
    firsts: np.ndarray
    idfs: np.ndarray

    @classmethod
    def of(cls, index: Index, documents: Measured) -> "PackedDocuments":
        """Pack an index with word IDs. ``documents`` has ``doc_id``, ``doc``, ``norm``, ``size``."""
        exponent = F.ceil(F.log2(F.col("size") / _PIECE_WORDS))
        n_pieces = (
            F.pow(2, F.greatest(exponent, F.lit(0))).cast("int").alias("n_pieces")
        )
        long_docs = measure(
            documents.rows.select("doc_id", n_pieces).where("n_pieces > 1")
        )
        shared_postings = join(
            index.postings.where("df >= 2"), long_docs, "doc_id", "left"
        )
        piece = (
            F.coalesce(F.col("word") % F.col("n_pieces"), F.lit(0))
            .cast("int")
            .alias("piece")
        )
        list_aggs = (F.collect_list(column).alias(column) for column in ("word", "cnt"))
        piece_rows = shared_postings.groupBy("doc_id", piece).agg(*list_aggs)
        packed = F.arrow_udf(_encode_varints, "binary")("word", "cnt").alias("packed")
        packed_docs = piece_rows.select("doc_id", "piece", packed).join(
            documents.rows, "doc_id"
        )
        idf_ranges = (
            index.vocabulary.rows.groupBy("idf")
            .agg(F.min("word").alias("first"))
            .toArrow()
        )
        idf_ranges = idf_ranges.sort_by("first")
        pieces = measure(packed_docs.select("doc", "norm", "piece", n_pieces, "packed"))
        return cls(pieces, idf_ranges["first"].to_numpy(), idf_ranges["idf"].to_numpy())

    def entries(self) -> DataFrame:
        """Unpack to ``doc``, ``word`` and normalized ``value``, in partitions small enough to sort."""
        first_word_ids, idfs = self.firsts, self.idfs

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_idx, word_ids, tf = _decode_varints(batch["packed"])
                weight = tf * idfs[first_word_ids.searchsorted(word_ids, "right") - 1]
                value = weight / batch["norm"].to_numpy()[row_idx]
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(row_idx),
                        "word": word_ids,
                        "value": value,
                    }
                )

        n_partitions = partitions_for(
            self.pieces.rows.sparkSession, self.pieces.n_bytes, _TASK_BYTES
        )
        repartitioned = self.pieces.rows.repartition(n_partitions, "doc", "piece")
        return repartitioned.mapInArrow(unpack, "doc long, word long, value double")

    def cosines(self, pairs: DataFrame) -> DataFrame:
        """Compute the cosine ``similarity`` of materialized ``doc`` and ``other`` pairs.

        ``doc`` must be the smaller document, and ``size`` its word count. It is shuffled to the
        partition of ``other`` (the build side), so a very large document costs no more than those
        paired with it. A heavily probed ``other`` is replicated across tasks, salted by ``lot``.
        """
        first_word_ids, idfs = self.firsts, self.idfs
        probe_sizes = measure(
            pairs.groupBy("other").agg(F.sum("size").alias("n_words"))
        )
        n_words = probe_sizes.rows.agg(F.sum("n_words")).first()[0] or 0
        n_partitions = partitions_for(
            pairs.sparkSession, self.pieces.n_bytes + 3 * n_words, _TASK_BYTES
        )
        n_salts = F.ceil(F.col("n_words") / _BATCH_WORDS)
        other_pieces = self.pieces.rows.withColumnRenamed("doc", "other").join(
            probe_sizes.rows, "other"
        )
        build_side = other_pieces.withColumn(
            "lot", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
        )

        other_metadata = other_pieces.selectExpr(
            "other", "n_words", "n_pieces - 1 AS last"
        ).distinct()
        salt = F.pmod(F.xxhash64("doc"), n_salts).alias("lot")
        salted_pairs = join(pairs, measure(other_metadata), "other").select(
            "doc", "other", "last", salt
        )
        target_pieces = F.explode(F.sequence("piece", "last", "n_pieces"))
        probe_side = join(self.pieces.rows, measure(salted_pairs), "doc").withColumn(
            "piece", target_pieces
        )

        def compute_dot_products(build: pa.Table, probe: pa.Table) -> pa.Table:
            products = np.zeros(len(probe))
            if len(build) and len(probe):
                keys = [
                    pd.MultiIndex.from_frame(t.select(_HOST_KEY_COLUMNS).to_pandas())
                    for t in (build, probe)
                ]
                probe_to_build = keys[0].get_indexer(keys[1])
                build_row_idx, build_word_ids, build_tf = _decode_varints(
                    build["packed"].combine_chunks()
                )
                row_idx, word_ids, tf = _decode_varints(
                    probe["packed"].combine_chunks()
                )
                stride = max(build_word_ids.max(), word_ids.max()) + 1
                match_idx = pd.Index(
                    build_row_idx * stride + build_word_ids
                ).get_indexer(probe_to_build[row_idx] * stride + word_ids)
                row_idx, word_ids, tf, match_idx = (
                    column[match_idx >= 0]
                    for column in (row_idx, word_ids, tf, match_idx)
                )
                idf = idfs[first_word_ids.searchsorted(word_ids, "right") - 1]
                norms = (
                    probe["norm"].to_numpy() * build["norm"].to_numpy()[probe_to_build]
                )
                products = (
                    np.bincount(
                        row_idx, tf * build_tf[match_idx] * idf * idf, len(probe)
                    )
                    / norms
                )
            return pa.table(
                {"doc": probe["doc"], "other": probe["other"], "product": products}
            )

        def group_by_partition(rows: DataFrame, *extra_columns: str) -> GroupedData:
            partition_id = (
                F.pmod(F.xxhash64(*_HOST_KEY_COLUMNS), n_partitions)
                .cast("int")
                .alias("task")
            )
            # Re-alias to avoid ambiguous column references, since both sides derive from one table.
            columns = (
                F.col(name).alias(name)
                for name in (*_HOST_KEY_COLUMNS, "norm", "packed", *extra_columns)
            )
            return (
                rows.select(partition_id, *columns)
                .repartitionById(n_partitions, "task")
                .groupBy("task")
            )

        cogrouped = group_by_partition(build_side).cogroup(
            group_by_partition(probe_side, "doc")
        )
        partial_products = cogrouped.applyInArrow(
            compute_dot_products, "doc long, other long, product double"
        )
        return partial_products.groupBy("doc", "other").agg(
            F.sum("product").alias("similarity")
        )


def _encode_varints(words: pa.Array, counts: pa.Array) -> pa.Array:
    """Encode each row's word ID deltas and counts as interleaved varints.

    Each byte holds seven data bits; the high bit is the continuation flag.
    """
    lengths = words.value_lengths().to_numpy()
    row_starts = np.cumsum(lengths) - lengths
    word_ids = words.flatten().to_numpy()
    order = np.argsort(
        np.repeat(np.arange(len(words)), lengths) * (word_ids.max(initial=0) + 1)
        + word_ids
    )
    deltas = np.diff(word_ids[order], prepend=0)
    deltas[row_starts] = word_ids[order[row_starts]]
    values = np.column_stack([deltas, counts.flatten().to_numpy()[order]]).ravel()
    byte_widths = np.maximum((np.frexp(values)[1] + 6) // 7, 1)
    ends = np.cumsum(byte_widths)
    shifts = 7 * (
        np.arange(byte_widths.sum()) - np.repeat(ends - byte_widths, byte_widths)
    )
    encoded = (np.repeat(values, byte_widths) >> shifts).astype(np.uint8) | 128
    encoded[ends - 1] &= 127
    offsets = np.append((ends - byte_widths)[2 * row_starts], len(encoded)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed rows into arrays of row index, word ID and log-scaled term frequency."""
    encoded = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    ends = np.flatnonzero(encoded < 128)
    values = encoded[ends].astype(np.int64)
    byte_widths = np.diff(ends, prepend=-1)
    for offset in range(1, byte_widths.max(initial=0)):
        pending_idx = np.flatnonzero(byte_widths > offset)
        values[pending_idx] = (
            values[pending_idx] << 7 | encoded[ends[pending_idx] - offset] & 127
        )
    row_ends = ends.searchsorted(np.cumsum(pc.binary_length(packed).to_numpy())) // 2
    lengths = np.diff(row_ends, prepend=0)
    prefix_sums = np.append(0, np.cumsum(values[::2]))
    row_idx = np.repeat(np.arange(len(packed)), lengths)
    return (
        row_idx,
        prefix_sums[1:] - prefix_sums[row_ends - lengths][row_idx],
        1 + np.log10(values[1::2]),
    )
