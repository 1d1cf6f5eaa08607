"""Detect benchmark contamination in training documents with a positional inverted index.

The index is partitioned by document: each task indexes its texts in segments of a few megabytes,
without a shuffle. Posting lists are bounded by the segment size, so frequent words cause no skew.
A search reads only the posting lists of the benchmark's words and intersects them per segment,
starting from each phrase's rarest word. A stored index can be reused for any number of benchmarks.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
Null and empty texts have no words.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.llm import postings
from termloom.llm.arrays import Batches, split_batches
from termloom.llm.frames import (
    ROW_KEY,
    column,
    row_key,
    share,
    unnest_input_columns,
    utf8_bytes,
    nest_input_columns,
)
from termloom.plans.joins import Measured, join, measure
from termloom.plans.partitioning import shuffle_partitions, repartition_if_few_files
from termloom.plans.scratch import cleans_up_scratch, stage

_DOCUMENT_KEY = ("segment", "document")
_INDEX_FIELDS = (
    "segment long, term binary, gaps binary, "
    "document long, n_words long, id_hash long, text_hash long"
)


@dataclass(frozen=True)
class PositionalIndex:
    """An index table with one row per (segment, term) and one null-term row per document."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
        segment_bytes: int = 8 << 20,
    ) -> "PositionalIndex":
        """Index every word of every row and write the index to a new ``path`` or to scratch."""
        key_columns = column(id_column).alias("doc_id"), *row_key(
            id_column, text_column
        )
        texts_df = repartition_if_few_files(
            docs.select(*key_columns, utf8_bytes(text_column).alias("text"))
        )
        schema = StructType.fromDDL(_INDEX_FIELDS).add(
            "doc_id", texts_df.schema["doc_id"].dataType
        )
        build_segments = partial(
            _build_segment_indexes, to_arrow_schema(schema), segment_bytes
        )
        index_df = texts_df.mapInArrow(build_segments, schema)
        if path is None:
            return cls(stage(index_df))
        index_df.write.parquet(str(path))
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(str(path)))

    @property
    def documents(self) -> DataFrame:
        return self.rows.where(F.isnotnull("document")).drop("term", "gaps")

    @cleans_up_scratch
    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` per indexed row.

        ``items`` must have ``item_id`` and ``text`` columns. Each n-gram of ``window`` words in
        an item is searched for, or the whole item if it is shorter. A match contains those words
        in order, with at most ``slop`` other words between them, and never crosses documents.
        ``spans`` holds the maximal word ranges, ``start`` to ``stop``, covered by matches, and
        ``n_hit`` is the number of words in them. ``item_ids`` is sorted and deduplicated; an item
        with a null id still matches but is not listed.

        Items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
        """
        hits = self._hits(items, window, slop, block_bytes)
        spans = F.arrays_zip(
            F.col("starts").alias("start"), F.col("stops").alias("stop")
        )
        return join(self.documents, hits, _DOCUMENT_KEY, "left").select(
            "doc_id",
            "n_words",
            F.coalesce(_array_sum("stops") - _array_sum("starts"), F.lit(0)).alias(
                "n_hit"
            ),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce(spans, F.array()).alias("spans"),
            *ROW_KEY,
        )

    def _hits(
        self, items: DataFrame, window: int, slop: int, block_bytes: int
    ) -> Measured:
        """Return one row per matching document, with its item ids and merged spans."""
        if window < 1 or slop < 0:
            raise ValueError(
                f"window must be positive and slop not negative: {window}, {slop}"
            )
        measured_items = measure(
            items.select("item_id", utf8_bytes("text").alias("text")).distinct()
        )
        n_blocks = measured_items.n_bytes // block_bytes + 1
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        passage_dfs = (
            self._passages(measured_items.rows.where(block_id == i), window, slop)
            for i in range(n_blocks)
        )
        matches_df = (
            reduce(DataFrame.union, passage_dfs)
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.collect_set(F.struct("start", "stop")).alias("spans"),
            )
        )
        endpoints_df = matches_df.withColumns(
            {"opens": F.sort_array("spans.start"), "closes": F.sort_array("spans.stop")}
        )
        # Merge overlapping intervals. With starts and stops sorted independently, a new span
        # begins wherever a start is greater than the previous stop.
        starts = F.filter(
            "opens", lambda start, i: _no_overlap(F.get("closes", i - 1), start)
        )
        stops = F.filter(
            "closes", lambda stop, i: _no_overlap(stop, F.get("opens", i + 1))
        )
        span_columns = starts.alias("starts"), stops.alias("stops")
        return measure(endpoints_df.select(*_DOCUMENT_KEY, "item_ids", *span_columns))

    def _passages(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark = items.sparkSession
        items_table = items.toArrow()
        encoded_ids = (
            items_table["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        texts = items_table["text"].combine_chunks()
        phrases = postings.extract_phrases(
            texts, encoded_ids.indices.to_numpy(), window
        )
        term_ids = np.arange(len(phrases.vocabulary), dtype=np.int32)
        query_terms_df = spark.createDataFrame(
            pa.table({"term": phrases.vocabulary, "number": term_ids})
        )
        postings_df = self.rows.join(F.broadcast(query_terms_df), "term").select(
            "segment", "number", "gaps"
        )

        schema = StructType.fromDDL(
            "segment long, document long, start long, stop long"
        )
        schema = schema.add("item_id", items.schema["item_id"].dataType)
        query_broadcast = share(spark, (phrases, encoded_ids.dictionary))
        arrow_schema = to_arrow_schema(schema)
        by_segment = postings_df.repartition(
            shuffle_partitions(spark), "segment"
        ).groupBy("segment")
        search_segment = partial(_search_segment, query_broadcast, slop, arrow_schema)
        passages_df = stage(
            by_segment.applyInArrow(lambda table: search_segment(table), schema)
        )
        query_broadcast.destroy()
        return passages_df


@cleans_up_scratch
def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with no ``PositionalIndex.search`` match, with their columns unchanged."""
    index = PositionalIndex.build(docs, id_column=id_column, text_column=text_column)
    matches_df = index.search(items, window, slop).where(F.col("n_hit") > 0)
    contaminated_keys = measure(matches_df.select(*ROW_KEY).distinct())
    return unnest_input_columns(
        join(
            nest_input_columns(docs, *row_key(id_column, text_column)),
            contaminated_keys,
            ROW_KEY,
            "anti",
        )
    )


def _array_sum(array_column: str) -> Column:
    return F.aggregate(array_column, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _no_overlap(stop: Column, start: Column) -> Column:
    return F.coalesce(stop < start, F.lit(True))


def _build_segment_indexes(
    schema: pa.Schema, segment_bytes: int, batches: Batches
) -> Batches:
    def build_batch(segment_id: int, columns: dict) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        null_columns = {field.name: pa.nulls(n_rows, field.type) for field in schema}
        return pa.record_batch(
            null_columns | columns | {"segment": np.full(n_rows, segment_id)}, schema
        )

    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        split_batches(batches, "text", segment_bytes), first_segment_id
    ):
        vocabulary, terms, offsets = postings.dictionary_encode_words(batch["text"])
        key_columns = {name: batch[name] for name in ("doc_id", *ROW_KEY)}
        yield build_batch(
            segment_id,
            key_columns | {"document": offsets[:-1], "n_words": np.diff(offsets) - 1},
        )
        yield build_batch(
            segment_id,
            {"term": vocabulary, "gaps": postings.build_posting_lists(terms)},
        )


def _search_segment(
    shared: Broadcast, slop: int, schema: pa.Schema, lists: pa.Table
) -> pa.Table:
    phrases, item_ids = shared.value
    lists = lists.take(pc.sort_indices(lists["number"]))
    segment = postings.IndexSegment(
        lists["number"].to_numpy(),
        lists["gaps"].combine_chunks(),
        len(phrases.vocabulary),
    )
    batches = []
    for passages in segment.search(phrases, slop):
        segment_ids = pa.repeat(lists["segment"][0], len(passages.item))
        columns = [
            segment_ids,
            passages.document,
            passages.start,
            passages.stop,
            item_ids.take(passages.item),
        ]
        batches.append(pa.record_batch(columns, schema=schema))
    return pa.Table.from_batches(batches, schema)
