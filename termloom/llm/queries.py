"""Predefined queries that apply each operator to a full table and summarize the result.

Each query takes a Spark session and a folder containing the Parquet tables ``documents``,
``labels``, ``benchmark`` and ``pages``. The SQL is a DuckDB reference implementation for the tests.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import warc
from termloom.llm.decontamination import PositionalIndex
from termloom.llm.frames import utf8_bytes
from termloom.llm.packing import pack_pieces
from termloom.llm.quality_classifier import score_quality, train_quality_model
from termloom.llm.quality_rules import apply_quality_rules
from termloom.llm.repeats import find_repeats
from termloom.llm.sharding import assign_shards, shard_for_key
from termloom.llm.simhash import find_near_duplicates
from termloom.llm.tokenizing import tokenize_pieces
from termloom.llm.toxicity import score_toxicity, train_toxicity_model
from termloom.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from termloom.plans.scratch import scratch_path
from termloom.queries.tables import read_table

REPEAT_BYTES = 200
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
BENCHMARK_WINDOW = 10
N_SHARDS = 16
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
# Matches page titles with consecutive special characters that are typical of spam.
SPAM_TITLE_PATTERN = "<title>[^<]*[!#$%*]{2}"


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    repeats_df = find_repeats(_read_documents(spark, folder), REPEAT_BYTES)
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "repeated_spans", zero, lambda acc, span: acc + span.stop - span.start
    )
    return repeats_df.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the documents from training.

    Only positive (toxic) labels are used for training. The rest only estimate the class prior.
    """
    docs = _read_documents(spark, folder)
    held_out = _is_in_fold(0, of=5)
    labels = read_table(spark, folder, "labels").where(
        ~held_out & F.isnotnull("doc_id")
    )
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    model = train_toxicity_model(
        docs.where(~held_out), labels.where(F.col("toxic") == 1), prior
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality from the text and ``n_chars``, holding out a third of the labels."""
    docs = _read_documents(spark, folder, "n_chars")
    held_out = _is_in_fold(1, of=3)
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = train_quality_model(docs, labels, metadata=["n_chars"])
    return _select_predictions(score_quality(docs, model), held_out)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot for 16 equal shards, and its shard for 17."""
    size = F.length(utf8_bytes("text")).cast("long") + 1
    checksums_df = _read_documents(spark, folder).select(
        "doc_id",
        size.alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = shard_for_key(F.col("doc_id"), N_SHARDS + 1)
    return assign_shards(checksums_df, N_SHARDS).withColumn("grown_shard", grown_shard)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its connected component."""
    components_df = find_near_duplicates(
        _read_documents(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and if it is kept."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_quality_rules(
        _read_documents(spark, folder), report=metric_columns
    )
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return evaluated_df.select(
        "doc_id", *metric_columns, base_failed.alias("base_failed"), "kept"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and summarize each page's record.

    Response sizes and digests are computed from the payload. Revisit records have no payload,
    so only their headers are read.
    """
    pages = read_table(spark, folder, "pages")
    path = scratch_path(spark)
    warc.archive_pages(pages, path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    extra_fields = "page_id string, payload_length long, refers_to_page_id string"
    id_type = pages.schema["page_id"].dataType

    def summarize_records(record_type: str, size: Column, digest: Column) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        read_content = record_type == "response"
        return warc.read_warc(
            spark, path, type_filter, extra_fields, read_content
        ).select(
            F.col("page_id").cast(id_type),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            F.col("refers_to_page_id").cast(id_type).alias("refers_to"),
        )

    responses = summarize_records("response", F.length("payload"), F.sha1("payload"))
    responses = responses.withColumn(
        "payload_digest", warc.hex_to_base32(F.col("payload_digest"))
    )
    header_digest = F.substring_index("payload_digest", ":", -1)
    return responses.union(
        summarize_records("revisit", F.col("payload_length"), header_digest)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that match benchmark 10-grams, and summarize the matched items."""
    index = PositionalIndex.build(_read_documents(spark, folder))
    matches_df = index.search(read_table(spark, folder, "benchmark"), BENCHMARK_WINDOW)
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS line, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND words <> []),
places AS (
    SELECT line, is_item, id, len(words) AS n_words, unnest(range(len(words))) AS start,
        unnest(words) AS word
    FROM split),
views AS (
    SELECT *, list(word) OVER (
        PARTITION BY line ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM places),
windows AS MATERIALIZED (
    SELECT line, is_item, id, width, start, array_to_string(ahead[1:width], ' ') AS phrase
    FROM views JOIN widths ON width <= len(ahead) AND (NOT is_item OR width = least(n_words, 10))),
covered AS (
    SELECT doc.line, item.id::VARCHAR AS item,
        unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item),
hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM covered GROUP BY line)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (line) WHERE NOT is_item
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the URL rules to each page, also blocking any URL that served spam during the crawl."""
    pages = read_table(spark, folder, "pages")
    spam_pages = pages.where(F.col("html").rlike(SPAM_TITLE_PATTERN))
    return apply_url_rules(pages.select("page_id", "url"), spam_pages, URL_RULES).drop(
        "url"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_report(_read_documents(spark, folder))


def packing_report(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Compute ``packed_documents`` for ``docs``. The folder defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_path, END_ID, SEQUENCE_TOKENS, by_word=True
    )
    checksums_df = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
