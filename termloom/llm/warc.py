"""Write pages to deduplicated WARC archives and read archives as DataFrames."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.filesystem import SharedPath
from termloom.llm.frames import column, utf8_bytes
from termloom.llm.warc_source import CONTENT_SCHEMA, HEADER_SCHEMA, WarcSource
from termloom.plans.joins import join, measure
from termloom.plans.partitioning import repartition_if_few_files
from termloom.plans.scratch import scratch_scope, stage
from termloom.sources.sinks import raise_if_exists

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    extra_fields: str = "",
    content: bool = True,
) -> DataFrame:
    """Read records from a WARC file or directory. An empty directory yields no rows.

    Predicates in ``where`` on header columns are pushed down to the reader. ``extra_fields``
    declares columns for additional header fields, such as ``"page_id long"``. If ``content`` is
    false, only headers are decompressed.
    """
    _register_data_source(spark)
    schema = ", ".join(
        filter(None, [HEADER_SCHEMA, extra_fields, CONTENT_SCHEMA * content])
    )
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .options(partitionBytes=partition_bytes, pushdown=True)
    )
    records = reader.load(str(SharedPath(spark, path))).where(where)
    # This non-deterministic filter blocks pushdown of later filters, so every query on the result
    # pushes down the same predicates.
    return records.where(F.spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame,
    path: str,
    date: str,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to a new directory. ``date`` is the ISO 8601 crawl date.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id is
    written as a ``response``, and the others as ``revisit`` records that refer to it and have no
    payload. Null ids sort last, and ties still produce exactly one response. Null HTML becomes an
    empty payload; a null id or URL omits that header field. Every record has the extra fields
    ``page_id`` and ``payload_length``, and revisits also have ``refers_to_page_id``.
    """
    spark = pages.sparkSession
    raise_if_exists(spark, path)
    _register_data_source(spark)
    page_id = column(id_column).alias("page_id")
    url = column(url_column).cast("string").alias("url")
    payloads = repartition_if_few_files(
        pages.select(page_id, url, utf8_bytes(html_column).alias("payload"))
    )
    dedup_columns = {
        "digest": F.sha1("payload"),
        "serial": F.monotonically_increasing_id(),
    }
    with scratch_scope(spark):
        staged = stage(
            payloads.withColumns(dedup_columns | {"size": F.length("payload")})
        )
        sort_key = F.struct(F.isnull("page_id"), "page_id", "serial")
        by_digest = staged.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
        groups = by_digest.agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_pages")
        )
        joined = join(
            staged, measure(groups.where(F.col("n_pages") > 1)), "digest", "left"
        )
        writer = _build_warc_records(joined, date).write.format("warc").mode("append")
        writer.save(str(SharedPath(spark, path)))


def hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 Base32, mapping each 10 hex digits to 8 characters."""
    groups = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(
        digits, (string.digits + string.ascii_uppercase)[:32], _BASE32_DIGITS
    )


def _build_warc_records(pages: DataFrame, date: str) -> DataFrame:
    is_revisit = F.coalesce(F.col("first.serial") != F.col("serial"), F.lit(False))

    def build_record_id(id_column: str, serial_column: str) -> Column:
        id_hash = F.md5(
            F.concat_ws(" ", F.lit(date), "digest", serial_column, id_column)
        )
        uuid = F.regexp_replace(id_hash, "(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")
        return F.format_string("<urn:uuid:%s>", uuid)

    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id", "serial").alias("record_id"),
        F.lit(date).alias("date"),
        F.make_valid_utf8("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), hex_to_base32(F.col("digest"))).alias(
            "payload_digest"
        ),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.when(is_revisit, build_record_id("first.page_id", "first.serial")).alias(
            "refers_to"
        ),
        F.lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        F.col("size").alias("payload_length"),
        F.when(is_revisit, F.col("first.page_id")).alias("refers_to_page_id"),
        F.format_string(_HTTP_HEADER_TEMPLATE, "size")
        .cast("binary")
        .alias("http_header"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
