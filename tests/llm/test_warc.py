import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termloom.llm import queries, warc
from termloom.llm.warc_format import encode_record
from termloom.llm.warc_source import WarcReader
from tests.llm import samples
from tests.support import assert_same_rows, table_to_rows

DATE = "2025-01-01T00:00:00Z"

# Synthetic WARC records, formatted as a third-party tool might write them.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nabout\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://example.com/\r\nNote: a\r\n b\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
]


def test_pages_round_trip_through_warc(spark, folder):
    pages = samples.read_rows(folder, "pages", "page_id", "html")
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_same_rows(table_to_rows(queries.archived_pages(spark, folder)), expected)


def test_revisit_records_refer_to_original_response(spark, tmp_path, nothing_fits):
    html_expr = "if(id % 3 = 0, 'tiny', 'a page that most rows share') AS html"
    pages = spark.range(90).selectExpr(
        "id AS page_id", "'http://example.com/' || id AS url", html_expr
    )
    output_dir = tmp_path / "a crawl"
    warc.archive_pages(
        samples.with_conflicting_columns(pages), output_dir, DATE, min_revisit_bytes=5
    )
    records = (
        warc.read_warc(spark, output_dir, extra_fields="page_id long")
        .toArrow()
        .to_pylist()
    )
    original = next(record for record in records if record["page_id"] == 1)
    assert len({record["record_id"] for record in records}) == 90
    for record in records:
        is_revisit = record["page_id"] % 3 and record is not original
        assert record["target_uri"] == f"http://example.com/{record['page_id']}"
        assert record["refers_to"] == (original["record_id"] if is_revisit else None)
        assert bool(record["payload"]) != bool(is_revisit)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: re") == 90
    with pytest.raises(FileExistsError):
        warc.archive_pages(pages, output_dir, DATE)


def test_reads_third_party_archives_and_skips_hidden_files(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "sub" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / ".draft.warc").write_bytes(THIRD_PARTY_RECORDS[0][:20])
    records = warc.read_warc(spark, tmp_path, extra_fields="note string")
    expected = [("warcinfo", None, b"about"), ("response", "a b", b"body")]
    assert_same_rows(
        table_to_rows(records.select("record_type", "note", "payload")), expected * 3
    )


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    rows = [
        ("response", "http://a/", 1),
        ("revisit", None, 2),
        ("request", "ftp://é", None),
    ]
    header_names = "WARC-Type", "WARC-Target-URI", "N"
    archive = b"".join(
        encode_record(dict(zip(header_names, values)), b"x") for values in rows
    )
    (tmp_path / "a.warc.gz").write_bytes(archive)
    columns = "record_type", "target_uri", "n"
    reference_df = spark.createDataFrame(rows, columns)
    conditions = [
        "record_type IN ('response', 'revisit') AND n >= 2",
        "NOT startswith(target_uri, 'http')",
        "n IS NULL",
        "n NOT IN (1, 3)",
        "NOT target_uri <=> 'ftp://é'",
        "n = 1 OR record_type = 'request'",
    ]
    for condition in conditions:
        records = warc.read_warc(spark, tmp_path, condition, "n long").select(*columns)
        assert_same_rows(
            table_to_rows(records), table_to_rows(reference_df.where(condition))
        )
    # Downstream filters must not leak between queries that reuse the same DataFrame.
    union_df = records.where("n = 1").union(records.where("n IS NULL"))
    assert_same_rows(table_to_rows(union_df) + table_to_rows(records), rows[::2] * 2)


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    # The end of this record is deliberately corrupted, so decompressing it would fail.
    corrupt_record = encode_record(
        {"WARC-Type": "resource"}, samples.generate_text(9000, 0).encode()
    )
    corrupt_record = corrupt_record[:-300] + bytes(300)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "response"}, b"ok")
    )
    responses = warc.read_warc(spark, tmp_path, F.col("record_type") == "response")
    assert table_to_rows(responses.select("payload")) == [(b"ok",)]
    assert warc.read_warc(spark, tmp_path, content=False).count() == 2
    with pytest.raises(PySparkException, match="a.warc.gz is damaged"):
        warc.read_warc(spark, tmp_path).collect()


@pytest.mark.parametrize(
    "whole",
    [
        THIRD_PARTY_RECORDS[1],
        gzip.compress(THIRD_PARTY_RECORDS[1]),
        encode_record({}, b"x"),
    ],
    ids=["plain", "gzip", "gzip with sizes"],
)
def test_truncated_file_raises(spark, tmp_path, whole):
    (tmp_path / "cut.warc").write_bytes(whole[:-6])
    with pytest.raises(PySparkException, match="cut.warc is damaged"):
        warc.read_warc(spark, tmp_path / "cut.warc").collect()


def test_small_files_share_partitions(tmp_path):
    for name, size in {"a": 250, "b": 60, "c": 40, "d": 30, "e": 0}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), None, partition_bytes=100).partitions()
    assert ["".join(path[-6] for path in part.value) for part in partitions] == [
        "a",
        "bc",
        "de",
    ]


def test_files_per_partition_are_capped(tmp_path):
    for i in range(150):
        (tmp_path / f"{i}.warc").write_bytes(THIRD_PARTY_RECORDS[0])
    partitions = WarcReader(str(tmp_path), None, partition_bytes=1 << 20).partitions()
    assert [len(part.value) for part in partitions] == [64, 64, 22]
    assert len({path for part in partitions for path in part.value}) == 150
