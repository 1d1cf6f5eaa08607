import bz2
import gzip
import io
import lzma
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from termloom.jobs.folders import index_folders
from termloom.operators.validation import check_files
from termloom.queries.indexing import validate_input_files
from termloom.session import temporary_settings
from termloom.sources import file_tasks
from termloom.sources.text_files import read_text_files, split_paths
from tests import brute_force
from tests.odd_tables import RAW_FILES
from tests.support import assert_same_rows, data_folder, table_to_rows, run_sql


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("raw files")
    for path, content in RAW_FILES:
        file = root_dir / path.lstrip("/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content or b"")
    return root_dir


@pytest.fixture(scope="module")
def files(spark, root):
    return read_text_files(spark, [root / "in", root / "k=v x", root / "_logs"])


def names(paths_df):
    return sorted(row[0].rpartition("/")[2] for row in table_to_rows(paths_df))


def test_lines_include_exact_source_file_name(files):
    documents = brute_force.read_files(RAW_FILES)
    expected = [
        (name, line) for name, text in documents for line in brute_force.lines(text)
    ]
    assert_same_rows(table_to_rows(files.lines.select("name", "line")), expected)


def test_empty_files_are_counted_and_corrupt_files_are_reported(spark, root, tmp_path):
    weights = index_folders(spark, [root / "in", root / "k=v x"], tmp_path / "out")
    assert_same_rows(
        table_to_rows(weights), brute_force.weights(brute_force.read_files(RAW_FILES))
    )
    report = spark.read.parquet(str(tmp_path / "out" / "_damaged_files"))
    assert names(report) == ["cut.txt.gz", "false.txt.gz"]


def test_path_based_ids_distinguish_files_with_same_name(files):
    corpus = files.corpus(id_from_path=True)
    assert names(corpus.doc_ids.distinct()).count("same.txt") == 2
    assert corpus.texts.join(corpus.doc_ids, "doc_id", "anti").isEmpty()


def test_path_list_accepts_directories_files_and_globs(spark, root):
    paths = f"{root}/in/sub,{root}/loose.txt,{root}/*/{{gaps,same}}.*,{root}/*/*.none"
    expected = ["deep.txt", "gaps.md", "loose.txt", "same.txt", "same.txt"]
    assert names(read_text_files(spark, paths).readable) == expected
    overlapping = read_text_files(
        spark, f"{root}/{{in/sub,loose.txt}},{root}/loose.txt"
    )
    assert names(overlapping.readable) == ["deep.txt", "loose.txt"]
    assert split_paths("a,,b/{c,d}") == ["a", "b/{c,d}"]


def test_unmatched_glob_is_empty_but_missing_directory_raises(spark, root):
    assert read_text_files(spark, f"{root}/*.none").lines.isEmpty()
    with pytest.raises(FileNotFoundError, match="missing"):
        read_text_files(spark, [root / "missing"])


def test_large_files_are_read_in_splits_without_losing_lines(spark, tmp_path):
    lines = [f"ж line {number}" for number in range(100_000)]
    content = "\r\n".join(lines).encode()
    (tmp_path / "plain.txt").write_bytes(content)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(content))
    (tmp_path / "packed.bz2").write_bytes(bz2.compress(content))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 300_000}):
        actual = table_to_rows(
            read_text_files(spark, [tmp_path], codecs=[".gz", ".bz2"]).lines
        )
    assert Counter(line for _, _, line in actual) == Counter(lines * 3)


@pytest.mark.parametrize("odd", [False, True])
def test_validation_report_matches_reference_reader(spark, odd_folder, odd):
    data_dir = odd_folder if odd else data_folder("sf0.01")
    raw_files = table_to_rows(
        run_sql("SELECT file_path, file_bytes FROM raw_files", data_dir)
    )
    name_counts = Counter(name for name, _ in brute_force.read_files(raw_files))
    expected = []
    for path, raw_bytes in raw_files:
        status, content = brute_force.file_status(path, raw_bytes)
        if content is None:
            expected.append((path, status, False, None, False))
        else:
            expected.append(
                (path, status, True, len(content), name_counts[path.split("/")[1]] > 1)
            )
    assert_same_rows(table_to_rows(validate_input_files(spark, data_dir)), expected)


def test_only_gz_suffix_is_decompressed_by_default(spark, tmp_path):
    raw_files = [
        (f"in/a.{suffix}", b"plain\n")
        for suffix in "bz2 snappy GZ gzip zst deflate".split()
    ]
    (tmp_path / "in").mkdir()
    for path, content in raw_files:
        (tmp_path / path).write_bytes(content)
    report = check_files(
        spark.createDataFrame(raw_files, "file_path string, file_bytes binary")
    )
    assert {row[0] for row in table_to_rows(report.select("status"))} == {"ok"}
    lines = read_text_files(spark, [tmp_path / "in"]).lines.select("name", "line")
    assert_same_rows(
        table_to_rows(lines), [(path[3:], "plain") for path, _ in raw_files]
    )


def test_truncated_compressed_files_yield_no_lines(spark, tmp_path):
    content = b"a line\n" * 400_000
    codecs = {".gz": gzip, ".bz2": bz2, ".xz": lzma}
    for suffix, codec in codecs.items():
        (tmp_path / f"sound{suffix}").write_bytes(
            codec.compress(b"on") + codec.compress(b"e\n")
        )
        (tmp_path / f"cut{suffix}").write_bytes(codec.compress(content)[:-4])
    files = read_text_files(spark, [tmp_path], list(codecs))
    # Files are decompressed only once, so overwriting one afterwards must not affect the result.
    (tmp_path / "sound.gz").write_bytes(b"")
    assert table_to_rows(files.lines.select("line")) == [("one",)] * 3
    assert names(files.damaged) == ["cut.bz2", "cut.gz", "cut.xz"]


def test_lines_are_preserved_across_split_boundaries(monkeypatch):
    monkeypatch.setattr(file_tasks, "_CHUNK_BYTES", 5)
    monkeypatch.setattr(file_tasks, "_PROBE_BYTES", 3)
    rng = random.Random(0)
    for split_size in list(range(1, 9)) * 20:
        text = "".join(
            rng.choices(["\r", "\n", "\r\n", "ж", "long word", "\ufeff"], k=12)
        )
        content, actual = text.encode(), []
        for start in range(0, len(content), split_size):
            split = {
                "codec": None,
                "start": start,
                "stop": min(start + split_size, len(content)),
            }
            for block in file_tasks._read_split(io.BytesIO(content), split):
                actual += brute_force.lines(block["text"])
        assert actual == brute_force.lines(text.removeprefix("\ufeff"))


def test_files_over_two_gigabytes_are_read_completely(tmp_path):
    line, n_lines = b"x" * (2**20 - 1) + b"\n", 2100
    member, bytes_read = gzip.compress(line, compresslevel=0), 0

    def read(n_bytes):
        """Return the next chunk of a lazily generated multi-member gzip stream."""
        nonlocal bytes_read
        member_index, offset = divmod(bytes_read, len(member))
        chunk = member[offset : offset + n_bytes] if member_index < n_lines else b""
        bytes_read += len(chunk)
        return chunk

    blocks = file_tasks._read_split(
        SimpleNamespace(read=read), {"codec": ".gz", "start": 0}
    )
    assert sum(len(block["text"]) for block in blocks) == n_lines * len(line) > 2**31

    with (tmp_path / "sparse.txt").open("wb") as file:
        file.seek(2**32)
        file.write(b"\nlast line")
    split = {
        "path": f"file:{file.name}",
        "codec": None,
        "start": 2**32,
        "stop": 2**32 + 10,
    }
    (batch,) = file_tasks.read_blocks([pa.RecordBatch.from_pylist([split])])
    assert batch["text"].to_pylist() == ["last line"]
