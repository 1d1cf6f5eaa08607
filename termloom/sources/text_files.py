"""Reader for folders of plain and compressed text files.

Inputs are a list, or a comma-separated string, of folders, files and glob patterns. Folders are
read non-recursively, and duplicate paths are read once. A file is skipped as hidden if its name
or its parent folder's name starts with ``_`` or a dot. Text is decoded as UTF-8: a leading
byte-order mark is stripped and invalid bytes become U+FFFD. Lines end at CRLF, CR or LF.

Executors list the folders level by level into a staged manifest, then read the files it lists.
No single process ever holds the full file listing.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termloom.filesystem import SharedPath, glob_to_regex
from termloom.functions import text
from termloom.plans.joins import join, measure
from termloom.plans.partitioning import total_cores, repartition_if_few_splits
from termloom.plans.scratch import stage
from termloom.sources import file_tasks
from termloom.sources.corpus import Corpus

log = logging.getLogger(__name__)

Paths = str | Sequence[str]

# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 1 << 15
_ANY_NAME_PATTERN = ".*"
_WILDCARDS = frozenset("*?[{")
# A file or folder, with the patterns its descendants must match (one regex per path segment).
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "name": pa.string(),
        "size": pa.int64(),
        "patterns": pa.list_(pa.list_(pa.string())),
    }
)


@dataclass(frozen=True)
class TextFiles:
    """The result of scanning text files.

    Attributes:
        blocks: ``path``, ``name`` and ``text`` of readable files, in line-aligned ~1 MB blocks.
        readable: ``path`` and ``name`` of every readable file, including empty ones.
        damaged: ``path`` and ``error`` of every file that failed to decompress.
    """

    blocks: DataFrame
    readable: DataFrame
    damaged: DataFrame

    @property
    def lines(self) -> DataFrame:
        """``path``, ``name`` and ``line``, one row per line of a readable file."""
        line = F.explode(text.lines(F.col("text"))).alias("line")
        return self.blocks.select("path", "name", line)

    def corpus(self, id_from_path: bool = False) -> Corpus:
        """Build a corpus. Files with the same name form one document unless ``id_from_path``."""
        doc_id = F.col("path" if id_from_path else "name").alias("doc_id")
        texts = self.blocks.select(doc_id, "text")
        return Corpus(texts, self.readable.select(doc_id), damaged_files=self.damaged)


def read_text_files(
    spark: SparkSession, paths: Paths, codecs: Sequence[str] = (".gz",)
) -> TextFiles:
    """Scan the input paths. A missing file or folder is an error, but a glob may match nothing.

    Files with an extension in ``codecs`` are decompressed once, each by a single task. The
    supported codecs are ``.gz``, ``.bz2`` and ``.xz``. All other files are read as plain text,
    regardless of extension, and split across tasks. Neither kind has a size limit.
    """
    if unknown_codecs := set(codecs) - file_tasks.CODECS.keys():
        raise ValueError(f"unknown codecs: {sorted(unknown_codecs)}")
    name = file_name(F.col("path"))
    size = F.col("size")
    codec = F.col("codec")
    suffix = F.regexp_extract(name, r"\.[^.]*\z", 0)
    files = _list_files(spark, paths).withColumns(
        {"name": name, "codec": F.when(suffix.isin(*codecs), suffix)}
    )
    size_metrics = Observation()
    cost = F.when(size > 0, size + _FILE_OPEN_COST_BYTES)
    totals = F.sum(cost).alias("all"), F.sum(F.when(codec.isNotNull(), cost)).alias(
        "packed"
    )
    manifest = stage(files.observe(size_metrics, *totals))
    n_bytes = size_metrics.get["all"] or 0
    n_compressed_bytes = size_metrics.get["packed"] or 0

    blocks = _read(manifest.where(codec.isNull()), n_bytes - n_compressed_bytes)
    readable = manifest.select("path", "name")
    corrupt = blocks.select("path", "error").limit(0)
    if n_compressed_bytes:
        error_metrics = Observation()
        decompressed = _read(manifest.where(codec.isNotNull()), n_compressed_bytes)
        decompressed = stage(
            decompressed.observe(error_metrics, F.count("error").alias("n_files"))
        )
        if n_corrupt_files := error_metrics.get["n_files"]:
            log.warning("leaving out %d files that fail to unpack", n_corrupt_files)
            errors = measure(decompressed.select("path", "error").dropna())
            decompressed = join(decompressed, errors, "path", "anti")
            readable = join(readable, errors, "path", "anti")
            corrupt = errors.rows
        blocks = blocks.union(repartition_if_few_splits(decompressed))
    return TextFiles(blocks.drop("error"), readable, corrupt)


def split_paths(paths: Paths) -> list[str]:
    """Split a path list into its non-empty entries, ignoring commas inside glob braces."""
    entries = (
        re.split(r",(?![^{}]*\})", paths) if isinstance(paths, str) else map(str, paths)
    )
    return [entry for entry in entries if entry]


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def is_hidden(path: Column) -> Column:
    """Return whether the file or parent folder name starts with an underscore or a dot."""
    return F.substring_index(path, "/", -2).rlike(r"(\A|/)[_.]")


def _list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the ``path`` and ``size`` of input files. Globs with the same root share listings."""
    roots = _glob_roots(spark, paths)
    entries = spark.createDataFrame(pa.Table.from_pylist(roots, _ENTRY_SCHEMA))
    name = F.col("name")
    is_file = F.col("size").isNotNull()
    matching = F.filter("patterns", lambda segments: F.rlike(name, F.get(segments, 0)))
    remaining = F.transform(
        matching, lambda segments: F.slice(segments, 2, F.size(segments))
    )
    depths = [len(segments) for root in roots for segments in root["patterns"]]
    for level in range(max(depths, default=0)):
        folders = entries.repartition(total_cores(spark), "path") if level else entries
        entries = (
            folders.mapInArrow(file_tasks.list_folders, entries.schema.toNullable())
            .withColumn(
                "patterns",
                F.when(name.isNull(), F.col("patterns")).otherwise(remaining),
            )
            .where(
                F.exists(
                    "patterns", lambda segments: (F.size(segments) == 0) == is_file
                )
            )
        )
    return entries.where(~is_hidden(F.col("path"))).select("path", "size").distinct()


def _glob_roots(spark: SparkSession, paths: Paths) -> list[dict]:
    """Return each input's longest wildcard-free prefix, with the patterns to match under it."""
    if not split_paths(paths):
        raise ValueError("no input path given")
    patterns_by_root = defaultdict(list)
    for entry in (
        expanded
        for path in split_paths(paths)
        for expanded in _expand_multi_segment_braces(path)
    ):
        segments = str(SharedPath(spark, entry)).split("/")
        n_literal = len([*takewhile(_WILDCARDS.isdisjoint, segments)])
        root = "/".join(segments[:n_literal])
        if SharedPath(spark, f"{root}/").exists():
            regexes = [
                glob_to_regex(spark, segment) for segment in segments[n_literal:]
            ]
            anchored = [
                rf"(?s)\A(?:{regex})\z" for regex in (*regexes, _ANY_NAME_PATTERN)
            ]
            patterns_by_root[root] += anchored[:-1], anchored
        elif n_literal == len(segments):
            raise FileNotFoundError(f"the input {entry} does not exist")
    return [
        {
            "path": root,
            "size": SharedPath(spark, f"{root}/").file_size(),
            "patterns": patterns,
        }
        for root, patterns in patterns_by_root.items()
    ]


def _expand_multi_segment_braces(pattern: str) -> Iterator[str]:
    """Expand brace alternatives that span multiple path segments."""
    if braces := re.search(r"\{([^{}]*/[^{}]*)\}", pattern):
        for alternative in braces[1].split(","):
            yield from _expand_multi_segment_braces(
                pattern.replace(braces[0], alternative, 1)
            )
    else:
        yield pattern


def _read(files: DataFrame, n_bytes: int) -> DataFrame:
    spark, size = files.sparkSession, F.col("size")
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    bytes_per_task = min(
        max(n_bytes // total_cores(spark), _FILE_OPEN_COST_BYTES) + 1, max_bytes
    )
    split_size = F.when(F.col("codec").isNull(), bytes_per_task).otherwise(size)
    start = F.explode(F.sequence(F.lit(0).cast("long"), size - 1, split_size))
    splits = files.where(size > 0).withColumn("start", start)
    splits = splits.withColumn("stop", F.least(F.col("start") + split_size, size))
    repartitioned = splits.repartition(n_bytes // bytes_per_task + 1)
    return repartitioned.mapInArrow(file_tasks.read_blocks, file_tasks.BLOCK_SCHEMA)
