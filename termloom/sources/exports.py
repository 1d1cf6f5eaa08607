"""Readers and parsers that load text exports into typed DataFrames.

DataFrames of exported lines have a ``line_text`` column. All other columns are source
metadata and are passed through unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions import records
from termloom.sources.text_files import Paths, parent_folder, read_text_files


def read_export_folders(
    spark: SparkSession, paths: Paths, folder_column: str
) -> DataFrame:
    """Read the lines of exported files, adding the parent folder's path as ``folder_column``.

    A corrupt file raises an error, because an incomplete export would give wrong statistics.
    """
    files = read_text_files(spark, paths)
    if corrupt_file := files.damaged.first():
        raise OSError(f"cannot read {corrupt_file['path']}: {corrupt_file['error']}")
    folder = parent_folder(F.col("path")).alias(folder_column)
    return files.lines.select(folder, F.col("line").alias("line_text"))


def parse_postings(
    lines: DataFrame, value_pattern: str = records.DECIMAL_PATTERN
) -> DataFrame:
    """Parse each line into ``valid`` and either ``term``, ``doc_id``, ``value`` or ``bad_line``."""
    return _parse(lines, records.parse_posting_line(F.col("line_text"), value_pattern))


def parse_hits(lines: DataFrame) -> DataFrame:
    """Parse each line into ``valid`` and either ``doc_id`` and ``score``, or ``bad_line``."""
    return _parse(lines, records.parse_hit_line(F.col("line_text")))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed fields and source metadata of successfully parsed lines."""
    return parsed.where("valid").drop("valid", "bad_line")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return ``bad_line`` and the source metadata of malformed lines."""
    metadata_columns = parsed.columns[: parsed.columns.index("valid")]
    return parsed.where(~F.col("valid")).select(*metadata_columns, "bad_line")


def _parse(lines: DataFrame, fields: Column) -> DataFrame:
    metadata_columns = [column for column in lines.columns if column != "line_text"]
    is_valid = F.col("fields").isNotNull()
    bad_line = F.when(~is_valid, F.col("line_text")).alias("bad_line")
    parsed = lines.withColumn("fields", fields)
    return parsed.select(
        *metadata_columns, is_valid.alias("valid"), "fields.*", bad_line
    )
