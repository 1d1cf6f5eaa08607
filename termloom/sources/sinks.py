"""Writers that save a job's results to a dedicated output folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.filesystem import SharedPath
from termloom.functions import records
from termloom.plans.ordering import row_index_in_partition
from termloom.plans.partitioning import sort_stored_rows
from termloom.plans.scratch import COMPACT_OPTIONS

REJECTED = "_rejected"
QUARANTINE = "_quarantine"
DAMAGED_FILES = "_damaged_files"
RUNS = "_runs"


class OutputFolder:
    """A job's output folder. It must not already exist, so earlier results are never overwritten.

    The main result is written directly to the folder. Side outputs go to Parquet tables in
    underscore-prefixed subfolders, which readers of the main result ignore. Jobs write the
    main result last, so its ``_SUCCESS`` marker means that all outputs are complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        raise_if_exists(spark, path)
        self._spark = spark
        self.path = str(path)

    def write_table(
        self, df: DataFrame, subfolder: str = "", compact: bool = False
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back.

        ``compact`` trades write time for better compression, worthwhile for index-sized tables.
        """
        path = f"{self.path}/{subfolder}"
        df.write.options(**(COMPACT_OPTIONS if compact else {})).mode("append").parquet(
            path
        )
        return self._spark.read.schema(df.schema).parquet(path)

    def set_aside(self, df: DataFrame, subfolder: str) -> None:
        """Write ``df`` as a side output, separate from the main result."""
        df.write.parquet(f"{self.path}/{subfolder}")

    def write_postings(self, postings: DataFrame, value_column: str) -> None:
        """Write posting lines sorted by term and document. Scans ``postings`` multiple times."""
        doc_id = F.col("doc_id")
        line = records.format_posting_line(F.col("term"), doc_id, F.col(value_column))
        self._write_lines(
            postings, line, records.is_valid_posting_doc_id(doc_id), ["term", "doc_id"]
        )

    def write_hits(self, hits: DataFrame, *order_by: str) -> None:
        """Write hit lines sorted by ``order_by``, or in their existing order if it is empty."""
        doc_id = F.col("doc_id")
        line = records.format_hit_line(doc_id, F.col("score"))
        self._write_lines(hits, line, records.is_valid_hit_doc_id(doc_id), order_by)

    def _write_lines(
        self, df: DataFrame, line: Column, is_valid: Column, order_by: Sequence[str]
    ):
        """Write valid rows in parallel, globally sorted by ``order_by`` in file name order."""
        self.set_aside(df.where(~is_valid), REJECTED)
        valid_df = (
            sort_stored_rows(df.where(is_valid), *order_by)
            if order_by
            else df.where(is_valid)
        )
        valid_df.select(_escape_leading_bom(line)).write.mode("append").text(self.path)


def raise_if_exists(spark: SparkSession, output_path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, to protect earlier results."""
    if SharedPath(spark, output_path).exists():
        raise FileExistsError(f"the output folder {output_path} already exists")


def _escape_leading_bom(line: Column) -> Column:
    """Double a byte-order mark at the start of a file's data, since readers strip the first one."""
    bom = F.lit("\N{BYTE ORDER MARK}")
    is_first_row = row_index_in_partition() == 0
    return F.concat(
        F.when(is_first_row & line.startswith(bom), bom).otherwise(""), line
    )
