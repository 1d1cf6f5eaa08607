"""Validation of stored input files before indexing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import join, measure
from termloom.plans.scratch import stage
from termloom.sources.compressed import has_gzip_extension, inspect_gzip
from termloom.sources.text_files import file_name, is_hidden

INDEXED_STATUSES = ("empty", "bad_utf8", "ok")


def check_files(files: DataFrame) -> DataFrame:
    """Report how indexing would handle each ``file_path`` and its ``file_bytes``.

    ``status`` is the first match among ``not_input`` (the path is not folder/name),
    ``hidden``, ``bad_gzip``, ``empty``, ``bad_utf8`` and ``ok``. The last three are
    ``indexed``; for those, ``n_bytes`` is the uncompressed size and ``name_shared`` indicates
    whether the file is merged with another of the same name.
    """
    path = F.col("file_path")
    content = F.coalesce("file_bytes", F.lit(b""))
    is_gzip = has_gzip_extension(path) & (F.length(content) > 0)
    plain = files.where(~is_gzip).select(
        path,
        F.length(content).cast("long").alias("n_bytes"),
        F.is_valid_utf8(content.cast("string")).alias("is_utf8"),
    )
    gzipped = files.where(is_gzip).select(path, inspect_gzip(content).alias("unpacked"))
    inspected = plain.unionByName(
        gzipped.select(path, "unpacked.*"), allowMissingColumns=True
    )

    status = (
        F.when(~path.rlike(r"\A[^/]+/[^/]+\z"), "not_input")
        .when(is_hidden(path), "hidden")
        .when(F.col("error").isNotNull(), "bad_gzip")
        .when(F.col("n_bytes") == 0, "empty")
        .when(~F.col("is_utf8"), "bad_utf8")
        .otherwise("ok")
    )
    name = file_name(path).alias("name")
    report = stage(inspected.select(path, name, status.alias("status"), "n_bytes"))

    is_indexed = F.col("status").isin(*INDEXED_STATUSES)
    name_counts = (
        report.where(is_indexed).groupBy("name").agg(F.count("*").alias("n_uses"))
    )
    return join(
        report, measure(name_counts.where(F.col("n_uses") > 1)), "name", "left"
    ).select(
        path,
        "status",
        is_indexed.alias("indexed"),
        F.when(is_indexed, F.col("n_bytes")).alias("n_bytes"),
        (is_indexed & F.col("n_uses").isNotNull()).alias("name_shared"),
    )
