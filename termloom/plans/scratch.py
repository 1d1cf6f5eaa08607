"""Intermediate tables staged in the cluster's shared checkpoint directory.

A result that is needed more than once is written as Parquet and read back. Unlike a cache,
a staged table survives executor loss, truncates the lineage of iterative jobs, uses no
memory once written, and supports column pruning and predicate pushdown for each reader.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import is_dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termloom.filesystem import TemporaryFolder
from termloom.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Terms and ids have too high a cardinality for dictionary encoding to be worth its cost.
# Small row groups let readers split the files evenly and skip most of a sorted table.
PARQUET_OPTIONS = {"parquet.enable.dictionary": False, "parquet.block.size": 16 << 20}
COMPACT_OPTIONS = {**PARQUET_OPTIONS, "compression": "zstd"}
# A staged table's shuffle files are never reused, but would remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_staged_tables: ContextVar[list[tuple[TemporaryFolder, str]] | None] = ContextVar(
    "staged", default=None
)


def stage(
    rows: DataFrame, read_as: StructType | None = None, compact: bool = False
) -> DataFrame:
    """Eagerly materialize ``rows`` as Parquet and return a DataFrame that reads them back.

    ``compact`` uses slower, stronger compression, which is worthwhile for index-sized tables.
    """
    spark = rows.sparkSession
    folder = _current_folder(spark)
    path = folder.new_entry()
    if (staged := _staged_tables.get()) is not None:
        staged.append((folder, path))
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**(COMPACT_OPTIONS if compact else PARQUET_OPTIONS)).parquet(
            path
        )
    return spark.read.schema(read_as or rows.schema).parquet(path)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that all executors can access.

    The path lasts until the enclosing ``scratch_scope`` or the application ends.
    """
    return f"{_current_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Long-running jobs must use this."""
    folder = TemporaryFolder(spark, str(_application_folder(spark)))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def cleans_up_scratch[**P, R](operator: Callable[P, R]) -> Callable[P, R]:
    """Decorate a function to delete the tables it staged, except those its result reads.

    The result may be a DataFrame, a tuple or dataclass containing DataFrames, or a value
    with no DataFrames.
    """

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        staged = []
        parent_staged = _staged_tables.get()
        result = None
        token = _staged_tables.set(staged)
        try:
            result = operator(*args, **kwargs)
            return result
        finally:
            _staged_tables.reset(token)
            referenced_paths = " ".join(_input_paths(result)) if staged else ""
            for folder, path in staged:
                if path.rpartition("/")[2] not in referenced_paths:
                    folder.remove_entry(path)
                elif parent_staged is not None:
                    parent_staged.append((folder, path))

    return wrapper


def _input_paths(value: object) -> Iterator[str]:
    if isinstance(value, DataFrame):
        plan = value._jdf.queryExecution().analyzed()
        for item in (plan, *_scala_seq_to_list(plan.subqueriesAll())):
            for leaf in _scala_seq_to_list(item.collectLeaves()):
                relation = (
                    leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
                )
                if relation.getClass().getSimpleName() == "HadoopFsRelation":
                    yield relation.location().rootPaths().mkString(" ")
    elif isinstance(value, tuple) or is_dataclass(value):
        for item in value if isinstance(value, tuple) else vars(value).values():
            yield from _input_paths(item)


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _application_folder(spark)


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(spark, _shared_folder(spark))
    return _application_folders[app_id]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
