import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from termloom.plans import joins
from termloom.plans.joins import BROADCAST_SETTING
from termloom.plans.ordering import row_index_in_partition
from termloom.session import LOCAL_JVM_OPTIONS, local_session, temporary_settings
from termloom.sources.corpus import Corpus
from tests.odd_tables import write_edge_case_tables

SETTINGS = {
    # Retry failed tasks, as a cluster would.
    "spark.master": "local[4,2]",
    # Test jobs are too short to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": (
        f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    ),
    # Use a half-hour UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, "4g", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def corpus_of(spark):
    """Return a factory that builds a Corpus from (doc_id, text) pairs."""
    return lambda rows: Corpus.from_table(
        spark.createDataFrame(rows, "doc_id string, text string")
    )


@pytest.fixture
def queries_of(spark):
    """Return a factory that builds a DataFrame of queries with IDs starting at 0."""
    schema = "query_id long, query_text string"
    return lambda texts: spark.createDataFrame(list(enumerate(texts)), schema)


@pytest.fixture
def nothing_fits(spark):
    """Disable broadcast joins to exercise the code paths for large tables."""
    overrides = {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture
def shuffled_joins(monkeypatch):
    """Record the columns of each DataFrame that is salted and fully shuffled for a join."""
    original_left = joins._JoinSalter.left
    column_sets = []

    def spy_left(salter, df):
        column_sets.append(set(df.columns))
        return original_left(salter, df)

    monkeypatch.setattr(joins._JoinSalter, "left", spy_left)
    return column_sets


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small results span multiple partitions and files, as at scale."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def failing_tasks(spark, monkeypatch):
    """Fail the first attempt of each Parquet read task, including scratch reads, at its third row."""
    # Executor thread names include the task number and attempt number.
    thread = F.reflect(F.lit("java.lang.Thread"), F.lit("currentThread"))
    should_fail = (row_index_in_partition() == 2) & thread.rlike(r"task \d+\.0 ")
    fault_filter = F.isnull(
        F.assert_true(~should_fail, "a failure made up for the test")
    )
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: read_parquet(*args).where(fault_filter),
    )


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(folder)
    return str(folder)
