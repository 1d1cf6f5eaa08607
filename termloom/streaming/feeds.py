"""Streaming sources, their schemas, and an idempotent micro-batch sink for table sets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termloom.plans.scratch import scratch_scope
from termloom.sources.table_set import TableSet, Update

FILE_SCHEMA = (
    "file_id long, shelf string, folder string, file_name string, modified_at timestamp, "
    "text string"
)
CHANGE_SCHEMA = (
    "change_id long, file_id long, change_kind string, shelf string, folder string, "
    "file_name string, text string, changed_at timestamp, received_at timestamp"
)
QUERY_SCHEMA = "query_id long, query_text string"
REQUEST_SCHEMA = "request_id long, user_id long, query_text string, asked_at timestamp, received_at timestamp"


def read_feed(
    spark: SparkSession, folder: str, schema: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(str(folder))


def commit_batches(
    stream: DataFrame,
    tables: TableSet,
    process_batch: Callable[[Update, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in one ``tables`` transaction per micro-batch.

    The batch ID is committed with the data, so a batch replayed after a restart is not applied
    twice. The checkpoint is stored alongside the tables to keep the two in sync. With an
    ``interval`` such as ``"1 minute"`` the query runs indefinitely; without one it stops after
    processing all available data.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(tables.spark), tables.update() as update:
            if batch_id > update.notes.get("last_batch", -1):
                process_batch(update, batch)
                update.notes["last_batch"] = batch_id
            else:
                # Consume the replayed batch so stateful operators rebuild their state.
                batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", f"{tables.path}/_checkpoint"
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()
