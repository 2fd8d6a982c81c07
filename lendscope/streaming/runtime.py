"""Helpers for streaming reads and exactly-once micro-batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from lendscope.operators.joins import join_null_safe
from lendscope.sources.stored import Notes, StoredTable
from lendscope.sources.tables import LoanTables
from lendscope.workspace import materialize

# Split a backlog into micro-batches of this size, so that a failure reprocesses only one batch.
MAX_BYTES_PER_BATCH = 256 * 2**30

# By default Spark ignores files over a week older than the latest, such as late-arriving copies.
MAX_FILE_AGE = "36500d"


def build_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that picks up new files regardless of modification time."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )


def read_table_stream(tables: LoanTables, name: str) -> DataFrame:
    """Read a table's Parquet or CSV files as a stream, using its declared schema."""
    return tables.stream(name, build_stream_reader(tables.spark))


def build_checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Build a stream writer with its checkpoint location under ``folder``."""
    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until all currently available data is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def batch_metadata(batch_id: int) -> Notes:
    """Return the commit metadata that ``is_batch_committed`` uses to detect a replayed batch."""
    return {"batch_id": batch_id}


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch is already committed. Spark replays the last one after a failure."""
    return table.notes.get("batch_id", -1) >= batch_id


def merge_batch(
    table: StoredTable,
    batch_id: int,
    summary: DataFrame,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Idempotently merge a batch's summary into the stored rows with matching keys.

    ``combine`` reduces the summary rows to one per key, so no state is needed outside the table.
    """
    if is_batch_committed(table, batch_id):
        return
    if table.exists:
        summary = materialize(summary)
        matched_rows = join_null_safe(
            table.read(), summary.select(key), [key], "left_semi"
        )
        summary = combine(summary.unionByName(matched_rows))
    table.upsert(summary, [key], batch_metadata(batch_id))
