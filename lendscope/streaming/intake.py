"""Streaming ingestion and cleaning of loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendscope.functions.numbers import money_sum
from lendscope.operators.hierarchy import ClassificationLookups
from lendscope.operators.sizing import repartition_if_small
from lendscope.plans.cleaning.clean import clean_loans
from lendscope.plans.intake.deliveries import Delivery
from lendscope.schemas import CLEAN_LOANS
from lendscope.sources.csv_files import number_lines
from lendscope.sources.records import GOOD, LINE_KINDS, parse_state_files
from lendscope.sources.stored import StoredTable
from lendscope.streaming.runtime import (
    batch_metadata,
    merge_batch,
    is_batch_committed,
    build_checkpointed_writer,
)

BATCHES_PER_COMPACTION = 16


def get_intake_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Return the loans and quarantined lines written to ``folder`` by ``build_intake_writer``."""
    return Delivery(StoredTable(spark, f"{folder}/lines"), by_state=False)


def get_file_stats_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the per-file statistics table written to ``folder`` by ``build_intake_writer``."""
    return StoredTable(spark, f"{folder}/accounts")


def build_intake_writer(
    lines: DataFrame, folder: str, csv_dir: str | None = None
) -> DataStreamWriter:
    """Build a writer that ingests state files, quarantines bad lines and tracks per-file stats.

    ``lines`` holds numbered lines or, if ``csv_dir`` is set, that folder's ``open_text`` stream.
    Each micro-batch is parsed once, and its stats are computed from the written rows. Both tables
    record their last batch ID, so a replay recovers from a failure between the two writes.

    Small batches are compacted periodically, after their stats are committed, so the folder count
    scales with data volume rather than with the age of the stream.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delivery = get_intake_delivery(spark, folder)
        if not is_batch_committed(delivery.table, batch_id):
            batch = (
                number_lines(batch, csv_dir)
                if csv_dir
                else repartition_if_small(batch, "file_name")
            )
            delivery.append(
                parse_state_files(batch), batch_id, batch_metadata(batch_id)
            )
        stats = _compute_file_stats(delivery.lines_of(batch_id))
        merge_batch(
            get_file_stats_table(spark, folder),
            batch_id,
            stats,
            "file_name",
            _merge_file_stats,
        )
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            delivery.compact()

    return build_checkpointed_writer(lines, folder).foreachBatch(ingest_batch)


def build_clean_loans_writer(
    loans: DataFrame, lookups: ClassificationLookups, folder: str
) -> DataStreamWriter:
    """Build a writer that appends cleaned loans to Parquet, exactly once via the file sink log."""
    writer = build_checkpointed_writer(clean_loans(loans, lookups), folder)
    return writer.format("parquet").option("path", f"{folder}/clean_loans")


def read_clean_loans_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Read the loans written to ``folder`` by ``build_clean_loans_writer``."""
    return spark.read.schema(CLEAN_LOANS).parquet(f"{folder}/clean_loans")


def _compute_file_stats(parsed: DataFrame) -> DataFrame:
    kind = F.col("kind")
    return parsed.groupBy("file_name").agg(
        *(F.count_if(kind == name).alias(f"{name}_lines") for name in LINE_KINDS),
        money_sum(F.when(kind == GOOD, F.col("loan_amount"))).alias("loan_amount"),
    )


def _merge_file_stats(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("file_name").agg(
        *(F.sum(f"{name}_lines").alias(f"{name}_lines") for name in LINE_KINDS),
        money_sum("loan_amount").alias("loan_amount"),
    )
