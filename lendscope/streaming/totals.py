"""Streaming aggregations, each persisted to a stored table.

No job sets a watermark, because late-arriving loans must always be counted. Streaming state still
stays small: it holds one row per group rather than individual loans.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendscope.functions.dates import parse_approval_date, week_start
from lendscope.operators.hierarchy import ClassificationLookups
from lendscope.operators.sizing import broadcast_if_small
from lendscope.operators.totals import TOTALS, group_totals_raw, rollup_aggregates
from lendscope.plans.cleaning.clean import clean_loans
from lendscope.plans.reports.builders import compare_with_business_counts
from lendscope.sources.stored import StoredTable
from lendscope.streaming.runtime import merge_batch, build_checkpointed_writer
from lendscope.workspace import materialize


def get_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the totals table that a job in this module writes to ``folder``."""
    return StoredTable(spark, f"{folder}/totals")


def state_report(
    loans: DataFrame,
    lookups: ClassificationLookups,
    state_counts: DataFrame,
    folder: str,
) -> DataStreamWriter:
    """Build a writer that overwrites the state report after each micro-batch.

    Uses complete output mode because any loan changes the overall average, and thus every row.
    Only states in ``state_counts`` are aggregated, which bounds the number of groups.
    """

    def write_report(totals: DataFrame, _batch_id: int) -> None:
        report = compare_with_business_counts(
            materialize(totals), "state", state_counts
        )
        get_totals_table(totals.sparkSession, folder).replace(report)

    cleaned_loans = clean_loans(loans, lookups)
    matched_loans = cleaned_loans.join(
        broadcast_if_small(state_counts), "state", "left_semi"
    )
    writer = build_checkpointed_writer(group_totals_raw(matched_loans, "state"), folder)
    return writer.outputMode("complete").foreachBatch(write_report)


def build_weekly_approvals_writer(
    loans: DataFrame, lookups: ClassificationLookups, folder: str
) -> DataStreamWriter:
    """Build a writer that upserts the week and sector totals updated by each micro-batch.

    Loans without a valid date are grouped under a null ``week_start``. The upserted rows are
    cumulative totals, so replaying a batch is idempotent.
    """
    keys = ["week_start", "sector"]

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        get_totals_table(updates.sparkSession, folder).upsert(
            materialize(updates), keys
        )

    loans_with_week = clean_loans(loans, lookups).withColumn(
        "week_start", week_start(parse_approval_date("date_approved"))
    )
    writer = build_checkpointed_writer(group_totals_raw(loans_with_week, *keys), folder)
    return writer.outputMode("update").foreachBatch(upsert_batch)


def build_latest_release_writer(reissues: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that maintains each state's latest release totals and superseded row count."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        releases = group_totals_raw(batch, "state", "released_on", every_row=True)
        summary = _reduce_to_latest_release(
            releases.withColumn("superseded_count", F.lit(0))
        )
        table = get_totals_table(batch.sparkSession, folder)
        merge_batch(table, batch_id, summary, "state", _reduce_to_latest_release)

    loans = reissues.select("state", "released_on", "loan_amount", "jobs_retained")
    return build_checkpointed_writer(
        loans.filter(F.isnotnull("state")), folder
    ).foreachBatch(process_batch)


def _reduce_to_latest_release(totals: DataFrame) -> DataFrame:
    """Reduce release totals to one row per state. Associative, so it can run incrementally."""
    releases = totals.groupBy("state", "released_on").agg(
        *rollup_aggregates(), F.sum("superseded_count").alias("superseded_count")
    )
    latest_totals = {name: F.max_by(name, "released_on") for name in TOTALS}
    total_row_count = F.sum("loan_count") + F.sum("superseded_count")
    return releases.groupBy("state").agg(
        F.max("released_on").alias("released_on"),
        *(value.alias(name) for name, value in latest_totals.items()),
        (total_row_count - latest_totals["loan_count"]).alias("superseded_count"),
    )
