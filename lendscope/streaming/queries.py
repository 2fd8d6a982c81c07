"""Entry points that process all available files and return the current output.

Calling one again with the same ``output_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.csv_files import open_text
from lendscope.sources.tables import LoanTables
from lendscope.streaming import intake, totals
from lendscope.streaming.runtime import (
    build_stream_reader,
    run_available_now,
    read_table_stream,
)
from lendscope.workspace import resolve_output_folder


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest or quarantine new lines from state files and return per-file statistics."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_file_intake"
    if csv_dir:
        lines = open_text(build_stream_reader(spark), csv_dir, "small/*")
    else:
        lines = read_table_stream(LoanTables(spark, data_dir), "loan_lines")
    run_available_now(intake.build_intake_writer(lines, folder, csv_dir))
    return intake.get_file_stats_table(spark, folder).read()


def stream_clean_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean new loans and append them to a stored table."""
    tables = LoanTables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_clean_loans"
    run_available_now(
        intake.build_clean_loans_writer(
            read_table_stream(tables, "loans"), tables.classification(), folder
        )
    )
    return intake.read_clean_loans_sink(spark, folder)


def stream_state_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a stored state report with new loans."""
    tables = LoanTables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_state_report"
    loans = read_table_stream(tables, "loans")
    counts = tables.read("state_counts")
    run_available_now(
        totals.state_report(loans, tables.classification(), counts, folder)
    )
    return totals.get_totals_table(spark, folder).read()


def stream_weekly_approvals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate loans by sector and approval week."""
    tables = LoanTables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_weekly_approvals"
    loans = read_table_stream(tables, "loans")
    run_available_now(
        totals.build_weekly_approvals_writer(loans, tables.classification(), folder)
    )
    return totals.get_totals_table(spark, folder).read()


def stream_latest_release_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each state's latest release, even if rows arrive out of order."""
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_latest_release_totals"
    reissues = read_table_stream(LoanTables(spark, data_dir), "loan_reissues")
    run_available_now(totals.build_latest_release_writer(reissues, folder))
    return totals.get_totals_table(spark, folder).read()
