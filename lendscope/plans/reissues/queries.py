"""Entry points for reissued state files."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans.reissues import changes
from lendscope.plans.reissues.industry_totals import IndustryTotals
from lendscope.plans.reissues.master import apply_releases, create_master
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import LoanTables
from lendscope.workspace import resolve_output_folder


def apply_reissued_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or update the master table so that each state has the rows of its latest file."""
    tables = LoanTables(spark, data_dir)
    master = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/master_loans"
    )
    create_master(master, tables.read("loans"))
    apply_releases(master, tables.read("loan_reissues"))
    return master.read()


def refresh_industry_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored industry totals and return them as of each release date."""
    tables = LoanTables(spark, data_dir)
    totals = IndustryTotals(
        spark, resolve_output_folder(spark, output_dir), tables.classification()
    )
    totals.start(tables.read("loans"))
    totals.refresh(tables.read("loan_reissues"))
    return totals.history()


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each reissued file kept, added and removed."""
    tables = LoanTables(spark, data_dir)
    return changes.reissue_changes(tables.read("loans"), tables.read("loan_reissues"))


def match_corrected_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reissue's changes as corrections, withdrawals or late reports."""
    tables = LoanTables(spark, data_dir)
    return changes.match_corrected_loans(
        tables.read("loans"), tables.read("loan_reissues")
    )
