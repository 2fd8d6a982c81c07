"""Entry points for loading and exporting files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.text import strip_prefix
from lendscope.operators.rows import exclude_groups, select_as, filter_by_values
from lendscope.plans.intake import inference, lookups
from lendscope.plans.intake.deliveries import Delivery
from lendscope.schemas import LOAN_HEADER, LOOKUPS
from lendscope.sources.csv_files import export_csv
from lendscope.sources.folders import Folder
from lendscope.sources.records import GOOD, parse_large_loan_files, parse_state_files
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import LoanTables
from lendscope.workspace import resolve_output_folder

# Maps each extract column to its source loan column.
EXTRACT_COLUMNS = {
    "state": "state",
    "city": "city",
    "zip": "zip",
    "district": "cd",
    "naics_code": "naics_code",
    "business_type": "business_type",
    "lender": "lender",
    "amount": "loan_amount",
    "jobs": "jobs_retained",
}


def merge_state_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Merge the state files into one typed master table and quarantine malformed lines."""
    lines = LoanTables(spark, data_dir).file_lines("loan_lines", csv_dir, "small/*")
    master = Delivery(
        StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/state_files")
    )
    master.replace(parse_state_files(lines))
    return master.records()


def load_large_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the large loan files, add band display labels and quarantine malformed lines."""
    lines = LoanTables(spark, data_dir).file_lines("loan_lines", csv_dir, "large/*")
    parsed = parse_large_loan_files(lines).withColumn(
        "adj_loan_range", strip_prefix("loan_range")
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/large_loan_files"
    )
    large_loans = Delivery(table, by_state=False)
    large_loans.replace(parsed)
    return large_loans.records()


def load_lookup_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load each code or count file into a typed table and quarantine malformed lines."""
    lines = LoanTables(spark, data_dir).file_lines("lookup_lines", csv_dir, "*.csv")
    return lookups.load_lookup_files(lines, resolve_output_folder(spark, output_dir))


def upsert_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert a newer edition of the lookup files into the seven stored lookup tables."""
    tables = LoanTables(spark, data_dir)
    return lookups.upsert_lookups(
        {name: tables.read(name) for name in LOOKUPS},
        tables.file_lines("lookup_lines", csv_dir, "*.csv"),
        f"{resolve_output_folder(spark, output_dir)}/lookups",
    )


def infer_file_schemas(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Infer each loan file's column types to detect drift from the declared schema."""
    lines = LoanTables(spark, data_dir).file_lines("loan_lines", csv_dir, "*/*")
    return inference.infer_file_schemas(lines)


def load_inferred_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the state files with an inferred schema and profile each column."""
    lines = LoanTables(spark, data_dir).file_lines("loan_lines", csv_dir, "small/*")
    valid_lines = parse_state_files(lines).filter(F.col("kind") == GOOD)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/inferred_loans"
    )
    table.replace(inference.with_inferred_types(valid_lines, LOAN_HEADER.split(",")))
    return inference.describe_columns(table.read())


def state_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] | None = None,
    excluded_types: Sequence[str] = (),
) -> DataFrame:
    """Export raw loans for the selected states as CSV, excluding the given business types.

    Each run writes a new versioned folder, which is complete once it has a ``_SUCCESS`` marker.
    """
    loans = filter_by_values(LoanTables(spark, data_dir).read("loans"), "state", states)
    extract = select_as(
        exclude_groups(loans, "business_type", excluded_types), EXTRACT_COLUMNS
    )
    export_folder = Folder(
        spark, f"{resolve_output_folder(spark, output_dir)}/state_extract"
    )
    latest_version = max(export_folder.find("v" + "[0-9]" * 6), default="v0")
    return export_csv(
        extract, f"{export_folder.path}/v{int(latest_version[1:]) + 1:06d}"
    )
