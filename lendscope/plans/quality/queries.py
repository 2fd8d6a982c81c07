"""Entry points for data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans.cleaning.clean import read_clean_loans
from lendscope.plans.quality import drift, loans, lookups
from lendscope.sources.records import good_records, parse_state_files
from lendscope.sources.tables import LoanTables


def denominator_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states and industries whose business count is missing or invalid."""
    tables = LoanTables(spark, data_dir)
    return lookups.denominator_gaps(
        read_clean_loans(tables), tables.all_business_counts()
    )


def lookup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inconsistencies across the code lookup tables and the business counts."""
    tables = LoanTables(spark, data_dir)
    return lookups.lookup_consistency(
        tables.classification(), tables.all_business_counts()
    )


def repeated_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exact duplicate rows, which may be the same loan counted several times."""
    return loans.repeated_loans(LoanTables(spark, data_dir).read("loans"))


def lender_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rates of missing and implausible values per lender."""
    return loans.lender_data_quality(LoanTables(spark, data_dir).read("loans"))


def unify_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city name to its canonical spelling so that variants can be aggregated together."""
    return loans.unify_city_spellings(LoanTables(spark, data_dir).read("loans"))


def delivery_drift(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Measure drift between a new delivery and the existing loans, per state and column."""
    tables = LoanTables(spark, data_dir)
    new_loans = good_records(
        parse_state_files(tables.file_lines("loan_lines", csv_dir, "small/*"))
    )
    return drift.delivery_drift(tables.read("loans"), new_loans)
