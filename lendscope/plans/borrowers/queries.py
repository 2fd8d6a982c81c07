"""Entry points for the analysis of borrowers."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans.borrowers import attributes, groups
from lendscope.plans.cleaning.clean import read_clean_loans
from lendscope.sources.tables import LoanTables


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans by every combination of race, gender, veteran and non-profit status."""
    return attributes.demographic_cube(read_clean_loans(LoanTables(spark, data_dir)))


def like_for_like_owner_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each owner category's average loan with peers in the same states and industries."""
    return attributes.peer_adjusted_index(read_clean_loans(LoanTables(spark, data_dir)))


def borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link large-loan borrowers by shared address to find groups that received many loans."""
    return groups.borrower_groups(LoanTables(spark, data_dir).read("large_loans"))
