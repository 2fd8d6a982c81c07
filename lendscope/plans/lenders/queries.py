"""Entry points for lender analysis."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.sketches import frequent_values
from lendscope.plans.cleaning.clean import read_clean_loans
from lendscope.plans.lenders import profiles
from lendscope.plans.lenders.competitors import closest_competitors
from lendscope.sources.tables import LoanTables


def lender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lenders by volume, geographic coverage, average loan amount and jobs per dollar."""
    return profiles.lender_report(read_clean_loans(LoanTables(spark, data_dir)))


def lender_share_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lenders within each state by their share of its total loan amount."""
    return profiles.lender_shares_by_state(
        read_clean_loans(LoanTables(spark, data_dir))
    )


def lender_influence_on_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lenders with the most influence on each state's jobs per dollar."""
    return profiles.lender_influence_by_state(
        read_clean_loans(LoanTables(spark, data_dir))
    )


def lender_competitors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each lender's closest competitors by similarity of loan counts per zip."""
    return closest_competitors(read_clean_loans(LoanTables(spark, data_dir)), k)


def approx_leading_lenders(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find lenders with at least 1% (by default) of a sector's loans, in one fixed-memory pass."""
    cleaned_loans = read_clean_loans(LoanTables(spark, data_dir))
    heavy_hitters = frequent_values(cleaned_loans, "lender", min_share, by=["sector"])
    return heavy_hitters.withColumnsRenamed(
        {"rows": "sector_loans", "estimate": "loan_estimate"}
    )


def lender_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster lenders by average loan amount and reporting completeness."""
    return profiles.lender_segments(
        read_clean_loans(LoanTables(spark, data_dir)), segments
    )
