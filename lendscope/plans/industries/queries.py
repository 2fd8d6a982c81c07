"""Entry points for industry analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.totals import group_totals_raw, rollup_aggregates
from lendscope.plans.cleaning.clean import clean_loans, read_clean_loans
from lendscope.plans.industries import comparisons, job_claims
from lendscope.plans.reports.builders import compare_with_business_counts
from lendscope.plans.reports.queries import sector_report
from lendscope.sources.tables import LoanTables
from lendscope.workspace import materialize

RANKED_LEVELS = ("industry_group", "industry")


def sector_funding_split(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Split each sector's average-loan index at parity for a stacked bar chart."""
    return comparisons.split_index_at_parity(
        sector_report(spark, data_dir), labels or {}
    )


def industry_rankings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the industry groups and industries with the largest and smallest average loans."""
    tables = LoanTables(spark, data_dir)
    totals = materialize(group_totals_raw(read_clean_loans(tables), *RANKED_LEVELS))
    reports_by_level = {
        level: compare_with_business_counts(
            totals.groupBy(level).agg(*rollup_aggregates()),
            level,
            tables.business_counts(level),
        )
        for level in RANKED_LEVELS
    }
    return comparisons.rank_by_avg_index(reports_by_level, k)


def industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loan totals at every level of the industry hierarchy into one drill-down table."""
    return comparisons.rollup(read_clean_loans(LoanTables(spark, data_dir)))


def large_loans_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean large loans with the same rules as small loans and count them by sector and band."""
    tables = LoanTables(spark, data_dir)
    clean_df = clean_loans(tables.read("large_loans"), tables.classification())
    return comparisons.bands_by_sector(clean_df)


def jobs_vs_amount_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional jobs reported per $1,000 lent with a regression per industry."""
    return job_claims.jobs_on_amount(read_clean_loans(LoanTables(spark, data_dir)))


def loan_outliers_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans whose jobs per $1,000 are outliers within their industry."""
    return job_claims.find_job_rate_outliers(
        read_clean_loans(LoanTables(spark, data_dir))
    )


def clipped_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each industry's typical jobs per $1,000 using iterative sigma clipping."""
    return job_claims.sigma_clipped_stats(read_clean_loans(LoanTables(spark, data_dir)))
