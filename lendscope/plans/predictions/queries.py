"""Entry points for imputation and anomaly scoring."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans.cleaning.clean import read_clean_loans
from lendscope.plans.predictions import gaps, review
from lendscope.sources.tables import LoanTables


def impute_jobs_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing job counts from the loan amount, industry and lender."""
    return gaps.impute_jobs_retained(LoanTables(spark, data_dir).read("loans"))


def predict_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sector from business name tokens for large loans without a valid NAICS code."""
    tables = LoanTables(spark, data_dir)
    return gaps.predict_missing_sector(
        tables.read("large_loans"), tables.read("sector_codes")
    )


def unusual_loan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each cleaned loan; higher scores should be reviewed first."""
    return review.unusual_loan_scores(read_clean_loans(LoanTables(spark, data_dir)))
