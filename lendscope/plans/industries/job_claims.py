"""Loan-level analysis of reported jobs retained within each industry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numbers import THOUSAND, jobs_per_thousand, scale_units
from lendscope.operators.clipping import sigma_clip
from lendscope.operators.normal_model import EXTREME_Z, z_scores
from lendscope.operators.regression import fit_linear_regression

CLAIM_COLUMNS = ("industry", "state", "zip", "lender", "loan_amount", "jobs_retained")


def add_job_rates(clean_df: DataFrame) -> DataFrame:
    """Filter to loans with a positive amount and add jobs per $1,000 as ``jobs_per_amount``."""
    rate = jobs_per_thousand("jobs_retained", "loan_amount").alias("jobs_per_amount")
    return clean_df.filter(F.col("loan_amount") > 0).select(*CLAIM_COLUMNS, rate)


def find_job_rate_outliers(
    clean_df: DataFrame, z_threshold: float = EXTREME_Z
) -> DataFrame:
    """Return loans whose absolute job-rate z-score in their industry exceeds ``z_threshold``."""
    scored = z_scores(add_job_rates(clean_df), "jobs_per_amount", by=["industry"])
    return scored.filter(F.abs("z") > z_threshold)


def sigma_clipped_stats(
    clean_df: DataFrame, z_threshold: float = EXTREME_Z
) -> DataFrame:
    """Compute each industry's job-rate mean and standard deviation after sigma clipping."""
    stats = sigma_clip(
        add_job_rates(clean_df), "jobs_per_amount", "industry", z_threshold
    )
    return stats.withColumnsRenamed({"rows": "loan_count", "kept": "kept_count"})


def jobs_on_amount(clean_df: DataFrame) -> DataFrame:
    """Fit a loan-level least-squares regression of jobs on amount (in $1,000s) per industry."""
    points = clean_df.withColumn("amount_k", scale_units("loan_amount", THOUSAND))
    fits = fit_linear_regression(points, "amount_k", "jobs_retained", by=["industry"])
    return fits.withColumnRenamed("points", "loan_count")
