"""Example calls to queries with dataset-specific arguments, using values from the sample tables."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans.industries import queries as industries
from lendscope.plans.intake import queries as intake


def state_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export loans for the largest state, excluding three business types."""
    excluded_types = ("Held Estate", "Shared Tenure", "Paired Undertaking")
    return intake.state_extract(
        spark, data_dir, states=["QB"], excluded_types=excluded_types
    )


def sector_funding_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sector funding indexes at parity, shortening long sector names for axis labels."""
    labels = {
        "Orchards, Herds, Nets and Timber": "Orchards & Herds",
        "Advice, Design, and Laboratory Work": "Advice & Design",
        "Cleaning, Guarding, Staffing and Refuse Handling": "Cleaning & Staffing",
    }
    return industries.sector_funding_split(spark, data_dir, labels)
