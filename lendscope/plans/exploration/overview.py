"""Frequencies and cardinalities of the loan columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.text import strip_prefix
from lendscope.operators.profiling import category_counts, unpivot_columns
from lendscope.operators.ranking import first_rows, top_k_coverage
from lendscope.operators.rows import select_as, union_with_label
from lendscope.operators.totals import attach_aggregates
from lendscope.schemas import DEMOGRAPHICS
from lendscope.workspace import materialize

CATEGORIES = ("state", "business_type", *DEMOGRAPHICS, "non_profit")
COVERAGE_DIMENSIONS = ("business_type", "lender", "industry", "zip")
PREVIEW_ORDER = ("loan_range", "state", "city", "business_name", "jobs_retained")


def band_counts(large_loans: DataFrame) -> DataFrame:
    """Count loans per raw band label and per display label."""
    bands = materialize(
        category_counts(large_loans, "loan_range").select(
            "loan_range",
            strip_prefix("loan_range").alias("adj_loan_range"),
            "loan_count",
        )
    )
    return attach_aggregates(
        bands, {"adj_loan_count": F.sum("loan_count")}, ["adj_loan_range"]
    )


def preview_loans(large_loans: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` large loans in a deterministic order, with display column names."""
    return select_as(
        first_rows(large_loans.select(*PREVIEW_ORDER), PREVIEW_ORDER, n),
        {
            "position": "position",
            "band": strip_prefix("loan_range"),
            "state": "state",
            "city": "city",
            "borrower": "business_name",
            "jobs": "jobs_retained",
        },
    )


def category_values(
    loans: DataFrame, large_loans: DataFrame, cols: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Count each value of the categorical columns, including null, in both loan tables."""
    tables = {
        "small_count": loans.select(*cols),
        "large_count": large_loans.select(*cols),
    }
    return (
        union_with_label(tables, "counted_in")
        .groupBy(*cols)
        .agg(*(F.count_if(F.col("counted_in") == name).alias(name) for name in tables))
        .unpivot(list(tables), list(cols), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(*(F.sum(name).alias(name) for name in tables))
    )


def top_k_coverage_by_dimension(
    clean_df: DataFrame, dimensions: Sequence[str] = COVERAGE_DIMENSIONS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` values by loan count in each dimension, with their cumulative share."""
    counts = materialize(
        category_counts(unpivot_columns(clean_df, dimensions), "column_name", "value")
    )
    return top_k_coverage(counts, "value", "loan_count", k, by=["column_name"]).select(
        F.col("column_name").alias("dimension"),
        "rank",
        "value",
        "loan_count",
        F.col("share").alias("loan_share"),
        "running_share",
    )
