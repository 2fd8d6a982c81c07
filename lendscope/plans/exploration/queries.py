"""Entry points for exploring the loans."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import profiling, sketches
from lendscope.operators.hierarchy import LEVEL_CODES
from lendscope.operators.histograms import histogram, joint_histogram
from lendscope.operators.rows import drop_incomplete, select_as, union_with_label
from lendscope.operators.sampling import DEFAULT_SEED, sample_per_group
from lendscope.plans.cleaning.clean import read_clean_loans
from lendscope.plans.exploration import overview
from lendscope.schemas import DEMOGRAPHICS, UNANSWERED
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import LoanTables
from lendscope.workspace import resolve_output_folder

PLACES_AND_LENDERS = ("city", "zip", "lender")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of both loan tables, reporting data types and value counts."""
    tables = LoanTables(spark, data_dir)
    names = ("loans", "large_loans")
    profiles = {
        name: profiling.profile_columns(tables.read_as_stored(name)) for name in names
    }
    return union_with_label(profiles, "table_name")


def preview_large_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five large loans, regardless of storage layout."""
    return overview.preview_loans(LoanTables(spark, data_dir).read("large_loans"))


def loan_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the large loans in each amount band."""
    return overview.band_counts(LoanTables(spark, data_dir).read("large_loans"))


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the categorical columns in the small and large loan tables."""
    tables = LoanTables(spark, data_dir)
    return overview.category_values(tables.read("loans"), tables.read("large_loans"))


def unanswered_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-response rate of each owner demographic column in the cleaned loans."""
    clean_df = read_clean_loans(LoanTables(spark, data_dir))
    return profiling.compute_sentinel_rates(clean_df, DEMOGRAPHICS, UNANSWERED)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct locations, lenders, business types and industries in the cleaned loans."""
    columns = ("state", *PLACES_AND_LENDERS, "business_type", *LEVEL_CODES)
    return profiling.distinct_counts(
        read_clean_loans(LoanTables(spark, data_dir)), columns
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store mergeable sketches per state and estimate distinct cities, zips and lenders.

    National rows have a null state and are computed by merging the stored sketches.
    """
    clean_df = read_clean_loans(LoanTables(spark, data_dir))
    sketch_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/distinct_sketches"
    )
    sketch_table.replace(
        sketches.distinct_sketches(clean_df, PLACES_AND_LENDERS, "state")
    )
    estimates = sketches.estimate_distinct_counts(sketch_table.read(), "state")
    return estimates.withColumnRenamed("rows", "loan_count")


def top_ten_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of loans for the top ten business types, lenders, industries and zips."""
    return overview.top_k_coverage_by_dimension(
        read_clean_loans(LoanTables(spark, data_dir))
    )


def amount_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of raw loan amounts for each state."""
    loans = drop_incomplete(LoanTables(spark, data_dir).read("loans"), ["state"])
    counts = histogram(loans, "loan_amount", bins, by=["state"])
    return counts.withColumnRenamed("count", "loan_count")


def amount_jobs_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a 2D histogram of raw amounts and jobs per state, as a scatter plot alternative."""
    loans = drop_incomplete(LoanTables(spark, data_dir).read("loans"), ["state"])
    points = select_as(
        loans, {"state": "state", "amount": "loan_amount", "jobs": "jobs_retained"}
    )
    counts = joint_histogram(points, "amount", "jobs", bins, by=["state"])
    return counts.withColumnRenamed("count", "loan_count")


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible sample of each state's amounts and jobs that is small enough to plot."""
    loans = LoanTables(spark, data_dir).read("loans")
    points = drop_incomplete(loans.select("state", "loan_amount", "jobs_retained"))
    return sample_per_group(points, size, by=["state"], seed=seed)
