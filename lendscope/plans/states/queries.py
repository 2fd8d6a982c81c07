"""Entry points for comparing states."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.sampling import DEFAULT_SEED, bootstrap_mean
from lendscope.plans.cleaning.clean import read_clean_loans
from lendscope.plans.quality.loans import unify_city_spellings
from lendscope.plans.reports.queries import state_report
from lendscope.plans.states import funding, industry_mix, rates
from lendscope.sources.tables import LoanTables


def funded_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag states that are outliers in the share of businesses that received a loan."""
    return rates.outliers(state_report(spark, data_dir), "funded_rate")


def jobs_per_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag states that are outliers in reported jobs per dollar lent."""
    return rates.outliers(state_report(spark, data_dir), "jobs_per_amount")


def state_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal density curves fitted to the two state rates, for plotting."""
    return rates.density_curves(state_report(spark, data_dir))


def states_vs_national_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each state as above or below the mean across states, for both rates."""
    return rates.compare_to_national_mean(state_report(spark, data_dir))


def volume_vs_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's loan count and amount with values predicted from its business count."""
    return rates.volume_vs_businesses(state_report(spark, data_dir))


def state_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress loan count and amount on business count, and jobs on amount, across states."""
    return rates.linear_fits(state_report(spark, data_dir))


def state_sector_quotients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients comparing each sector's share of state and national lending."""
    return industry_mix.sector_quotients(read_clean_loans(LoanTables(spark, data_dir)))


def mix_adjusted_state_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each state's average loan is explained by its industry mix."""
    tables = LoanTables(spark, data_dir)
    return industry_mix.mix_adjusted_index(
        read_clean_loans(tables), tables.read("state_counts")
    )


def rake_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the business count and resulting funded rate for each state and sector."""
    tables = LoanTables(spark, data_dir)
    return industry_mix.raked_business_counts(
        read_clean_loans(tables),
        tables.read("state_counts"),
        tables.read("sector_counts"),
    )


def state_industry_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit state and industry effects on loan amount, so neither confounds the other."""
    return industry_mix.state_industry_effects(
        read_clean_loans(LoanTables(spark, data_dir))
    )


def bootstrap_state_intervals(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each state's average loan."""
    clean_df = read_clean_loans(LoanTables(spark, data_dir))
    intervals = bootstrap_mean(clean_df, "loan_amount", by=["state"], seed=seed)
    return intervals.withColumnsRenamed({"rows": "loan_count", "mean": "group_avg"})


def combined_state_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each state's total funding, including banded loans."""
    tables = LoanTables(spark, data_dir)
    return funding.combined_funding(
        tables.read("loans"), tables.read("large_loans"), tables.read("state_counts")
    )


def approval_pace_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's cumulative daily approvals with the national pace."""
    return funding.approval_pace(read_clean_loans(LoanTables(spark, data_dir)))


def zip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lending by ZIP code, for maps."""
    return funding.zip_report(read_clean_loans(LoanTables(spark, data_dir)))


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lending by city, grouping misspelled names under the canonical spelling."""
    tables = LoanTables(spark, data_dir)
    return funding.city_report(
        read_clean_loans(tables), unify_city_spellings(tables.read("loans"))
    )
