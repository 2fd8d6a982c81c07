"""Entry points for the analysis of loan sizes."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.mixture import fit_lognormal_mixture
from lendscope.operators.sketches import money_quantiles
from lendscope.plans.amounts import bunching, spread
from lendscope.plans.cleaning.clean import read_clean_loans
from lendscope.sources.tables import LoanTables

QUANTILE_PERCENTS = (25, 50, 75, 90, 99)


def amount_distribution_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and the Gini coefficient of loan amounts for each state."""
    return spread.amount_distribution_by(
        read_clean_loans(LoanTables(spark, data_dir)), "state"
    )


def loan_size_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan amounts and jobs by loan size decile."""
    return spread.amount_deciles(read_clean_loans(LoanTables(spark, data_dir)))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five loan amount percentiles per industry in a single pass with bounded memory."""
    clean_loans = read_clean_loans(LoanTables(spark, data_dir))
    quantiles = money_quantiles(
        clean_loans, "loan_amount", QUANTILE_PERCENTS, by=["industry"]
    )
    return quantiles.withColumnsRenamed({"rows": "loan_count", "quantile": "amount"})


def amount_mixture_fit(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Fit a log-normal mixture model to loan amounts."""
    clean_loans = read_clean_loans(LoanTables(spark, data_dir))
    mixture = fit_lognormal_mixture(clean_loans, "loan_amount", components)
    return mixture.withColumnRenamed("rows", "loan_count")


def bunched_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent loan amounts, controlling for round-number bias."""
    return bunching.bunched_amounts(read_clean_loans(LoanTables(spark, data_dir)))
