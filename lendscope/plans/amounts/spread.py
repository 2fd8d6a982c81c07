"""Exact order statistics of loan amounts.

Loans are first counted per distinct amount, which avoids skew from very common amounts. Running
totals then give each amount its range of ranks in the sorted order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numbers import jobs_per_thousand, safe_divide
from lendscope.operators.profiling import category_counts
from lendscope.operators.running import running_totals
from lendscope.operators.totals import (
    group_totals_raw,
    rollup_aggregates,
    share_of_total,
)

PERCENTILES = (10, 50, 90, 99)
DECILES = 10


def amount_distribution_by(clean_loans: DataFrame, key: str) -> DataFrame:
    """Compute interpolated percentiles and the Gini coefficient of positive amounts per group."""
    amount_counts = category_counts(
        clean_loans.filter(F.col("loan_amount") > 0), key, "loan_amount"
    )
    ranked = running_totals(amount_counts, ["loan_count"], ["loan_amount"], by=[key])
    weighted_amount = F.col("loan_amount").cast("double") * F.col("loan_count")
    count_below = F.col("loan_count_before")
    count_above = F.col("loan_count_total") - count_below - F.col("loan_count")
    # Over all pairs, an amount is added once per smaller loan and subtracted once per larger loan.
    pairwise_diff_sum = F.sum(weighted_amount * (count_below - count_above))
    return ranked.groupBy(key).agg(
        F.sum("loan_count").alias("loan_count"),
        *(_percentile(percent).alias(f"p{percent}") for percent in PERCENTILES),
        safe_divide(
            pairwise_diff_sum, F.sum("loan_count") * F.sum(weighted_amount)
        ).alias("gini"),
    )


def amount_deciles(clean_loans: DataFrame) -> DataFrame:
    """Compute totals per national amount decile. Ties share a decile, so decile sizes can vary."""
    amount_totals = group_totals_raw(clean_loans, F.col("loan_amount").alias("amount"))
    ranked = running_totals(amount_totals, ["loan_count"], ["amount"])
    decile = F.call_function(
        "div", F.col("loan_count_before") * DECILES, F.col("loan_count_total")
    )
    deciles = ranked.groupBy((decile + 1).cast("int").alias("decile")).agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *rollup_aggregates(),
    )
    return share_of_total(
        deciles, {"amount_share": "loan_amount"}, bounded=True
    ).withColumn("jobs_per_amount", jobs_per_thousand("jobs", "loan_amount"))


def _percentile(percent: int) -> Column:
    """Return an aggregate for the linearly interpolated percentile of the ranked amounts."""
    scaled_rank = (F.col("loan_count_total") - 1) * percent
    lower_rank = F.call_function("div", scaled_rank, F.lit(100))
    amount = F.col("loan_amount").cast("double")
    lower_value = F.max(F.when(F.col("loan_count_before") <= lower_rank, amount))
    upper_value = F.max(F.when(F.col("loan_count_before") <= lower_rank + 1, amount))
    return lower_value + (upper_value - lower_value) * F.max(scaled_rank % 100) / 100
