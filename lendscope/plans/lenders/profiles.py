"""Lender volume, geographic coverage and reporting metrics, computed from pre-aggregated loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import weighted_mode, alias_columns
from lendscope.functions.numbers import (
    cents,
    dollars_per_item,
    jobs_per_thousand,
    money_sum,
    safe_divide,
)
from lendscope.operators.clustering import k_means
from lendscope.operators.ranking import top_k
from lendscope.operators.running import running_totals
from lendscope.operators.totals import (
    TOTALS,
    attach_aggregates,
    group_totals_raw,
    loan_total_aggregates,
    pooled_aggregates,
)
from lendscope.schemas import UNANSWERED
from lendscope.workspace import materialize


def lender_report(cleaned_loans: DataFrame) -> DataFrame:
    """Return each lender's totals, geographic coverage and metrics relative to all lenders.

    Grouping sets aggregate each lender's loans by state and by zip in a single pass. Cleaned loans
    contain no nulls, so a null state identifies the zip-level rows.
    """
    grouped = cleaned_loans.groupingSets(
        [["lender", "state"], ["lender", "zip"]], "lender", "state", "zip"
    )
    state_totals = {name: F.when(F.isnotnull("state"), F.col(name)) for name in TOTALS}
    lender_totals = materialize(
        grouped.agg(*loan_total_aggregates())
        .groupBy("lender")
        .agg(
            F.sum(state_totals["loan_count"]).alias("loan_count"),
            money_sum(state_totals["loan_amount"]).alias("loan_amount"),
            F.sum(state_totals["jobs"]).alias("jobs"),
            F.count("state").alias("state_count"),
            F.count("zip").alias("zip_count"),
            weighted_mode("state", "loan_count").alias("main_state"),
        )
    )
    lender_avg = dollars_per_item("loan_amount", "loan_count")
    return attach_aggregates(lender_totals, pooled_aggregates()).select(
        *lender_totals.columns,
        safe_divide("loan_amount", "pooled_amount").alias("amount_share"),
        jobs_per_thousand("jobs", "loan_amount").alias("jobs_per_amount"),
        safe_divide(
            lender_avg, dollars_per_item("pooled_amount", "pooled_count")
        ).alias("avg_index"),
    )


def lender_shares_by_state(cleaned_loans: DataFrame) -> DataFrame:
    """Return each lender's share of the total loan amount and its rank within each state."""
    totals = (
        group_totals_raw(cleaned_loans, "state", "lender")
        .drop("jobs")
        .withColumn("lenders", F.lit(1))
    )
    sort_order = [F.desc("loan_amount"), "lender"]
    return running_totals(
        totals, ["loan_amount", "lenders"], sort_order, by=["state"]
    ).select(
        "state",
        "lender",
        "loan_count",
        "loan_amount",
        safe_divide("loan_amount", "loan_amount_total").alias("amount_share"),
        (F.col("lenders_before") + 1).cast("int").alias("rank"),
    )


def lender_influence_by_state(cleaned_loans: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` lenders by leave-one-out influence on each state's jobs per $1,000."""
    totals = materialize(group_totals_raw(cleaned_loans, "state", "lender"))
    state_totals = {
        "state_amount": money_sum("loan_amount"),
        "state_jobs": F.sum("jobs"),
    }
    amount, jobs = F.col("loan_amount"), F.col("jobs")
    state_amount = F.col("state_amount")
    state_jobs = F.col("state_jobs")
    remaining_amount = state_amount - amount
    # Difference of the two ratios over a common denominator, omitting a constant per-state factor.
    # The numerator is exact, so lenders with equal influence tie instead of differing by rounding.
    influence = F.abs(
        safe_divide(
            cents(jobs * state_amount - state_jobs * amount), cents(remaining_amount)
        )
    )
    candidates = (
        attach_aggregates(totals, state_totals, ["state"])
        .filter((state_amount != 0) & (remaining_amount != 0))
        .withColumn("influence", influence)
    )
    return top_k(candidates, "influence", "lender", k, by=["state"]).select(
        "state",
        "rank",
        "lender",
        "loan_count",
        safe_divide(amount, state_amount).alias("amount_share"),
        jobs_per_thousand(state_jobs, state_amount).alias("state_ratio"),
        jobs_per_thousand(state_jobs - jobs, remaining_amount).alias("ratio_without"),
    )


def lender_segments(cleaned_loans: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster lenders by average loan amount, zero-jobs rate and unanswered-gender rate."""
    loan_count = F.count("*")
    features = {
        "avg_amount": dollars_per_item(F.sum("loan_amount"), loan_count),
        "zero_jobs_rate": safe_divide(
            F.count_if(F.col("jobs_retained") == 0), loan_count
        ),
        "unanswered_rate": safe_divide(
            F.count_if(F.col("gender") == UNANSWERED), loan_count
        ),
    }
    lender_features = cleaned_loans.groupBy("lender").agg(
        loan_count.alias("loan_count"), *alias_columns(features)
    )
    return k_means(lender_features, list(features), num_segments).withColumnRenamed(
        "cluster", "segment"
    )
