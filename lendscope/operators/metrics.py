"""Metrics for comparing groups. Each metric function adds a column of the same name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numbers import dollars_per_item, safe_divide, round_half_even
from lendscope.operators.totals import attach_aggregates, pooled_aggregates


def jobs_per_amount(df: DataFrame) -> DataFrame:
    """Add jobs per $1,000, computed as thousands of jobs per million dollars."""
    return df.withColumn("jobs_per_amount", safe_divide("jobs_k", "loan_amount_m"))


def funded_rate(df: DataFrame) -> DataFrame:
    """Add the number of loans per existing business, not capped at 1."""
    return df.withColumn("funded_rate", safe_divide("loan_count", "business_count"))


def overall_avg(
    df: DataFrame, by: Sequence[str] = (), *, bounded: bool = False
) -> DataFrame:
    """Add the pooled average loan (total amount / total count), globally or per ``by`` group."""
    pooled_aggs = pooled_aggregates()
    return (
        attach_aggregates(df, pooled_aggs, by, bounded=bounded)
        .withColumn("overall_avg", dollars_per_item("pooled_amount", "pooled_count"))
        .drop(*pooled_aggs)
    )


def group_avg(df: DataFrame) -> DataFrame:
    """Add each group's average loan amount in dollars."""
    return df.withColumn("group_avg", dollars_per_item("loan_amount", "loan_count"))


def avg_diff(df: DataFrame) -> DataFrame:
    """Add the group's average loan minus the overall average, in dollars."""
    return df.withColumn("avg_diff", F.col("group_avg") - F.col("overall_avg"))


def avg_index(df: DataFrame) -> DataFrame:
    """Add the ratio of the group's average loan to the overall average; 1 is parity."""
    return df.withColumn("avg_index", safe_divide("group_avg", "overall_avg"))


def split_at_threshold(df: DataFrame, col: str, threshold: float = 1.0) -> DataFrame:
    """Split a value into ``up_to_threshold`` and ``above_threshold``, which sum to the original."""
    value = F.col(col)
    return df.withColumns(
        {
            "up_to_threshold": F.when(value > threshold, threshold).otherwise(value),
            "above_threshold": F.when(value <= threshold, 0.0).otherwise(
                value - threshold
            ),
        }
    )


def compare_to_mean(
    df: DataFrame, metric: str, digits: int | None = None, *, bounded: bool = False
) -> DataFrame:
    """Add a metric's unweighted ``mean`` and a ``side`` label: above, below or equal.

    If ``digits`` is set, the mean is rounded before the comparison.
    """
    summary_aggs = {
        "mean": F.avg(metric),
        "_least": F.min(metric),
        "_greatest": F.max(metric),
    }
    # Clamp to [min, max]: the floating-point mean of identical values can be slightly off.
    mean = F.least(F.greatest("mean", "_least"), F.col("_greatest"))
    if digits is not None:
        mean = round_half_even(mean, digits)
    value = F.col(metric)
    side = (
        F.when(value > mean, "above")
        .when(value < mean, "below")
        .when(value == mean, "equal")
    )
    return (
        attach_aggregates(df, summary_aggs, bounded=bounded)
        .withColumns({"mean": mean, "side": side})
        .drop("_least", "_greatest")
    )
