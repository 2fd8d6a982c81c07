"""Detection of bunching in loan amounts, which reveals programme caps and lender default amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.profiling import category_counts
from lendscope.operators.totals import attach_aggregates
from lendscope.workspace import materialize

COMPARISON_SPAN = 10_000

# Bunching thresholds: ratio to the expected count, and Poisson standard deviations above it.
MIN_RATIO = 3
MIN_DEVIATIONS = 10


def bunched_amounts(clean_loans: DataFrame) -> DataFrame:
    """Return the positive loan amounts that occur far more often than comparable amounts.

    Round numbers are naturally common, so each amount is compared with all other possible amounts
    in the same $10,000 bin that are equally round: whole thousands, hundreds, dollars or none of
    these. ``expected_count`` is their mean loan count, including amounts with no loans.
    """
    amount = F.col("amount")
    observed = F.col("loan_count")
    expected = F.col("expected_count")
    peer_count = (
        F.when(amount % 1000 == 0, COMPARISON_SPAN // 1000)
        .when(amount % 100 == 0, COMPARISON_SPAN // 100 - COMPARISON_SPAN // 1000)
        .when(amount % 1 == 0, COMPARISON_SPAN - COMPARISON_SPAN // 100)
        .otherwise(COMPARISON_SPAN * 100 - COMPARISON_SPAN)
    )
    positive_loans = clean_loans.filter(F.col("loan_amount") > 0)
    amount_counts = materialize(
        category_counts(
            positive_loans, F.col("loan_amount").alias("amount")
        ).withColumns({"span": F.floor(amount / COMPARISON_SPAN), "peers": peer_count})
    )
    return (
        attach_aggregates(
            amount_counts, {"peer_loans": F.sum(observed)}, ["span", "peers"]
        )
        .withColumn(
            "expected_count", (F.col("peer_loans") - observed) / (F.col("peers") - 1)
        )
        .filter(observed >= MIN_RATIO * expected)
        .filter(observed - expected >= MIN_DEVIATIONS * F.sqrt(expected + 1))
        .select(
            "amount",
            "loan_count",
            "expected_count",
            (observed - expected).alias("excess_count"),
        )
    )
