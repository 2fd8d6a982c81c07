"""Loan metrics by borrower attribute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numbers import dollars_per_item, safe_divide
from lendscope.operators.metrics import overall_avg
from lendscope.operators.totals import (
    TOTALS,
    group_totals_raw,
    rollup_aggregates,
    totals_by_each_key,
)
from lendscope.schemas import DEMOGRAPHICS
from lendscope.workspace import materialize

ATTRIBUTES = (*DEMOGRAPHICS, "non_profit")


def demographic_cube(clean_loans: DataFrame) -> DataFrame:
    """Compute totals and the average-loan index for every subset of the four attributes.

    ``rolled_up`` is a bitmask of the attributes excluded from the grouping. The cube expands its
    input sixteenfold, so it runs on pre-aggregated totals rather than on individual loans.
    """
    base_totals = materialize(group_totals_raw(clean_loans, *ATTRIBUTES))
    global_avg = base_totals.agg(
        dollars_per_item(F.sum("loan_amount"), F.sum("loan_count"))
    ).scalar()
    avg_index = safe_divide(dollars_per_item("loan_amount", "loan_count"), global_avg)
    return (
        base_totals.cube(*ATTRIBUTES)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *rollup_aggregates())
        .select("rolled_up", *ATTRIBUTES, *TOTALS, avg_index.alias("avg_index"))
    )


def peer_adjusted_index(clean_loans: DataFrame) -> DataFrame:
    """Compare the average loan for each attribute value with that of state and industry peers.

    ``expected_avg`` is what the group would average if each of its loans equalled the average for
    its state and industry. An ``adjusted_index`` near 1 means that any gap in the unadjusted
    reports is explained by the group's state and industry mix.
    """
    peer_keys = ["industry", "state"]
    cell_totals = materialize(
        totals_by_each_key(clean_loans, ATTRIBUTES, "attribute", "value", by=peer_keys)
    )
    loan_count = F.sum("loan_count")
    actual_avg = dollars_per_item(F.sum("loan_amount"), loan_count)
    expected_avg = F.sum(F.col("loan_count") * F.col("overall_avg")) / loan_count
    return (
        overall_avg(cell_totals, by=[*peer_keys, "attribute"])
        .groupBy("attribute", "value")
        .agg(
            loan_count.alias("loan_count"),
            actual_avg.alias("group_avg"),
            expected_avg.alias("expected_avg"),
            safe_divide(actual_avg, expected_avg).alias("adjusted_index"),
        )
    )
