"""Analyses that separate state-specific effects from the effects of industry mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.functions.numbers import dollars_per_item, null_to_zero, safe_divide
from lendscope.operators import metrics
from lendscope.operators.effects import fit_two_way_effects
from lendscope.operators.joins import join_denominator
from lendscope.operators.raking import rake
from lendscope.operators.totals import (
    group_totals_raw,
    rollup_aggregates,
    share_of_total,
)
from lendscope.schemas import MONEY_TOTAL
from lendscope.workspace import materialize


def sector_quotients(clean_df: DataFrame) -> DataFrame:
    """Compute location quotients: a sector's share of state loan amount over its national share.

    The result includes every state-sector pair, even those with no loans. The lookup table bounds
    the number of sectors, so they are attached to each state as a single array.
    """
    totals = materialize(group_totals_raw(clean_df, "state", "sector"))
    sector_totals = totals.groupBy("sector").agg(*rollup_aggregates())
    national_df = share_of_total(
        sector_totals, {"national_share": "loan_amount"}, bounded=True
    )
    all_sectors = national_df.agg(
        F.collect_list(F.struct("sector", "national_share"))
    ).scalar()

    map_entry = named_struct(
        sector="sector", totals=F.struct("loan_count", "loan_amount")
    )
    state_totals = totals.groupBy("state").agg(
        F.sum("loan_amount").alias("state_amount"),
        F.map_from_entries(F.collect_list(map_entry)).alias("cells"),
    )
    cell = F.try_element_at("cells", F.col("sector"))
    amount = null_to_zero(cell["loan_amount"]).cast(MONEY_TOTAL)
    return (
        state_totals.withColumn("sectors", all_sectors)
        .select("state", "state_amount", "cells", F.inline("sectors"))
        .select(
            "state",
            "sector",
            null_to_zero(cell["loan_count"]).alias("loan_count"),
            amount.alias("loan_amount"),
            safe_divide(amount, "state_amount").alias("state_share"),
            "national_share",
        )
        .withColumn("quotient", safe_divide("state_share", "national_share"))
    )


def mix_adjusted_index(clean_df: DataFrame, state_counts: DataFrame) -> DataFrame:
    """Decompose each state's average-loan index into industry-mix and residual components.

    Only states in ``state_counts`` are included. ``expected_avg`` is what the state's average
    would be if each of its loans equalled its industry's average.
    """
    totals = join_denominator(
        group_totals_raw(clean_df, "state", "industry"), state_counts, "state"
    )
    expected_amount = F.sum(F.col("loan_count") * F.col("industry_avg"))
    state_totals = (
        metrics.overall_avg(totals, by=["industry"], bounded=True)
        .withColumnRenamed("overall_avg", "industry_avg")
        .groupBy("state")
        .agg(*rollup_aggregates(), expected_amount.alias("expected_amount"))
    )
    actual_avg = dollars_per_item("loan_amount", "loan_count")
    expected_avg = safe_divide("expected_amount", "loan_count")
    return metrics.overall_avg(state_totals, bounded=True).select(
        "state",
        "loan_count",
        actual_avg.alias("group_avg"),
        expected_avg.alias("expected_avg"),
        safe_divide(expected_avg, "overall_avg").alias("mix_index"),
        safe_divide(actual_avg, expected_avg).alias("adjusted_index"),
    )


def raked_business_counts(
    clean_df: DataFrame, state_counts: DataFrame, sector_counts: DataFrame
) -> DataFrame:
    """Estimate business counts per state and sector, as only the marginal totals are published.

    Loan counts seed the estimates, which are raked (iterative proportional fitting) to both margins.
    """
    cells = clean_df.groupBy("state", "sector").agg(F.count("*").alias("loan_count"))
    for key, counts in (("state", state_counts), ("sector", sector_counts)):
        targets = counts.filter(F.col("business_count") > 0)
        cells = join_denominator(
            cells, targets.withColumnRenamed("business_count", f"{key}_target"), key
        )
    return rake(cells, "loan_count", rows="state", columns="sector").select(
        "state",
        "sector",
        "loan_count",
        F.col("estimate").alias("businesses"),
        safe_divide("loan_count", "estimate").alias("funded_rate"),
    )


def state_industry_effects(clean_df: DataFrame) -> DataFrame:
    """Estimate the multiplicative effect of each state and each industry on loan amount."""
    log_df = clean_df.filter(F.col("loan_amount") > 0).withColumn(
        "log_amount", F.log("loan_amount")
    )
    return fit_two_way_effects(
        log_df, "log_amount", centred="state", other="industry"
    ).select(
        "factor",
        F.col("level").alias("name"),
        F.col("rows").alias("loan_count"),
        F.exp("effect").alias("multiplier"),
    )
