"""Funding totals by state, city and ZIP code, and approval pace over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import weighted_mode, alias_columns
from lendscope.functions.dates import parse_approval_date
from lendscope.functions.numbers import money_sum, null_to_zero, safe_divide
from lendscope.functions.text import code_prefix
from lendscope.operators import metrics
from lendscope.operators.sizing import broadcast_if_small
from lendscope.operators.totals import (
    TOTALS,
    group_totals_raw,
    loan_total_aggregates,
    rollup_aggregates,
)
from lendscope.schemas import BAND_EDGES, MONEY, MONEY_TOTAL
from lendscope.workspace import materialize


def combined_funding(
    loans: DataFrame, large_loans: DataFrame, state_counts: DataFrame
) -> DataFrame:
    """Compute funding bounds per state across small and banded loans, in total and per business."""
    small_df = loans.filter(F.isnotnull("loan_amount")).select(
        "state",
        "jobs_retained",
        F.lit(False).alias("is_large"),
        F.col("loan_amount").alias("low"),
        F.col("loan_amount").alias("high"),
    )
    band = code_prefix("loan_range", 1)
    large_df = large_loans.filter(band.isin(list(BAND_EDGES))).select(
        "state",
        "jobs_retained",
        F.lit(True).alias("is_large"),
        _band_bound(band, 0).alias("low"),
        _band_bound(band, 1).alias("high"),
    )
    return (
        small_df.unionByName(large_df)
        .filter(F.isnotnull("state"))
        .groupBy("state")
        .agg(
            F.count_if(~F.col("is_large")).alias("small_count"),
            F.count_if("is_large").alias("large_count"),
            money_sum("low").alias("amount_low"),
            money_sum("high").alias("amount_high"),
            null_to_zero(F.sum("jobs_retained")).alias("jobs"),
        )
        .join(broadcast_if_small(state_counts), "state", "left")
        .withColumn("low_per_business", safe_divide("amount_low", "business_count"))
        .withColumn("high_per_business", safe_divide("amount_high", "business_count"))
        .drop("business_count")
    )


def approval_pace(clean_df: DataFrame) -> DataFrame:
    """Return daily approvals per state, with cumulative state and national shares of loan amount.

    Loans are aggregated before parsing dates, since a valid date has only one string form. The
    windows run over days, so the two centuries of valid dates bound them at about 73,000 rows.
    """
    daily_totals = materialize(
        group_totals_raw(clean_df, "state", "date_approved").withColumn(
            "approved_on", parse_approval_date("date_approved")
        )
    ).filter(F.isnotnull("approved_on"))
    national_shares = (
        daily_totals.groupBy("approved_on")
        .agg(F.sum("loan_amount").alias("loan_amount"))
        .select(
            "approved_on",
            _running_total_columns()["running_share"].alias("national_share"),
        )
    )
    return daily_totals.join(national_shares, "approved_on").select(
        "state",
        "approved_on",
        "loan_count",
        "loan_amount",
        *alias_columns(_running_total_columns("state")),
        "national_share",
    )


def zip_report(clean_df: DataFrame) -> DataFrame:
    """Return totals, top city and lender, lender concentration and average-loan index per ZIP code.

    Grouping sets aggregate by lender and by city within each state and ZIP code in one pass.
    Cleaned loans contain no nulls, so a null lender identifies the city grouping set.
    """
    keys = ["state", "zip"]
    grouped = clean_df.groupingSets(
        [[*keys, "lender"], [*keys, "city"]], *keys, "lender", "city"
    )
    by_lender = {name: F.when(F.isnotnull("lender"), F.col(name)) for name in TOTALS}
    loan_count = F.sum(by_lender["loan_count"])
    concentration = F.sum(F.pow(by_lender["loan_count"], 2)) / F.pow(loan_count, 2)
    zip_totals = (
        grouped.agg(*loan_total_aggregates())
        .groupBy(*keys)
        .agg(
            weighted_mode("city", "loan_count").alias("city"),
            weighted_mode("lender", "loan_count").alias("top_lender"),
            loan_count.alias("loan_count"),
            money_sum(by_lender["loan_amount"]).alias("loan_amount"),
            F.sum(by_lender["jobs"]).alias("jobs"),
            F.count("lender").alias("lender_count"),
            concentration.alias("lender_concentration"),
        )
    )
    return _with_state_index(zip_totals)


def city_report(clean_df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return totals and the average-loan index per state and canonical city name.

    ``spellings`` maps each raw state, ZIP code and city to its canonical name, ``usual_city``.
    ``respelled_count`` is the number of loans whose city name was corrected.
    """
    keys = ["zip", "state", "city"]
    respelled = F.when(
        F.col("city") != F.col("usual_city"), F.col("loan_count")
    ).otherwise(0)
    city_totals = (
        group_totals_raw(clean_df, *keys)
        .join(spellings.select(*keys, "usual_city"), keys)
        .groupBy("state", "usual_city")
        .agg(*rollup_aggregates(), F.sum(respelled).alias("respelled_count"))
    )
    return _with_state_index(city_totals.withColumnRenamed("usual_city", "city"))


def _with_state_index(totals: DataFrame) -> DataFrame:
    with_state_avg = metrics.overall_avg(materialize(totals), by=["state"])
    with_index = metrics.avg_index(metrics.group_avg(with_state_avg))
    return with_index.select(*totals.columns, F.col("avg_index").alias("state_index"))


def _band_bound(band: Column, bound_index: int) -> Column:
    cases = (
        F.when(band == letter, bounds[bound_index])
        for letter, bounds in BAND_EDGES.items()
    )
    return F.coalesce(*cases).cast(MONEY)


def _running_total_columns(*by: str) -> dict[str, Column]:
    window = Window.partitionBy(*by)
    running_total = F.sum("loan_amount").over(window.orderBy("approved_on"))
    return {
        "running_amount": running_total.cast(MONEY_TOTAL),
        "running_share": safe_divide(running_total, F.sum("loan_amount").over(window)),
    }
