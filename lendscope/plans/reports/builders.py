"""Builders for the nine loan reports.

Each report is an aggregation of the cleaned loans followed by a cheap presentation step. These
steps are public so they can also be applied to totals from a shared aggregation or a stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.display import format_amount, format_count, format_percent
from lendscope.functions.numbers import round_half_even
from lendscope.operators import metrics
from lendscope.operators.joins import join_denominator
from lendscope.operators.ranking import bottom_k, sort_by_key, sort_by_metric, top_k
from lendscope.operators.totals import group_totals_raw, scale_totals, share_of_total
from lendscope.schemas import COUNT_TABLES, DEMOGRAPHICS

# Maps each grouping column to its report name.
REPORT_NAMES = {
    "state": "state_report",
    "sector": "sector_report",
    "industry_group": "industry_group_report",
    "industry": "industry_report",
    "business_type": "business_type_report",
    "race_ethnicity": "race_report",
    "gender": "gender_report",
    "veteran": "veteran_report",
    "non_profit": "nonprofit_report",
}

COMPARISON_COLUMNS = (
    "loan_count",
    "business_count",
    "loan_amount_m",
    "jobs_k",
    "jobs_per_amount",
    "funded_rate",
    "overall_avg",
    "group_avg",
    "avg_diff",
    "avg_index",
)

# Decimal places for jobs_per_amount in the reports that round it.
JOBS_RATE_DIGITS = {"sector": 2}


def build_report(
    clean_df: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Build the report of cleaned loans grouped by ``key``, a column in ``REPORT_NAMES``.

    The state and industry-level reports require the business ``counts`` for that column.
    """
    return present_totals(group_totals_raw(clean_df, key), key, counts)


def present_totals(
    totals: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Build the report for ``key`` from totals already aggregated by that column."""
    if key in COUNT_TABLES:
        if counts is None:
            raise ValueError(f"The report by {key} needs {COUNT_TABLES[key]}.")
        return compare_with_business_counts(totals, key, counts)
    if key in DEMOGRAPHICS:
        return sort_by_key(totals, key)
    if key == "business_type":
        return top_groups_by_loan_count(totals, key)
    if key == "non_profit":
        return category_shares(totals, key)
    raise ValueError(
        f"There is no report by {key}; choose one of {', '.join(REPORT_NAMES)}."
    )


def compare_with_business_counts(
    totals: DataFrame, key: str, counts: DataFrame
) -> DataFrame:
    """Compare each group in ``counts`` with its business count and the overall average loan.

    The overall average covers only the groups in ``counts``, so it can differ between reports.
    The lookup also bounds the row count, which makes an unpartitioned window safe.
    """
    report = (
        scale_totals(join_denominator(totals, counts, key))
        .transform(metrics.jobs_per_amount)
        .transform(metrics.funded_rate)
        .transform(metrics.overall_avg, bounded=True)
        .transform(metrics.group_avg)
        .transform(metrics.avg_diff)
        .transform(metrics.avg_index)
    )
    if key in JOBS_RATE_DIGITS:
        rounded = round_half_even("jobs_per_amount", JOBS_RATE_DIGITS[key])
        report = report.withColumn("jobs_per_amount", rounded)
    return sort_by_key(report.select(key, *COMPARISON_COLUMNS), key)


def top_groups_by_loan_count(totals: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` groups by loan count, sorted ascending, with shares over all groups."""
    shares = share_of_total(
        scale_totals(totals), {"loan_share": "loan_count"}, bounded=True
    )
    ranked_asc = bottom_k(top_k(shares, "loan_count", key, k), "loan_count", key, k)
    report = ranked_asc.select(
        key,
        F.col("rank").alias("position"),
        "loan_count",
        "loan_amount_m",
        "jobs_k",
        "loan_share",
        format_count("loan_count").alias("loans_text"),
        format_amount("loan_amount_m", prefix="$").alias("amount_text"),
        format_amount("jobs_k", suffix="k").alias("jobs_text"),
        format_percent("loan_share").alias("share_text"),
    )
    return sort_by_metric(report, "loan_count", key)


def category_shares(totals: DataFrame, key: str) -> DataFrame:
    """Return each category with its share of the total loan count and loan amount."""
    shares = {"loan_share": "loan_count", "amount_share": "loan_amount"}
    report = share_of_total(scale_totals(totals), shares, bounded=True)
    return sort_by_key(
        report.select(key, "loan_count", "loan_amount_m", "jobs_k", *shares), key
    )
