"""Anomaly scoring that prioritizes loans with rare combinations of values for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.functions.numbers import log_bucket
from lendscope.operators.surprise import Expectation, surprise_scores

# Adjacent amount or job count buckets differ by a factor of about 1.6.
BAND_RESOLUTION = 2

EXPECTATIONS = {
    "amount_score": Expectation("amount_band", given=["industry"]),
    "jobs_score": Expectation("jobs_band", given=["sector", "amount_band"]),
    "business_type_score": Expectation(
        "business_type", given=["sector", "amount_band"]
    ),
    "lender_score": Expectation("sector", given=["lender"]),
}

LOAN_COLUMNS = (
    "state",
    "zip",
    "date_approved",
    "lender",
    "naics_code",
    "industry",
    "business_type",
    "loan_amount",
    "jobs_retained",
)


def unusual_loan_scores(cleaned_loans: DataFrame) -> DataFrame:
    """Return each loan's anomaly ``score``, its four components and the largest as ``main_reason``.

    The components measure the rarity of the amount given the industry, the job count and business
    type given the loan size and sector, and the sector given the lender. A typical loan scores
    about 0, and each additional point means the combination is half as likely.
    """
    bucketed_loans = cleaned_loans.withColumns(
        {
            "amount_band": log_bucket("loan_amount", BAND_RESOLUTION),
            "jobs_band": log_bucket("jobs_retained", BAND_RESOLUTION),
        }
    )
    components = (
        named_struct(score=name, reason=F.lit(name.removesuffix("_score")))
        for name in EXPECTATIONS
    )
    return surprise_scores(bucketed_loans, EXPECTATIONS).select(
        *LOAN_COLUMNS,
        *EXPECTATIONS,
        sum(map(F.col, EXPECTATIONS)).alias("score"),
        F.greatest(*components)["reason"].alias("main_reason"),
    )
