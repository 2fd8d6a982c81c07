"""Distributions of the two state-level rates, and regressions on state loan volumes.

Every function takes the state report, whose row count is bounded by the state counts table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.functions.numbers import MILLION, THOUSAND, scale_units
from lendscope.operators.metrics import compare_to_mean
from lendscope.operators.normal_model import density_curve, normal_outliers
from lendscope.operators.regression import fitted_values, fit_linear_regression
from lendscope.operators.rows import select_as, union_with_label
from lendscope.workspace import materialize

RATES = ("funded_rate", "jobs_per_amount")

# Decimal places for the national means that are rounded in the output.
MEAN_DIGITS = {"funded_rate": 4}

# Maps each regression in the study to its (x, y) columns.
RELATIONS = {
    "loans_on_businesses": ("business_count", "loan_count"),
    "amount_on_businesses": ("business_count", "loan_amount_m"),
    "jobs_on_amount": ("loan_amount_m", "jobs_k"),
}


def outliers(report: DataFrame, rate: str) -> DataFrame:
    """Score state rates against a fitted normal distribution, flagging any outside its 95% range."""
    return normal_outliers(report.select("state", rate), rate, bounded=True)


def density_curves(report: DataFrame) -> DataFrame:
    """Return the fitted normal density curve for each rate, with its tails flagged."""
    return density_curve(
        report.unpivot([], list(RATES), "metric", "value"), "value", by=["metric"]
    )


def compare_to_national_mean(report: DataFrame) -> DataFrame:
    """Classify each state as above or below the unweighted mean across states, for each rate."""
    report = materialize(report)
    columns = {
        "state": "state",
        "value": "value",
        "national_mean": "mean",
        "side": "side",
    }
    comparisons = {}
    for rate in RATES:
        rate_df = report.select("state", F.col(rate).alias("value"))
        comparison = compare_to_mean(
            rate_df, "value", MEAN_DIGITS.get(rate), bounded=True
        )
        comparisons[rate] = select_as(comparison, columns)
    return union_with_label(comparisons, "metric")


def volume_vs_businesses(report: DataFrame) -> DataFrame:
    """Return each state's loan count and amount with the values fitted from its business count."""
    return (
        report.select(
            "state",
            scale_units("loan_count", THOUSAND).alias("loans_k"),
            "loan_amount_m",
            scale_units("business_count", MILLION).alias("businesses_m"),
        )
        .transform(
            fitted_values, "businesses_m", "loans_k", "fitted_loans_k", bounded=True
        )
        .transform(
            fitted_values,
            "businesses_m",
            "loan_amount_m",
            "fitted_amount_m",
            bounded=True,
        )
    )


def linear_fits(report: DataFrame) -> DataFrame:
    """Fit one linear regression per entry in ``RELATIONS``, weighting all states equally."""
    point_structs = [
        named_struct(
            relation=F.lit(name), x=F.col(x).cast("double"), y=F.col(y).cast("double")
        )
        for name, (x, y) in RELATIONS.items()
    ]
    # The fit ignores null points, but they guarantee one row per relation if the report is empty.
    placeholders = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(RELATIONS))).alias("relation")
    )
    points = report.select(F.inline(F.array(*point_structs))).unionByName(
        placeholders, allowMissingColumns=True
    )
    fits = fit_linear_regression(points, "x", "y", by=["relation"])
    return fits.withColumnRenamed("points", "state_count")
