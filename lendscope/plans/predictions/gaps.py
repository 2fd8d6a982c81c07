"""Imputation of jobs retained and sector, whose missing values account for most dropped loans.

Both jobs also score a holdout set of labeled loans excluded from training, so that prediction
accuracy can be evaluated on every run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numbers import THOUSAND, jobs_per_thousand, scale_units
from lendscope.functions.text import normalize_name
from lendscope.operators.effects import AdditiveModel
from lendscope.operators.hierarchy import add_code_levels, join_sector
from lendscope.operators.word_classifier import classify_by_words

TRAINING = "training"

# Holding out entire zips prevents duplicate loans from leaking between training and holdout sets.
HOLDOUT_ZIP_ENDINGS = ("0", "5")

JOB_FACTORS = (("sector_code", "business_type"), ("naics_code",), ("lender",))
JOB_PRIOR_WEIGHT = 4.0

# Loans below this amount are down-weighted: nearly all report one job, so their rate is noisy.
INFORMATIVE_AMOUNT = 30_000


def impute_jobs_retained(loans: DataFrame) -> DataFrame:
    """Predict jobs retained for loans with a null or negative value, and for the holdout set.

    Loans were sized by payroll, so jobs are modeled as the amount times a rate. The log rate is a
    sum of industry, business type and lender effects. Loans that report zero jobs are excluded
    from training, since zero usually means the question was not answered.
    """
    jobs = F.col("jobs_retained")
    loans = add_code_levels(loans.filter(F.col("loan_amount") > 0))
    loans = loans.withColumn(
        "role", _assign_split(is_missing=jobs.isNull() | (jobs < 0))
    )
    training_set = loans.filter((F.col("role") == TRAINING) & (jobs > 0)).withColumns(
        {
            "log_rate": F.log(jobs_per_thousand(jobs, "loan_amount")),
            "weight": F.least(
                scale_units("loan_amount", INFORMATIVE_AMOUNT), F.lit(1.0)
            )
            ** 2,
        }
    )
    model = AdditiveModel.fit(
        training_set, "log_rate", "weight", JOB_FACTORS, JOB_PRIOR_WEIGHT
    )
    expected_jobs = F.exp("prediction") * scale_units("loan_amount", THOUSAND)
    return model.predict(loans.filter(F.col("role") != TRAINING)).select(
        "role",
        "state",
        "zip",
        "naics_code",
        "business_type",
        "lender",
        "loan_amount",
        "jobs_retained",
        F.greatest(F.rint(expected_jobs), F.lit(1.0)).alias("predicted_jobs"),
    )


def predict_missing_sector(
    large_loans: DataFrame, sector_codes: DataFrame
) -> DataFrame:
    """Predict sector from business name for loans with no sector match, and for the holdout set."""
    named_loans = add_code_levels(large_loans.filter(F.isnotnull("business_name")))
    loans = join_sector(named_loans, sector_codes, "left").withColumns(
        {
            "role": _assign_split(is_missing=F.isnull("sector")),
            "name": normalize_name("business_name"),
        }
    )
    is_training = F.col("role") == TRAINING
    training_set = loans.filter(is_training)
    scoring_set = loans.filter(~is_training)
    return classify_by_words(scoring_set, training_set, "name", "sector").select(
        "role",
        "business_name",
        "state",
        "zip",
        "naics_code",
        "sector",
        F.col("prediction").alias("predicted_sector"),
    )


def _assign_split(is_missing: Column) -> Column:
    is_holdout = F.right("zip", F.lit(1)).isin(*HOLDOUT_ZIP_ENDINGS)
    return F.when(is_missing, "missing").when(is_holdout, "holdout").otherwise(TRAINING)
