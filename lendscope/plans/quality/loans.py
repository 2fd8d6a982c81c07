"""Data quality checks on raw loans: duplicate rows, missing values and misspelled cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import all_of
from lendscope.functions.numbers import safe_divide
from lendscope.functions.text import normalize_name
from lendscope.operators.profiling import category_counts
from lendscope.operators.rows import drop_incomplete, is_complete
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.operators.spelling import find_best_fuzzy_matches
from lendscope.operators.totals import share_of_total
from lendscope.plans.cleaning.clean import required_columns
from lendscope.schemas import DEMOGRAPHICS, MONEY_TOTAL, UNANSWERED
from lendscope.workspace import materialize


def repeated_loans(loans: DataFrame) -> DataFrame:
    """Return duplicated rows with their number of ``copies`` and the overcounted loan amount.

    Only row hashes are shuffled to find the few candidates, which are then compared on all columns.
    """
    hashed_loans = loans.withColumn("_hash", F.xxhash64(*loans.columns))
    duplicate_hashes = materialize_and_broadcast_if_small(
        hashed_loans.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates = hashed_loans.join(duplicate_hashes, "_hash", "left_semi")
    surplus_amount = (F.col("loan_amount") * (F.col("copies") - 1)).cast(MONEY_TOTAL)
    return (
        category_counts(candidates, *loans.columns, name="copies")
        .filter(F.col("copies") > 1)
        .withColumn("surplus_amount", surplus_amount)
    )


def lender_data_quality(loans: DataFrame) -> DataFrame:
    """Return each lender's missing-value rates and its share of all incomplete loans."""
    is_incomplete = ~is_complete(loans, required_columns(loans))
    checks = {
        "incomplete_rate": is_incomplete,
        "missing_jobs_rate": F.isnull("jobs_retained"),
        "no_jobs_rate": F.col("jobs_retained") <= 0,
        "missing_code_rate": F.isnull("naics_code"),
        "unanswered_rate": all_of(F.col(name) == UNANSWERED for name in DEMOGRAPHICS),
    }
    lender_metrics = materialize(
        loans.filter(F.isnotnull("lender"))
        .groupBy("lender")
        .agg(
            F.count("*").alias("loan_count"),
            *(
                safe_divide(F.count_if(condition), F.count("*")).alias(name)
                for name, condition in checks.items()
            ),
            F.count_if(is_incomplete).alias("incomplete"),
        )
    )
    return share_of_total(lender_metrics, {"share_of_incomplete": "incomplete"}).drop(
        "incomplete"
    )


def unify_city_spellings(loans: DataFrame) -> DataFrame:
    """Map each raw city name to the most frequent spelling in its zip within edit distance 2."""
    location_keys = ["state", "zip"]
    city_counts = materialize(
        category_counts(
            drop_incomplete(loans, [*location_keys, "city"]), *location_keys, "city"
        ).withColumn("spelling", normalize_name("city"))
    )
    spelling_counts = city_counts.groupBy(*location_keys, "spelling").agg(
        F.sum("loan_count").alias("loans")
    )
    canonical_spellings = find_best_fuzzy_matches(
        spelling_counts, "spelling", "loans", by=location_keys
    )
    return city_counts.join(canonical_spellings, [*location_keys, "spelling"]).select(
        *location_keys, "city", F.col("heaviest").alias("usual_city"), "loan_count"
    )
