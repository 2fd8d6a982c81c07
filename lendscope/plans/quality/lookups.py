"""Consistency checks of the lookup tables against each other and against the loans."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numbers import null_to_zero
from lendscope.operators.hierarchy import (
    LEVEL_CODES,
    ClassificationLookups,
    add_code_levels,
)
from lendscope.operators.rows import select_as, filter_by_values, union_with_label
from lendscope.operators.totals import totals_by_each_key
from lendscope.schemas import MONEY_TOTAL


def denominator_gaps(
    cleaned_loans: DataFrame, business_counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the groups that a report would silently drop or give an invalid funded rate.

    ``business_counts`` maps each grouping column to its table of business counts.
    """
    denominators = _union_counts(business_counts).withColumn("is_listed", F.lit(True))
    loan_count = F.col("loan_count")
    business_count = F.col("business_count")
    problem = (
        F.when(F.isnull("is_listed"), "unlisted")
        .when(loan_count.isNull(), "no_loans")
        .when(null_to_zero(business_count) <= 0, "unusable_count")
        .when(loan_count > business_count, "overfunded")
    )
    return (
        totals_by_each_key(cleaned_loans, list(business_counts), "level", "name")
        .join(denominators, ["level", "name"], "full")
        .select(
            "level",
            "name",
            problem.alias("problem"),
            business_count,
            null_to_zero(loan_count).alias("loan_count"),
            null_to_zero("loan_amount").cast(MONEY_TOTAL).alias("loan_amount"),
        )
        .filter(F.isnotnull("problem"))
    )


def lookup_consistency(
    lookups: ClassificationLookups, business_counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per ``finding``: an orphan code, null name, unmatched name or sum mismatch."""
    codes = union_with_label(
        {
            level: select_as(table, {"code": LEVEL_CODES[level], "name": level})
            for level, table in lookups.by_level().items()
        },
        "level",
    )
    names_with_codes = codes.filter(F.isnotnull("name")).select("level", "name")
    names_with_counts = filter_by_values(
        _union_counts(business_counts), "level", LEVEL_CODES
    ).select("level", "name")
    findings = {
        "no_parent": _find_orphan_codes(lookups),
        "no_name": codes.filter(F.isnull("name")).select("level", "code"),
        "no_count": names_with_codes.subtract(names_with_counts),
        "no_code": names_with_counts.subtract(names_with_codes),
    }
    items_by_finding = {
        finding: df.toDF("level", "item") for finding, df in findings.items()
    }
    return union_with_label(items_by_finding, "finding").unionByName(
        _find_sector_sum_mismatches(lookups, business_counts), allowMissingColumns=True
    )


def _union_counts(business_counts: Mapping[str, DataFrame]) -> DataFrame:
    renamed_tables = {
        level: table.withColumnRenamed(level, "name")
        for level, table in business_counts.items()
    }
    return union_with_label(renamed_tables, "level")


def _find_orphan_codes(lookups: ClassificationLookups) -> DataFrame:
    orphans = {}
    for (parent_level, parent_codes), (level, codes) in pairwise(
        lookups.by_level().items()
    ):
        with_parents = add_code_levels(
            select_as(codes, {"code": LEVEL_CODES[level]}), "code"
        )
        orphans[level] = with_parents.join(
            parent_codes, LEVEL_CODES[parent_level], "left_anti"
        ).select("code")
    return union_with_label(orphans, "level")


def _find_sector_sum_mismatches(
    lookups: ClassificationLookups, business_counts: Mapping[str, DataFrame]
) -> DataFrame:
    group_sums = (
        add_code_levels(lookups.group_codes, "group_code")
        .join(lookups.sector_codes, "sector_code")
        .select("sector", "industry_group")
        .distinct()
        .join(business_counts["industry_group"], "industry_group")
        .groupBy("sector")
        .agg(F.sum("business_count").alias("summed"))
    )
    return (
        business_counts["sector"]
        .join(group_sums, "sector", "left")
        .select(
            F.lit("sum_differs").alias("finding"),
            F.lit("sector").alias("level"),
            F.col("sector").alias("item"),
            F.col("business_count").alias("stated"),
            null_to_zero("summed").alias("summed"),
        )
        .filter(F.col("stated") != F.col("summed"))
    )
