"""Audit which loans cleaning drops, why, and whether that biases the comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.functions.numbers import dollars_per_item, money_sum, safe_divide
from lendscope.functions.text import replace_values
from lendscope.operators.hierarchy import (
    LEVEL_CODES,
    ClassificationLookups,
    flatten_hierarchy,
    mark_missing_level,
    find_unused_codes,
)
from lendscope.operators.rows import is_complete, select_as, union_with_label
from lendscope.plans.cleaning.clean import required_columns
from lendscope.workspace import materialize

# Cleaning stages in order, each mapped to its rejection reason.
STAGE_REASONS = {
    "complete": "incomplete",
    "sector": "unknown_sector",
    "industry_group": "unknown_group",
    "industry": "unknown_industry",
}


def mark_failed_stage(loans: DataFrame, lookups: ClassificationLookups) -> DataFrame:
    """Add ``failed_stage``: the first cleaning stage a loan fails, or null if it passes all."""
    complete = is_complete(loans, required_columns(loans))
    stage = F.when(complete, F.col("missing_level")).otherwise("complete")
    return mark_missing_level(loans, lookups).select(
        *loans.columns, stage.alias("failed_stage")
    )


def cleaning_funnel(loans: DataFrame, lookups: ClassificationLookups) -> DataFrame:
    """Count the remaining and dropped rows at each cleaning stage in a single pass."""
    raw_count = remaining_count = F.count("*")
    stages = []
    for stage_no, stage in enumerate(["raw", *STAGE_REASONS], start=1):
        dropped_count = F.count_if(F.col("failed_stage") == stage)
        remaining_count = remaining_count - dropped_count
        stages.append(
            named_struct(
                stage_no=F.lit(stage_no),
                stage=F.lit(stage),
                rows_left=remaining_count,
                rows_lost=dropped_count,
                share_left=safe_divide(remaining_count, raw_count),
            )
        )
    stage_counts = mark_failed_stage(loans, lookups).agg(
        F.array(*stages).alias("stages")
    )
    return stage_counts.select(F.inline("stages"))


def rejected_loans(loans: DataFrame, lookups: ClassificationLookups) -> DataFrame:
    """Return the raw rejected loans with their ``reason`` and any ``null_columns``."""
    nulls = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in required_columns(loans))
    )
    return (
        mark_failed_stage(loans, lookups)
        .filter(F.isnotnull("failed_stage"))
        .select(
            *loans.columns,
            replace_values("failed_stage", STAGE_REASONS).alias("reason"),
            F.when(F.col("failed_stage") == "complete", nulls).alias("null_columns"),
        )
    )


def cleaning_loss_by_state(
    loans: DataFrame, lookups: ClassificationLookups
) -> DataFrame:
    """Summarize each state's dropped loans and dollars, and its raw and cleaned average loan."""
    is_valid = F.isnull("failed_stage")
    amount = F.col("loan_amount")
    return (
        mark_failed_stage(loans.filter(F.isnotnull("state")), lookups)
        .groupBy("state")
        .agg(
            F.count("*").alias("raw_count"),
            F.count_if(is_valid).alias("clean_count"),
            safe_divide(F.count_if(~is_valid), F.count("*")).alias("loss_rate"),
            money_sum(F.when(~is_valid, amount)).alias("lost_amount"),
            dollars_per_item(F.sum(amount), F.count(amount)).alias("raw_avg"),
            dollars_per_item(
                F.sum(F.when(is_valid, amount)), F.count_if(is_valid)
            ).alias("clean_avg"),
        )
    )


def unmatched_codes(loans: DataFrame, lookups: ClassificationLookups) -> DataFrame:
    """Return the loan count, amount and lender count per NAICS code missing from the lookups."""
    unmatched_totals = (
        loans.filter(F.isnotnull("naics_code"))
        .join(flatten_hierarchy(lookups), "naics_code", "left_anti")
        .groupBy("naics_code")
        .agg(
            F.count("*").alias("loan_count"),
            money_sum("loan_amount").alias("loan_amount"),
            F.count_distinct("lender").alias("lender_count"),
        )
    )
    return mark_missing_level(unmatched_totals, lookups).select(
        "naics_code", "missing_level", "loan_count", "loan_amount", "lender_count"
    )


def find_unused_lookup_entries(
    clean_df: DataFrame, lookups: ClassificationLookups
) -> DataFrame:
    """Return the lookup entries at each hierarchy level that no cleaned loan references."""
    used = materialize(clean_df.select(*LEVEL_CODES.values()).distinct())
    unused = {}
    for level, lookup in lookups.by_level().items():
        key = LEVEL_CODES[level]
        unused[level] = select_as(
            find_unused_codes(lookup, used, key), {"code": key, "name": level}
        )
    return union_with_label(unused, "level")
