"""Funding comparisons across the industry hierarchy."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import alias_columns
from lendscope.functions.display import format_percent
from lendscope.functions.numbers import dollars_per_item, safe_divide
from lendscope.functions.text import code_prefix, replace_values
from lendscope.operators.hierarchy import LEVEL_CODES
from lendscope.operators.metrics import split_at_threshold
from lendscope.operators.ranking import bottom_k, top_k
from lendscope.operators.rows import union_with_label
from lendscope.operators.totals import (
    TOTALS,
    group_totals_raw,
    rollup_aggregates,
    share_of_total,
)
from lendscope.schemas import BAND_EDGES
from lendscope.workspace import materialize


def split_index_at_parity(
    sector_report: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Split each sector's average-loan index into the portions up to and above parity."""
    return split_at_threshold(sector_report, "avg_index").select(
        "sector",
        replace_values("sector", labels).alias("label"),
        "avg_index",
        F.col("up_to_threshold").alias("up_to_parity"),
        F.col("above_threshold").alias("above_parity"),
    )


def rank_by_avg_index(
    reports_by_level: Mapping[str, DataFrame], k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` rows by average-loan index for each hierarchy level."""
    projections = {
        level: report.select(F.col(level).alias("name"), "loan_count", "avg_index")
        for level, report in reports_by_level.items()
    }
    indices = materialize(
        union_with_label(projections, "level").filter(F.isnotnull("avg_index"))
    )
    rankings = {
        "top": top_k(indices, "avg_index", "name", k, by=["level"]),
        "bottom": bottom_k(indices, "avg_index", "name", k, by=["level"]),
    }
    return union_with_label(rankings, "side").select(
        "level",
        "side",
        "rank",
        "name",
        "loan_count",
        "avg_index",
        format_percent("avg_index").alias("index_text"),
    )


def rollup(clean_df: DataFrame) -> DataFrame:
    """Compute totals for every hierarchy node and compare each node with its parent.

    Loans are aggregated only once, by industry. The rollup and windows run on that result, whose
    size is bounded by the classification. Parent totals are summed over a node and its siblings.
    """
    levels = list(LEVEL_CODES)
    depth = len(levels) - F.bit_count(F.grouping_id())
    nodes = (
        group_totals_raw(clean_df, *levels)
        .rollup(*levels)
        .agg(depth.alias("depth"), *rollup_aggregates())
    )
    parent_path = (
        F.when(F.col("depth") > level_depth, F.col(level))
        for level_depth, level in enumerate(levels[:-1], start=1)
    )
    sibling_window = Window.partitionBy("depth", *parent_path)
    parent_amount = F.when(
        F.col("depth") > 0, F.sum("loan_amount").over(sibling_window)
    )
    parent_avg = dollars_per_item(
        parent_amount, F.sum("loan_count").over(sibling_window)
    )
    return nodes.select(
        "depth",
        *levels,
        *TOTALS,
        safe_divide("loan_amount", parent_amount).alias("parent_share"),
        safe_divide(dollars_per_item("loan_amount", "loan_count"), parent_avg).alias(
            "parent_index"
        ),
    )


def bands_by_sector(clean_large_loans: DataFrame) -> DataFrame:
    """Count cleaned large loans per sector, pivoted by band, with each sector's overall share."""
    band = code_prefix("loan_range", 1)
    band_counts = {
        f"band_{letter}": F.count_if(band == letter) for letter in BAND_EDGES
    }
    sector_totals = clean_large_loans.groupBy("sector").agg(
        *alias_columns(band_counts),
        F.count_if(~band.isin(list(BAND_EDGES))).alias("band_other"),
        F.count("*").alias("loan_count"),
        F.sum("jobs_retained").alias("jobs"),
    )
    return share_of_total(sector_totals, {"loan_share": "loan_count"}, bounded=True)
