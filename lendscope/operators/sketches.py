"""Approximate aggregates that shuffle only a fixed-size sketch per group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import alias_columns, named_struct
from lendscope.functions.numbers import CENTS_PER_DOLLAR, cents
from lendscope.schemas import MONEY

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# This size keeps a quantile's normalized rank error below 0.15% with 99% confidence.
KLL_SIZE = 2000


def distinct_sketches(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Return each group's ``rows`` and a HyperLogLog sketch per column, named after the column.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    sketches = {
        name: F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), HLL_LOG_REGISTERS
        )
        for name in cols
    }
    return df.groupBy(key).agg(F.count("*").alias("rows"), *alias_columns(sketches))


def estimate_distinct_counts(sketches: DataFrame, key: str) -> DataFrame:
    """Merge sketches into a ``distinct_estimate`` per column and group, and overall (null key).

    ``sketches`` may contain multiple rows per group, such as one per delivery.
    """
    cols = sketches.drop(key, "rows").columns
    estimates = {name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in cols}
    return (
        sketches.rollup(key)
        .agg(F.sum("rows").alias("rows"), *alias_columns(estimates))
        .unpivot([key, "rows"], cols, "column_name", "distinct_estimate")
        .select("column_name", key, "rows", "distinct_estimate")
    )


def money_quantiles(
    df: DataFrame, amount_col: str, percents: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return ``rows`` and the approximate ``quantile`` of an amount per group and ``percent``.

    The KLL sketch stores integer cents, so each quantile is exactly one of the group's amounts.
    """
    sketches = (
        df.filter(F.isnotnull(amount_col))
        .groupBy(*by)
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(cents(amount_col).cast("bigint"), KLL_SIZE).alias(
                "sketch"
            ),
        )
    )
    quantiles = (
        named_struct(
            percent=F.lit(percent),
            cents=F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)),
        )
        for percent in percents
    )
    dollars = (F.col("cents").cast("decimal(20,0)") / CENTS_PER_DOLLAR).cast(MONEY)
    return sketches.select(*by, "rows", F.inline(F.array(*quantiles))).select(
        *by, "percent", "rows", dollars.alias("quantile")
    )


def frequent_values(
    df: DataFrame, col: str, min_share: float, by: Sequence[str]
) -> DataFrame:
    """Find values in at least ``min_share`` of each group's ``rows``, with a count ``estimate``.

    A sketch of m items has an error of at most 3.5/m of the rows, regardless of row order; here
    that is under a fifth of ``min_share``. A threshold of ``0.75 * min_share`` therefore gives no
    false negatives and reports no value below half of ``min_share``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be a fraction above 0.")
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    top_k = F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(max_tracked))
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("rows"), top_k.alias("leaders"))
        .select(*by, "rows", F.inline("leaders"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("rows"))
        .select(*by, F.col("item").alias(col), "rows", F.col("count").alias("estimate"))
    )
