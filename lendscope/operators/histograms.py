"""Equal-width histograms in one and two dimensions.

Each axis spans the group's minimum to maximum, padded by 0.5 on each side if the two are equal.
Bins include their lower edge, and the last bin also includes its upper edge. The input is scanned
twice, once for the ranges and once for the counts, and only counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import alias_columns
from lendscope.functions.numbers import null_to_zero
from lendscope.operators.rows import drop_incomplete
from lendscope.operators.totals import attach_aggregates


def histogram(
    df: DataFrame, col: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``bin_low``, ``bin_high`` and ``count`` per group and 1-based ``bin``.

    Empty bins are included with a count of zero.
    """
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct(f"{col}_bin", "count")))
    bin_number = F.col("bin")
    return (
        _count_cells(df, [col], bins, by)
        .groupBy(*by, *_build_range_aggregates([col]))
        .agg(counts_by_bin.alias("_counts"))
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .select(
            *by,
            "bin",
            _bin_edge(col, bin_number - 1, bins).alias("bin_low"),
            _bin_edge(col, bin_number, bins).alias("bin_high"),
            null_to_zero(F.try_element_at("_counts", bin_number)).alias("count"),
        )
    )


def joint_histogram(
    df: DataFrame, x: str, y: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``<axis>_bin``, ``<axis>_low`` and ``count`` per group and non-empty grid cell."""
    lower_edges = {
        f"{axis}_low": _bin_edge(axis, F.col(f"{axis}_bin") - 1, bins)
        for axis in (x, y)
    }
    cell_counts = _count_cells(df, [x, y], bins, by)
    return cell_counts.select(
        *by, f"{x}_bin", f"{y}_bin", *alias_columns(lower_edges), "count"
    )


def _build_range_aggregates(axes: Sequence[str]) -> dict[str, Column]:
    min_aggs = {f"{axis}_least": F.min(axis) for axis in axes}
    return min_aggs | {f"{axis}_greatest": F.max(axis) for axis in axes}


def _count_cells(
    df: DataFrame, axes: Sequence[str], bins: int, by: Sequence[str]
) -> DataFrame:
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    dtypes = dict(df.dtypes)
    ranges = _build_range_aggregates(axes)
    bin_cols = {f"{axis}_bin": _bin_number(axis, dtypes[axis], bins) for axis in axes}
    points = drop_incomplete(df.select(*by, *axes), axes)
    return (
        attach_aggregates(points, ranges, by)
        .groupBy(*by, *ranges, *alias_columns(bin_cols))
        .count()
    )


def _bin_number(axis: str, data_type: str, bins: int) -> Column:
    """Return the 1-based bin number. Integers and decimals use integer division for exact edges."""
    value = F.col(axis)
    min_val = F.col(f"{axis}_least")
    max_val = F.col(f"{axis}_greatest")
    if data_type in ("float", "double"):
        bucket = F.width_bucket(value, min_val, max_val, bins)
    else:
        origin = min_val if data_type.startswith("decimal") else min_val.cast("bigint")
        bucket = F.call_function("div", (value - origin) * bins, max_val - origin) + 1
    mid_bin = bins // 2 + 1
    return (
        F.when(min_val == max_val, mid_bin)
        .otherwise(F.least(bucket, F.lit(bins)))
        .cast("int")
    )


def _bin_edge(axis: str, edge_index: Column, bins: int) -> Column:
    min_val = F.col(f"{axis}_least")
    max_val = F.col(f"{axis}_greatest")
    steps = edge_index.cast("bigint")
    edge = (min_val * (bins - steps) + max_val * steps).cast("double") / bins
    return edge + F.when(min_val == max_val, steps / bins - 0.5).otherwise(0.0)
