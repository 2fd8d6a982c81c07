"""Sorting and top-k selection. Ties are always broken by a key, never by physical row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike
from lendscope.functions.numbers import safe_divide
from lendscope.operators.totals import attach_aggregates


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort a report by its key columns, ascending."""
    return df.orderBy(*keys)


def sort_by_metric(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Sort a report by a metric and then by its key, both ascending."""
    return df.orderBy(metric, key)


def top_k_by_order(
    df: DataFrame, order: Sequence[ColumnLike], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group in the given order, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` rows per group before the shuffle (Spark applies this
    optimization for ``k`` up to 1,000), so a skewed group costs no more than any other.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k(
    df: DataFrame, metric: str, key: str, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest metric and their ``rank``; nulls sort last."""
    return top_k_by_order(df, [F.desc_nulls_last(metric), key], k, by)


def bottom_k(
    df: DataFrame, metric: str, key: str, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the lowest metric and their ``rank``; nulls sort last."""
    return top_k_by_order(df, [F.asc_nulls_last(metric), key], k, by)


def first_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, with a 1-based ``position``."""
    order = [F.asc_nulls_last(name) for name in order_by]
    return top_k_by_order(df, order, n).withColumnRenamed("rank", "position")


def top_k_coverage(
    df: DataFrame, key: str, metric: str, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows with their ``share`` of the total and ``running_share``."""
    top_rows = top_k(
        attach_aggregates(df, {"_total": F.sum(metric)}, by), metric, key, k, by
    )
    cumsum = F.sum(metric).over(Window.partitionBy(*by).orderBy("rank"))
    return top_rows.withColumns(
        {
            "share": safe_divide(metric, "_total"),
            "running_share": safe_divide(cumsum, "_total"),
        }
    ).drop("_total")
