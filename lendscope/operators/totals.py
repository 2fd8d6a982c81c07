"""Group totals, rollups and share-of-total calculations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, alias_columns, named_struct
from lendscope.functions.numbers import (
    MILLION,
    THOUSAND,
    money_sum,
    null_to_zero,
    safe_divide,
    scale_units,
)
from lendscope.operators.joins import join_size_aware
from lendscope.operators.sizing import materialize_and_measure
from lendscope.workspace import materialize

TOTALS = ("loan_count", "loan_amount", "jobs")


def loan_total_aggregates(*, every_row: bool = False) -> list[Column]:
    """Return aggregates for the count, total amount and total jobs of loan-level rows.

    Loans with a null amount would lower the average, so they are counted only with ``every_row``.
    """
    return [
        F.count("*" if every_row else "loan_amount").alias("loan_count"),
        money_sum("loan_amount").alias("loan_amount"),
        null_to_zero(F.sum("jobs_retained")).alias("jobs"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up ``loan_total_aggregates`` from finer-grained groups."""
    return [
        F.sum("loan_count").alias("loan_count"),
        money_sum("loan_amount").alias("loan_amount"),
        F.sum("jobs").alias("jobs"),
    ]


def pooled_aggregates() -> dict[str, Column]:
    """Return loan count and amount aggregates pooled across groups, for ``attach_aggregates``."""
    return {"pooled_count": F.sum("loan_count"), "pooled_amount": F.sum("loan_amount")}


def group_totals_raw(
    df: DataFrame, *keys: ColumnLike, every_row: bool = False
) -> DataFrame:
    """Return ``loan_count``, exact ``loan_amount`` in dollars, and ``jobs`` per group."""
    return df.groupBy(*keys).agg(*loan_total_aggregates(every_row=every_row))


def scale_totals(totals: DataFrame) -> DataFrame:
    """Add dollars in millions (``loan_amount_m``) and jobs in thousands (``jobs_k``)."""
    return totals.withColumns(
        {
            "loan_amount_m": scale_units("loan_amount", MILLION),
            "jobs_k": scale_units("jobs", THOUSAND),
        }
    )


def group_totals(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Return ``loan_count``, ``loan_amount_m`` and ``jobs_k`` per group."""
    return scale_totals(group_totals_raw(df, *keys)).drop("loan_amount", "jobs")


def totals_by_each_key(
    df: DataFrame,
    keys: Sequence[str],
    key_name: str,
    value_name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``group_totals_raw`` separately for each of several string columns in one pass.

    Loans are pre-aggregated by all the columns, so their combined cardinality should be low.
    """
    return (
        group_totals_raw(df, *by, *keys)
        .unpivot([*by, *TOTALS], list(keys), key_name, value_name)
        .groupBy(*by, key_name, value_name)
        .agg(*rollup_aggregates())
    )


def attach_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add group-level aggregates to every row, or global aggregates if ``by`` is empty.

    Groups are aggregated and joined back, so no group has to fit in one task. This reads ``df``
    twice; materialize it first if it is expensive to compute. Pass ``bounded`` only for a summary
    whose size is limited by a lookup table, a list of categories or the calendar: a window then
    gives the same result in a single pass.
    """
    if bounded:
        window = Window.partitionBy(*by)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    if by:
        return join_size_aware(
            df,
            materialize_and_measure(df.groupBy(*by).agg(*alias_columns(aggregates))),
            by,
        )
    overall = df.agg(named_struct(**aggregates)).scalar()
    return df.withColumn("_overall", overall).select(*df.columns, "_overall.*")


def share_of_total(
    df: DataFrame, shares: Mapping[str, str], *, bounded: bool = False
) -> DataFrame:
    """Add each row's fraction of column totals; ``shares`` maps output names to source columns."""
    with_totals = attach_aggregates(
        df, {name: F.sum(col) for name, col in shares.items()}, bounded=bounded
    )
    return with_totals.withColumns(
        {name: safe_divide(col, name) for name, col in shares.items()}
    )


def share_within(
    df: DataFrame, outer_key: str, inner_key: str, value_col: str
) -> DataFrame:
    """Sum ``value_col`` by outer and inner key, and add each sum's ``share`` of its outer group."""
    sums = materialize(
        df.groupBy(outer_key, inner_key).agg(F.sum(value_col).alias(value_col))
    )
    with_totals = attach_aggregates(sums, {"share": F.sum(value_col)}, [outer_key])
    return with_totals.withColumn("share", safe_divide(value_col, "share"))
