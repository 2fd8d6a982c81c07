"""Arithmetic on monetary amounts, counts and rates.

Amounts are summed as decimals so totals do not depend on partitioning, and are cast to double
only for the final division. Division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, as_column
from lendscope.schemas import MONEY_TOTAL

THOUSAND = 1_000
MILLION = 1_000_000
CENTS_PER_DOLLAR = 100


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles; return null if the denominator is zero or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def scale_units(col: ColumnLike, divisor: float) -> Column:
    """Convert a number to larger units, such as thousands or millions."""
    return as_column(col).cast("double") / divisor


def round_half_even(col: ColumnLike, digits: int) -> Column:
    """Scale by a power of ten, round half to even and scale back, matching NumPy.

    Spark's ``bround`` rounds the decimal representation instead, so 0.575 becomes 0.58, not 0.57.
    """
    factor = 10.0**digits
    return F.rint(as_column(col) * factor) / factor


def cents(amount: ColumnLike) -> Column:
    """Convert dollars to cents, which a double can represent exactly."""
    return as_column(amount) * CENTS_PER_DOLLAR


def dollars_per_item(amount: ColumnLike, count: ColumnLike) -> Column:
    """Compute dollars per item, using one division of integers so equal averages tie exactly."""
    return safe_divide(
        cents(amount), as_column(count).cast("double") * CENTS_PER_DOLLAR
    )


def jobs_per_thousand(jobs: ColumnLike, amount: ColumnLike) -> Column:
    """Compute jobs per $1,000, using one division of integers so equal rates tie exactly."""
    return safe_divide(
        as_column(jobs).cast("double") * (THOUSAND * CENTS_PER_DOLLAR), cents(amount)
    )


def null_to_zero(col: ColumnLike) -> Column:
    """Replace null with zero."""
    return F.coalesce(col, F.lit(0))


def money_sum(amount: ColumnLike) -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL)


def log_bucket(col: ColumnLike, resolution: float) -> Column:
    """Return a monotonic bucket index, with a relative bucket width of about ``1 / resolution``.

    The scale is logarithmic away from zero and linear near it (symlog), so it supports any sign
    and the bucket count is bounded by the data type's range rather than the row count.
    """
    value = as_column(col).cast("double")
    return F.floor(F.signum(value) * F.log(F.abs(value) + 1) * resolution)
