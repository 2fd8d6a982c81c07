"""Standard normal distribution functions, which Spark does not provide."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, as_column

# Use the power series for |z| up to this limit and the continued fraction above it. With this
# many terms, each is accurate to about 13 digits in its own range.
_SERIES_LIMIT = 2.5
_NUM_TERMS = 80


def normal_density(z: ColumnLike) -> Column:
    """Return the standard normal probability density (PDF) at ``z``."""
    z = as_column(z)
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def normal_upper_tail(z: ColumnLike) -> Column:
    """Return the survival function ``P(Z > z)``, with full relative precision far into the tail.

    Uses Abramowitz and Stegun formulas 26.2.11 and 26.2.14, both evaluated from the innermost term.
    """
    z = as_column(z)
    abs_z = F.abs(z)
    term_indices = F.sequence(F.lit(_NUM_TERMS), F.lit(1))
    series = F.aggregate(
        term_indices, F.lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    continued_fraction = F.aggregate(
        term_indices, abs_z, lambda acc, k: abs_z + k / acc
    )
    density = normal_density(z)
    return (
        F.when(abs_z <= _SERIES_LIMIT, 0.5 - density * z * series)
        .when(z > 0, density / continued_fraction)
        .otherwise(1 - density / continued_fraction)
    )
