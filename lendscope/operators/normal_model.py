"""Fit a normal distribution to a column and score its values against the fit.

Every function fits one distribution per ``by`` group. The row-scoring functions accept
``bounded``, as defined in ``attach_aggregates``. If the standard deviation is null or zero,
scores are null and no row is flagged as an outlier.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import alias_columns
from lendscope.functions.normal import normal_density, normal_upper_tail
from lendscope.functions.numbers import safe_divide, round_half_even
from lendscope.operators.totals import attach_aggregates

# Absolute z-score of the 0.001 and 0.999 quantiles.
EXTREME_Z = NormalDist().inv_cdf(0.999)


def fit_normal(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-null count ``n``, ``mean`` and sample standard deviation ``sd`` per group."""
    return _zero_sd_if_constant(
        df.groupBy(*by).agg(*alias_columns(_build_moment_aggregates(col)))
    )


def normal_bounds(
    df: DataFrame,
    col: str,
    level: float = 0.95,
    digits: int | None = 2,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the fit with ``lower_bound`` and ``upper_bound`` of its central ``level`` interval."""
    return fit_normal(df, col, by).withColumns(_bounds(level, digits))


def density_curve(
    df: DataFrame, col: str, points: int = 1000, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the fitted density on an even grid from the 0.001 to the 0.999 quantile, inclusive.

    ``in_tail`` flags the points strictly outside the rounded 95% bounds.
    """
    if points < 2:
        raise ValueError("A curve needs at least two points.")
    z = (F.col("point") * 2 - (points - 1)) / (points - 1) * EXTREME_Z
    x = F.col("mean") + z * F.col("sd")
    return (
        normal_bounds(df, col, by=by)
        .filter(F.col("sd") > 0)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .select(
            *by,
            "point",
            x.alias("x"),
            safe_divide(normal_density(z), "sd").alias("density"),
            "lower_bound",
            "upper_bound",
            _is_outside_bounds(x).alias("in_tail"),
        )
    )


def z_scores(
    df: DataFrame, col: str, by: Sequence[str] = (), *, bounded: bool = False
) -> DataFrame:
    """Add the fitted ``mean`` and ``sd``, and each value's z-score ``z``."""
    fitted = _zero_sd_if_constant(
        attach_aggregates(df, _build_moment_aggregates(col), by, bounded=bounded)
    )
    z = safe_divide(F.col(col) - F.col("mean"), "sd")
    return fitted.select(*df.columns, "mean", "sd", z.alias("z"))


def density_score(
    df: DataFrame, col: str, by: Sequence[str] = (), *, bounded: bool = False
) -> DataFrame:
    """Add the ``z_scores`` columns and the fitted ``density`` at each value."""
    return z_scores(df, col, by, bounded=bounded).withColumns(_density())


def tail_probability(
    df: DataFrame, col: str, by: Sequence[str] = (), *, bounded: bool = False
) -> DataFrame:
    """Add the ``z_scores`` columns and the upper-tail percent probability ``upper_tail_pct``."""
    return z_scores(df, col, by, bounded=bounded).withColumns(_upper_tail())


def normal_outliers(
    df: DataFrame,
    col: str,
    level: float = 0.95,
    digits: int | None = 2,
    by: Sequence[str] = (),
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add the fit, bounds, all scores and an ``is_outlier`` flag for values strictly out of bounds.

    The bounds are rounded to ``digits`` before the comparison, so the flags are consistent with
    the published bounds. Pass ``digits=None`` to compare against unrounded bounds.
    """
    is_outlier = F.isnotnull("z") & _is_outside_bounds(F.col(col))
    return (
        z_scores(df, col, by, bounded=bounded)
        .select(*df.columns, "mean", "sd", *alias_columns(_bounds(level, digits)), "z")
        .withColumns({**_density(), **_upper_tail(), "is_outlier": is_outlier})
    )


def _build_moment_aggregates(col: str) -> dict[str, Column]:
    value = F.col(col).cast("double")
    return {
        "n": F.count(value),
        "mean": F.avg(value),
        "sd": F.stddev_samp(value),
        "_least": F.min(value),
        "_greatest": F.max(value),
    }


def _zero_sd_if_constant(moments: DataFrame) -> DataFrame:
    """Set ``sd`` to exactly zero for constant groups; merging partial aggregates can add error."""
    is_constant = (F.col("_least") == F.col("_greatest")) & (F.col("n") > 1)
    return moments.withColumns(
        {
            "mean": F.when(is_constant, F.col("_least")).otherwise(F.col("mean")),
            "sd": F.when(is_constant, 0.0).otherwise(F.col("sd")),
        }
    ).drop("_least", "_greatest")


def _bounds(level: float, digits: int | None) -> dict[str, Column]:
    margin = F.col("sd") * NormalDist().inv_cdf((1 + level) / 2)
    bounds = {
        "lower_bound": F.col("mean") - margin,
        "upper_bound": F.col("mean") + margin,
    }
    if digits is None:
        return bounds
    return {name: round_half_even(bound, digits) for name, bound in bounds.items()}


def _is_outside_bounds(value: Column) -> Column:
    return (value < F.col("lower_bound")) | (value > F.col("upper_bound"))


def _density() -> dict[str, Column]:
    return {"density": safe_divide(normal_density("z"), "sd")}


def _upper_tail() -> dict[str, Column]:
    return {"upper_tail_pct": normal_upper_tail("z") * 100}
