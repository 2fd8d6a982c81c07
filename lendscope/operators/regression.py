"""Least-squares linear regression, computed from moments partially aggregated in each task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import alias_columns
from lendscope.functions.numbers import safe_divide
from lendscope.operators.totals import attach_aggregates


def fit_linear_regression(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``points``, ``slope``, ``intercept``, ``correlation`` and ``r_squared`` per group.

    Rows with a null ``x`` or ``y`` are ignored. If ``x`` is constant, the fit is undefined and all
    four statistics are null. If only ``y`` is constant, the slope is zero and correlation is null.
    """
    moments = df.groupBy(*by).agg(*alias_columns(_moment_aggregates(x, y)))
    return moments.select(*by, "points", *alias_columns(_regression_columns()))


def fitted_values(
    df: DataFrame, x: str, y: str, name: str, *, bounded: bool = False
) -> DataFrame:
    """Fit a regression to the whole table and add each row's predicted ``y`` as column ``name``."""
    fit = _regression_columns()
    prediction = fit["intercept"] + fit["slope"] * F.col(x)
    with_moments = attach_aggregates(df, _moment_aggregates(x, y), bounded=bounded)
    return with_moments.select(*df.columns, prediction.alias(name))


def _moment_aggregates(x: str, y: str) -> dict[str, Column]:
    x_value = F.when(F.isnotnull(y), F.col(x).cast("double"))
    y_value = F.when(F.isnotnull(x), F.col(y).cast("double"))
    moments = {"points": F.count(x_value), "_covariance": F.covar_pop(x_value, y_value)}
    for axis, value in (("x", x_value), ("y", y_value)):
        moments[f"_{axis}_mean"] = F.avg(value)
        moments[f"_{axis}_variance"] = F.var_pop(value)
        moments[f"_{axis}_least"] = F.min(value)
        moments[f"_{axis}_greatest"] = F.max(value)
    return moments


def _regression_columns() -> dict[str, Column]:
    # Detect constant columns by min and max, since their computed variance may not be exactly zero.
    x_varies = F.col("_x_least") < F.col("_x_greatest")
    both_vary = x_varies & (F.col("_y_least") < F.col("_y_greatest"))
    slope = safe_divide("_covariance", "_x_variance")
    intercept = F.col("_y_mean") - slope * F.col("_x_mean")
    sd_product = F.sqrt(F.col("_x_variance") * F.col("_y_variance"))
    correlation = F.when(both_vary, safe_divide("_covariance", sd_product))
    return {
        "slope": F.when(both_vary, slope).when(x_varies, 0.0),
        "intercept": F.when(both_vary, intercept).when(x_varies, F.col("_y_least")),
        "correlation": correlation,
        "r_squared": correlation * correlation,
    }
