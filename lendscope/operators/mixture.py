"""Gaussian mixture model for log-transformed amounts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.convergence import warn_unconverged

# Bins are 0.1% wide, far narrower than the narrowest component. Amounts from one cent to the
# money type's maximum span at most 42,500 bins.
BINS_PER_UNIT = 1024

# Floor the standard deviation so a component cannot collapse onto a single frequent amount.
MIN_SD = 0.05

MAX_STEPS = 10_000
MIN_GAIN = 1e-7

RESULT_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "rows": pa.int64(),
        **dict.fromkeys(("weight", "mean", "sd", "avg_log_likelihood"), pa.float64()),
    }
)


class Histogram(NamedTuple):
    """Per-bin statistics: the share of rows, and the mean and variance of the log amounts."""

    share: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


class Mixture(NamedTuple):
    """The weight, mean and standard deviation of each component."""

    weight: np.ndarray
    mean: np.ndarray
    sd: np.ndarray


def fit_lognormal_mixture(df: DataFrame, amount: str, n_components: int) -> DataFrame:
    """Fit a log-normal mixture to the positive amounts by maximum likelihood.

    A single pass aggregates the input into a fine-grained histogram, so the cost of the hundreds of
    expectation-maximization (EM) iterations does not grow with the data. Returns one row per
    component by ascending mean, or no rows if there are fewer distinct amounts than components.
    """
    amounts = df.select(amount).filter(F.col(amount) > 0)
    x = F.log(amount)
    bins = (
        amounts.groupBy(F.floor(x * BINS_PER_UNIT).alias("bin"))
        .agg(
            F.count("*").alias("rows"),
            F.avg(x).alias("mean"),
            F.var_pop(x).alias("variance"),
        )
        .toArrow()
        .sort_by("bin")
    )
    if (
        len(bins) < n_components
        and amounts.distinct().limit(n_components).count() < n_components
    ):
        return df.sparkSession.createDataFrame(RESULT_SCHEMA.empty_table())

    counts = bins["rows"].to_numpy()
    hist = Histogram(
        counts / counts.sum(), bins["mean"].to_numpy(), bins["variance"].to_numpy()
    )
    fits = (_run_em(hist, initial) for initial in _init_mixtures(hist, n_components))
    log_likelihood, best_mixture = max(fits, key=lambda fit: fit[0])
    order = np.argsort(best_mixture.mean)
    columns = {
        "component": range(1, n_components + 1),
        "rows": [counts.sum()] * n_components,
        **{name: values[order] for name, values in best_mixture._asdict().items()},
        "avg_log_likelihood": [log_likelihood] * n_components,
    }
    return df.sparkSession.createDataFrame(pa.table(columns, schema=RESULT_SCHEMA))


def _init_mixtures(hist: Histogram, n_components: int) -> list[Mixture]:
    """Return two EM initializations: evenly spaced quantiles, and a variant spiked at the mode."""
    share, x, _ = hist
    quantiles = x[
        np.searchsorted(share.cumsum(), (np.arange(n_components) + 0.5) / n_components)
    ]
    sd = max(np.sqrt(share @ (x - share @ x) ** 2 / n_components), MIN_SD)
    base = Mixture(
        np.full(n_components, 1 / n_components), quantiles, np.full(n_components, sd)
    )
    mode = x[share.argmax()]
    is_nearest = np.arange(n_components) == np.abs(quantiles - mode).argmin()
    spiked = base._replace(
        mean=np.where(is_nearest, mode, base.mean),
        sd=np.where(is_nearest, MIN_SD, base.sd),
    )
    return [base, spiked]


def _run_em(hist: Histogram, mixture: Mixture) -> tuple[float, Mixture]:
    """Run EM until convergence or ``MAX_STEPS``; return the mean log-likelihood and the mixture."""
    log_likelihood, responsibilities = _expectation_step(hist, mixture)
    for _ in range(MAX_STEPS):
        weight = responsibilities.sum(axis=1)
        mean = (responsibilities * hist.mean).sum(axis=1) / weight
        squared_deviations = (hist.mean - mean[:, None]) ** 2 + hist.variance
        sd = np.sqrt((responsibilities * squared_deviations).sum(axis=1) / weight)
        mixture = Mixture(weight / weight.sum(), mean, np.maximum(sd, MIN_SD))
        prev_log_likelihood = log_likelihood
        log_likelihood, responsibilities = _expectation_step(hist, mixture)
        if log_likelihood - prev_log_likelihood < MIN_GAIN:
            break
    else:
        warn_unconverged("The mixture fit", MAX_STEPS)
    return log_likelihood, mixture


def _expectation_step(hist: Histogram, mixture: Mixture) -> tuple[float, np.ndarray]:
    """Return the mean log-likelihood and the responsibilities, weighted by each bin's row share."""
    weight, mean, sd = (values[:, None] for values in mixture)
    log_density = (
        np.log(weight / sd / np.sqrt(2 * np.pi)) - ((hist.mean - mean) / sd) ** 2 / 2
    )
    max_log_density = log_density.max(axis=0)
    # Clip the exponent so a component that is unlikely in every bin keeps a nonzero weight.
    density = np.exp(np.maximum(log_density - max_log_density, -100))
    total = density.sum(axis=0)
    log_likelihood = (hist.share * (max_log_density + np.log(total))).sum()
    return float(log_likelihood), density * (hist.share / total)
