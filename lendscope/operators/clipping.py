"""Sigma clipping: iteratively fit a normal distribution and remove outliers until none remain."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lendscope.functions.columns import alias_columns
from lendscope.functions.numbers import log_bucket
from lendscope.operators.joins import join_size_aware
from lendscope.operators.rows import union_shards
from lendscope.operators.sizing import materialize_and_measure
from lendscope.workspace import materialize

# Ratio of a value to its bucket width. Values up to one million fill at most 230,000 buckets.
RESOLUTION = 2**14

# Per-group fit. Until it converges, ``low`` and ``high`` bound the remaining values.
_FIT_SCHEMA = pa.schema(
    {
        "rows": "int64",
        "kept": "int64",
        "rounds": "int32",
        **dict.fromkeys(("mean", "sd", "low", "high"), "double"),
    }
)


def sigma_clip(
    df: DataFrame,
    col: str,
    key: str,
    num_sigmas: float,
    *,
    resolution: float = RESOLUTION
) -> DataFrame:
    """Iteratively remove values over ``num_sigmas`` sample standard deviations from their group mean.

    Returns each group's input count (``rows``), retained count (``kept``), number of iterations
    that removed values (``rounds``), and the ``mean`` and ``sd`` once no outliers remain. Each pass
    aggregates the values into narrow buckets and iterates on those while only whole buckets are
    removed. An iteration that splits a bucket is deferred to the next pass, so the result is exact
    and ``resolution`` only affects performance.
    """
    if num_sigmas < 1:
        raise ValueError("A limit below one deviation could remove every value.")
    value = F.col("value")
    remaining = df.where(F.isnotnull(col)).select(
        key,
        F.col(col).cast("double").alias("value"),
        F.lit(None).cast("long").alias("rows"),
        F.lit(0).alias("rounds"),
    )
    converged = []
    while True:
        fits = materialize(_clip_buckets(remaining, key, num_sigmas, resolution))
        converged.append(fits.where(F.isnull("low")).drop("low", "high"))
        unconverged = fits.where(F.isnotnull("low"))
        if unconverged.isEmpty():
            return union_shards(converged)
        with_bounds = join_size_aware(
            remaining.select(key, value), materialize_and_measure(unconverged), [key]
        )
        remaining = materialize(
            with_bounds.where(value.between(F.col("low"), F.col("high")))[
                remaining.columns
            ]
        )


def _clip_buckets(
    df: DataFrame, key: str, num_sigmas: float, resolution: float
) -> DataFrame:
    def clip_group(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("least")
        counts, means, variances, mins, maxes = (
            buckets[name].to_numpy() for name in stat_names
        )
        fit = {"rows": buckets["rows"][0].as_py() or counts.sum()}
        iterations = buckets["rounds"][0].as_py()
        while True:
            num_retained = counts.sum()
            is_retained = counts > 0
            min_value = mins[is_retained][0]
            max_value = maxes[is_retained][-1]
            mean = np.clip(counts @ means / num_retained, min_value, max_value)
            sum_squares = (
                counts @ (variances + (means - mean) ** 2)
                if min_value < max_value
                else 0.0
            )
            sd = (
                math.sqrt(sum_squares / (num_retained - 1))
                if num_retained > 1
                else None
            )
            low = mean - num_sigmas * (sd or 0)
            high = mean + num_sigmas * (sd or 0)
            if not (min_value < low or max_value > high):
                fit.update(kept=num_retained, mean=mean, sd=sd)
                break
            iterations += 1
            counts = counts * ((maxes >= low) & (mins <= high))
            if counts[(mins < low) | (maxes > high)].any():
                fit.update(low=max(low, min_value), high=min(high, max_value))
                break
        result = pa.Table.from_pylist([{**fit, "rounds": iterations}], _FIT_SCHEMA)
        return result.add_column(0, key, buckets[key][:1])

    aggregations = {
        "count": F.count("*"),
        "mean": F.avg("value"),
        "variance": F.var_pop("value"),
        "least": F.min("value"),
        "greatest": F.max("value"),
    }
    stat_names = list(aggregations)
    bucket = log_bucket("value", resolution).alias("band")
    buckets = df.groupBy(key, "rows", "rounds", bucket).agg(
        *alias_columns(aggregations)
    )
    schema = StructType([df.schema[key], *from_arrow_schema(_FIT_SCHEMA)])
    return buckets.groupBy(key).applyInArrow(clip_group, schema)
