"""Deterministic random sampling that depends only on row values and a seed.

Results are unaffected by partitioning, row order and task retries. Both samplers hash-partition
each group by value, allocate the draws across those partitions, and process each independently.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numbers import CENTS_PER_DOLLAR, cents, dollars_per_item
from lendscope.operators.joins import join_null_safe
from lendscope.operators.profiling import category_counts
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.workspace import materialize

DEFAULT_SEED = 20200630

# With this many buckets per draw, about one row in eight falls in a sampled bucket.
BUCKETS_PER_DRAW = 8

# Distinct amounts resampled by one task, and the number of resamples it holds in memory at once.
AMOUNTS_PER_BLOCK = 2_000
RESAMPLE_BATCH_SIZE = 250


def sample_per_group(
    df: DataFrame, size: int, by: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, adding a ``draw`` number and ``weight``.

    The first pass counts each group's rows per hash bucket and samples row positions, so each
    duplicate row has its own chance of selection. The second pass filters out unsampled buckets
    before the shuffle and sorts each remaining bucket independently.
    """
    group_keys = list(by)
    bucket_keys = [*by, "_bucket"]
    value_columns = df.drop(*by).columns

    def sample_positions(buckets: pd.DataFrame) -> pd.DataFrame:
        buckets = buckets.sort_values("_bucket")
        bounds = np.append(0, buckets["_rows"].cumsum())
        rng = np.random.default_rng(abs(int(buckets["_seed"].iloc[0])))
        positions = rng.choice(bounds[-1], min(size, bounds[-1]), replace=False)
        bucket_indices = np.searchsorted(bounds, positions, "right") - 1
        return (
            buckets[bucket_keys]
            .take(bucket_indices)
            .assign(
                _place=positions - bounds[bucket_indices],
                draw=np.arange(1, len(positions) + 1),
                weight=bounds[-1] / len(positions),
            )
        )

    if size < 1:
        raise ValueError("A sample must have at least one row.")
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*df.columns), BUCKETS_PER_DRAW * size)
    )
    schema = f"{bucketed.select(*bucket_keys).schema.toDDL()}, _place bigint, draw int, weight double"
    draws = materialize_and_broadcast_if_small(
        category_counts(bucketed, *bucket_keys, name="_rows")
        .withColumn("_seed", F.xxhash64(F.lit(seed), *group_keys))
        .groupBy(*group_keys)
        .applyInPandas(sample_positions, schema)
    )
    candidates = join_null_safe(
        bucketed, draws.select(*bucket_keys), bucket_keys, "left_semi"
    )
    end = F.sum("_copies").over(Window.partitionBy(*bucket_keys).orderBy(*df.columns))
    row_ranges = category_counts(
        candidates, *bucket_keys, *value_columns, name="_copies"
    ).withColumn("_end", end)
    return (
        join_null_safe(row_ranges, draws, bucket_keys)
        .where(
            F.col("_place").between(F.col("_end") - F.col("_copies"), F.col("_end") - 1)
        )
        .select(*by, "draw", *value_columns, "weight")
    )


def bootstrap_mean(
    df: DataFrame,
    amount_col: str,
    by: Sequence[str],
    resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = DEFAULT_SEED,
    *,
    block_amounts: int = AMOUNTS_PER_BLOCK,
) -> DataFrame:
    """Return each group's ``rows``, exact ``mean`` and percentile bootstrap confidence interval.

    Each resample draws as many amounts as the group has rows, with replacement. Rows are counted
    per distinct amount, and the amounts are hashed into blocks. A resample's draws are allocated
    across the blocks, each block is sampled independently, and Spark combines the partial sums.
    """
    amount_counts = materialize(
        category_counts(df.dropna(subset=amount_col), *by, amount_col, name="copies")
    )
    group_stats = materialize_and_broadcast_if_small(
        amount_counts.groupBy(*by).agg(
            F.sum("copies").alias("rows"),
            dollars_per_item(
                F.sum(F.col(amount_col) * F.col("copies")), F.sum("copies")
            ).alias("mean"),
            F.min(amount_col).cast("double").alias("least"),
            F.max(amount_col).cast("double").alias("greatest"),
            F.ceil(F.count("*") / block_amounts).alias("blocks"),
        )
    )
    amounts = join_null_safe(amount_counts, group_stats, by).select(
        *by,
        F.pmod(F.xxhash64(amount_col), "blocks").alias("block"),
        cents(amount_col).cast("double").alias("cents"),
        "copies",
    )
    partial_sums = _resampled_sums(amounts, by, resamples, seed).select(
        *by, F.posexplode("sums").alias("resample", "cents")
    )
    tail_prob = (1 - confidence_level) / 2
    intervals = (
        partial_sums.groupBy(*by, "resample")
        .agg(F.sum(F.col("cents").cast("decimal(38,0)")).alias("cents"))
        .groupBy(*by)
        .agg(F.percentile("cents", [tail_prob, 1 - tail_prob]).alias("ends"))
    )
    bounds = (
        F.col("ends")[index] / (F.col("rows") * CENTS_PER_DOLLAR) for index in (0, 1)
    )
    ci_low, ci_high = (
        F.least(F.greatest(bound, "least"), "greatest") for bound in bounds
    )
    return join_null_safe(intervals, group_stats, by).select(
        *by, "rows", "mean", ci_low.alias("ci_low"), ci_high.alias("ci_high")
    )


def _resampled_sums(
    amounts: DataFrame, by: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Return each block's partial ``sums`` in cents, one per resample."""
    group_keys, block_keys = list(by), [*by, "block"]

    def allocate_draws(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        row_counts = blocks["rows"].to_numpy()
        rng = np.random.default_rng(abs(int(blocks["seed"].iloc[0])))
        draws = rng.multinomial(
            row_counts.sum(), row_counts / row_counts.sum(), size=resamples
        )
        seeds = rng.integers(2**63, size=len(row_counts))
        return blocks[block_keys].assign(draws=list(draws.T), seed=seeds)

    def resample_block(block: pd.DataFrame, allocation: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("cents")
        values = block["cents"].to_numpy()
        probs = block["copies"].to_numpy() / block["copies"].sum()
        rng = np.random.default_rng(allocation["seed"][0])
        batches = np.array_split(
            allocation["draws"][0], math.ceil(resamples / RESAMPLE_BATCH_SIZE)
        )
        sums = [
            (rng.multinomial(draws, probs) * values).sum(axis=1) for draws in batches
        ]
        return allocation[group_keys].assign(sums=[np.concatenate(sums)])

    key_schema = amounts.select(*by).schema.toDDL()
    allocations = (
        amounts.groupBy(*block_keys)
        .agg(F.sum("copies").alias("rows"))
        .withColumn("seed", F.xxhash64(F.lit(seed), *by))
        .groupBy(*by)
        .applyInPandas(
            allocate_draws,
            f"{key_schema}, block bigint, draws array<bigint>, seed bigint",
        )
    )
    # Blocks are small but CPU-intensive, so their partitions must not be coalesced.
    num_partitions = 2 * amounts.sparkSession.sparkContext.defaultParallelism
    grouped_amounts, grouped_allocations = (
        df.toDF(*df.columns)
        .repartition(num_partitions, *block_keys)
        .groupBy(*block_keys)
        for df in (amounts, allocations)
    )
    return grouped_amounts.cogroup(grouped_allocations).applyInPandas(
        resample_block, f"{key_schema}, sums array<double>"
    )
