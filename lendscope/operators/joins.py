"""Join helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import all_of
from lendscope.operators.sizing import MeasuredTable, broadcast_if_small
from lendscope.workspace import TASK_ROWS, materialize

# At most this many keys can each account for a significant share of a table.
MAX_SALTED_KEYS = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_size_aware(
    left: DataFrame, right: MeasuredTable, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner or left join, broadcasting ``right`` if small and salting otherwise."""
    if right.is_small:
        return join_null_safe(left, F.broadcast(right.table), keys, how)
    return join_salted(left, right.table, keys, how)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Run a null-safe inner or left join, salting the hot keys of ``left`` to avoid task skew.

    Keys with more than ``task_rows`` rows are salted, and their rows in ``right`` are replicated
    for each salt. Pass ``sizes`` (the join keys with their ``count``) to reuse precomputed counts.
    """
    key_hash = F.xxhash64(*keys)
    count = F.col("count")
    sizes = left.groupBy(*keys).count() if sizes is None else sizes
    hot_keys = (
        sizes.filter(count > task_rows).orderBy(count.desc()).limit(MAX_SALTED_KEYS)
    )
    num_salts = F.ceil(F.max(count) / task_rows).alias("_salts")
    salts = materialize(hot_keys.groupBy(key_hash.alias("_key")).agg(num_salts))
    if salts.isEmpty():
        return join_null_safe(left, right, keys, how)
    lhs, rhs = (
        df.withColumn("_key", key_hash)
        .join(F.broadcast(salts), "_key", "left")
        .fillna({"_salts": 1})
        for df in (left, right)
    )
    lhs = lhs.select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), "_salts").alias("_salt")
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt")
    rhs = rhs.select(*right.columns, exploded_salt)
    return join_null_safe(lhs, rhs, [*keys, "_salt"], how).drop("_salt")


def join_denominator(totals: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Join business counts to group totals, dropping groups with no match in ``counts``."""
    return totals.join(broadcast_if_small(counts), key)
