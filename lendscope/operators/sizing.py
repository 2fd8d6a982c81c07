"""Size-aware broadcasting and repartitioning.

A join side that is too large to broadcast gets no hint. Spark then shuffles both sides, and hot
keys are split by ``joins.join_size_aware`` or by adaptive query execution (AQE).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lendscope.functions.numbers import null_to_zero
from lendscope.workspace import materialize

# Broadcast thresholds, for compressed file size and for total in-memory row size.
BROADCAST_FILE_BYTES = 8 * 2**20
BROADCAST_ROW_BYTES = 32 * 2**20

# The maximum input size to repartition across cores, and the minimum size per partition.
SMALL_INPUT_BYTES = 32 * 2**20
SMALLEST_PIECE_BYTES = 256 * 2**10
ROWS_PER_CHUNK = 10_000

_SLOT_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, or a huge value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(
    lookup: DataFrame, built_from: Sequence[DataFrame] = ()
) -> DataFrame:
    """Add a broadcast hint to a file-backed lookup table if its files are small.

    Spark estimates a join's size as the product of its inputs, so a lookup built by joins on
    unique keys is sized by its source tables, passed as ``built_from``.
    """
    size_bytes = sum(estimate_size_bytes(table) for table in built_from or [lookup])
    return F.broadcast(lookup) if size_bytes <= BROADCAST_FILE_BYTES else lookup


class MeasuredTable(NamedTuple):
    """A materialized DataFrame and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool


def materialize_and_measure(df: DataFrame) -> MeasuredTable:
    """Materialize a DataFrame and check its size against the broadcast threshold.

    AQE would also determine the size, but only after shuffling the other side of the join.
    """
    df = materialize(df)
    row_bytes = sum((_field_bytes(field) for field in df.schema), F.lit(_SLOT_BYTES))
    return MeasuredTable(
        df, df.agg(null_to_zero(F.sum(row_bytes))).first()[0] <= BROADCAST_ROW_BYTES
    )


def materialize_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is small enough."""
    table, is_small = materialize_and_measure(df)
    return F.broadcast(table) if is_small else table


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across cores before expensive parsing or writing.

    Spark reads a few megabytes of compressed rows in a single task. Repartitioning by ``key`` and
    row chunk splits hot keys while keeping the number of files per key low. A large table already
    has enough partitions and is returned unchanged, without a shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // SMALLEST_PIECE_BYTES,
    )
    if num_partitions < 2 or size_bytes > SMALL_INPUT_BYTES:
        return df
    return df.repartition(
        num_partitions, key, F.floor(F.monotonically_increasing_id() / ROWS_PER_CHUNK)
    )


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return null_to_zero(F.octet_length(field.name)) + _SLOT_BYTES
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return null_to_zero(F.octet_length(F.to_json(field.name))) + _SLOT_BYTES
    return F.lit(_SLOT_BYTES)
