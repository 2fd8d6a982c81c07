"""Running totals and ranks within groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike
from lendscope.functions.numbers import null_to_zero
from lendscope.operators.joins import join_null_safe
from lendscope.operators.profiling import get_group_size_stats
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.workspace import TASK_ROWS, materialize


def running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    *,
    task_rows: int = TASK_ROWS,
    bounded: bool = False,
) -> DataFrame:
    """For each column ``c``, add ``c_before`` (the sum over preceding rows) and ``c_total``.

    A window sorts an entire group in one task, so it is used directly only if no group exceeds
    ``task_rows`` rows. Otherwise the table is range-partitioned, and each partition's running
    totals are offset by the sums of the preceding partitions. Pass ``bounded`` to skip the size
    check if the groups are known to be small.
    """
    if bounded:
        return _add_window_running_totals(df, columns, order, by)
    df = materialize(df)
    size_stats = get_group_size_stats(df, by)
    if size_stats.largest <= task_rows:
        return _add_window_running_totals(df, columns, order, by)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(size_stats.total / task_rows), parallelism)
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *by, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_slice"]
    partition_sums = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = _add_window_running_totals(
        partition_sums, columns, ["_slice"], by
    ).select(
        *partition_keys,
        *(F.col(f"{name}_before").alias(f"{name}_offset") for name in columns),
        *(f"{name}_total" for name in columns),
    )
    local_totals = _add_window_running_totals(
        partitioned, columns, order, partition_keys
    ).drop(*(f"{name}_total" for name in columns))
    adjusted_columns = {
        f"{name}_before": F.col(f"{name}_before") + F.col(f"{name}_offset")
        for name in columns
    }
    return (
        join_null_safe(
            local_totals, materialize_and_broadcast_if_small(offsets), partition_keys
        )
        .withColumns(adjusted_columns)
        .drop("_slice", *(f"{name}_offset" for name in columns))
    )


def _add_window_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnLike],
    by: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        f"{name}_before": null_to_zero(F.sum(name).over(preceding_window))
        for name in columns
    }
    totals = {f"{name}_total": F.sum(name).over(full_window) for name in columns}
    return df.withColumns(prefix_sums | totals)
