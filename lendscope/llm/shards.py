"""Partition documents into size-bounded shards and exchange messages between shards.

Some operators need a corpus-wide lookup for every word or window. Shuffling one row for each would
move many times the size of the text. Instead, each shard pre-aggregates its keys and packs them
into one row per hash *bucket*; the buckets return their results in the same packed format. Even a
hot key then takes only one entry per shard.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.functions.numbers import null_to_zero
from lendscope.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    mix64,
    find_run_offsets,
)
from lendscope.llm.columns import null_to_empty
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.workspace import materialize

SHARD_BYTES = 4 * 2**20
MIN_SHARD_BYTES = 128 * 2**10
ROW_OVERHEAD_BYTES = 64
SHARDS_PER_BUCKET = 2


class ShardedCorpus:
    """Documents hash-partitioned by ``doc_id`` and ``text`` into shards of about ``shard_bytes``.

    Duplicate texts are distributed like any other documents. Hot keys (rows with the same id and
    text that would overflow a shard) are salted to avoid skew. Every pass sees a shard's texts in
    the same order, and all passes within a query reuse the same shuffle.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        keyed_docs = docs.withColumn("lot", F.xxhash64("doc_id", "text"))
        row_bytes = F.octet_length(null_to_empty("text")) + ROW_OVERHEAD_BYTES
        key_stats = keyed_docs.groupBy("lot").agg(
            F.sum(row_bytes).alias("bytes"), F.count("*").alias("rows")
        )
        is_hot_key = (F.col("rows") > 1) & (F.col("bytes") > shard_bytes)
        total_bytes, n_hot_keys = key_stats.agg(
            null_to_zero(F.sum("bytes")), F.count_if(is_hot_key)
        ).first()
        if n_hot_keys:
            keyed_docs = _salt_hot_keys(
                keyed_docs, key_stats.filter(is_hot_key).select("lot")
            )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        min_shards = min(2 * parallelism, total_bytes // MIN_SHARD_BYTES)
        self.count = max(math.ceil(total_bytes / shard_bytes), min_shards, 1)
        self.buckets = math.ceil(self.count / SHARDS_PER_BUCKET)
        self._rows = keyed_docs.withColumn("shard", F.pmod("lot", self.count)).drop(
            "lot"
        )

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(shard, docs)`` to every shard."""

        def process_shard(key: tuple, docs: pa.Table) -> pa.Table:
            return func(key[0].as_py(), _sort_documents(docs))

        return self._grouped().applyInArrow(process_shard, schema)

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup every shard with its messages and apply ``func(shard, docs, messages)``."""

        def process_shard(
            key: tuple, docs: pa.Table, shard_messages: pa.Table
        ) -> pa.Table:
            return func(key[0].as_py(), _sort_documents(docs), shard_messages)

        return (
            self._grouped()
            .cogroup(messages.groupBy("shard"))
            .applyInArrow(process_shard, schema)
        )

    def _grouped(self) -> GroupedData:
        return group_with_fresh_aliases(self._rows, "shard")


def group_with_fresh_aliases(df: DataFrame, key: str) -> GroupedData:
    """Re-alias and group ``df`` so that cogrouping it with a derived DataFrame is unambiguous."""
    return df.toDF(*df.columns).groupBy(key)


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Return the hash bucket of each key."""
    return (mix64(keys) % np.uint64(buckets)).astype(np.int64)


def pack_messages(
    recipient_col: str, recipients: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Pack ``arrays`` into one row per recipient, keyed by ``recipient_col``, preserving order."""
    order = np.argsort(recipients, kind="stable")
    recipients = recipients[order]
    offsets = find_run_offsets(recipients)
    packed = {
        name: to_binary_array(values[order], offsets) for name, values in arrays.items()
    }
    return pa.table({recipient_col: recipients[offsets[:-1]], **packed})


def route_to_buckets(
    shard: int, buckets: int, keys: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Pack a shard's ``keys`` and ``arrays`` into one message per hash bucket."""
    messages = pack_messages(
        "bucket", assign_buckets(keys, buckets), keys=keys, **arrays
    )
    return messages.append_column(
        "shard", pa.array(np.full(len(messages), shard, np.int64))
    )


def unpack_messages(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary message column into a flat array of ``dtype``."""
    return flatten_to_bytes(column)[0].view(dtype)


def get_source_shards(messages: pa.Table) -> np.ndarray:
    """Return the source shard of each key in a bucket's messages."""
    key_counts = (
        pc.binary_length(messages["keys"]).to_numpy() // np.dtype(np.uint64).itemsize
    )
    return np.repeat(messages["shard"].to_numpy(), key_counts)


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Give each row of a hot key its own key, materialized so task retries cannot change it."""
    hot_keys = materialize_and_broadcast_if_small(hot_keys)
    salted_key = F.xxhash64(F.monotonically_increasing_id())
    salted = materialize(
        df.join(hot_keys, "lot", "left_semi").withColumn("lot", salted_key)
    )
    return df.join(hot_keys, "lot", "left_anti").unionByName(salted)


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
