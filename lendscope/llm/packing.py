"""Pack tokenised documents into training sequences using shortest-pack-first histogram packing.

The plan is built from the histogram of chunk lengths (Krell et al., 2021), so its size depends only
on the sequence length. Chunks are then assigned to slots by their rank among those of equal length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import to_binary_array, concat_ranges, split_batches
from lendscope.llm.columns import select_id_and_text, get_columns_except
from lendscope.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_encoder
from lendscope.workspace import materialize

SEQUENCE_TOKENS = 4096

# Chunks of equal length are ranked in salted groups of about this size to avoid data skew.
ROWS_PER_RANK_GROUP = 200
MAX_RANK_GROUPS = 100_000


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``used`` tokens, as ``runs`` of (length, chunk count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def plus(self, length: int, n_chunks: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences, each with ``n_chunks`` more chunks of ``length``."""
        runs = Counter(dict(self.runs))
        runs[length] += n_chunks
        return Pattern(self.used + length * n_chunks, tuple(runs.items()), count)


class SlotRange(NamedTuple):
    """The placement of equal-length chunks ranked from ``first_rank`` to ``end_rank`` (exclusive)."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into chunks of up to ``capacity`` tokens.

    Returns one row per chunk, with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A document that fits in a sequence is not split. A null
    or empty text produces only the end id. Each row is a separate document, even if its id is null
    or duplicated. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, doc_offsets = encoder.value.encode(batch["text"])
            token_counts = np.diff(doc_offsets)
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = capacity * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(doc_offsets[row_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": token_counts[row_indices],
                    "ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_id_and_text(docs).mapInArrow(chunk_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both zero-based with no gaps.

    Chunks of equal ``length`` are assigned by ``doc_id`` and ``start``, so the result does not depend
    on input order or partitioning. Duplicate rows each get a slot. Empty input produces empty output.
    """
    payload = F.struct(*get_columns_except(chunks, ["sequence_id", "offset"]).values())
    chunks = materialize(
        chunks.select(F.col("length").cast("long"), payload.alias("piece"))
    )
    histogram = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    slot_ranges = np.array(
        list(_iter_slot_ranges(plan_patterns(histogram, capacity))), np.int64
    )
    columns = dict(
        zip(
            SlotRange._fields,
            slot_ranges.reshape(-1, len(SlotRange._fields)).T,
            strict=True,
        )
    )
    # Each length adds at most three patterns, and a pattern has fewer than sqrt(2 * capacity) runs.
    plan = F.broadcast(chunks.sparkSession.createDataFrame(pa.table(columns)))

    rank = F.col("rank")
    assignments = _rank_chunks(chunks, plan).join(plan, "length")
    assignments = assignments.filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    return assignments.select(
        "piece.*",
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence, with its padded ``ids``, ``n_tokens`` and chunk ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_tokens = F.col("n_tokens")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded_ids = F.rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count(n_tokens) == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunk lengths, longest first, to the shortest sequences with enough remaining capacity."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    empty = Pattern(0, (), 0)
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.count)
            heapq.heappush(patterns, shortest.plus(length, 1, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            n_remaining -= n_assigned
        n_full_sequences, remainder = divmod(n_remaining, capacity // length)
        if n_full_sequences:
            heapq.heappush(
                patterns, empty.plus(length, capacity // length, n_full_sequences)
            )
        if remainder:
            heapq.heappush(patterns, empty.plus(length, remainder, 1))
    return sorted(patterns, reverse=True)


def _iter_slot_ranges(patterns: list[Pattern]) -> Iterator[SlotRange]:
    """Yield the rank range and placement for each run of each pattern."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, n_chunks in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += n_chunks * pattern.count
            yield SlotRange(
                length, first_rank, next_rank[length], n_chunks, sequence_id, offset
            )
            offset += length * n_chunks
        sequence_id += pattern.count


def _rank_chunks(chunks: DataFrame, plan: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0 by numbering within salted groups and adding group offsets."""
    n_groups = F.least(
        F.ceil(F.max("end_rank") / ROWS_PER_RANK_GROUP), F.lit(MAX_RANK_GROUPS)
    )
    group_counts = F.broadcast(plan.groupBy("length").agg(n_groups.alias("groups")))
    sort_keys = ["piece.doc_id", "piece.start"]
    salted = chunks.join(group_counts, "length").withColumn(
        "salt", F.pmod(F.xxhash64(*sort_keys), "groups")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_sizes = salted.groupBy("length", "salt").count()
    group_offsets = group_sizes.withColumn("earlier", running_total - F.col("count"))
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*sort_keys, "piece")
    )
    return salted.join(group_offsets, ["length", "salt"]).select(
        "length", "piece", (F.col("earlier") + rank_in_group - 1).alias("rank")
    )
