"""One-to-one matching of removed rows to added rows, without an all-pairs comparison."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import alias_columns, named_struct
from lendscope.functions.numbers import null_to_zero
from lendscope.operators.joins import join_size_aware
from lendscope.operators.rows import union_shards
from lendscope.operators.running import running_totals
from lendscope.operators.sizing import materialize_and_measure
from lendscope.workspace import TASK_ROWS, materialize

SIDES = ("removed", "added")

# Sorts compare the leading key fastest, so a hash of the wide queue struct goes first.
QUEUE_COLUMNS = ("digest", "queue")


class PairingResult(NamedTuple):
    """The matched pairs (``links``) and the unmatched rows (``rest``, in the input schema)."""

    links: DataFrame
    rest: DataFrame


def match_changes(
    changes: DataFrame,
    block_keys: Sequence[str],
    value_cols: Sequence[str],
    preferred: Sequence[str] = (),
    *,
    task_rows: int = TASK_ROWS,
) -> PairingResult:
    """Match as many removed copies to added copies as possible within each block.

    ``changes`` has one row per distinct record, with its count of either ``removed`` or ``added``
    copies. Each side forms a queue sorted by ``value_cols``, and copies at the same position are
    matched. One pass runs per ``preferred`` column, matching records that are equal on that column,
    followed by a final pass over all remaining records.

    Each link has a ``block`` struct, ``removed`` and ``added`` structs of ``value_cols``, and the
    number of matched ``copies``. Copies are never exploded into rows, so the cost depends only on
    the number of distinct records. Most blocks are one-sided or have one record per side; a single
    aggregation resolves those, and only the remaining blocks are queued.
    """
    changes = materialize(changes)
    side_values = {
        side: F.when(F.col(side) > 0, F.struct(*value_cols)) for side in SIDES
    }
    two_sided_blocks = materialize_and_measure(
        changes.groupBy(*block_keys)
        .agg(
            F.count("*").alias("records"),
            F.least(*map(F.sum, SIDES)).alias("copies"),
            *(F.min(side_values[side]).alias(f"{side}_values") for side in SIDES),
        )
        .filter(F.col("copies") > 0)
    )
    block_size = null_to_zero("records")
    copies = null_to_zero("copies")
    direct_links = two_sided_blocks.table.filter(block_size == 2).select(
        F.struct(*block_keys).alias("block"),
        *(F.col(f"{side}_values").alias(side) for side in SIDES),
        "copies",
    )
    joined = join_size_aware(changes, two_sided_blocks, block_keys, "left")
    unmatched_counts = (
        F.greatest(F.col(side) - copies, F.lit(0)).alias(side) for side in SIDES
    )
    unmatched = joined.filter(block_size <= 2).select(
        *block_keys, *value_cols, *unmatched_counts
    )
    direct = PairingResult(direct_links, unmatched.filter(F.greatest(*SIDES) > 0))

    max_size = two_sided_blocks.table.agg(null_to_zero(F.max("records"))).first()[0]
    if max_size <= 2:
        return direct
    cumsum = partial(
        running_totals,
        by=QUEUE_COLUMNS,
        task_rows=task_rows,
        bounded=max_size <= task_rows,
    )
    queued = _match_in_queues(
        joined.filter(block_size > 2), block_keys, value_cols, preferred, cumsum
    )
    return PairingResult(*map(union_shards, zip(direct, queued, strict=True)))


def _match_in_queues(
    changes: DataFrame,
    block_keys: Sequence[str],
    value_cols: Sequence[str],
    preferred: Sequence[str],
    cumsum: Callable[..., DataFrame],
) -> PairingResult:
    start = F.when(F.col("removed") > 0, F.col("removed_before")).otherwise(
        F.col("added_before")
    )
    matched = _count_matched_copies("removed") + _count_matched_copies("added")
    span = named_struct(
        start=start, end=start + matched, values=F.struct(*value_cols)
    ).alias("span")
    side_flags = [(F.col(side) > 0).cast("int").alias(side) for side in SIDES]
    unmatched_counts = {
        side: F.col(side) - _count_matched_copies(side) for side in SIDES
    }

    remaining, spans = changes, []
    for i, key in enumerate([*map(F.col, preferred), F.lit(None)]):
        queue = named_struct(
            turn=F.lit(i), agreed=key.cast("string"), block=F.struct(*block_keys)
        )
        queue_keys = alias_columns({"digest": F.xxhash64(queue), "queue": queue})
        queued = remaining.select(*queue_keys, *value_cols, *SIDES)
        with_offsets = materialize(cumsum(queued, SIDES, value_cols))
        spans.append(
            with_offsets.filter(matched > 0).select(*QUEUE_COLUMNS, span, *side_flags)
        )
        unmatched = with_offsets.withColumns(unmatched_counts).filter(
            F.greatest(*SIDES) > 0
        )
        remaining = unmatched.select("queue.block.*", *value_cols, *SIDES)
    return PairingResult(
        _link_overlapping_spans(union_shards(spans), cumsum), remaining
    )


def _count_matched_copies(side: str) -> Column:
    """Count the copies of a row whose queue position also exists on the opposite side."""
    remaining_positions = F.least("removed_total", "added_total") - F.col(
        f"{side}_before"
    )
    return F.greatest(F.least(side, remaining_positions), F.lit(0))


def _link_overlapping_spans(
    spans: DataFrame, cumsum: Callable[..., DataFrame]
) -> DataFrame:
    """Link removed and added records whose spans of queue positions overlap.

    In each overlapping pair, the span that ends first matches the next span to end on the opposite
    side. Each record therefore needs one lookup, keyed by the number of spans that ended earlier.
    """
    ranked = cumsum(spans, SIDES, ["span.end", "added"])
    is_removed = F.col("removed") == 1
    removed, added = (
        named_struct(side=F.lit(side), number=f"{side}_before") for side in SIDES
    )
    probe_df = ranked.withColumn("place", F.when(is_removed, added).otherwise(removed))
    lookup_df = ranked.select(
        *QUEUE_COLUMNS,
        F.when(is_removed, removed).otherwise(added).alias("place"),
        F.col("span").alias("partner"),
    )
    probe_values = F.col("span.values")
    lookup_values = F.col("partner.values")
    return (
        probe_df.join(lookup_df, [*QUEUE_COLUMNS, "place"])
        .select(
            "queue.block",
            F.when(is_removed, probe_values).otherwise(lookup_values).alias("removed"),
            F.when(is_removed, lookup_values).otherwise(probe_values).alias("added"),
            (F.col("span.end") - F.greatest("span.start", "partner.start")).alias(
                "copies"
            ),
        )
        .filter(F.col("copies") > 0)
    )
