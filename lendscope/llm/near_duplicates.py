"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Sketch each document by its smallest shingle hashes. Identical shingle sets are merged up front.
2. Build an inverted index with prefix filtering. Near-duplicates share at least n sketch values, so
   each sketch can omit its n - 1 most frequent ones, which keeps boilerplate out of the index.
3. Choose a *hub* for each posting list: its most representative document. Lists with the same hub
   form a *candidate group*, so a text is fetched once per group rather than once per list or pair.
4. Split each group into blocks of bounded size, each including the hub. A task links a block's
   members by the union-sketch estimate and then the exact Jaccard index, skipping connected pairs.
5. Members connected to the hub are transitively connected, so a large cluster of near-duplicates
   takes linear time. Only the remaining members are compared across blocks, after pruning those
   with too many unique shingles to match.

Tasks return one edge per document, never a list of pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.functions.numbers import null_to_zero
from lendscope.llm.arrays import split_batches
from lendscope.llm.columns import select_id_and_text, text_hash
from lendscope.llm.linked_groups import find_component_roots
from lendscope.llm.scratch import Scratch
from lendscope.llm.shingles import (
    ShingleSetComparator,
    SimilarityConfig,
    compute_shingle_sets,
)
from lendscope.operators.joins import join_size_aware, join_salted
from lendscope.operators.sizing import materialize_and_measure
from lendscope.workspace import materialize

# Target text size per block. Each member counts as at least MEMBER_OVERHEAD_BYTES to limit the row count.
BLOCK_BYTES = 2 * 2**20
MEMBER_OVERHEAD_BYTES = 2 * 2**10

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch array<long>"
_EDGE_SCHEMA = "hub long, high long, low long, settled boolean"


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and only that document is kept.
    The similarity threshold is inclusive. Texts are never truncated.

    Rows with no words or a null text match nothing. Rows with a null id also match nothing; they
    have a null component and are kept. Rows that share an id count as one document with the edges
    of all their texts. Other columns are ignored, and empty input produces empty output.
    """
    docs = select_id_and_text(docs)
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.table("sketches", _sketches(docs, config))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sketches = scratch.table(
            "distinct", _deduplicate_sketches(valid_sketches)
        )
        inverted_index = scratch.table(
            "lists", _build_inverted_index(distinct_sketches, config)
        )
        members = scratch.table(
            "members",
            _build_candidate_groups(inverted_index).join(docs, "doc_id").distinct(),
        )
        members = _with_block_counts(members, block_bytes)

        block_edges = scratch.table("links", _link_within_blocks(members, config))
        edges = block_edges.select("high", "low").union(
            _link_exact_duplicates(valid_sketches, distinct_sketches)
        )
        unresolved_groups = scratch.table(
            "crowds", _find_unresolved_groups(members, block_edges)
        )
        if not unresolved_groups.isEmpty():
            members_with_counts = scratch.table(
                "counted", _with_unique_shingle_counts(unresolved_groups, config)
            )
            candidates = _prune_unmatchable_members(members_with_counts, config)
            edges = edges.union(_links_across_blocks(candidates, config, block_bytes))

        components = find_component_roots(edges).withColumnRenamed("high", "doc_id")
        return materialize(
            sketches.join(components, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("low", "doc_id").alias("component_id"),
                F.isnull("low").alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each near-duplicate group by id and then text, preserving all columns.

    Rows with a null id are always kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        docs.filter(F.isnotnull("doc_id"))
        .select("doc_id", F.struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(F.isnull("doc_id")))


def _sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], config.width)
            sketches = [shingles[: config.sketch_size] for shingles in shingle_sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(compute_sketches, _SKETCH_SCHEMA)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    shared_columns = (
        F.any_value(name).alias(name) for name in ("n_shingles", "sketch")
    )
    return sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *shared_columns
    )


def _link_exact_duplicates(
    sketches: DataFrame, distinct_sketches: DataFrame
) -> DataFrame:
    canonical_ids = materialize_and_measure(
        distinct_sketches.filter("copies > 1").select(
            "digest", F.col("doc_id").alias("low")
        )
    )
    doc_digests = sketches.select("digest", F.col("doc_id").alias("high"))
    return join_size_aware(doc_digests, canonical_ids, ["digest"]).select("high", "low")


def _build_inverted_index(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build (``value``, ``doc_id``) postings such that any two near-duplicates share a posting list."""
    exact_overlap = F.expr(f"(n_shingles * {config.percent} + 99) DIV 100")
    min_overlap = (
        F.least(exact_overlap, F.lit(config.least_overlap)).cast("int").alias("overlap")
    )
    postings = sketches.select(
        "doc_id", min_overlap, F.explode("sketch").alias("value")
    )
    shared_values = materialize(postings.groupBy("value").count().filter("count > 1"))
    by_document = (
        join_salted(postings, shared_values, ["value"], sizes=shared_values)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
                "rarest_first"
            ),
            (F.count("*") - F.min("overlap") + 1).cast("int").alias("listed"),
            F.sum("count").alias("typicality"),
        )
    )
    prefix_value = F.explode(F.slice("rarest_first", 1, F.greatest("listed", F.lit(0))))
    return by_document.select("doc_id", "typicality", prefix_value.alias("value"))


def _build_candidate_groups(inverted_index: DataFrame) -> DataFrame:
    hub = F.min(named_struct(oddness=-F.col("typicality"), doc_id="doc_id"))["doc_id"]
    hubs = inverted_index.groupBy("value").agg(
        hub.alias("hub"), F.count("*").alias("count")
    )
    hubs = materialize(hubs.filter("count > 1"))
    return (
        join_salted(inverted_index, hubs, ["value"], sizes=hubs)
        .select("hub", "doc_id")
        .distinct()
    )


def _with_block_counts(members: DataFrame, block_bytes: int) -> DataFrame:
    block_counts = members.groupBy("hub").agg(
        _count_required_blocks(block_bytes).alias("blocks")
    )
    multi_block_groups = materialize_and_measure(block_counts.filter("blocks > 1"))
    return join_size_aware(members, multi_block_groups, ["hub"], "left").fillna(
        {"blocks": 1}
    )


def _count_required_blocks(block_bytes: int, counted: Column | None = None) -> Column:
    member_bytes = F.greatest(F.octet_length("text"), F.lit(MEMBER_OVERHEAD_BYTES))
    return F.ceil(
        null_to_zero(
            F.sum(member_bytes if counted is None else F.when(counted, member_bytes))
        )
        / block_bytes
    )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), blocks)


def _link_within_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_blocks = F.col("blocks")
    is_hub = F.col("doc_id") == F.col("hub")
    block_ids = F.when(is_hub, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(_assign_block(n_blocks))
    )
    block_members = members.select(
        "hub", "doc_id", "text", F.explode(block_ids).alias("block")
    )
    tile_members = block_members.withColumns(
        {"partner": F.col("block"), "settled": is_hub}
    )
    return _link_tiles(tile_members, config)


def _find_unresolved_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the multi-block groups with a member that is not ``settled`` (connected to the hub)."""
    by_member = edges.groupBy("hub", F.col("high").alias("doc_id"))
    settled_flags = by_member.agg(F.max("settled").alias("settled"))
    unresolved_hubs = materialize_and_measure(
        settled_flags.filter("NOT settled").select("hub").distinct()
    )
    return (
        join_size_aware(members.filter("blocks > 1"), unresolved_hubs, ["hub"])
        .join(settled_flags, ["hub", "doc_id"])
        .select("hub", "doc_id", "text", "settled", text_hash().alias("text_hash"))
    )


def _with_unique_shingle_counts(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add ``own``, the number of shingles unique to each member within its group.

    Also adds ``size``, the member's total shingle count, which is null when ``own`` is 0.
    """

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = pa.array(
                compute_shingle_sets(batch["text"], config.width), pa.list_(pa.int64())
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    member_keys = ["hub", "doc_id", "text_hash"]
    owner_columns = (
        F.min(name).alias(name) for name in ("doc_id", "text_hash", "size")
    )
    unique_counts = (
        members.select(*member_keys, "text")
        .mapInArrow(
            add_shingles, "hub long, doc_id long, text_hash long, shingles array<long>"
        )
        .select(
            *member_keys,
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("hub", "shingle")
        .agg(F.count("*").alias("holders"), *owner_columns)
        .filter("holders = 1")
        .groupBy(*member_keys, "size")
        .agg(F.count("*").alias("own"))
    )
    return members.join(unique_counts, member_keys, "left").fillna({"own": 0})


def _prune_unmatchable_members(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members whose Jaccard upper bound is below the threshold.

    The bound uses the member's unique shingle count and the smallest such count in its group.
    """
    min_unique_counts = materialize_and_measure(
        members.groupBy("hub").agg(F.min("own").alias("fewest"))
    )
    n_shingles, n_unique = F.col("size"), F.col("own")
    can_match = 100 * (n_shingles - n_unique) >= config.percent * (
        n_shingles + F.col("fewest")
    )
    return join_size_aware(members, min_unique_counts, ["hub"]).filter(
        (n_unique == 0) | can_match
    )


def _links_across_blocks(
    members: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Compare each block of unsettled members with every block. Unsettled blocks are numbered first."""
    is_settled = F.col("settled")
    n_unsettled_blocks = F.col("loose")
    n_settled_blocks = F.col("tied")
    block_counts = members.groupBy("hub").agg(
        _count_required_blocks(block_bytes, ~is_settled).alias("loose"),
        _count_required_blocks(block_bytes, is_settled).alias("tied"),
    )
    block_id = F.when(
        is_settled, n_unsettled_blocks + _assign_block(n_settled_blocks)
    ).otherwise(_assign_block(n_unsettled_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_settled, n_unsettled_blocks).otherwise(
            n_unsettled_blocks + n_settled_blocks
        )
        - 1,
    )
    tile_members = (
        join_size_aware(
            members,
            materialize_and_measure(block_counts.filter(n_unsettled_blocks > 0)),
            ["hub"],
        )
        .withColumn("partner", F.explode(partner_blocks))
        .select("hub", "doc_id", "text", "settled", block_id.alias("block"), "partner")
    )
    return _link_tiles(tile_members, config).select("high", "low")


def _link_tiles(tile_members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Link near-duplicates in each tile, which is one block or a pair of blocks from the same group."""
    # Use one composite key, or Spark could reuse the join's hub partitioning and colocate a group's tiles.
    tile_key = F.array(
        "hub", F.least("block", "partner"), F.greatest("block", "partner")
    )
    tiles = tile_members.withColumn("tile", tile_key).groupBy("tile")
    return tiles.applyInArrow(lambda members: _link_tile(config, members), _EDGE_SCHEMA)


def _link_tile(config: SimilarityConfig, members: pa.Table) -> pa.Table:
    """Return an edge from each member to the smallest id found in its connected component."""
    hub, left_block, right_block = members["tile"][0].as_py()
    doc_ids, block_ids, is_settled = (
        members[name].to_numpy() for name in ("doc_id", "block", "settled")
    )
    comparator = ShingleSetComparator(
        compute_shingle_sets(members["text"], config.width), config
    )
    component_ids = np.where(is_settled, doc_ids[is_settled].min(initial=hub), doc_ids)
    is_pending = block_ids == right_block
    for i in sorted(
        np.flatnonzero(block_ids == left_block),
        key=lambda member: not is_settled[member],
    ):
        is_pending[i] = False
        matches = comparator.linked(
            i, np.flatnonzero(is_pending & (component_ids != component_ids[i]))
        )
        if len(matches):
            merged_ids = component_ids[np.append(matches, i)]
            component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
    is_connected_to_hub = np.isin(component_ids, component_ids[is_settled])
    return pa.table(
        {
            "hub": np.full(len(doc_ids), hub),
            "high": doc_ids,
            "low": component_ids,
            "settled": is_connected_to_hub,
        }
    )
