"""Top-k similarity search for lenders with similar loan counts in the same markets.

A self-join on market would blow up in markets with many lenders. Instead, lenders are hashed into
blocks, and each block is materialized once as a single row of arrays. Tasks read the materialized
blocks in pairs (tiles), which avoids reshuffling a block for each pairing. A tile compares only the
markets common to both blocks and returns only the top k competitors of each lender.
"""

import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lendscope.operators.profiling import category_counts
from lendscope.operators.ranking import top_k
from lendscope.workspace import materialize

# Target cells per block. A cell is the loan count of one (lender, market) pair, so even the
# largest lender has few. A packed cell takes 12 bytes.
BLOCK_CELLS = 1_000_000

# A block's tiles are split across this many tasks, each of which shuffles k rows per lender.
TASKS_PER_BLOCK = 4

# A tile is processed a few lenders at a time, in chunks of about this many cell pairs.
PAIRS_PER_STEP = 100_000

_MEASURES = {"shared_markets": "bigint", "shared_loans": "bigint", "overlap": "double"}


def closest_competitors(
    cleaned_loans: DataFrame, k: int, *, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return each lender's top ``k`` competitors by ``overlap``, breaking ties by ascending name.

    ``shared_loans`` sums the minimum of the two lenders' counts over the ``shared_markets``.
    ``overlap`` is the weighted Jaccard index: the sum of minimums divided by the sum of maximums.
    """
    # The length prefix keeps the key unambiguous even if the state contains the delimiter.
    market_key = F.concat_ws(":", F.length("state"), "state", "zip").alias("market")
    cells = materialize(
        category_counts(cleaned_loans, market_key, "lender", name="loans")
    )
    num_blocks = max(math.ceil(cells.count() / block_cells), TASKS_PER_BLOCK)
    cells = cells.withColumn(
        "block", F.pmod(F.xxhash64("lender"), num_blocks).cast("int")
    )
    blocks = materialize(
        _pack_blocks(cells.repartitionById(num_blocks, "block").groupBy("block"))
    )
    own_blocks, partner_blocks = (
        blocks.select(F.struct("*").alias(side)) for side in ("own", "partner")
    )
    # Spark buffers the right partition (one block) and streams the left side of the join.
    tiles = partner_blocks.coalesce(TASKS_PER_BLOCK).crossJoin(
        own_blocks.hint("shuffle_replicate_nl")
    )
    top_competitors = top_k(
        _top_k_per_tile(tiles, k), "overlap", "competitor", k, by=["lender"]
    )
    return top_competitors.select("lender", "rank", "competitor", *_MEASURES)


def _pack_blocks(blocks: GroupedData) -> DataFrame:
    """Pack each block into one row: sorted lender ``names``, their ``totals`` and cells by market.

    ``sizes`` holds the cell count for each of the ``markets``; ``lenders`` indexes into ``names``.
    """

    def pack_block(cells: pa.Table) -> pa.Table:
        names = pc.unique(cells["lender"]).sort()
        markets = pc.unique(cells["market"])
        lender_idx = pc.index_in(cells["lender"], names).to_numpy()
        market_idx = pc.index_in(cells["market"], markets).to_numpy()
        loan_counts = cells["loans"].to_numpy()
        sort_order = np.argsort(market_idx)
        arrays = {
            "names": names,
            "totals": np.bincount(lender_idx, loan_counts).astype(np.int64),
            "markets": markets,
            "sizes": np.bincount(market_idx),
            "lenders": lender_idx[sort_order],
            "loans": loan_counts[sort_order],
        }
        row = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in arrays.values()
        ]
        return pa.table(row, names=list(arrays))

    return blocks.applyInArrow(
        pack_block,
        "names array<string>, totals array<bigint>, markets array<string>, sizes array<bigint>, "
        "lenders array<int>, loans array<bigint>",
    )


def _top_k_per_tile(tiles: DataFrame, k: int) -> DataFrame:
    def unpack_block(block: pa.StructScalar) -> SimpleNamespace:
        string_arrays = {name: block[name].values for name in ("names", "markets")}
        numeric_arrays = {
            name: block[name].values.to_numpy()
            for name in block
            if name not in string_arrays
        }
        return SimpleNamespace(**string_arrays, **numeric_arrays)

    def compute_tile_top_k(
        own: SimpleNamespace, partner: SimpleNamespace
    ) -> Iterator[pa.RecordBatch]:
        self_match_idx = pc.index_in(own.names, partner.names).fill_null(-1).to_numpy()
        market_idx = pc.index_in(own.markets, partner.markets).fill_null(-1).to_numpy()
        market_idx = market_idx.repeat(own.sizes)
        end_offsets = partner.sizes.cumsum()
        stride = len(partner.names)
        matched_cells = np.flatnonzero(market_idx >= 0)
        if not len(matched_cells):
            return
        matched_cells = matched_cells[np.argsort(own.lenders[matched_cells])]
        pair_counts = np.bincount(
            own.lenders[matched_cells], partner.sizes[market_idx[matched_cells]]
        )
        chunk_ids = (pair_counts.cumsum() // PAIRS_PER_STEP)[own.lenders[matched_cells]]

        for own_cells in np.split(
            matched_cells, np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            sizes = partner.sizes[market_idx[own_cells]]
            partner_cells = np.repeat(
                end_offsets[market_idx[own_cells]] - sizes.cumsum(), sizes
            ) + np.arange(sizes.sum())
            base_keys = own.lenders[own_cells].astype(np.int64) * stride
            pair_idx, pair_keys = pd.factorize(
                base_keys.repeat(sizes) + partner.lenders[partner_cells]
            )
            lender_idx, competitor_idx = np.divmod(pair_keys, stride)
            min_counts = np.minimum(
                own.loans[own_cells].repeat(sizes), partner.loans[partner_cells]
            )
            shared_markets = np.bincount(pair_idx)
            shared_loans = np.bincount(pair_idx, min_counts).astype(np.int64)
            overlap = shared_loans / (
                own.totals[lender_idx] + partner.totals[competitor_idx] - shared_loans
            )
            order = np.lexsort((competitor_idx, -overlap, lender_idx))
            order = order[(competitor_idx != self_match_idx[lender_idx])[order]]
            top_idx = order[
                np.arange(len(order))
                - lender_idx[order].searchsorted(lender_idx[order])
                < k
            ]
            names = [
                own.names.take(lender_idx[top_idx]),
                partner.names.take(competitor_idx[top_idx]),
            ]
            measures = [
                shared_markets[top_idx],
                shared_loans[top_idx],
                overlap[top_idx],
            ]
            yield pa.record_batch(
                names + measures, names=["lender", "competitor", *_MEASURES]
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, partner in zip(batch["own"], batch["partner"], strict=True):
                yield from compute_tile_top_k(unpack_block(own), unpack_block(partner))

    measures_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _MEASURES.items()
    )
    return tiles.mapInArrow(
        process_batches, f"lender string, competitor string, {measures_ddl}"
    )
