"""Find the highest-weight match within edit distance 2 for strings too long to index by pattern.

Two edits leave at least one of a string's three segments intact (Li, Deng, Wang and Feng, 2011).
Each string is therefore indexed by its length and each segment, and probes every blocking key that
a match could have. Only ids and hashes are shuffled to find the blocks shared by distinct strings.
Large blocks are split into tiles, where a bigram count filter prunes most candidates before the
full edit distance check.
"""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct

TEXTS_PER_TILE = 2_000
BIGRAM_BUCKETS = 256

# Possible positions of a match's intact segment: (segment index, shift, length difference).
_SEGMENT_PROBES = [
    *((0, 0, length_diff) for length_diff in range(-2, 3)),
    *((1, before, before + after) for before in (-1, 0, 1) for after in (-1, 0, 1)),
    *((2, length_diff, length_diff) for length_diff in range(-2, 3)),
]


def search_by_segments(
    texts: DataFrame, by: Sequence[str], tile_texts: int = TEXTS_PER_TILE
) -> DataFrame:
    """Return candidate (``entry``, ``best``) pairs within edit distance 2.

    Entries are (``lightness``, ``text``) structs, and lower values rank higher. The candidates
    include each entry's best match, but an entry that is its own best match may be omitted.
    """
    texts = texts.select(*by, "entry.*").withColumn("id", F.xxhash64("text", *by))
    probe_specs = F.explode(F.lit([list(spec) for spec in _SEGMENT_PROBES]))
    segment, shift, length_diff = (F.col("place")[i] for i in range(3))
    probes = texts.withColumn("place", probe_specs).select(
        "id",
        _build_blocking_key(segment, shift, F.length("text") - length_diff, by).alias(
            "block"
        ),
        ((shift == 0) & (length_diff == 0)).alias("is_filed"),
    )
    blocks = (
        probes.groupBy("block")
        .agg(
            F.ceil(F.count("*") / tile_texts).alias("rows"),
            F.ceil(F.count_if("is_filed") / tile_texts).alias("columns"),
            (F.min("id") != F.max("id")).alias("is_shared"),
        )
        .where("is_shared AND columns > 0")
    )
    tile_row, tile_col = (F.pmod("id", dim) for dim in ("rows", "columns"))
    rows, cols = (F.sequence(F.lit(0), F.col(dim) - 1) for dim in ("rows", "columns"))
    as_probe = F.transform(
        cols, lambda n: named_struct(row=tile_row, column=n, seeks=F.lit(True))
    )
    as_index = F.transform(
        rows, lambda n: named_struct(row=n, column=tile_col, seeks=F.lit(False))
    )
    tile_assignments = F.when(
        F.col("is_filed"), F.concat(as_probe, as_index)
    ).otherwise(as_probe)
    tiles = (
        probes.join(blocks, "block")
        .join(texts, "id")
        .select(*by, "block", "lightness", "text", F.inline(tile_assignments))
    )
    return _search_tiles(tiles, by).select(
        *by,
        F.struct("lightness", "text").alias("entry"),
        named_struct(lightness="best_lightness", text="best_text").alias("best"),
    )


def _build_blocking_key(
    segment: Column, shift: Column, length: Column, by: Sequence[str]
) -> Column:
    start, end = (
        F.floor(length * bound / 3).cast("int") for bound in (segment, segment + 1)
    )
    return F.xxhash64(
        F.col("text").substr(start + shift + 1, end - start), segment, length, *by
    )


def _search_tiles(tiles: DataFrame, by: Sequence[str]) -> DataFrame:
    entry_cols = [*by, "lightness", "text"]

    def is_within_distance(left: str, right: str, max_edits: int) -> bool:
        if left == right or not max_edits:
            return left == right
        positions = range(min(len(left), len(right)))
        i = bisect_left(
            positions, True, key=lambda end: left[: end + 1] != right[: end + 1]
        )
        ops = ((1, 1), (1, 0), (0, 1))
        return any(
            is_within_distance(left[i + a :], right[i + b :], max_edits - 1)
            for a, b in ops
        )

    def count_bigrams(text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        buckets = (code_points[:-1] * 31 + code_points[1:]) % BIGRAM_BUCKETS
        return np.bincount(buckets, minlength=BIGRAM_BUCKETS).astype(np.int32)

    def find_best_matches(tile: pd.DataFrame) -> pd.DataFrame:
        indexed = sorted(
            tile.loc[~tile["seeks"], ["lightness", "text"]].itertuples(False, None)
        )
        counts = np.array([count_bigrams(text) for _, text in indexed]).reshape(
            -1, BIGRAM_BUCKETS
        )
        matches = []
        for *group, sort_key, text in tile.loc[tile["seeks"], entry_cols].itertuples(
            False, None
        ):
            candidates = counts[: bisect_left(indexed, (sort_key, text))]
            # Each edit removes at most two bigrams and adds at most two.
            for idx in np.flatnonzero(
                np.abs(candidates - count_bigrams(text)).sum(axis=1) <= 8
            ):
                if is_within_distance(text, indexed[idx][1], 2):
                    matches.append((*group, sort_key, text, *indexed[idx]))
                    break
        return pd.DataFrame(
            matches, columns=[*entry_cols, "best_lightness", "best_text"]
        )

    best_cols = (F.col(name).alias(f"best_{name}") for name in ("lightness", "text"))
    schema = tiles.select(*entry_cols, *best_cols).schema
    return tiles.groupBy(*by, "block", "row", "column").applyInPandas(
        find_best_matches, schema
    )
