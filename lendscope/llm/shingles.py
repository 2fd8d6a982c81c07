"""Shingle sets, bottom-k sketches and in-memory Jaccard similarity matching."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from lendscope.llm.arrays import (
    SpanHasher,
    TextArray,
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    sums,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by the Jaccard similarity of their ``width``-word shingles.

    Two texts match if their similarity is at least ``percent`` percent. A sketch holds a set's
    ``sketch_size`` smallest hashes, and ``miss_rate`` bounds the probability that the sketch filter
    rejects a true match.
    """

    percent: int = 80
    width: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "The percentage must be from 1 to 100, and the width at least 1."
            )
        if self.least_overlap < 1:
            raise ValueError(
                "Sketches of this size are too small for so low a similarity."
            )

    @property
    def least_overlap(self) -> int:
        """The minimum number of shared hashes required in the union sketch, given ``miss_rate``."""
        k, p = self.sketch_size, self.percent / 100
        binomial_pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def compute_shingle_sets(texts: TextArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words is a single shingle, and a text with no words has none.
    """
    words = WordSpans(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = SpanHasher(words)(
        concat_ranges(words.first[:-1], n_shingles), np.repeat(widths, n_shingles)
    )
    hashes_per_text = np.split(hashes.view(np.int64), np.cumsum(n_shingles))[:-1]
    return [sorted_distinct(text_hashes) for text_hashes in hashes_per_text]


class ShingleSetComparator:
    """Vectorised one-to-many comparison of shingle sets. Sets must be non-empty and fit in memory."""

    def __init__(self, sets: list[np.ndarray], similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._least_overlap = similarity.least_overlap
        self._sizes = np.array([len(hashes) for hashes in sets])
        self._bounds = lengths_to_offsets(self._sizes)
        self._codes, unique_hashes = pd.factorize(np.concatenate(sets))
        self._marks = np.zeros(len(unique_hashes) + 1, np.int32)
        self._places = np.arange(1, similarity.sketch_size + 1, dtype=np.int32)
        is_filled = self._places <= self._sizes[:, None]
        self._sketches = np.full(is_filled.shape, len(unique_hashes))
        self._sketches[is_filled] = self._codes[
            concat_ranges(self._bounds[:-1], is_filled.sum(axis=1))
        ]

    def linked(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates passing the size filter, sketch filter and exact Jaccard check."""
        query_size = self._sizes[query_idx]
        sizes = self._sizes[candidates]
        candidates = candidates[
            self._reaches(np.minimum(query_size, sizes), np.maximum(query_size, sizes))
        ]
        if not len(candidates):
            return candidates
        query_codes = self._codes[self._bounds[query_idx] : self._bounds[query_idx + 1]]
        self._marks[query_codes] = np.arange(1, query_size + 1)
        candidates = candidates[self._estimate_allows(query_size, candidates)]
        sizes = self._sizes[candidates]
        is_shared = (
            self._marks[self._codes[concat_ranges(self._bounds[candidates], sizes)]] > 0
        )
        n_shared = sums(is_shared, lengths_to_offsets(sizes))
        self._marks[query_codes] = 0
        return candidates[self._reaches(n_shared, query_size + sizes - n_shared)]

    def _estimate_allows(self, query_size: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that pass the sketch filter.

        Similarity is estimated as the fraction of the union sketch present in both sketches.
        """
        k = self._similarity.sketch_size
        query_ranks = self._marks[self._sketches[candidates]]
        in_both = (query_ranks > 0) & (query_ranks <= k)
        cum_shared = np.cumsum(in_both, axis=1, dtype=np.int32)
        in_union_sketch = self._places + query_ranks - cum_shared <= k
        union_sizes = np.minimum(
            min(query_size, k)
            + np.minimum(self._sizes[candidates], k)
            - cum_shared[:, -1],
            k,
        )
        return (in_both & in_union_sketch).sum(
            axis=1
        ) * k >= self._least_overlap * union_sizes

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return 100 * numerator >= self._similarity.percent * denominator
