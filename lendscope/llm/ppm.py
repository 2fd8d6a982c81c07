"""Byte-level prediction by partial matching (PPM), with escape method D and symbol exclusion.

An *n-gram* is a symbol and the ``order`` bytes before it, packed into one integer whose lowest byte
is the symbol. These integers implicitly form the context trie: its root is the empty context, and
the path to a node is the reversed context, so dropping an n-gram's highest byte gives its parent.
See Cleary and Witten (1984) and Howard (1993).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.llm.arrays import TextArray, flatten_to_bytes, add_boundary_markers
from lendscope.llm.shards import group_with_fresh_aliases

ALPHABET_SIZE = 256
MAX_ORDER = 6

# Fraction of a symbol's first occurrence in a context that is allocated to the escape count.
ESCAPE_SHARE = 0.5

# Sentinel bytes that never occur in UTF-8: one pads the initial context, the other ends the text.
START_SYMBOL = 0xFE
END_SYMBOL = 0xFF

_TWO_BYTE_MASK = 0xFFFF


def grams_of(texts: TextArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-grams of ``texts`` and the offsets that delimit each text.

    A text is modelled as its ASCII-lower-cased words joined by single spaces, then ``END_SYMBOL``.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    normalized = pc.binary_join(words, pa.scalar(" ", texts.type))
    data, offsets = flatten_to_bytes(
        add_boundary_markers(
            normalized, bytes([START_SYMBOL] * order), bytes([END_SYMBOL])
        )
    )
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    trailing_windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
    is_predicted = np.ones(len(data), bool)
    is_predicted[offsets[:-1, None] + np.arange(order)] = False
    ngrams = _last_bytes(trailing_windows, order + 1)[is_predicted]
    return ngrams, offsets - order * np.arange(len(offsets))


def add_ngram_log_probabilities(
    counts: DataFrame, order: int, n_partitions: int
) -> DataFrame:
    """Add a ``log_probability`` for each ``gram``, based on its training ``count``, which may be 0.

    The trie is split below its second level, and subtrees are hashed across ``n_partitions`` tasks.
    Each task also receives the counts for the top of the trie (at most 65,536) for backoff.
    """
    ngram = F.col("gram")
    n_partitions = min(n_partitions, ALPHABET_SIZE**2)
    subtree_key = F.shiftright(ngram, 8).bitwiseAND(_TWO_BYTE_MASK)
    bigram_counts = counts.groupBy(ngram.bitwiseAND(_TWO_BYTE_MASK).alias("pair")).agg(
        F.sum("count").alias("n")
    )
    packed_bigrams = bigram_counts.agg(F.collect_list(F.struct("pair", "n"))).scalar()
    replicated_bigrams = (
        counts.sparkSession.range(n_partitions)
        .toDF("part")
        .withColumn("top", packed_bigrams)
    )

    def estimate_log_probs(partition: pa.Table, shared_counts: pa.Table) -> pa.Table:
        ngrams = partition["gram"].to_numpy()
        local_counts = partition["count"].to_numpy()
        bigrams, totals = (
            field.to_numpy() for field in shared_counts["top"][0].values.flatten()
        )
        remote_counts = (
            totals
            - np.bincount(ngrams & _TWO_BYTE_MASK, local_counts, _TWO_BYTE_MASK + 1)[
                bigrams
            ]
        )
        # No real context contains END_SYMBOL, so these placeholders for other subtrees only affect the top levels.
        placeholders = END_SYMBOL << 16 | bigrams
        log_probs = compute_log_probabilities(
            np.append(ngrams, placeholders),
            np.append(local_counts, remote_counts),
            order,
        )
        return partition.drop_columns("part").append_column(
            "log_probability", [log_probs[: len(ngrams)]]
        )

    by_partition = group_with_fresh_aliases(
        counts.withColumn("part", F.pmod(F.xxhash64(subtree_key), F.lit(n_partitions))),
        "part",
    )
    schema = StructType([*counts.schema]).add("log_probability", "double")
    return by_partition.cogroup(replicated_bigrams.groupBy("part")).applyInArrow(
        estimate_log_probs, schema
    )


def compute_log_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> np.ndarray:
    """Compute the log10 probability of each n-gram's symbol given its context, from all n-gram counts.

    Coding starts at the longest context. If the symbol is unseen there, an escape is coded, weighted
    by half the number of distinct symbols, and the model backs off to the next shorter context with
    those symbols excluded. After escaping from the root, all remaining symbols are equally likely.
    """
    ngrams = ngrams.astype(np.uint64)
    log_probs = np.zeros(len(ngrams))
    node_ids = np.arange(len(ngrams))
    is_pending = np.ones(len(ngrams), bool)
    child_level = None
    for length in range(order, -1, -1):
        level = _TrieLevel(ngrams, counts, length)
        parent_ids = level.node_of[node_ids]
        context_ids = level.context_of[parent_ids]
        count = level.counts[parent_ids]
        total = level.totals[context_ids]
        n_distinct = level.kinds[context_ids]
        if child_level:
            excluded_counts = np.bincount(
                child_level.context_of, level.counts[level.node_of] * (counts > 0)
            )
            total = total - excluded_counts[child_level.context_of[node_ids]]
            n_distinct = (
                n_distinct - child_level.kinds[child_level.context_of[node_ids]]
            )
        is_coded = is_pending & (n_distinct > 0)
        weight = np.where(count > 0, count - ESCAPE_SHARE, n_distinct * ESCAPE_SHARE)
        log_probs[is_coded] += np.log10(weight[is_coded] / total[is_coded])
        is_pending &= count == 0
        ngrams = level.grams
        counts = level.counts
        node_ids = parent_ids
        child_level = level
    log_probs[is_pending] -= np.log10(
        ALPHABET_SIZE - child_level.kinds[child_level.context_of[node_ids[is_pending]]]
    )
    return log_probs


class _TrieLevel:
    """One level of the context trie, aggregated from the n-grams of the next deeper level."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, length: int) -> None:
        self.grams, self.node_of = np.unique(
            _last_bytes(ngrams, length + 1), return_inverse=True
        )
        self.counts = np.bincount(self.node_of, counts)
        self.context_of = np.unique(self.grams >> np.uint64(8), return_inverse=True)[1]
        self.totals = np.bincount(self.context_of, self.counts)
        self.kinds = np.bincount(self.context_of, self.counts > 0)


def _last_bytes(values: np.ndarray, n_bytes: int) -> np.ndarray:
    return values & np.uint64(2 ** (8 * n_bytes) - 1)
