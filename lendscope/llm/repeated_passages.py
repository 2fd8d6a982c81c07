"""Remove passages repeated anywhere in a corpus, using sharded Aho-Corasick automata.

A single automaton for all repeated passages would not fit in memory, and running every document
through each of many automata would take quadratic time. Instead, each shard builds its own
automaton from only those of its passages that also occur elsewhere:

1. Each window of words has an *anchor* (a minimizer): the minimum fingerprint of its shorter
   n-grams. Equal windows have equal anchors and adjacent windows usually share one, so comparing
   anchors across shards prunes most windows at a twelfth of the cost.
2. The remaining windows are compared by fingerprint. A window's occurrences are linked in a ring.
3. Each occurrence is sent to the shard of the next, with adjacent windows merged into passages.
   However frequent a passage is, each shard sends it once and receives it once.
4. Each shard builds an automaton from the passages it received and scans all its documents.

Only matches from step 4 are removed, and that step compares the actual words, not their hashes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendscope.llm.arrays import (
    SpanHasher,
    WordSpans,
    to_binary_array,
    lengths_to_offsets,
    is_in,
    find_run_offsets,
    sums,
)
from lendscope.llm.columns import select_id_and_text, get_columns_except
from lendscope.llm.shards import (
    SHARD_BYTES,
    ShardedCorpus,
    pack_messages,
    get_source_shards,
    route_to_buckets,
    unpack_messages,
)

# Longer runs are split into overlapping passages to limit the matches that can end at one word.
PASSAGE_WINDOWS = 256
# A shard that receives more words than this builds several automata sequentially.
AUTOMATON_WORDS = 250_000
MATCHES_AT_ONCE = 250_000
# The automaton scans a node's edges linearly, so words are encoded in a small alphabet.
LETTERS_PER_WORD = 3

# An address packs a shard id above this many low bits, which hold a word's position in the shard.
_POSITION_BITS = 32
_MULTIPLE_ORIGINS = -1

_POSTING_SCHEMA = "bucket long, keys binary, positions binary, shard long"
_LINK_SCHEMA = "shard long, positions binary, targets binary"
_PASSAGE_SCHEMA = "shard long, passage binary, origin long"
_ADDED_COLUMNS = ("n_words", "n_removed", "removed")
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every word covered by a repeated sequence of ``window`` words.

    All occurrences are removed, including repeats within a document, and matching uses the original
    input. The remaining text keeps its whitespace. Returns each input row with its other columns,
    plus ``n_words``, ``n_removed`` and ``removed``, the half-open ranges of the removed words.

    A text that is null, empty or shorter than the window is returned unchanged. Duplicate rows
    match each other, so their words are removed. Ids may be null or duplicated. Texts are never
    truncated, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    passthrough_cols = get_columns_except(docs, ["text", *_ADDED_COLUMNS])
    input_df = select_id_and_text(
        docs, F.struct(*passthrough_cols.values()).alias("carried")
    )
    shards = ShardedCorpus(input_df, shard_bytes)

    anchor_links = _link_shared_keys(
        shards.map(
            partial(_emit_anchor_postings, window, shards.buckets), _POSTING_SCHEMA
        )
    )
    window_postings = shards.map_with(
        anchor_links,
        partial(_emit_window_postings, window, shards.buckets),
        _POSTING_SCHEMA,
    )
    passages = shards.map_with(
        _link_shared_keys(window_postings),
        partial(_emit_candidate_passages, window),
        _PASSAGE_SCHEMA,
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(input_df.schema["carried"])
    cleaned = shards.map_with(
        passages, partial(_remove_shard_passages, to_arrow_schema(schema)), schema
    )
    columns = [
        F.col("carried")[name].alias(name) if name in passthrough_cols else "text"
        for name in get_columns_except(docs, _ADDED_COLUMNS)
    ]
    return cleaned.select(*columns, *_ADDED_COLUMNS)


class _ShardWindows:
    """The sliding windows of a shard, each identified by the position of its first word."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        self.words = WordSpans(docs["text"])
        self.positions = self.words.window_starts(width)
        self._width = width
        self._hasher = SpanHasher(self.words)

    def fingerprints(self, positions: np.ndarray) -> np.ndarray:
        return self._hasher(positions, self._width)

    def anchors(self) -> np.ndarray:
        """Return each window's minimum n-gram fingerprint by position, with n = ceil(width / 3)."""
        ngram_size = math.ceil(self._width / 3)
        min_hashes = self._hasher(
            np.arange(len(self.words.starts) - ngram_size + 1), ngram_size
        )
        covered = 1
        ngrams_per_window = self._width - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return min_hashes


def _emit_anchor_postings(
    width: int, buckets: int, shard: int, docs: pa.Table
) -> pa.Table:
    windows = _ShardWindows(docs, width)
    anchors = windows.anchors()[windows.positions]
    run_starts = find_run_offsets(anchors)[:-1]
    return _emit_postings(
        shard, buckets, anchors[run_starts], windows.positions[run_starts]
    )


def _emit_window_postings(
    width: int, buckets: int, shard: int, docs: pa.Table, links: pa.Table
) -> pa.Table:
    windows = _ShardWindows(docs, width)
    anchors = windows.anchors()
    shared_anchors = anchors[unpack_messages(links["positions"], np.uint32)]
    positions = windows.positions[is_in(anchors[windows.positions], shared_anchors)]
    return _emit_postings(shard, buckets, windows.fingerprints(positions), positions)


def _emit_postings(
    shard: int, buckets: int, keys: np.ndarray, positions: np.ndarray
) -> pa.Table:
    keys, first_idx = np.unique(keys, return_index=True)
    return route_to_buckets(
        shard, buckets, keys, positions=positions[first_idx].astype(np.uint32)
    )


def _link_shared_keys(postings: DataFrame) -> DataFrame:
    """Link each posting of a key found in multiple shards to its address in the next such shard."""

    def link_bucket(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("shard")
        shards = get_source_shards(messages)
        positions = unpack_messages(messages["positions"], np.uint32)
        source_idx, next_idx = _pair_duplicates_cyclically(
            unpack_messages(messages["keys"], np.uint64)
        )
        targets = shards[next_idx] << _POSITION_BITS | positions[next_idx]
        return pack_messages(
            "shard",
            shards[source_idx],
            positions=positions[source_idx],
            targets=targets,
        )

    return postings.groupBy("bucket").applyInArrow(link_bucket, _LINK_SCHEMA)


def _pair_duplicates_cyclically(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each index of a duplicate key with the key's next index, wrapping from last to first."""
    sorted_keys = np.sort(keys)
    duplicate_idx = np.flatnonzero(
        is_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    source_idx = duplicate_idx[np.argsort(keys[duplicate_idx], kind="stable")]
    offsets = find_run_offsets(keys[source_idx])
    next_idx = np.roll(source_idx, -1)
    next_idx[offsets[1:] - 1] = source_idx[offsets[:-1]]
    return source_idx, next_idx


def _emit_candidate_passages(
    width: int, shard: int, docs: pa.Table, links: pa.Table
) -> pa.Table:
    """Send each candidate passage to the shard of its next occurrence, which may be this shard.

    A passage's source position is recorded as its ``origin`` so that self-matches can be excluded.
    """
    windows = _ShardWindows(docs, width)
    words = windows.words
    positions = windows.positions
    source_idx, next_idx = _pair_duplicates_cyclically(windows.fingerprints(positions))
    runs = chain(
        _iter_contiguous_runs(
            positions[source_idx], shard << _POSITION_BITS | positions[next_idx]
        ),
        _iter_contiguous_runs(
            unpack_messages(links["positions"], np.uint32),
            unpack_messages(links["targets"], np.int64),
        ),
    )
    origins: dict[tuple[int, bytes], int] = {}
    for first, last, target_shard in runs:
        key = (
            target_shard,
            words.data[words.starts[first] : words.ends[last + width - 1]].tobytes(),
        )
        origins[key] = (
            first if target_shard == shard and key not in origins else _MULTIPLE_ORIGINS
        )
    return pa.table(
        {
            "shard": pa.array(
                [target_shard for target_shard, _ in origins], pa.int64()
            ),
            "passage": pa.array([passage for _, passage in origins], pa.binary()),
            "origin": pa.array(origins.values(), pa.int64()),
        }
    )


def _iter_contiguous_runs(
    sources: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (first window, last window, target shard) for runs contiguous in source and target."""
    order = np.argsort(sources)
    sources = sources[order].astype(np.int64)
    targets = targets[order]
    indices = np.arange(len(order))
    offsets = np.union1d(
        find_run_offsets(sources - indices), find_run_offsets(targets - indices)
    )
    for start, end in pairwise(offsets.tolist()):
        first = int(sources[start])
        last = int(sources[end - 1])
        target_shard = int(targets[start]) >> _POSITION_BITS
        for chunk_start in range(first, last + 1, PASSAGE_WINDOWS):
            yield chunk_start, min(
                chunk_start + PASSAGE_WINDOWS - 1, last
            ), target_shard


def _remove_shard_passages(
    schema: pa.Schema, shard: int, docs: pa.Table, passages: pa.Table
) -> pa.Table:
    words = WordSpans(docs["text"])
    removed = _mark_covered_words(words, passages)
    result = {
        "text": pc.if_else(
            docs["text"].is_valid(), _remove_words(words, removed), None
        ),
        "n_words": words.counts,
        "n_removed": sums(removed, words.first),
        "removed": _get_removed_spans(words, removed),
        "carried": docs["carried"],
    }
    return pa.table(result).cast(schema)


def _mark_covered_words(words: WordSpans, passages: pa.Table) -> np.ndarray:
    """Return a boolean mask of the shard's words that are covered by a passage match."""
    doc_idx = words.owners()
    match_ends = np.zeros(len(doc_idx), np.int64)
    for first, last in _matches(words, passages):
        in_same_doc = doc_idx[first] == doc_idx[last]
        np.maximum.at(match_ends, first[in_same_doc], last[in_same_doc] + 1)
    return np.maximum.accumulate(match_ends) > np.arange(len(match_ends))


def _matches(
    words: WordSpans, passages: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the first and last word positions of each match, excluding self-matches."""
    patterns = WordSpans(passages["passage"])
    origins = passages["origin"].to_numpy().copy()
    encoded = _encode_words(pa.concat_arrays([patterns.strings(), words.strings()]))
    offsets = (LETTERS_PER_WORD * patterns.first).tolist()
    encoded_docs = encoded[offsets[-1] :]
    for start, end in pairwise(
        find_run_offsets(patterns.first[:-1] // AUTOMATON_WORDS)
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in range(start, end):
            is_new = automaton.add_word(encoded[offsets[i] : offsets[i + 1]], i)
            if not is_new:
                origins[i] = _MULTIPLE_ORIGINS
        automaton.make_automaton()
        matches = chain.from_iterable(automaton.iter(encoded_docs))
        while len(batch := np.fromiter(islice(matches, 2 * MATCHES_AT_ONCE), np.int64)):
            last = batch[0::2] // LETTERS_PER_WORD
            pattern_idx = batch[1::2]
            first = last - patterns.counts[pattern_idx] + 1
            is_repeat = first != origins[pattern_idx]
            yield first[is_repeat], last[is_repeat]


def _encode_words(words: pa.Array) -> str:
    """Encode each distinct word as a fixed-length code, using a disjoint alphabet per position."""
    dict_encoded = words.dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy()
    base = int(len(dict_encoded.dictionary) ** (1 / LETTERS_PER_WORD)) + 1
    code_points = np.empty((len(word_ids), LETTERS_PER_WORD), "<u4")
    for pos in range(LETTERS_PER_WORD):
        word_ids, digits = np.divmod(word_ids, base)
        code_points[:, pos] = 1 + pos * base + digits
    return code_points.tobytes().decode("utf-32-le")


def _remove_words(words: WordSpans, removed: np.ndarray) -> pa.Array:
    """Return the texts without the removed words and their trailing whitespace."""
    text_ends = words.bounds[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[1:]
    span_ends = np.minimum(next_starts, text_ends[words.owners()])
    deltas = np.zeros(len(words.data), np.int8)
    deltas[words.starts[removed]] += 1
    deltas[span_ends[removed]] -= 1
    keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
    keep_mask[text_ends] = False
    lengths = (
        text_ends
        - words.bounds[:-1]
        - sums((span_ends - words.starts) * removed, words.first)
    )
    return to_binary_array(words.data[keep_mask], lengths_to_offsets(lengths)).view(
        pa.string()
    )


def _get_removed_spans(words: WordSpans, removed: np.ndarray) -> pa.Array:
    doc_idx = words.owners()
    offsets = find_run_offsets(2 * doc_idx + removed)
    is_removed_run = removed[offsets[:-1]]
    starts = offsets[:-1][is_removed_run]
    ends = offsets[1:][is_removed_run]
    doc_starts = words.first[doc_idx[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.first).astype(np.int32), spans
    )
