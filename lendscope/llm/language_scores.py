"""Score documents with a PPM model of the corpus and a unigram baseline.

Both models stay distributed. Each shard sends its distinct tokens and n-grams to their buckets once,
with their counts in the shard's training documents. The buckets sum the counts and respond with
values for only the keys that each shard requested.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.llm import ppm
from lendscope.llm.arrays import (
    TextArray,
    WordSpans,
    add_boundary_markers,
    find_run_offsets,
    split_batches,
    sorted_distinct,
    sums,
)
from lendscope.llm.columns import select_id_and_text
from lendscope.llm.shards import (
    ShardedCorpus,
    assign_buckets,
    pack_messages,
    group_with_fresh_aliases,
    get_source_shards,
    route_to_buckets,
    unpack_messages,
)

DEFAULT_ORDER = 5
# Most n-grams repeat, so larger shards emit fewer distinct n-grams per byte of text.
SHARD_BYTES = 8 * 2**20
# Additive smoothing for the baseline, applied to every token and to the single unknown-token class.
PSEUDO_COUNT = 0.5
# N-grams take eight bytes per byte of text, so each shard is processed in small batches.
PART_BYTES = 2**20

KeyExtractor = Callable[[TextArray], tuple[np.ndarray, np.ndarray]]

_KEY_COUNTS_SCHEMA = "bucket long, keys binary, counts binary, shard long"
_RESPONSE_SCHEMA = "shard long, values binary, bucket long"
_DOC_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = DEFAULT_ORDER,
    *,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, and score every document.

    Tokens are the ASCII-lower-cased words plus one end token, and are identified by 64-bit hashes.
    Returns one row per input row, with ``doc_id``, ``held_out`` and:

    - ``score``: the text's log10 probability under PPM with contexts of up to ``order`` bytes, and
      ``code_bits``, the equivalent code length;
    - ``n_tokens``, ``n_known`` (those seen in training) and ``train_tokens``;
    - ``base_score``: the log10 probability under a smoothed unigram model, for comparison.

    A null text is treated as empty and has only the end token. Duplicate rows are each used for
    training and scored. A null ``held_out`` is treated as false, and ids may be null. With no
    training data, every byte has probability 1/256. Texts are never truncated, and empty input
    produces empty output.
    """
    if not 2 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"The order must be between 2 and {ppm.MAX_ORDER}.")
    flagged_docs = select_id_and_text(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    shards = ShardedCorpus(flagged_docs, shard_bytes)
    grams_of = partial(ppm.grams_of, order=order)
    token_counts = shards.map(
        partial(_count_shard_keys, _hash_tokens, shards.buckets), _KEY_COUNTS_SCHEMA
    )
    ngram_counts = shards.map(
        partial(_count_shard_keys, grams_of, shards.buckets), _KEY_COUNTS_SCHEMA
    )

    responses = (
        _aggregate_token_counts(token_counts)
        .withColumn("of_grams", F.lit(False))
        .unionByName(
            _compute_ngram_log_probs(ngram_counts, order, shards.buckets).withColumn(
                "of_grams", F.lit(True)
            )
        )
    )
    scored = shards.map_with(
        responses,
        partial(_sum_document_scores, grams_of, shards.buckets),
        _DOC_SCORES_SCHEMA,
    )
    smoothed_total = F.col("training.tokens") + PSEUDO_COUNT * (
        F.col("training.kinds") + 1
    )
    return scored.withColumn(
        "training", _compute_vocabulary_size(token_counts).scalar()
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.col("training.tokens").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(smoothed_total)).alias(
            "base_score"
        ),
        "score",
        (-F.col("score") * F.log2(F.lit(10))).alias("code_bits"),
    )


def _hash_tokens(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    tokens = WordSpans(
        add_boundary_markers(pc.ascii_lower(texts), b"", b" " + bytes([ppm.END_SYMBOL]))
    )
    return tokens.hashes(), tokens.first


def _count_shard_keys(
    keys_of: KeyExtractor, buckets: int, shard: int, docs: pa.Table
) -> pa.Table:
    """Route the shard's sorted distinct keys to buckets, with their counts in the training documents."""
    batch_keys, batch_counts = [], []
    for is_held_out in (False, True):
        rows = docs.filter(pc.equal(docs["held_out"], is_held_out))
        for batch in split_batches(rows.to_batches(), PART_BYTES):
            keys = np.sort(keys_of(batch["text"])[0])
            offsets = find_run_offsets(keys)
            batch_keys.append(keys[offsets[:-1]])
            batch_counts.append(np.diff(offsets) * (not is_held_out))
    keys, key_indices = np.unique(np.concatenate(batch_keys), return_inverse=True)
    totals = np.bincount(key_indices, np.concatenate(batch_counts))
    return route_to_buckets(shard, buckets, keys, counts=totals.astype(np.uint32))


def _merge_key_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct keys, their counts across all shards, and each entry's key index."""
    key_indices, keys = pd.factorize(unpack_messages(requests["keys"], np.uint64))
    return (
        keys,
        np.bincount(key_indices, unpack_messages(requests["counts"], np.uint32)),
        key_indices,
    )


def _build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Return a value for each requested key. Keys are omitted because shards can recompute their order."""
    responses = pack_messages("shard", get_source_shards(requests), values=values)
    return responses.append_column("bucket", requests["bucket"])


def _aggregate_token_counts(token_counts: DataFrame) -> DataFrame:
    def lookup_counts(requests: pa.Table) -> pa.Table:
        _, counts, key_indices = _merge_key_counts(requests)
        return _build_responses(requests, counts[key_indices])

    return group_with_fresh_aliases(token_counts, "bucket").applyInArrow(
        lookup_counts, _RESPONSE_SCHEMA
    )


def _compute_vocabulary_size(token_counts: DataFrame) -> DataFrame:
    def count_bucket_tokens(requests: pa.Table) -> pa.Table:
        _, counts, _ = _merge_key_counts(requests)
        return pa.table(
            {"tokens": [int(counts.sum())], "kinds": [np.count_nonzero(counts)]}
        )

    sizes = group_with_fresh_aliases(token_counts, "bucket").applyInArrow(
        count_bucket_tokens, "tokens long, kinds long"
    )
    return sizes.agg(named_struct(tokens=F.sum("tokens"), kinds=F.sum("kinds")))


def _compute_ngram_log_probs(
    ngram_counts: DataFrame, order: int, buckets: int
) -> DataFrame:
    def sum_counts(requests: pa.Table) -> pa.Table:
        keys, counts = (
            values.astype(np.int64) for values in _merge_key_counts(requests)[:2]
        )
        bucket = pa.repeat(requests["bucket"][0], len(keys))
        return pa.table({"bucket": bucket, "gram": keys, "count": counts})

    def lookup_log_probs(requests: pa.Table, model: pa.Table) -> pa.Table:
        row_indices = pd.Index(model["gram"].to_numpy()).get_indexer(
            unpack_messages(requests["keys"], np.int64)
        )
        return _build_responses(
            requests, model["log_probability"].to_numpy()[row_indices]
        )

    counts = group_with_fresh_aliases(ngram_counts, "bucket").applyInArrow(
        sum_counts, "bucket long, gram long, count long"
    )
    model = ppm.add_ngram_log_probabilities(counts, order, buckets).groupBy("bucket")
    return (
        group_with_fresh_aliases(ngram_counts, "bucket")
        .cogroup(model)
        .applyInArrow(lookup_log_probs, _RESPONSE_SCHEMA)
    )


def _sum_document_scores(
    grams_of: KeyExtractor, buckets: int, shard: int, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    is_ngram = answers["of_grams"]
    token_counts = list(
        _iter_occurrence_values(
            _hash_tokens, buckets, docs, answers.filter(pc.invert(is_ngram))
        )
    )
    ngram_log_probs = _iter_occurrence_values(
        grams_of, buckets, docs, answers.filter(is_ngram)
    )
    batch_metrics = {
        "n_tokens": [np.diff(offsets) for _, offsets in token_counts],
        "n_known": [sums(counts > 0, offsets) for counts, offsets in token_counts],
        "log_counts": [
            sums(np.log10(counts + PSEUDO_COUNT), offsets)
            for counts, offsets in token_counts
        ],
        "score": [sums(log_probs, offsets) for log_probs, offsets in ngram_log_probs],
    }
    metrics = {name: np.concatenate(values) for name, values in batch_metrics.items()}
    return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], **metrics})


def _iter_occurrence_values(
    keys_of: KeyExtractor, buckets: int, docs: pa.Table, answers: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch, yield the response value of every key occurrence and the document offsets."""
    batches = [
        keys_of(batch["text"]) for batch in split_batches(docs.to_batches(), PART_BYTES)
    ]
    distinct_keys = sorted_distinct(
        np.concatenate([sorted_distinct(keys) for keys, _ in batches])
    )
    key_index = pd.Index(
        distinct_keys[np.argsort(assign_buckets(distinct_keys, buckets), kind="stable")]
    )
    values = unpack_messages(answers.sort_by("bucket")["values"], np.float64)
    for keys, offsets in batches:
        yield values[key_index.get_indexer(keys)], offsets
