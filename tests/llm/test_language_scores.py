"""Tests for PPM and unigram scores against pure Python trie and counter implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendscope.llm import ppm, queries
from lendscope.llm.language_scores import score_documents
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower,
    random_text,
    read_stored_rows,
    words,
)
from tests.support import assert_same_rows


def events(text, order):
    data = (
        bytes([ppm.START_SYMBOL] * order)
        + " ".join(words(lower(text))).encode()
        + bytes([ppm.END_SYMBOL])
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_scores(rows, order):
    train_texts = [text for _, text, held_out in rows if not held_out]
    trie = defaultdict(Counter)
    for (context, symbol), n in Counter(
        e for t in train_texts for e in events(t, order)
    ).items():
        for backoff in range(order + 1):
            trie[context[backoff:]][symbol] += n

    @cache
    def log_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            symbol_counts = {
                s: n for s, n in trie[context[backoff:]].items() if s not in excluded
            }
            if symbol in symbol_counts:
                return math.log10(
                    escape_prob
                    * (symbol_counts[symbol] - 0.5)
                    / sum(symbol_counts.values())
                )
            if symbol_counts:
                escape_prob *= len(symbol_counts) / 2 / sum(symbol_counts.values())
                excluded |= set(symbol_counts)
        return math.log10(escape_prob / (256 - len(excluded)))

    unigram_counts = Counter(
        token for text in train_texts for token in [*words(lower(text)), None]
    )
    total = unigram_counts.total()
    for doc_id, text, held_out in rows:
        frequencies = [unigram_counts[token] for token in [*words(lower(text)), None]]
        unigram_score = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(unigram_counts) + 1)))
            for n in frequencies
        )
        ppm_score = sum(log_probability(*event) for event in events(text, order))
        n_known = np.count_nonzero(frequencies).item()
        yield doc_id, bool(held_out), len(
            frequencies
        ), n_known, total, unigram_score, ppm_score, -ppm_score / math.log10(2)


def test_sample_scores_match_reference(spark, tiny_dir):
    docs = read_stored_rows(tiny_dir, "documents", "doc_id", "text")
    rows = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 5 == 1)
        for doc_id, text in docs
    ]
    assert_same_rows(queries.ppm_scores(spark, tiny_dir), reference_scores(rows, 5))


@pytest.mark.parametrize("order", [2, 6])
def test_handles_edge_case_rows_across_many_shards(frame, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, n % 7) for n in range(40)),
        "Abra cadabra " * 10_000,
        "Ωμ",
    ]
    rows = [(n, text, n % 3 == 2) for n, text in enumerate(texts)] + [
        (None, "one", None)
    ] * 2
    docs = frame(rows, f"{DOCS_SCHEMA}, shard boolean").withColumn(
        "score", F.lit("clash")
    )
    scores = score_documents(docs, F.col("shard"), order, shard_bytes=10_000)
    assert_same_rows(scores, reference_scores(rows, order))


def test_training_counts_every_duplicate_row(frame):
    rows = [(None, random_text(9, "crowd"), False)] * 300 + [
        (n, random_text(9, n), n < 9) for n in range(30)
    ]
    docs = frame(rows, f"{DOCS_SCHEMA}, held_out boolean")
    scores = score_documents(docs, F.col("held_out"), shard_bytes=5_000)
    assert_same_rows(scores, reference_scores(rows, 5))


@pytest.mark.parametrize("rows", [[], [(1, "ab c", True)]])
def test_handles_empty_training_set(frame, rows):
    scores = score_documents(
        frame(rows, f"{DOCS_SCHEMA}, held_out boolean"), F.col("held_out")
    )
    assert_same_rows(scores, reference_scores(rows, 5))


@pytest.mark.parametrize("context", [b"bra", b"zra", b"zza", b"zzz"])
def test_conditional_probabilities_sum_to_one(context):
    train_ngrams, _ = ppm.grams_of(pa.array(["abracadabra a bra", "cobra"]), 3)
    query_ngrams = np.arange(256, dtype=np.uint64) + np.uint64(
        int.from_bytes(context, "big") << 8
    )
    ngrams, inverse = np.unique(
        np.append(query_ngrams, train_ngrams), return_inverse=True
    )
    log_probs = ppm.compute_log_probabilities(
        ngrams, np.bincount(inverse[256:], minlength=len(ngrams)), 3
    )
    assert (10 ** log_probs[inverse[:256]]).sum() == pytest.approx(1)
