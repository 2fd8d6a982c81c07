"""Tests for repeated passage removal against brute-force sliding-window counts."""

import hashlib
import random
from collections import Counter

import pytest

from lendscope.llm import queries, repeated_passages
from lendscope.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_stored_rows,
    words,
)
from tests.support import assert_same_rows, to_tuples


def reference_retained_words(texts, window):
    doc_tokens = [words(text) for text in texts]
    doc_ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in doc_tokens
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for tokens, ngrams in zip(doc_tokens, doc_ngrams, strict=True):
        starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        yield len(tokens), [
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        ]


def assert_matches_reference(frame, rows, window, **options):
    result = remove_repeated_passages(
        frame(rows, DOCS_SCHEMA), window, **options
    ).collect()
    expected = zip(
        rows, reference_retained_words([text for _, text in rows], window), strict=True
    )
    assert_same_rows(
        [(row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in result],
        [
            (doc_id, n_words, n_words - len(retained), retained)
            for (doc_id, _), (n_words, retained) in expected
        ],
    )


def test_sample_matches_reference(spark, tiny_dir):
    ids, texts = zip(
        *read_stored_rows(tiny_dir, "documents", "doc_id", "text"), strict=True
    )
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, (n_words, retained) in zip(
            ids, reference_retained_words(texts, 35), strict=True
        )
    ]
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_same_rows(queries.repeated_passages(spark, tiny_dir), expected)


@pytest.mark.parametrize("window", [1, 8])
def test_handles_dense_overlaps_across_many_shards_and_automata(
    frame, monkeypatch, window
):
    monkeypatch.setattr(repeated_passages, "AUTOMATON_WORDS", 50)
    monkeypatch.setattr(repeated_passages, "MATCHES_AT_ONCE", 7)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(120)]
    assert_matches_reference(
        frame, list(enumerate(texts + EDGE_CASE_TEXTS)), window, shard_bytes=700
    )


def test_handles_long_texts_null_ids_and_duplicate_rows(frame):
    long_text = random_text(30_000, "long")
    shared_passage = random_text(40, "shared")
    rows = [
        (1, f"{long_text} {'x' * 300_000} {shared_passage}"),
        (2, f"{random_text(9, 2)} {long_text[50_000:]} {'x' * 300_000} end"),
        (3, "la " * 5_000),
        (4, "ho " * 35),
        (None, shared_passage.replace(" ", "\n\t")),
        (None, shared_passage.upper()),
        *[(5, random_text(50, 5))] * 2,
        *((6 + n, f"{random_text(3, n)} {shared_passage}") for n in range(40)),
    ]
    assert_matches_reference(frame, rows, 35, shard_bytes=100_000)


def test_detects_duplicate_rows_across_shards(frame):
    notice = random_text(40, "notice")
    rows = (
        [(None, notice)] * 100
        + [(1, random_text(500, 1))] * 2
        + [(2, f"{random_text(50, 2)} {notice}")]
    )
    assert_matches_reference(frame, rows + [(None, None)] * 100, 35, shard_bytes=3_000)


def test_matches_do_not_span_document_boundaries(frame):
    rows = [(1, "x a b"), (2, "c d y"), (3, "a b c d"), (4, "a b c d")]
    assert_matches_reference(frame, rows, 4)


def test_preserves_whitespace_and_extra_columns(frame):
    rows = [(1, "A  b\nx y z\n\nc ", "p", 7), (2, "x y z", None, 8), (3, None, "r", 9)]
    result_df = remove_repeated_passages(
        frame(rows, f"{DOCS_SCHEMA}, shard string, n_words int"), 3
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "shard",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert sorted(to_tuples(result_df)) == [
        (1, "A  b\nc ", "p", 6, 3, [{"start": 2, "end": 5}]),
        (2, "", None, 3, 3, [{"start": 0, "end": 3}]),
        (3, None, "r", 0, 0, []),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(frame, rows):
    assert_matches_reference(frame, rows, 35)
