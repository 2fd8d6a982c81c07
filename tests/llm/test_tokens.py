"""Tests for per-word tokenization, sequence packing and record files against full-text encoding."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from lendscope.llm import packing, queries, token_records, tokenizing
from lendscope.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_text, read_stored_rows
from tests.support import assert_same_rows, to_tuples

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (9, random_text(6_000, 9)),
    *[(7, "twice over")] * 2,
]


@cache
def tokenizer(name):
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_token_ids(name, text, eos_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def assert_contiguous(spans, total_length=None):
    starts, lengths = zip(*sorted(spans), strict=True)
    assert [*starts, total_length or sum(lengths)] == [0, *accumulate(lengths)]


def assert_valid_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        assert_contiguous(spans)
        assert sum(length for _, length in spans) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMORY_SLOTS", 101)
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 100_000)
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"), 2)
    fragments = [
        *"  ..,'\n\t\xa0\u2003\u0301\x85\x1c1ΣİéZ中",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    for _ in range(5):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=30)) for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [reference_token_ids(name, text, 2) for text in texts]


def test_falls_back_to_full_text_encoding_when_tokens_span_spaces():
    phrase_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "of the, end": 1}, unk_token="?")
    )
    assert Encoder(phrase_tokenizer.to_str(), 9).encode(pa.array(["of the, end"]))[
        0
    ].tolist() == [1, 9]


def test_sample_packing_is_lossless_and_efficient(spark, tiny_dir):
    chunks = queries.packed_pieces(spark, tiny_dir).collect()
    for doc_id, text in read_stored_rows(tiny_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(WORD_BPE, text, 2)
        doc_chunks = [chunk for chunk in chunks if chunk.doc_id == doc_id]
        assert_contiguous(
            [(chunk.start, chunk.length) for chunk in doc_chunks], len(ids)
        )
        for chunk in doc_chunks:
            assert chunk.doc_tokens == len(ids)
            assert chunk.ids_crc32 == zlib.crc32(
                as_bytes(ids[chunk.start :][: chunk.length])
            )
    n_sequences = assert_valid_sequences(chunks, 4096)
    assert sum(chunk.length for chunk in chunks) > 0.97 * 4096 * n_sequences


def test_edge_case_documents_round_trip_through_packed_sequences(frame):
    docs = frame(
        [(*row, "clash") for row in EDGE_CASE_ROWS], f"{DOCS_SCHEMA}, length string"
    )
    packed = packing.pack_chunks(
        packing.chunk_documents(docs, resolve_tokenizer_path(WORD_BPE), 2, 24), 24
    )
    sequences = dict(
        packing.assemble_sequences(packed, 7, 24)["sequence_id", "ids"].collect()
    )
    actual = [
        (
            chunk.doc_id,
            chunk.start,
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length],
        )
        for chunk in packed.collect()
    ]
    encoded = [
        (doc_id, reference_token_ids(WORD_BPE, text, 2))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, as_bytes(ids[start : start + 24]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 24)
    ]
    assert_same_rows(actual, expected)


def test_pads_sequences_unless_length_is_power_of_two(frame):
    chunks = [(0, 0, [1, 2, 3, 4]), (1, 2, [3]), (1, 0, [1, 2])]
    rows = [
        (sequence_id, offset, len(ids), as_bytes(ids))
        for sequence_id, offset, ids in chunks
    ]
    packed = frame(rows, "sequence_id long, offset long, length long, ids binary")
    expected = [
        (0, 4, [0], as_bytes([1, 2, 3, 4])),
        (1, 3, [0, 2], as_bytes([1, 2, 3, 9, 9, 9])),
    ]
    assert_same_rows(packing.assemble_sequences(packed, 9, 6), expected)


def test_packing_skewed_lengths_is_independent_of_partitioning(frame):
    rows = [(n, 0, 7 if n % 4 else n % 50 + 1, -1) for n in range(5_000)]
    chunks = frame(rows, "doc_id long, start long, length long, offset long")
    first, second = (
        packing.pack_chunks(chunks.repartition(n), 50).collect() for n in (1, 5)
    )
    assert sorted(first) == sorted(second) and len(first) == len(rows)
    assert assert_valid_sequences(first, 50) * 50 < 1.03 * sum(row[2] for row in rows)


def test_assigns_each_length_to_shortest_pack_with_capacity():
    patterns = packing.plan_patterns({7: 1, 5: 3, 3: 1, 2: 1}, 10)
    assert {pattern.runs for pattern in patterns} == {
        ((7, 1), (2, 1)),
        ((5, 2),),
        ((5, 1), (3, 1)),
    }


def test_packing_plan_for_billions_of_chunks_is_compact_and_exact():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**10) // length + 1 for length in range(1, 257)
    }
    patterns = packing.plan_patterns(histogram, 256)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: n_chunks * pattern.count for length, n_chunks in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * 256


def test_rejects_chunk_longer_than_sequence():
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.plan_patterns({11: 1}, 10)


def test_sample_round_trips_through_record_files(spark, tiny_dir):
    docs = sorted(read_stored_rows(tiny_dir, "documents", "doc_id", "text"))
    encoded = [reference_token_ids(BYTE_BPE, text, 0) for _, text in docs]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, _), ids, start in zip(docs, encoded, starts, strict=False)
    ]
    assert_same_rows(queries.token_record_files(spark, tiny_dir), expected)


def test_edge_case_documents_round_trip_with_ordered_and_shuffled_reads(
    spark, frame, tmp_path
):
    output_dir = str(tmp_path / "a folder")
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    docs = frame(
        [(*row, "clash") for row in EDGE_CASE_ROWS], f"{DOCS_SCHEMA}, text_hash string"
    )
    token_records.write_records(
        docs, output_dir, tokenizer_path, 70_000, file_bytes=100
    )
    Path(output_dir, "part-0000000-0000-lost.records").write_bytes(
        b"left by a failed attempt"
    )

    expected, start = [], 0
    for doc_id, text in sorted(
        EDGE_CASE_ROWS, key=lambda row: -1 if row[0] is None else row[0]
    ):
        ids = reference_token_ids(BYTE_BPE, text, 70_000)
        expected.append((doc_id, start, len(ids), as_bytes(ids)))
        start += len(ids)
    shuffled = to_tuples(token_records.read_shuffled(spark, output_dir, seed=1))
    assert_same_rows(token_records.read_records(spark, output_dir), expected)
    assert_same_rows(shuffled, expected)
    assert shuffled != expected
    with pytest.raises(FileExistsError):
        token_records.write_records(docs, output_dir, tokenizer_path, 0)


def test_rejects_corrupted_or_truncated_frames():
    encoded = token_records.encode_frame(5, np.array([1, 2, 3]))
    for i in range(len(encoded)):
        # Deliberately corrupt the frame by flipping one bit or truncating it.
        for corrupted in (
            encoded[:i] + bytes([encoded[i] ^ 1]) + encoded[i + 1 :],
            encoded[:i],
        ):
            with pytest.raises(token_records.CorruptRecordError):
                token_records.read_frame(pa.BufferReader(corrupted))


def test_empty_input_produces_no_chunks_or_records(spark, frame, tmp_path):
    docs = frame([], DOCS_SCHEMA)
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    assert (
        packing.pack_chunks(packing.chunk_documents(docs, tokenizer_path, 2)).collect()
        == []
    )
    token_records.write_records(docs, str(tmp_path), tokenizer_path, 0)
    assert token_records.read_records(spark, str(tmp_path)).collect() == []
