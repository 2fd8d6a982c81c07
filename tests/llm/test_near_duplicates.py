"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from lendscope.llm import near_duplicates, queries
from lendscope.llm.linked_groups import find_component_roots
from lendscope.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lendscope.llm.shingles import ShingleSetComparator, SimilarityConfig
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower,
    random_text,
    read_stored_rows,
    words,
)
from tests.support import assert_same_rows


def brute_force_groups(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = words(lower(text))
        shingles[doc_id] = {
            tuple(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def apply_random_edits(text, n_edits, seed):
    tokens, rng = words(text), random.Random(seed)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = random_text(1, rng.random())
    return " ".join(tokens)


def test_sample_groups_match_brute_force(spark, tiny_dir):
    expected = brute_force_groups(
        read_stored_rows(tiny_dir, "documents", "doc_id", "text"), 85
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.near_duplicates(spark, tiny_dir), expected)


def test_handles_large_clusters_chains_and_edge_cases_in_small_blocks(frame):
    base = random_text(150, "base")
    boilerplate = random_text(60, "plate")
    chain_words = words(random_text(400, "road"))
    outliers = [apply_random_edits(base, 4, f"stray {n}") for n in range(15)]
    long_text = random_text(40_000, "long")
    texts = [
        *(apply_random_edits(base, n % 4, n) for n in range(60)),
        *outliers,
        *(apply_random_edits(outlier, 1, n) for n, outlier in enumerate(outliers)),
        *(f"{boilerplate} {random_text(n, n)}" for n in range(40)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 200, 6)),
        *EDGE_CASE_TEXTS * 2,
        *(
            "ONE",
            "éTÉ été 中文 🙂 ß",
            "a b c d",
            "a b c d e",
            long_text,
            apply_random_edits(long_text, 50, 0),
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    groups = find_near_duplicate_groups(
        frame(rows, DOCS_SCHEMA), SimilarityConfig(85), block_bytes=20_000
    )
    assert_same_rows(groups, brute_force_groups(rows, 85))


def test_skips_cross_block_comparison_for_candidates_just_below_threshold(
    frame, monkeypatch
):
    def record_candidate_count(candidates_df, *_):
        candidate_counts.append(candidates_df.count())
        return frame([], "high long, low long")

    candidate_counts = []
    monkeypatch.setattr(near_duplicates, "_links_across_blocks", record_candidate_count)
    rows = [(n, f"{random_text(100, 'form')} {random_text(10, n)}") for n in range(60)]
    groups = find_near_duplicate_groups(
        frame(rows, DOCS_SCHEMA), SimilarityConfig(85), block_bytes=20_000
    )
    assert_same_rows(groups, brute_force_groups(rows, 85))
    assert candidate_counts == [0]


def test_keeps_one_row_per_group_regardless_of_ids_and_extra_columns(frame):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    rows = [(2, text, "a"), (1, f"{text} end", "b"), (None, text, "c"), (4, None, None)]
    docs = frame([*rows, *[(3, other_text, "d")] * 2], f"{DOCS_SCHEMA}, kept string")
    assert_same_rows(drop_near_duplicates(docs), [*rows[1:], (3, other_text, "d")])


def test_handles_empty_input(frame):
    assert find_near_duplicate_groups(frame([], DOCS_SCHEMA)).collect() == []


def test_links_pairs_exactly_at_threshold():
    rng = np.random.default_rng(0)
    for union_size in (20, 60, 100, 2_000) * 100:
        hashes = rng.integers(-(2**63), 2**63, union_size)
        n_unshared = union_size * 15 // 100
        shingle_sets = [
            hashes[n_unshared // 2 :],
            hashes[: union_size - (n_unshared + 1) // 2],
            hashes[: -n_unshared - 1],
        ]
        comparator = ShingleSetComparator(
            [np.sort(shingles) for shingles in shingle_sets], SimilarityConfig(85)
        )
        assert comparator.linked(0, np.array([1, 2])).tolist() == [1]


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(percent=10)


def test_component_root_of_shuffled_chain_is_smallest_id(frame):
    nodes = random.Random(0).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)]
    roots_df = find_component_roots(frame(edges, "high long, low long"))
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 24)])
