"""Test connected components, fuzzy matching and change matching on small and skewed groups."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from lendscope.operators.components import connected_components
from lendscope.operators.long_spellings import search_by_segments
from lendscope.operators.pairing import match_changes
from lendscope.operators.spelling import MAX_NAME_LENGTH, find_best_fuzzy_matches
from tests import brute_force
from tests.support import assert_same_rows, to_tuples


@pytest.mark.parametrize("task_rows", [100_000, 30])
def test_connected_components_on_path_star_and_random_graphs(frame, task_rows):
    rng = random.Random(2)
    path_nodes = [f"c{i}" for i in rng.sample(range(300), 300)]
    edges = [("A", *edge) for edge in zip(path_nodes, path_nodes[1:], strict=False)]
    edges += [("A", "hub", f"spoke{i}") for i in range(200)] * 2
    edges += [("B", *(f"c{n}" for n in rng.sample(range(200), 2))) for _ in range(90)]

    edges_df = frame(
        [*edges, ("B", "loop", "loop")], "g string, source string, target string"
    )
    labels = to_tuples(connected_components(edges_df, ["g"], task_rows=task_rows))
    actual = defaultdict(set)
    for group, node, component in labels:
        actual[group, component].add((group, node))

    expected = brute_force.components(((g, a), (g, b)) for g, a, b in edges)
    assert set(map(frozenset, actual.values())) == expected
    assert len(labels) == sum(map(len, expected))
    assert all(label in nodes for label, nodes in actual.items())


@pytest.mark.parametrize("compared", [500, 8, 1])
def test_best_fuzzy_matches_equal_brute_force(frame, compared):
    rng = random.Random(compared)
    alphabet = "ABÉ😀 "

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    # Synthetic names with random typos.
    base_names = [
        "",
        "AB",
        "ABBA",
        "PORT ABÉ",
        "PORT BÉA FALLS",
        "A LONG NAME THAT MANY OF THEM SHARE",
    ]
    base_names.append(base_names[-1][:MAX_NAME_LENGTH])
    texts = {
        (rng.choice("gggh"), add_typos(rng.choice(base_names))) for _ in range(330)
    }
    rows = [(group, text, rng.randint(1, 6)) for group, text in sorted(texts)]
    ranked_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    expected = [
        (
            group,
            text,
            next(
                t
                for g, t, _ in ranked_rows
                if g == group and is_within_two_edits(t, text)
            ),
        )
        for group, text, _ in rows
    ]

    df = frame(rows, "g string, t string, n bigint")
    assert_same_rows(
        find_best_fuzzy_matches(df, "t", "n", ["g"], compared=compared), expected
    )


def test_fuzzy_matching_on_long_strings_with_common_prefix_and_suffix(frame):
    def make_text(middle, suffix=""):
        return "SEE FORM " * 60 + middle + " OVERLEAF" * 60 + suffix

    middles = [f"{i:03d}" * 3 for i in range(300)]
    rows, expected = [], []
    for middle in middles:
        distances = {
            other: brute_force.edit_distance(middle, other) for other in middles
        }
        for suffix, weight in (("", 2), (".", 1)):
            best_match = min(
                other for other in middles if distances[other] + len(suffix) <= 2
            )
            rows.append(("g", make_text(middle, suffix), weight))
            expected.append(("g", make_text(middle, suffix), make_text(best_match)))

    df = frame(rows, "g string, t string, n bigint")
    assert_same_rows(find_best_fuzzy_matches(df, "t", "n", ["g"]), expected)


def test_fuzzy_matching_on_many_long_near_duplicates(frame):
    rng = random.Random(0)
    base_text = "".join(rng.choices("ABCDEFGH ", k=1_000))
    # Space the synthetic typos apart so edit distance equals the number of differing positions.
    typos = {}
    while len(typos) < 1_000:
        positions = rng.sample(range(0, 1_000, 10), rng.randint(1, 3))
        edits = {pos: rng.choice(["X", "É"]) for pos in positions}
        typos["".join(edits.get(pos, char) for pos, char in enumerate(base_text))] = (
            edits
        )
    rows = [("g", text, rng.randint(1, 9)) for text in typos]
    rows.sort(key=lambda row: (-row[2], row[1]))

    def hamming_distance(left, right):
        return len({pos for pos, _ in typos[left].items() ^ typos[right].items()})

    expected = [
        (t, next(other for _, other, _ in rows if hamming_distance(t, other) <= 2))
        for t in typos
    ]
    df = frame(rows, "g string, t string, n bigint")
    assert_same_rows(find_best_fuzzy_matches(df, "t", "n", ["g"]).drop("g"), expected)


def test_segment_search_covers_all_offsets_and_lengths_across_tiles(frame):
    texts = [
        "".join(chars)
        for length in range(3, 8)
        for chars in product("AB", repeat=length)
    ]
    entries = list(enumerate(random.Random(1).sample(texts, len(texts))))
    df = frame(entries, "lightness long, text string").selectExpr("struct(*) AS entry")
    matches_df = (
        search_by_segments(df, [], tile_texts=100).groupBy("entry").agg({"best": "min"})
    )
    best_matches = {
        entry: next(e for e in entries if is_within_two_edits(e[1], entry[1]))
        for entry in entries
    }
    assert dict(matches_df.collect()) == {
        entry: match for entry, match in best_matches.items() if match != entry
    }


def is_within_two_edits(left, right):
    return (
        abs(len(left) - len(right)) <= 2 and brute_force.edit_distance(left, right) <= 2
    )


def test_match_changes_does_not_explode_duplicate_counts(frame):
    changes = [("b", 1, 10**12, 0), ("b", 2, 0, 10**12 - 5), ("b", 3, 0, 5)]
    result = match_changes(
        frame(changes, "b string, v int, removed long, added long"), ["b"], ["v"]
    )
    assert_same_rows(
        result.links.select("added.v", "copies"), [(2, 10**12 - 5), (3, 5)]
    )
    assert result.rest.isEmpty()


@pytest.mark.parametrize("task_rows", [100_000, 25])
def test_match_changes_pairs_removed_and_added_rows_in_sort_order(frame, task_rows):
    rng = random.Random(9)
    changes = [("one-sided", 0, 3, 0)]
    for block, size in (("hot", 200), ("small", 3), (None, 8)):
        for value in range(size):
            row_count = rng.choice([1, 1, 1, 2, 300])
            changes.append(
                (block, value, *rng.choice([(row_count, 0), (0, row_count)]))
            )

    expected_links = Counter()
    expected_unmatched = Counter()
    for block in {row[0] for row in changes}:
        removed, added = (
            [
                row[1]
                for row in changes
                if row[0] == block
                for _ in range(row[count_index])
            ]
            for count_index in (2, 3)
        )
        expected_links.update(
            (block, *pair) for pair in zip(removed, added, strict=False)
        )
        expected_unmatched.update(
            (block, value) for value in removed[len(added) :] + added[len(removed) :]
        )

    changes_df = frame(changes, "b string, v int, removed bigint, added bigint")
    result = match_changes(changes_df, ["b"], ["v"], task_rows=task_rows)
    assert_same_rows(
        result.links.selectExpr(
            "block.b", "removed.v AS old", "added.v AS new", "copies"
        ),
        [(*link, row_count) for link, row_count in expected_links.items()],
    )
    assert_same_rows(
        result.rest.selectExpr("b", "v", "removed + added"),
        [(*row, row_count) for row, row_count in expected_unmatched.items()],
    )
