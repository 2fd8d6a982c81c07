"""Tests for detecting verbatim and templated benchmark contamination. All questions are synthetic."""

import re

import pytest

from lendscope.llm import decontamination, queries
from lendscope.llm.decontamination import drop_contaminated, flag_contaminated
from lendscope.operators import sizing
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_executed_plan,
    random_text,
    has_python_udf,
    read_stored_rows,
    words,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"

QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the market and buys {4} apples for {1}. On the way home {0} eats some "
    "and walks another {2} {3}. How many apples are left for {1} if half of them were eaten?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", "3", "miles", "twelve")
NUMERIC_TEXT = " ".join(str(n * n) for n in range(20))


def test_sample_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    items = [text for (text,) in read_stored_rows(sample_dir, "benchmark", "text")]
    item_ngrams = [
        list(zip(*(words(item)[n:] for n in range(5)), strict=False)) for item in items
    ]
    flags_df = queries.benchmark_leaks(spark, sample_dir)
    assert not has_python_udf(flags_df)
    flags_by_id = dict(flags_df.select("doc_id", "contaminated").collect())
    assert any(flags_by_id.values())
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        doc_ngrams = set(zip(*(words(text)[n:] for n in range(5)), strict=False))
        if any(item in text for item in items):
            assert flags_by_id[doc_id]
        elif all(len(doc_ngrams.intersection(ngrams)) < 5 for ngrams in item_ngrams):
            assert not flags_by_id[doc_id]


def test_flags_template_variants_with_consistent_slot_values(frame):
    essay = random_text(200, "essay")
    cases = [
        (ORIGINAL_QUESTION, 1, 0),
        (ORIGINAL_QUESTION.upper(), 1, 0),
        (ORIGINAL_QUESTION.title().replace(" ", "\n"), 1, 0),
        (QUESTION_TEMPLATE.format("Chen", "Zoë", "1,250.5", "km", "40"), 1, 5),
        (QUESTION_TEMPLATE.format("Chen", "Chen", "7", "km", "40"), None, None),
        (
            QUESTION_TEMPLATE.format("Chen", "Zoë", "7", "km", "40").replace(
                "7", "8", 1
            ),
            None,
            None,
        ),
        (" ".join(words(essay)[50:63]), 2, 0),
        (" ".join(words(essay)[50:62]), None, None),
        (NUMERIC_TEXT, 3, 0),
        (" ".join(str(n) for n in range(500, 600)), None, None),
        ("What is the capital of Peru?", 4, 1),
        ("yes", None, None),
    ]
    items = [
        ORIGINAL_QUESTION,
        essay,
        NUMERIC_TEXT,
        "What is the capital of France?",
        "yes",
        ORIGINAL_QUESTION,
    ]
    docs = [
        (n, f"{random_text(20, n)} {case[0]} {random_text(20, -n)}")
        for n, case in enumerate(cases)
    ]
    flags_df = flag_contaminated(
        frame(docs, DOCS_SCHEMA), frame(list(enumerate(items, start=1)), ITEMS_SCHEMA)
    )
    expected = [
        (n, item_id is not None, item_id, changed_slots)
        for n, (_, item_id, changed_slots) in enumerate(cases)
    ]
    assert_same_rows(
        flags_df.select("doc_id", "contaminated", "item_id", "changed_slots"), expected
    )


def test_handles_edge_case_documents_and_benchmark_items(frame):
    clean_rows = [(None, text, "clash") for text in EDGE_CASE_TEXTS] + [
        (1, "fine", None)
    ] * 2
    contaminated_rows = [
        (None, ORIGINAL_QUESTION, "x"),
        (1, f"{random_text(50_000, 1)} {ORIGINAL_QUESTION}", "y"),
    ] * 2
    docs = frame(clean_rows + contaminated_rows, f"{DOCS_SCHEMA}, text_hash string")
    benchmark = frame(
        [(None, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION), (1, None), (2, "")],
        ITEMS_SCHEMA,
    )
    assert_same_rows(drop_contaminated(docs, benchmark), clean_rows)
    counts = [row.n_items for row in flag_contaminated(docs, benchmark).collect()]
    assert sorted(counts) == [0] * len(clean_rows) + [1] * len(contaminated_rows)


@pytest.mark.parametrize("filter_blocks", [1, decontamination.FILTER_BLOCKS])
def test_large_benchmark_uses_broadcast_semi_join_prefilter(
    frame, monkeypatch, filter_blocks
):
    monkeypatch.setattr(sizing, "BROADCAST_ROW_BYTES", -1)
    monkeypatch.setattr(decontamination, "FILTER_BLOCKS", filter_blocks)
    docs = frame([(1, ORIGINAL_QUESTION), (2, random_text(500, 2))], DOCS_SCHEMA)
    leaks = decontamination.find_leaks(
        docs, frame([(7, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", get_executed_plan(leaks))
    assert_same_rows(leaks.drop("text_hash"), [(1, 7, 1.0, 0)])


def test_handles_empty_tables(frame):
    docs = frame([(1, ORIGINAL_QUESTION)], DOCS_SCHEMA)
    benchmark = frame([(1, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
    assert not flag_contaminated(docs, frame([], ITEMS_SCHEMA)).first().contaminated
    assert flag_contaminated(frame([], DOCS_SCHEMA), benchmark).collect() == []
