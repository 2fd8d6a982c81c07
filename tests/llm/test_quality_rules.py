"""Tests that quality counts match a pure Python reference and each rule detects its target defect."""

from collections import Counter

import pytest

from lendscope.llm import queries
from lendscope.llm.quality_rules import Rule, apply_rules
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

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_is_counted_in_one_pass_and_retains_high_quality_documents(
    spark, sample_dir
):
    verdicts = queries.quality_rule_verdicts(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(verdicts) and not has_python_udf(
        verdicts
    )
    rows = {row.doc_id: row for row in verdicts.collect()}
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        row = rows[doc_id]
        assert tuple(row[name] for name in BASE_COUNT_COLUMNS) == reference_counts(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        rows[n].kept == bool(quality)
        for n, quality in labels
        if not rows[n].base_failed
    ]
    assert sum(label_matches) > 0.95 * len(label_matches)


def test_counts_match_reference_for_edge_case_long_and_repeated_texts(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx \n",
        "<a|b> 5%",
    ] * 2
    texts.append(f"{random_text(30_000, 1)} {random_text(10_000, 1)}")
    result_df = apply_rules(
        frame([(None, text, "clash") for text in texts], f"{DOCS_SCHEMA}, kept string")
    )
    assert (
        result_df.dtypes.count(("kept", "boolean"))
        == result_df.columns.count("kept")
        == 1
    )
    assert_same_rows(
        result_df.select("text", *BASE_COUNT_COLUMNS),
        [(t, *reference_counts(t)) for t in texts],
    )


def test_each_rule_detects_its_target_defect(frame):
    lines = [f"the {random_text(9, n)}" for n in range(10)]
    expected_failures = {
        "\n".join(lines): [],
        "\n".join(lines[:5]): [],
        "\n".join(lines[:4]): ["too_short"],
        " ".join(lines * 2): ["repeated_phrases"],
        " ".join([*lines, "z" * 900]): ["word_length"],
        " ".join([*lines, "#" * 11]): ["symbols"],
        random_text(100, "no stop words"): ["few_stop_words"],
        "\n".join(lines).upper(): ["shouting"],
        "\n".join(f"{line}\nhome" for line in lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}... " for line in lines): ["ellipsis_lines"],
    }
    result_df = apply_rules(frame(list(enumerate(expected_failures)), DOCS_SCHEMA))
    assert dict(result_df.select("text", "failed_rules").collect()) == expected_failures


def test_handles_empty_documents_and_empty_or_invalid_rules(frame):
    assert apply_rules(frame([], DOCS_SCHEMA)).collect() == []
    assert apply_rules(frame([(1, None)], DOCS_SCHEMA), rules=[]).first().kept
    with pytest.raises(ValueError, match="n_cats"):
        apply_rules(frame([], DOCS_SCHEMA), [Rule("cats", "n_cats", least=1)])
