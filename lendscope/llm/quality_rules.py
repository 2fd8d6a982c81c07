"""Heuristic quality rules: a table of thresholds, compiled into one projection."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.functions.numbers import safe_divide
from lendscope.llm.columns import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    get_columns_except,
    extract_words,
)

SYMBOLS = "#*$%&|<>"
_BULLET_PATTERN = r"^\s*+[-*•‣◦]"
_UPPER_CASE_WORD_PATTERN = r"\p{Lu}{2,}+(?!\p{Ll})"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for with as was on be by at this have from are or an
    der die das und den von zu mit ist des sich auf für nicht ein eine dem im
    le la les de et un une du en que qui dans pour est sur au pas
    el los las y del se por con no una su para es al lo
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_upper_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


class Rule(NamedTuple):
    """Inclusive bounds on the ``count`` column, or on its ratio to the ``per`` column if given."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)

# Mostly based on Rae et al. (2021), appendix A.
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=3, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.03),
    Rule("shouting", "n_upper_words", "n_words", most=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate rules on the full ``text``, adding ``COUNT_COLUMNS``, ``failed_rules`` and ``kept``.

    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts
    duplicates of an earlier line, and ``n_repeat_words`` counts words covered by a repeated
    trigram. No shuffle or Python UDF is needed.

    Bounds are inclusive, and a ratio with a zero denominator passes. A null or empty text has zero
    counts. Rows are evaluated independently, including duplicates; empty input gives empty output.
    """
    unknown = {name for rule in rules for name in (rule.count, rule.per) if name} - set(
        COUNT_COLUMNS
    )
    if unknown:
        raise ValueError(
            f"Rules refer to unknown counts: {', '.join(sorted(unknown))}."
        )

    def evaluate_rules(counts: Column) -> Column:
        violations = (F.when(_violates_rule(rule, counts), rule.name) for rule in rules)
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        count_cols = {name: counts[name] for name in COUNT_COLUMNS}
        return named_struct(
            **count_cols, failed_rules=failed_rules, kept=F.size(failed_rules) == 0
        )

    result = bind_once(_counts(null_to_empty("text"), stop_words), evaluate_rules)
    passthrough_cols = get_columns_except(
        docs, [*COUNT_COLUMNS, "failed_rules", "kept"]
    )
    return docs.select(*passthrough_cols.values(), F.inline(F.array(result)))


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = (
        safe_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_stop_words": _count_matching(
                words, lambda word: F.lower(word).isin(sorted(stop_words))
            ),
            "n_upper_words": F.regexp_count(text, F.lit(_UPPER_CASE_WORD_PATTERN)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_words_in_repeated_trigrams(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(_BULLET_PATTERN)
            ),
            "n_ellipsis_lines": _count_matching(lines, _ends_with_ellipsis),
        }
        return named_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_words(text),
        lambda words: bind_once(
            lines_with_words, lambda lines: build_counts(words, lines)
        ),
    )


def _count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicate trigrams adjacent."""

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_trigrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (entry["phrase"] == before) | (entry["phrase"] == after)

        return F.sort_array(F.filter(sorted_trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda pos: named_struct(
            phrase=F.concat_ws(" ", *(words[pos + i] for i in range(3))), start=pos
        ),
    )
    return bind_once(
        bind_once(F.sort_array(trigrams), find_duplicate_starts), count_covered_words
    )
