"""Fuzzy matching of each string to the highest-weight string in its group within two edits.

All-pairs comparison does not scale to large groups, so the search has two stages:

1. Each string is compared with its group's top candidates by weight. This fully resolves groups
   of typical size and, in larger groups, any string that matches one of those candidates.
2. Strings in larger groups are indexed by patterns with two gaps. Two strings match if and only
   if they share a pattern, so only the highest-weight string per pattern needs to be checked.

The result is exact, and each string has a bounded number of comparisons per bucket. Long strings
would generate too many patterns, so they use a segment-based search instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.operators.long_spellings import search_by_segments
from lendscope.operators.ranking import top_k_by_order
from lendscope.operators.rows import union_shards
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.workspace import materialize

MAX_EDITS = 2
DIRECT_COMPARISON_LIMIT = 64
MAX_NAME_LENGTH = 32

# Each string expands to roughly a hundred patterns, so limit the number of strings per task.
TEXTS_PER_TASK = 20_000

# The top candidate per pattern is sufficient; the second guards against hash collisions.
_CANDIDATES_PER_PATTERN = 2


def find_best_fuzzy_matches(
    df: DataFrame,
    text_col: str,
    weight_col: str,
    by: Sequence[str],
    *,
    compared: int = DIRECT_COMPARISON_LIMIT,
) -> DataFrame:
    """Map each distinct string to its highest-weight match (``heaviest``), which may be itself.

    Matching uses Levenshtein distance, and ties go to the string that sorts first. Strings and
    group keys must be non-null. ``compared`` affects performance but not the result.
    """
    # Negate the weight so that the best entry sorts first and can be selected with min().
    entry = named_struct(lightness=-F.col(weight_col), text=text_col).alias("entry")
    texts = materialize(df.select(*by, entry)).withColumn("best", F.col("entry"))
    # The length ranges overlap so that both strings of any matching pair are in the same search.
    length = F.length("entry.text")
    short_texts = texts.filter(length <= MAX_NAME_LENGTH)
    long_texts = texts.filter(length > MAX_NAME_LENGTH - MAX_EDITS)
    matches = [
        _search_by_patterns(short_texts, by, compared),
        long_texts,
        search_by_segments(long_texts, by),
    ]
    by_text = union_shards(matches).groupBy(*by, F.col("entry.text").alias(text_col))
    return by_text.agg(F.min("best")["text"].alias("heaviest"))


def _search_by_patterns(
    texts: DataFrame, by: Sequence[str], compared: int
) -> DataFrame:
    texts = texts.withColumn("bucket", F.xxhash64(*by))
    matches = materialize(_search_buckets(texts, texts, by, compared))

    is_unresolved = F.coalesce(F.col("horizon") < F.col("best"), F.lit(False))
    if not matches.filter(is_unresolved).isEmpty():
        patterns = materialize(
            _build_pattern_index(_spread(matches.filter(F.isnotnull("horizon"))), by)
        )
        resolved = _search_buckets(
            patterns.filter(is_unresolved), patterns, by, _CANDIDATES_PER_PATTERN
        )
        matches = matches.filter(~is_unresolved).unionByName(resolved)
    return matches.select(*by, "entry", "best")


def _search_buckets(
    probes: DataFrame, index: DataFrame, by: Sequence[str], limit: int
) -> DataFrame:
    """Update each probe's ``best`` match using the top ``limit`` candidates in its buckets.

    If a bucket has more candidates, ``horizon`` is the last entry that was compared.
    """
    join_keys = ["bucket", *by]
    top_candidates = materialize_and_broadcast_if_small(
        top_k_by_order(index, ["entry.lightness", "entry.text"], limit + 1, join_keys)
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list("entry")).alias("head"))
        .filter(F.size("head") > 1)
    )

    def is_better_match(candidate: Column) -> Column:
        is_match = F.levenshtein(candidate["text"], "entry.text", MAX_EDITS) >= 0
        return (candidate < F.col("best")) & is_match

    best_match = F.coalesce(
        F.get(F.filter(F.slice("head", 1, limit), is_better_match), 0), "best"
    )
    last_compared = F.when(F.size("head") > limit, F.get("head", limit - 1))
    return (
        probes.join(top_candidates, join_keys, "left")
        .groupBy(*by, "entry")
        .agg(F.min(best_match).alias("best"), F.min(last_compared).alias("horizon"))
    )


def _spread(texts: DataFrame) -> DataFrame:
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(max(parallelism, texts.count() // TEXTS_PER_TASK), "entry")


def _build_pattern_index(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Index each string by its three-way splits, dropping at most one character per split point.

    Two matching strings first differ where their common prefix ends, and last differ where their
    common suffix starts, or within two characters if those overlap. Only these positions need to
    be split, so the pattern count depends on how the strings branch rather than on their length.
    """
    length = F.length("entry.text")
    first, last, after_first, before_last = map(
        F.col, ("first", "last", "after", "before")
    )
    nearby_positions = F.sequence(first, F.least(first + MAX_EDITS, length))
    segments = (
        _text_slice(F.lit(0), first),
        _text_slice(after_first, before_last),
        _text_slice(last, length),
    )
    return (
        _add_branch_positions(texts, by)
        .withColumn("first", F.explode("forks_from_start"))
        .withColumn(
            "last", F.explode(F.array_union("forks_from_end", nearby_positions))
        )
        .filter(first <= last)
        .withColumn("after", F.explode(F.array(first, first + 1)))
        .withColumn("before", F.explode(F.array(last, last - 1)))
        .filter(after_first <= before_last)
        .select(*texts.columns, F.xxhash64(*segments, *by).alias("bucket"))
    )


def _add_branch_positions(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the positions where each string diverges from another in its group, from either end."""
    length = F.length("entry.text")
    position = F.col("place")
    prefix = _text_slice(F.lit(0), position)
    suffix = _text_slice(position, length)
    affix_structs = (
        named_struct(
            from_start=F.lit(from_start),
            stem=F.xxhash64(F.lit(from_start), affix, *by),
            next=F.xxhash64(next_char),
        )
        for from_start, affix, next_char in (
            (True, prefix, F.substring(suffix, 1, 1)),
            (False, suffix, F.substring(prefix, -1, 1)),
        )
    )
    affixes = texts.withColumn("place", F.explode(F.sequence(F.lit(0), length))).select(
        "*", F.inline(F.array(*affix_structs))
    )
    branch_flags = affixes.groupBy("stem").agg(
        (F.min("next") != F.max("next")).alias("forks")
    )
    return (
        affixes.join(
            materialize_and_broadcast_if_small(branch_flags.filter("forks")), "stem"
        )
        .groupBy(*texts.columns)
        .agg(
            F.collect_list(F.when(F.col("from_start"), position)).alias(
                "forks_from_start"
            ),
            F.collect_list(F.when(~F.col("from_start"), position)).alias(
                "forks_from_end"
            ),
        )
    )


def _text_slice(start: Column, end: Column) -> Column:
    """Return the substring of ``entry.text`` in the zero-based range ``[start, end)``."""
    return F.col("entry.text").substr(start + 1, end - start)
