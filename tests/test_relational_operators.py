"""Tests for row, join, aggregation, ranking and profiling operators."""

import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendscope.operators import hierarchy, metrics, profiling, ranking, rows, totals
from lendscope.operators.joins import join_null_safe
from lendscope.operators.running import running_totals
from tests.support import assert_same_rows, to_tuples


def test_drop_incomplete_drops_nan_but_keeps_empty_strings(frame):
    df = frame([(math.nan, "a"), (1.0, ""), (2.0, None)], "x double, t string")
    assert to_tuples(rows.drop_incomplete(df)) == [(1.0, "")]
    assert to_tuples(rows.drop_incomplete(df, ["x"])) == [(1.0, ""), (2.0, None)]


def test_fill_defaults_only_fills_specified_columns(frame):
    df = frame([(None, None), ("", "Y")], "a string, b string")
    assert to_tuples(rows.fill_defaults(df, {"b": "N"})) == [(None, "N"), ("", "Y")]


def test_null_keys_never_match_include_or_exclude_filters(frame):
    df = frame([("a",), ("A",), (None,)], "k string")
    assert to_tuples(rows.filter_by_values(df, "k", ["a"])) == [("a",)]
    assert to_tuples(rows.filter_by_values(df, "k", [])) == []
    assert to_tuples(rows.exclude_groups(df, "k", ["a"])) == [("A",), (None,)]
    assert rows.exclude_groups(df, "k", []).count() == 3


def test_union_shards_matches_columns_by_name_and_keeps_duplicates(frame):
    first = frame([(1, "x")] * 2, "n int, t string")
    second = frame([("x", 1)], "t string, n int")
    assert to_tuples(rows.union_shards([first, second])) == [(1, "x")] * 3


def test_null_safe_join_matches_null_keys(frame):
    left = frame([(None, 1), ("", 2), ("a", 3)], "k string, l int")
    right = frame([(None, 10), ("a", 30)], "k string, r int")
    assert_same_rows(join_null_safe(left, right, ["k"]), [(None, 1, 10), ("a", 3, 30)])
    assert_same_rows(join_null_safe(left, right, ["k"], "left_anti"), [("", 2)])


def test_hierarchy_joins_drop_unmatched_codes_at_each_level(frame):
    codes = [("722511",), ("722512",), ("722599",), ("729911",), ("999990",)]
    loans = hierarchy.add_code_levels(frame(codes, "naics_code string"))
    sectors = frame([("72", "Food")], "sector_code string, sector string")
    groups = frame([("7225", "Eateries")], "group_code string, industry_group string")
    industry_rows = [("722511", "Diners"), ("722512", None)]
    industries = frame(industry_rows, "naics_code string, industry string")
    assert hierarchy.join_sector(loans, sectors).count() == 4
    assert hierarchy.join_industry_group(loans, groups).count() == 3
    assert hierarchy.join_industry(loans, industries).count() == 1


def test_group_totals_are_scaled_to_millions_and_thousands(frame):
    loans = frame(
        [
            ("a", Decimal(1_500_000), 300),
            ("a", Decimal(500_000), 200),
            ("b", None, None),
        ],
        "k string, loan_amount decimal(18,2), jobs_retained int",
    )
    assert_same_rows(
        totals.group_totals(loans, "k"), [("a", 2, 2.0, 0.5), ("b", 0, 0.0, 0.0)]
    )
    raw_totals = totals.group_totals_raw(loans, "k", every_row=True)
    assert_same_rows(raw_totals.select("k", "loan_count"), [("a", 2), ("b", 1)])


@pytest.mark.parametrize("bounded", [False, True])
def test_join_and_window_strategies_attach_same_aggregates(frame, bounded):
    df = frame([("a", 1), ("a", 3), (None, 4)], "k string, x int")
    aggregates = {"total": F.sum("x")}
    by_group = totals.attach_aggregates(df, aggregates, ["k"], bounded=bounded)
    shares = totals.share_of_total(df, {"share": "x"}, bounded=bounded)
    assert_same_rows(by_group, [("a", 1, 4), ("a", 3, 4), (None, 4, 4)])
    assert_same_rows(shares, [("a", 1, 0.125), ("a", 3, 0.375), (None, 4, 0.5)])


def test_share_within_is_relative_to_outer_group_total(frame):
    df = frame(
        [("A", "x", 1), ("A", "x", 2), ("A", "y", 1), ("B", "x", 5), ("B", "y", -5)],
        "state string, lender string, dollars int",
    )
    assert_same_rows(
        totals.share_within(df, "state", "lender", "dollars"),
        [
            ("A", "x", 3, 0.75),
            ("A", "y", 1, 0.25),
            ("B", "x", 5, None),
            ("B", "y", -5, None),
        ],
    )


def test_split_at_threshold_preserves_sum_and_propagates_nulls(frame):
    result = metrics.split_at_threshold(
        frame([(0.5,), (1.25,), (None,)], "x double"), "x"
    )
    assert to_tuples(result) == [(0.5, 0.5, 0.0), (1.25, 1.0, 0.25), (None, None, None)]


def test_compare_to_mean_labels_constant_values_as_equal(frame):
    result = metrics.compare_to_mean(frame([(0.1,)] * 3 + [(None,)], "x double"), "x")
    assert Counter(row.side for row in result.collect()) == {"equal": 3, None: 1}


def test_rankings_break_ties_by_key_and_put_nulls_last(frame):
    df = frame([("c", 2), ("b", 2), ("n", None), ("d", 1), ("a", 1)], "k string, x int")
    assert to_tuples(ranking.top_k(df, "x", "k", 3).drop("x")) == [
        ("b", 1),
        ("c", 2),
        ("a", 3),
    ]
    assert to_tuples(ranking.bottom_k(df, "x", "k", 3).drop("x")) == [
        ("a", 1),
        ("d", 2),
        ("b", 3),
    ]
    sorted_df = ranking.sort_by_metric(df.dropna(), "x", "k")
    assert to_tuples(sorted_df) == [("a", 1), ("d", 1), ("b", 2), ("c", 2)]


def test_top_k_coverage_is_relative_to_total_before_limit(frame):
    df = frame([("a", 5), ("b", 3), ("c", 2)], "k string, n int")
    assert_same_rows(
        ranking.top_k_coverage(df, "k", "n", 2),
        [("a", 5, 1, 0.5, 0.5), ("b", 3, 2, 0.3, 0.8)],
    )


def test_profiling_reports_shape_and_distinct_values(frame):
    df = frame([(1, "a"), (1, None), (2, "a")], "n int, t string")
    assert to_tuples(profiling.table_shape(df)) == [(3, 2)]
    assert_same_rows(profiling.distinct_values(df, "t"), [("a",), (None,)])
    assert_same_rows(profiling.distinct_counts(df, ["n", "t"]), [("n", 2), ("t", 1)])


@pytest.mark.parametrize("task_rows", [10_000, 40])
@pytest.mark.parametrize("by", [["g"], []])
def test_running_totals_are_independent_of_partitioning(frame, by, task_rows):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    data = [
        (rng.choice(groups), position, rng.randint(-5, 20)) for position in range(400)
    ]
    prefix_sums, sums = {}, Counter()
    for group, position, x in reversed(data):
        prefix_sums[position] = sums[group if by else None]
        sums[group if by else None] += x

    df = frame(data, "g string, place int, x int")
    result = running_totals(df, ["x"], [F.desc("place")], by, task_rows=task_rows)
    assert_same_rows(
        result, [(g, p, x, prefix_sums[p], sums[g if by else None]) for g, p, x in data]
    )
