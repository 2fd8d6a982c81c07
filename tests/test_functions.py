"""Test column expressions against NumPy and the standard library."""

import csv
import math
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.functions import csv_text, dates, display, normal, numbers, text


@pytest.fixture
def apply(frame):
    """Return a function that evaluates an expression over the given values as column ``x``."""

    def evaluate(expression, values, data_type):
        rows = (
            frame([(value,) for value in values], f"x {data_type}")
            .select(expression)
            .collect()
        )
        return [row[0] for row in rows]

    return evaluate


def test_code_prefix_counts_characters(apply):
    codes = ["722511", "7", "", "é2251", None]
    assert apply(text.code_prefix("x", 4), codes, "string") == [
        "7225",
        "7",
        "",
        "é225",
        None,
    ]
    assert apply(text.code_prefix("x", 2), [722511], "int") == ["72"]


def test_strip_prefix_handles_short_strings_and_null(apply):
    assert apply(text.strip_prefix("x"), ["a $5M", "?", None], "string") == [
        "$5M",
        "",
        None,
    ]


def test_replace_values_preserves_unmapped_values(apply):
    values = ["long", "Long", None]
    assert apply(text.replace_values("x", {"long": "L"}), values, "string") == [
        "L",
        "Long",
        None,
    ]
    assert apply(text.replace_values("x", {}), values, "string") == values


def test_normalize_name_changes_only_case_and_spaces(apply):
    cities = ["  st.  éloi ", "a\tb", "straße", "   "]
    assert apply(text.normalize_name("x"), cities, "string") == [
        "ST. ÉLOI",
        "A\tB",
        "STRASSE",
        "",
    ]


def test_rounding_matches_numpy(apply):
    values = [0.125, 0.575, 2.675, -0.125, 0.005, 1.005, 1e15]
    assert apply(numbers.round_half_even("x", 2), values, "double") == list(
        np.round(values, 2)
    )


def test_number_formatting_matches_python(apply):
    values = [2.675, 1234.565, 0.125, 0.005, -1234.5, -0.001, 0.0, 1e12]
    values += [thousandths / 1000 for thousandths in range(5, 3000, 10)]
    amounts = apply(display.format_amount("x", "$", "k"), values, "double")
    percents = apply(display.format_percent("x"), values, "double")
    assert amounts == [f"${value:,.2f}k" for value in values]
    assert percents == [f"{value * 100:,.2f}%" for value in values]
    assert apply(display.format_count("x"), [7, 1234567], "bigint") == [
        "7",
        "1,234,567",
    ]


def test_division_by_zero_is_null(apply):
    assert apply(numbers.safe_divide(F.lit(1), "x"), [0, None, 4], "int") == [
        None,
        None,
        0.25,
    ]


def test_equal_averages_produce_identical_doubles(frame):
    rows = [(Decimal("100.10") * count, count) for count in range(1, 200)]
    averages_df = frame(rows, "x decimal(28,2), n bigint").select(
        numbers.dollars_per_item("x", "n")
    )
    assert {row[0] for row in averages_df.collect()} == {100.1}


def test_log_bucket_is_monotonic(apply):
    buckets = apply(
        numbers.log_bucket("x", 16), [-1e16, -5.0, 0.0, 5.0, 100.0, 1e16], "double"
    )
    assert buckets == sorted(set(buckets))
    assert buckets[-1] - buckets[0] < 1200


def test_normal_upper_tail_preserves_relative_precision(apply):
    z_scores = [*np.linspace(-9, 9, 181), 2.5, 2.5000001, 20.0, 37.0]
    actual = apply(normal.normal_upper_tail("x"), z_scores, "double")
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)
    assert apply(normal.normal_upper_tail("x"), [None], "double") == [None]


def test_parse_approval_date_accepts_only_valid_dates_in_expected_format(apply):
    valid = {"02/29/2020": date(2020, 2, 29), "01/01/1900": date(1900, 1, 1)}
    invalid = [
        "02/29/1900",
        "13/01/2020",
        "4/15/2020",
        "2020-04-15",
        "04/15/2020\n",
        "01/01/2100",
    ]
    parsed = apply(dates.parse_approval_date("x"), [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_weeks_start_on_monday(apply):
    days = [date(2019, 12, 25) + timedelta(offset) for offset in range(15)]
    mondays = [day - timedelta(day.weekday()) for day in days]
    assert apply(dates.week_start("x"), days, "date") == mondays


def test_parse_fields_accepts_valid_csv_and_rejects_malformed_lines(apply):
    def parse_strict_csv(line):
        fields = next(csv.reader([line]))
        quoting_variants = [
            [
                '"' + field.replace('"', '""') + '"',
                *([] if set(field) & set('",') else [field]),
            ]
            for field in fields
        ]
        if any(",".join(candidate) == line for candidate in product(*quoting_variants)):
            return [field or None for field in fields]
        return None

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    assert apply(csv_text.parse_fields("x"), lines, "string") == list(
        map(parse_strict_csv, lines)
    )
