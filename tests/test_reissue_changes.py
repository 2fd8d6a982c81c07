"""Test loan matching and shuffle volume when comparing versions of a state file."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from lendscope.plans.reissues.changes import (
    MEASURE_COLUMNS,
    IDENTITY_COLUMNS,
    compare_versions,
)
from lendscope.plans.reissues.queries import reissue_changes
from lendscope.sources.tables import LoanTables
from tests.awkward import AUGUST, JULY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_loan,
    recorded_work,
    to_tuples,
    write_tables,
)

# Synthetic strings that resemble the key encoding's delimiter, escape sequences and null marker.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "%",
    "|",
    "%25",
    "%7C",
    "%257C",
    "a",
    "A",
    "a|",
    "|a",
    "é\n\x00",
]


@pytest.fixture
def shuffled(spark, tmp_path_factory):
    """Return a function that executes a DataFrame and sums its tasks' shuffle write metrics."""

    def measure_shuffle(df) -> Counter:
        with recorded_work(
            spark, tmp_path_factory.mktemp("shuffled") / "log"
        ) as event_log:
            df.write.format("noop").mode("append").save()
        return sum(
            (Counter(task["Shuffle Write Metrics"]) for task in event_log.tasks),
            Counter(),
        )

    return measure_shuffle


def make_release_rows(release_date, rows) -> list[dict]:
    return [{"released_on": release_date, **row} for row in rows]


def read_versions(spark, data_dir):
    return [
        LoanTables(spark, data_dir).read(name) for name in ("loans", "loan_reissues")
    ]


def test_null_empty_and_special_strings_stay_distinct_and_round_trip(spark, tmp_path):
    rows = [
        make_loan(city=a, zip=b, cd=a) for a, b in product(EDGE_CASE_TEXTS, repeat=2)
    ]
    rows += [
        make_loan(amount, jobs_retained=jobs)
        for amount, jobs in product([None, 0, -1], repeat=2)
    ]
    rows.append(dict.fromkeys(make_loan()))
    data_dir = write_tables(
        tmp_path, loans=rows * 3, loan_reissues=make_release_rows(JULY, rows * 2)
    )
    columns = (*IDENTITY_COLUMNS, *MEASURE_COLUMNS)
    expected = [
        (row["state"], JULY, None, *(row[name] for name in columns), 3, 2)
        for row in rows
    ]
    assert Counter(
        to_tuples(compare_versions(*read_versions(spark, data_dir)))
    ) == Counter(expected)
    assert_matches_sql(reissue_changes(spark, data_dir), "reissue_changes", data_dir)


def test_invalid_utf8_strings_are_compared_bytewise(spark, tmp_path):
    # Synthetic corrupted city names, hex-encoded.
    original = [make_loan(city="41E9"), make_loan(city="41F0")]
    july = [make_loan(city="41E9"), make_loan(city="41FF")]
    data_dir = write_tables(
        tmp_path, loans=original, loan_reissues=make_release_rows(JULY, july)
    )
    corrupted_city = F.unhex("city").cast("string")
    versions = (
        df.withColumn("city", corrupted_city) for df in read_versions(spark, data_dir)
    )
    assert_same_rows(
        compare_versions(*versions).select(F.hex("city"), "zip", "before", "after"),
        [("41E9", "00101", 1, 1), ("41F0", "00101", 1, 0), ("41FF", "00101", 0, 1)],
    )


def test_each_release_is_compared_with_previous_release(spark, tmp_path):
    rng = random.Random(1)

    def make_state_loans(state):
        return [make_loan(rng.choice([None, 1, 2, 3]), state=state) for _ in range(5)]

    original = [
        row
        for state in ("AA", "BB", "CC", "ZZ", None)
        for row in make_state_loans(state)
    ]
    reissues = []
    for state, release_count in {
        "AA": 1,
        "BB": 2,
        "CC": 7,
        "new": 4,
        "": 3,
        None: 6,
    }.items():
        for day_offset in rng.sample(range(10), release_count):
            reissues += make_release_rows(
                JULY + timedelta(day_offset), make_state_loans(state)
            )
    data_dir = write_tables(tmp_path, loans=original, loan_reissues=reissues)
    assert_matches_sql(reissue_changes(spark, data_dir), "reissue_changes", data_dir)
    assert (
        compare_versions(*read_versions(spark, data_dir))
        .filter("before + after = 0")
        .isEmpty()
    )


def test_rows_with_null_release_date_count_towards_baseline_version(spark, tmp_path):
    reissues = make_release_rows(None, [make_loan(2)]) + make_release_rows(
        JULY, [make_loan(1), make_loan(2), make_loan(4)]
    )
    reissues += make_release_rows(AUGUST, [make_loan(4)])
    data_dir = write_tables(tmp_path, loans=[make_loan(1)], loan_reissues=reissues)
    assert_same_rows(
        reissue_changes(spark, data_dir),
        [
            ("AA", None, None, 0, 0, 1, -1),
            ("AA", JULY, None, 2, 1, 0, 4),
            ("AA", AUGUST, JULY, 1, 0, 2, -3),
        ],
    )


def test_intermediate_version_is_shuffled_once(spark, tmp_path, shuffled):
    original, july, august = (
        [make_loan(n, lender=name) for n in range(500)] for name in "ABC"
    )
    reissues = make_release_rows(JULY, july) + make_release_rows(AUGUST, august)
    data_dir = write_tables(tmp_path, loans=original, loan_reissues=reissues)
    metrics = shuffled(compare_versions(*read_versions(spark, data_dir)))
    assert metrics["Shuffle Records Written"] == len(original + reissues)


def test_encoded_rows_shuffle_fewer_bytes_than_raw_columns(spark, sample_dir, shuffled):
    def measure_bytes_per_record(df):
        metrics = shuffled(df)
        return metrics["Shuffle Bytes Written"] / metrics["Shuffle Records Written"]

    baseline_df = LoanTables(spark, sample_dir).read("loan_reissues").distinct()
    assert measure_bytes_per_record(
        reissue_changes(spark, sample_dir)
    ) < 0.8 * measure_bytes_per_record(baseline_df)
