"""Test that every query with reference SQL matches its column names, types and rows."""

import pytest

from lendscope import examples
from lendscope.catalog import discover_queries, get_module_queries, find_sql_files
from lendscope.plans.cleaning.clean import read_clean_loans
from lendscope.plans.lenders.competitors import closest_competitors
from lendscope.sources.tables import LoanTables
from tests.support import assert_matches_sql, make_loan, recorded_work, write_tables

QUERIES = discover_queries() | get_module_queries(examples)
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimate_returns_no_rows_on_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "funded_rate_outliers",
        "state_density_curves",
        "state_linear_fits",
        "volume_vs_businesses",
    ],
)
def test_fits_handle_zero_variance_across_states(spark, tmp_path, name):
    states = ["AA", "BB", "CC"]
    data_dir = write_tables(
        tmp_path,
        loans=[make_loan("100.10", state=state) for state in states],
        state_counts=[(state, 10) for state in states],
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize(
    "name", ["state_report", "nonprofit_report", "industry_rollup", "loan_size_deciles"]
)
def test_extreme_amounts_that_sum_to_zero(spark, tmp_path, name):
    amounts = [
        sign + amount for sign in "+-" for amount in ("9999999999999999.99", "0.01")
    ]
    loans = [make_loan(amount, jobs_retained=2**31 - 1) for amount in amounts] * 20
    data_dir = write_tables(tmp_path, loans=loans)
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


def test_competitors_are_found_across_blocks(spark, sample_dir):
    clean_df = read_clean_loans(LoanTables(spark, sample_dir))
    competitors_df = closest_competitors(clean_df, 5, block_cells=4_000)
    assert_matches_sql(competitors_df, "lender_competitors", sample_dir)


def test_competitor_shuffle_records_grow_at_most_linearly_with_loans(spark, tmp_path):
    shuffle_record_counts = []
    for lender_count in (60, 240):
        loans = [
            make_loan(
                lender=f"Bank {lender_id}", zip=f"{(lender_id + offset) % 30:05d}"
            )
            for lender_id in range(lender_count)
            for offset in range(20)
        ]
        data_dir = write_tables(tmp_path / str(lender_count), loans=loans)
        clean_df = read_clean_loans(LoanTables(spark, data_dir))
        with recorded_work(spark, tmp_path / f"log-{lender_count}") as event_log:
            competitors_df = closest_competitors(clean_df, 5, block_cells=300)
            assert_matches_sql(competitors_df, "lender_competitors", data_dir)
        shuffle_metrics = (task["Shuffle Write Metrics"] for task in event_log.tasks)
        shuffle_record_counts.append(
            sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        )
    assert 0 < shuffle_record_counts[1] <= 4 * shuffle_record_counts[0]


def test_competitors_avoid_market_key_collisions_and_break_ties_by_code_point(
    spark, tmp_path
):
    # Synthetic edge-case lender names and locations.
    names = ["", "B", "a", "É", "\uff21", "\U0001f3e6", "B\x00"]
    loans = [make_loan(lender=prefix + suffix) for prefix in names for suffix in names]
    loans += [
        make_loan(lender="X", state="A:B", zip="1"),
        make_loan(lender="Y", state="A", zip="B:1"),
    ]
    data_dir = write_tables(tmp_path, loans=loans)
    competitors_df = QUERIES["lender_competitors"](spark, data_dir)
    assert_matches_sql(competitors_df, "lender_competitors", data_dir)
