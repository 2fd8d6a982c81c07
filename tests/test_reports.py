"""Tests for the reports and the CLI, using small datasets that can be verified by hand."""

import csv

import pytest

from lendscope import cli
from lendscope.catalog import discover_queries
from lendscope.plans.amounts.queries import bunched_amounts
from lendscope.plans.cleaning.queries import cleaning_funnel
from lendscope.plans.reports import queries as reports
from lendscope.plans.reports.builders import REPORT_NAMES
from lendscope.schemas import CLEAN_LOANS
from tests.support import (
    LOOKUP_ROWS,
    STATE_FILE_HEADER,
    assert_same_rows,
    make_loan,
    loan_line,
    to_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def eight_loans(tmp_path_factory):
    loans = [
        make_loan(10_000, naics_code="311111", jobs_retained=2),
        make_loan(30_000, naics_code="332111", jobs_retained=6, non_profit="Y"),
        make_loan(80_000, state="BB", jobs_retained=8),
        make_loan(20_000, state="TT", jobs_retained=1),
        make_loan(50_000, state="BB", city=None),
        *(
            make_loan(50_000, state="BB", naics_code=code)
            for code in ("999990", "729911", "722599")
        ),
    ]
    return write_tables(tmp_path_factory.mktemp("eight"), loans=loans)


def test_each_cleaning_stage_drops_one_loan(spark, eight_loans):
    stages = cleaning_funnel(spark, eight_loans).collect()
    assert [stage.rows_left for stage in stages] == [8, 7, 6, 5, 4]


def test_overall_average_includes_only_reported_groups(spark, eight_loans):
    assert_same_rows(
        reports.state_report(spark, eight_loans),
        [
            ("AA", 2, 10, 0.04, 0.008, 0.2, 0.2, 40_000.0, 20_000.0, -20_000.0, 0.5),
            ("BB", 1, 4, 0.08, 0.008, 0.1, 0.25, 40_000.0, 80_000.0, 40_000.0, 2.0),
        ],
    )
    sectors = reports.sector_report(spark, eight_loans)[
        "sector", "loan_count", "overall_avg"
    ]
    assert to_tuples(sectors) == [("Food", 2, 35_000), ("Making", 2, 35_000)]


@pytest.mark.parametrize(("key", "name"), REPORT_NAMES.items())
def test_report_rows_are_sorted(spark, awkward_dir, key, name):
    sort_column = "position" if key == "business_type" else key
    values = [
        row[sort_column]
        for row in discover_queries()[name](spark, awkward_dir).collect()
    ]
    assert len(values) > 1
    assert values == sorted(values)


@pytest.fixture(scope="module")
def four_loans(tmp_path_factory):
    """Write four loans in one state, with a total of $100,000 and an average of $25,000."""
    loans = [
        make_loan(10_000, city="OAKDALE", lender="A", jobs_retained=1, gender="F"),
        make_loan(20_000, city="OAKDALE", lender="A", jobs_retained=2, gender="M"),
        make_loan(30_000, city="OAKDAEL", lender="B", jobs_retained=15, gender="M"),
        make_loan(
            40_000,
            zip="2",
            lender="C",
            jobs_retained=2,
            gender="F",
            naics_code="311111",
        ),
    ]
    return write_tables(tmp_path_factory.mktemp("four"), loans=loans)


EXPECTED_REPORT_ROWS = {
    "city_report": [
        ("AA", "OAKDALE", 3, 60_000, 18, 1, 0.8),
        ("AA", "ELM", 1, 40_000, 2, 0, 1.6),
    ],
    "zip_report": [
        (
            "AA",
            "00101",
            "OAKDALE",
            "A",
            3,
            60_000,
            18,
            2,
            (2 / 3) ** 2 + (1 / 3) ** 2,
            0.8,
        ),
        ("AA", "2", "ELM", "C", 1, 40_000, 2, 1, 1.0, 1.6),
    ],
    "like_for_like_owner_index": [
        ("gender", "F", 2, 25_000, 30_000, 25 / 30),
        ("gender", "M", 2, 25_000, 20_000, 25 / 20),
        ("race_ethnicity", "Unanswered", 4, 25_000, 25_000, 1),
        ("veteran", "Unanswered", 4, 25_000, 25_000, 1),
        ("non_profit", "N", 4, 25_000, 25_000, 1),
    ],
    "lender_influence_on_state": [
        ("AA", 1, "B", 1, 0.3, 0.2, 5 / 70),
        ("AA", 2, "C", 1, 0.4, 0.2, 18 / 60),
        ("AA", 3, "A", 2, 0.3, 0.2, 17 / 70),
    ],
    "amount_distribution_by_state": [("AA", 4, 13_000, 25_000, 37_000, 39_700, 0.25)],
}


@pytest.mark.parametrize("name", EXPECTED_REPORT_ROWS)
def test_reports_match_hand_calculated_results(spark, four_loans, name):
    assert_same_rows(
        discover_queries()[name](spark, four_loans), EXPECTED_REPORT_ROWS[name]
    )


def test_state_report_reads_concatenated_csv_files(spark, tmp_path):
    lines = [
        STATE_FILE_HEADER,
        loan_line("100"),
        STATE_FILE_HEADER,
        loan_line("300", state="BB"),
    ]
    (tmp_path / "loans.csv").write_text("\n".join(lines))
    for name, rows in LOOKUP_ROWS.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([("Key", "Value"), *rows])
    report = reports.state_report(spark, str(tmp_path))[
        "state", "funded_rate", "avg_index"
    ]
    assert to_tuples(report) == [("AA", 0.1, 0.5), ("BB", 0.25, 1.5)]


def test_detects_single_bunched_amount_in_sample_data(spark, sample_dir):
    assert [row.amount for row in bunched_amounts(spark, sample_dir).collect()] == [
        21_500
    ]


def test_custom_sql_can_select_all_clean_loan_columns(spark, eight_loans):
    result = reports.sql_over_clean_loans(
        spark, eight_loans, "SELECT * FROM mine", view="mine"
    )
    assert (result.columns, result.count()) == (CLEAN_LOANS.names, 4)


def test_cli_passes_options_and_saves_output(spark, eight_loans, tmp_path):
    cli.main(
        [
            "amount_histograms",
            eight_loans,
            "--bins",
            "2",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3 * 2


@pytest.mark.usefixtures("spark")
def test_cli_prints_results(eight_loans, capsys):
    cli.main(["state_extract", eight_loans, "--states", "AA", "TT", "--excluded-types"])
    assert capsys.readouterr().out.count("First Bank") == 3
    cli.main(["sector_funding_split", eight_loans, "--labels", '{"Food": "Eats"}'])
    assert "Eats" in capsys.readouterr().out


@pytest.mark.parametrize("arguments", [[], *([name] for name in discover_queries())])
def test_cli_prints_help_for_every_command(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "usage: lendscope" in capsys.readouterr().out
