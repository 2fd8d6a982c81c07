"""Tests for batch job outputs, idempotent reruns and recovery from interrupted runs."""

from decimal import Decimal

import pytest

from lendscope.plans.cleaning import queries as cleaning
from lendscope.plans.cleaning.clean import INPUTS
from lendscope.plans.cleaning.editions import ClassifiedLoans
from lendscope.plans.intake import queries as intake
from lendscope.plans.intake.deliveries import Delivery
from lendscope.plans.reissues import queries as reissues
from lendscope.plans.reports.queries import (
    run_loan_study,
    state_report,
    study_chosen_states,
)
from lendscope.schemas import LOOKUPS
from lendscope.sources import by_state
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import LoanTables
from tests.awkward import AUGUST, JULY, SEPTEMBER, build_edge_case_tables
from tests.support import (
    STATE_FILE_HEADER,
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    make_loan,
    loan_line,
    make_line_rows,
    recorded_work,
    stop_at_commit,
    to_tuples,
    write_tables,
)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def write_tables_with_releases(data_dir, dates, **overrides) -> str:
    """Write the edge-case tables, keeping only the reissues released on the given dates."""
    tables = build_edge_case_tables()
    tables["loan_reissues"] = [
        r for r in tables["loan_reissues"] if r["released_on"] in dates
    ]
    return write_tables(data_dir, **{**tables, **overrides})


def test_cleaning_records_row_counts_in_table_metadata(spark, awkward_dir, out):
    clean_df = cleaning.clean_loans(spark, awkward_dir, out)
    rejected_df = cleaning.rejected_loans(spark, awkward_dir, out)
    assert StoredTable(spark, f"{out}/clean_loans").notes == {
        "inputs": LoanTables(spark, awkward_dir).fingerprint(INPUTS),
        "rows_before": clean_df.count() + rejected_df.count(),
        "row_count": clean_df.count(),
    }
    unknown_group_df = StoredTable(spark, f"{out}/rejected_loans").read(
        rejected_as="unknown_group"
    )
    assert_same_rows(unknown_group_df, rejected_df.filter("reason = 'unknown_group'"))


def test_reports_reuse_cleaned_table_until_inputs_change(spark, tmp_path):
    data_dir = write_tables(tmp_path, **build_edge_case_tables())
    clean_df = cleaning.clean_loans(spark, data_dir, output_dir=data_dir)
    report = state_report(spark, data_dir)
    assert set(clean_df.inputFiles()) < set(report.inputFiles())
    assert_matches_sql(report, "state_report", data_dir)

    write_tables(tmp_path, loans=[make_loan()])
    assert [row.loan_count for row in state_report(spark, data_dir).collect()] == [1]


def test_merge_state_files_is_idempotent_for_master_and_quarantine(
    spark, tmp_path, out
):
    # The malformed lines are synthetic test data.
    files = {
        "small/AA-001.csv": [
            STATE_FILE_HEADER,
            loan_line(),
            "",
            loan_line("ten") + "\r",
        ],
        "small/BB-001.csv": [STATE_FILE_HEADER, "cut,off", loan_line("7", state="BB")],
        "large/all-001.csv": ["LoanRange,", "too,short"],
    }
    data_dir = write_tables(tmp_path / "in", loan_lines=make_line_rows(files))
    intake.merge_state_files(spark, data_dir, out)
    assert intake.merge_state_files(spark, data_dir, out).count() == 2

    master = Delivery(StoredTable(spark, f"{out}/state_files"))
    assert to_tuples(master.records_of("BB").select("loan_amount")) == [(Decimal(7),)]
    assert len(master.records_of("BB").inputFiles()) == 1
    assert_same_rows(
        master.quarantine(),
        [
            ("small/AA-001.csv", 4, loan_line("ten") + "\r"),
            ("small/BB-001.csv", 2, "cut,off"),
        ],
    )

    assert intake.load_large_loans(spark, data_dir, out).isEmpty()
    large_loans = Delivery(
        StoredTable(spark, f"{out}/large_loan_files"), by_state=False
    )
    assert to_tuples(large_loans.quarantine()) == [
        ("large/all-001.csv", 2, "too,short")
    ]


def test_lookup_files_are_loaded_as_typed_tables(spark, awkward_dir, out):
    intake.load_lookup_files(spark, awkward_dir, out)
    counts = (
        StoredTable(spark, f"{out}/lookup_files/state_counts").read().drop("file_name")
    )
    quarantine = StoredTable(spark, f"{out}/lookup_quarantine").read()
    assert counts.drop("line_no").schema == LOOKUPS["state_counts"]
    assert_same_rows(counts, [("AA", 10, 2), ("DD", 7, 5), ("FF", None, 7)])
    assert_same_rows(
        quarantine.filter("file_name = 'state_counts.csv'").drop("file_name"),
        [(3, "BB,n/a"), (4, 'CC,"1,250"'), (6, "EE,-1")],
    )


def test_upsert_lookups_is_idempotent(spark, awkward_dir, out):
    first_run = intake.upsert_lookups(spark, awkward_dir, out)
    second_run = intake.upsert_lookups(spark, awkward_dir, out)
    assert_same_rows(second_run.drop("action"), first_run.drop("action"))
    assert to_tuples(second_run.select("action").distinct()) == [("unchanged",)]
    for name, schema in LOOKUPS.items():
        lookup_df = StoredTable(spark, f"{out}/lookups/{name}").read()
        keys = [key for key, _ in to_tuples(lookup_df)]
        assert lookup_df.schema == schema
        assert len(set(keys)) == len(keys) > 0


def test_study_reprocesses_changed_files_and_quarantines_malformed_lines(
    spark, tmp_path, out
):
    def run_study(*lines):
        line_rows = make_line_rows({"small/AA-001.csv": [STATE_FILE_HEADER, *lines]})
        data_dir = write_tables(tmp_path / "in", loan_lines=line_rows)
        totals = run_loan_study(spark, data_dir, out, states=["AA"]).filter(
            "report = 'gender'"
        )
        return totals.first().loan_amount

    assert run_study(loan_line("1")) == 1
    # The truncated line is synthetic test data.
    assert (
        run_study(loan_line("20"), "cut,off", loan_line("300"), loan_line(state="BB"))
        == 320
    )
    quarantine = Delivery(StoredTable(spark, f"{out}/study/state_files")).quarantine()
    assert to_tuples(quarantine) == [("small/AA-001.csv", 3, "cut,off")]
    assert (
        StoredTable(spark, f"{out}/study/state_report").read().first().loan_count == 2
    )


def test_study_is_recomputed_only_when_selected_states_change(spark, tmp_path, out):
    loans = [make_loan(1), make_loan(20, state="BB"), make_loan(300, state="TT")]
    data_dir = write_tables(tmp_path / "in", loans=loans)
    for states, expected_total in (
        (["AA"], 1),
        (["TT", "BB"], 320),
        (["BB", "TT", "BB"], 320),
    ):
        study_chosen_states(spark, data_dir, out, states)
        report = StoredTable(spark, f"{out}/state_study/gender_report").read()
        assert report.first().loan_amount == expected_total
    assert max(path.name for path in tmp_path.rglob("_commits/*.json")) == "000002.json"


def test_state_extract_rerun_overwrites_previous_output(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "in", loans=[make_loan(), make_loan(state="BB")])
    assert intake.state_extract(spark, data_dir, out).count() == 2
    assert intake.state_extract(spark, data_dir, out, states=["BB"]).count() == 1


def test_lookup_update_relabels_and_recovers_loans(spark, tmp_path, out):
    codes = ["722511", "311111", "722512", "990000", "880000"]
    loans = [
        *(make_loan(naics_code=code) for code in codes),
        make_loan(naics_code="722512", city=None),
    ]
    lookup_files = {
        "industry_codes.csv": ["Code,Name", "722511,Bistros", "722512,Stalls"],
        "sector_codes.csv": ["Code,Name", "99,Other"],
    }
    data_dir = write_tables(
        tmp_path / "in", loans=loans, lookup_lines=make_line_rows(lookup_files)
    )
    changes = cleaning.reclassify_loans(spark, data_dir, out)[
        "change", "industry", "old_industry"
    ]
    assert_same_rows(
        changes, [("relabelled", "Bistros", "Diners"), ("recovered", "Stalls", None)]
    )
    classified_loans = ClassifiedLoans(StoredTable(spark, f"{out}/reclassified/loans"))
    reasons = ["incomplete", "unknown_sector", "unknown_group", "unknown_industry"]
    assert [classified_loans.quarantined(reason).count() for reason in reasons] == [
        1,
        1,
        1,
        0,
    ]
    assert classified_loans.cleaned().count() == 3


def test_reclassify_loans_writes_without_sorting(spark, awkward_dir, tmp_path, out):
    conf_before = spark.conf.getAll
    with recorded_work(spark, tmp_path / "log") as event_log:
        changes = cleaning.reclassify_loans(spark, awkward_dir, out)
    write_plans = [
        plan
        for plan in event_log.plans
        if "WriteFiles" in plan and "loan_amount" in plan
    ]
    assert write_plans
    assert not any("Sort" in plan for plan in write_plans)
    assert spark.conf.getAll == conf_before
    assert_matches_sql(changes, "reclassify_loans", awkward_dir)


@pytest.mark.parametrize(
    "days", [(JULY, AUGUST, SEPTEMBER), (SEPTEMBER, JULY, AUGUST, JULY)]
)
def test_releases_in_any_order_skip_unaffected_partitions(
    spark, awkward_dir, tmp_path, out, days
):
    cc_partition_dirs = set()
    for i, release_date in enumerate(days):
        data_dir = write_tables_with_releases(tmp_path / str(i), [release_date])
        master = reissues.apply_reissued_files(spark, data_dir, out)
        cc_partition_dirs.update(
            StoredTable(spark, f"{out}/master_loans").folders(state_key="CC")
        )
    assert_matches_sql(master, "apply_reissued_files", awkward_dir)
    assert len(cc_partition_dirs) == 1


def test_master_table_write_tasks_use_no_execution_memory(
    spark, awkward_dir, tmp_path, out
):
    with recorded_work(spark, tmp_path / "log") as event_log:
        master = reissues.apply_reissued_files(spark, awkward_dir, out)
    write_tasks = [
        task for task in event_log.tasks if task["Output Metrics"]["Records Written"]
    ]
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}
    assert_matches_sql(master, "apply_reissued_files", awkward_dir)


def test_writing_many_states_respects_task_row_limit(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(by_state, "TASK_ROWS", 100)
    loans = [make_loan(state=f"S{i}") for i in range(140)]
    loans += [
        make_loan(amount, state=state)
        for amount in range(200)
        for state in ("AA", None)
    ]
    release = [{"released_on": JULY, **make_loan(7, state="S1")}]
    data_dir = write_tables(tmp_path / "in", loans=loans, loan_reissues=release)
    with recorded_work(spark, tmp_path / "log") as event_log:
        master = reissues.apply_reissued_files(spark, data_dir, out)
    assert (
        max(task["Output Metrics"]["Records Written"] for task in event_log.tasks)
        <= 100
    )
    assert_matches_sql(master, "apply_reissued_files", data_dir)


@pytest.mark.parametrize(
    ("query", "last_commit"),
    [
        (reissues.apply_reissued_files, 2),
        (reissues.refresh_industry_totals, 3),
        (cleaning.reclassify_loans, 5),
    ],
)
def test_interrupted_update_resumes_and_rerun_is_noop(
    spark, awkward_dir, tmp_path, query, last_commit
):
    with stop_at_commit(last_commit):
        query(spark, awkward_dir, str(tmp_path))
    query(spark, awkward_dir, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), query.__name__, awkward_dir
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_incremental_refresh_requires_only_new_releases(
    spark, awkward_dir, tmp_path, out
):
    reissues.refresh_industry_totals(
        spark, write_tables_with_releases(tmp_path / "first", [JULY]), out
    )
    incremental_dir = write_tables_with_releases(
        tmp_path / "later", [AUGUST, SEPTEMBER], loans=[]
    )
    history = reissues.refresh_industry_totals(spark, incremental_dir, out)
    assert_matches_sql(history, "refresh_industry_totals", awkward_dir)


def test_totals_match_full_recompute_for_out_of_order_releases(spark, tmp_path, out):
    steps = [
        (AUGUST, make_loan(200), {AUGUST: 210}),
        (AUGUST, make_loan(5_000, state="BB"), {AUGUST: 5_200}),
        (JULY, make_loan(70, state="BB"), {JULY: 71, AUGUST: 5_200}),
        (JULY, make_loan(None), {JULY: 70, AUGUST: 5_200}),
    ]
    for release_date, row, expected_totals in steps:
        data_dir = write_tables(
            tmp_path / "in",
            loans=[make_loan(1), make_loan(10, state="BB")],
            loan_reissues=[{"released_on": release_date, **row}],
        )
        history = reissues.refresh_industry_totals(spark, data_dir, out)
        assert dict(to_tuples(history["as_of", "loan_amount"])) == expected_totals


def test_matching_distinguishes_corrected_withdrawn_and_late_loans(spark, tmp_path):
    initial = [
        make_loan(1),
        make_loan(100, jobs_retained=None),
        make_loan(90),
        make_loan(7, lender="Gone"),
    ]
    initial += [make_loan(500, zip=None)] * 3
    july = [
        make_loan(1),
        make_loan(100, jobs_retained=5),
        make_loan(110),
        make_loan(7, lender="New"),
    ]
    july += [make_loan(500, zip=None)] + [make_loan(400, zip=None, jobs_retained=1)] * 2
    releases = [{"released_on": JULY, **row} for row in july]
    releases += [{"released_on": AUGUST, **row} for row in july[1:]]
    data_dir = write_tables(tmp_path, loans=initial, loan_reissues=releases)
    changes = reissues.match_corrected_loans(spark, data_dir)
    assert_same_rows(
        changes.select(changes.columns[1:9]),
        [
            (JULY, None, "corrected", 1, 100, None, 100, 5),
            (JULY, None, "corrected", 1, 90, 2, 110, 2),
            (JULY, None, "corrected", 2, 500, 2, 400, 1),
            (JULY, None, "withdrawn", 1, 7, 2, None, None),
            (JULY, None, "late", 1, None, None, 7, 2),
            (AUGUST, JULY, "withdrawn", 1, 1, 2, None, None),
        ],
    )


def test_matching_reconciles_with_added_and_removed_counts(spark, data_dir):
    actual_counts = (
        reissues.match_corrected_loans(spark, data_dir)
        .selectExpr(
            "state",
            "released_on",
            "if(change = 'withdrawn', 0, copies) AS added",
            "if(change = 'late', 0, copies) AS removed",
        )
        .groupBy("state", "released_on")
        .sum("added", "removed")
    )
    columns = ["state", "released_on", "added_count", "removed_count"]
    expected_counts = to_tuples(
        run_reference_sql("reissue_changes", data_dir).select(columns)
    )
    assert_same_rows(
        actual_counts, [row for row in expected_counts if row[2:] != (0, 0)]
    )
