"""Entry points for the reports. Pass ``states`` to filter the loans to those states."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.joins import join_null_safe
from lendscope.operators.rows import filter_by_values, run_sql_on_view
from lendscope.operators.sizing import broadcast_if_small
from lendscope.plans.cleaning.clean import clean_loans, read_clean_loans
from lendscope.plans.reports.builders import build_report
from lendscope.plans.reports.study import ingest_loans, run_study
from lendscope.schemas import COUNT_TABLES, LOOKUPS
from lendscope.sources.tables import LoanTables
from lendscope.workspace import resolve_output_folder

States = Sequence[str] | None

DISTRICT_TOTALS_SQL = """
    SELECT state, cd,
           count(*) AS loan_count,
           CAST(sum(loan_amount) AS DOUBLE) / 1000000 AS loan_amount_m,
           sum(jobs_retained) / 1000 AS jobs_k
    FROM clean_loans
    GROUP BY state, cd
    ORDER BY state, cd
"""


def run_loan_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    states: States = None,
) -> DataFrame:
    """Run the study from state files to written reports, resuming an interrupted run.

    Malformed lines are quarantined. Outputs are rebuilt when the input files or states change.
    """
    tables = LoanTables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/study"
    source_args = ("loan_lines", csv_dir, "small/*")
    file_inputs = {"files": tables.lines_fingerprint(*source_args)}
    loans = ingest_loans(
        spark, partial(tables.file_lines, *source_args), folder, file_inputs
    )
    clean_df = clean_loans(
        filter_by_values(loans, "state", states), tables.classification()
    )
    inputs = {
        **file_inputs,
        "lookups": tables.fingerprint(LOOKUPS),
        "states": _normalize_states(states),
    }
    return run_study(clean_df, tables.all_business_counts(), folder, inputs)


def study_chosen_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: States = None,
) -> DataFrame:
    """Run the study on the master table for ``states``; by default, those with business counts."""
    tables = LoanTables(spark, data_dir)
    counts = tables.all_business_counts()
    clean_df = filter_by_values(read_clean_loans(tables), "state", states)
    if states is None:
        clean_df = join_null_safe(
            clean_df, broadcast_if_small(counts["state"]), ["state"], "left_semi"
        )
    inputs = {
        "tables": tables.fingerprint(["loans", *LOOKUPS]),
        "states": _normalize_states(states),
    }
    return run_study(
        clean_df,
        counts,
        f"{resolve_output_folder(spark, output_dir)}/state_study",
        inputs,
    )


def state_report(
    spark: SparkSession, data_dir: str, states: States = None
) -> DataFrame:
    """Compare each state's loans with its business count and the national average loan."""
    return _run_report(spark, data_dir, "state", states)


def sector_report(
    spark: SparkSession, data_dir: str, states: States = None
) -> DataFrame:
    """Compare each sector's loans with its business count and the overall average loan."""
    return _run_report(spark, data_dir, "sector", states)


def industry_group_report(
    spark: SparkSession, data_dir: str, states: States = None
) -> DataFrame:
    """Compare each industry group's loans with its business count and the overall average loan."""
    return _run_report(spark, data_dir, "industry_group", states)


def industry_report(
    spark: SparkSession, data_dir: str, states: States = None
) -> DataFrame:
    """Compare each industry's loans with its business count and the overall average loan."""
    return _run_report(spark, data_dir, "industry", states)


def business_type_report(
    spark: SparkSession, data_dir: str, states: States = None
) -> DataFrame:
    """Return the top ten business types by loan count, formatted for display."""
    return _run_report(spark, data_dir, "business_type", states)


def race_report(spark: SparkSession, data_dir: str, states: States = None) -> DataFrame:
    """Aggregate loan count, loan amount and jobs by owner race or ethnicity."""
    return _run_report(spark, data_dir, "race_ethnicity", states)


def gender_report(
    spark: SparkSession, data_dir: str, states: States = None
) -> DataFrame:
    """Aggregate loan count, loan amount and jobs by owner gender."""
    return _run_report(spark, data_dir, "gender", states)


def veteran_report(
    spark: SparkSession, data_dir: str, states: States = None
) -> DataFrame:
    """Aggregate loan count, loan amount and jobs by owner veteran status."""
    return _run_report(spark, data_dir, "veteran", states)


def nonprofit_report(
    spark: SparkSession, data_dir: str, states: States = None
) -> DataFrame:
    """Break down loan count, loan amount and jobs by non-profit status."""
    return _run_report(spark, data_dir, "non_profit", states)


def sql_over_clean_loans(
    spark: SparkSession,
    data_dir: str,
    statement: str = DISTRICT_TOTALS_SQL,
    view: str = "clean_loans",
) -> DataFrame:
    """Run a SQL statement against a view of the cleaned loans; by default, totals per district."""
    return run_sql_on_view(
        read_clean_loans(LoanTables(spark, data_dir)), view, statement
    )


def _run_report(
    spark: SparkSession, data_dir: str, key: str, states: States
) -> DataFrame:
    tables = LoanTables(spark, data_dir)
    counts = tables.business_counts(key) if key in COUNT_TABLES else None
    return build_report(
        filter_by_values(read_clean_loans(tables), "state", states), key, counts
    )


def _normalize_states(states: States) -> list[str] | None:
    return None if states is None else sorted(set(states))
