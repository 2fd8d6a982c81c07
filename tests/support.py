"""Helpers for building small test tables and comparing results with DuckDB."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lendscope.catalog import build_reference_sql
from lendscope.schemas import TABLES
from lendscope.sources.folders import Folder

# Minimal lookup tables in which two sector codes share a name and one industry has a null name.
LOOKUP_ROWS = {
    "sector_codes": [("31", "Making"), ("33", "Making"), ("72", "Food")],
    "group_codes": [("3111", "Feed"), ("3321", "Forges"), ("7225", "Eateries")],
    "industry_codes": [
        ("311111", "Pet Feed"),
        ("332111", "Iron Forges"),
        ("722511", "Diners"),
        ("722512", None),
    ],
    "state_counts": [("AA", 10), ("BB", 4)],
    "sector_counts": [("Making", 8), ("Food", 6)],
    "group_counts": [("Feed", 5), ("Forges", 3), ("Eateries", 6)],
    "industry_counts": [("Pet Feed", 5), ("Iron Forges", 3), ("Diners", 6)],
}

_LOAN_DEFAULTS = {
    "city": "ELM",
    "state": "AA",
    "zip": "00101",
    "naics_code": "722511",
    "business_type": "Firm",
    "race_ethnicity": "Unanswered",
    "gender": "Unanswered",
    "veteran": "Unanswered",
    "non_profit": None,
    "jobs_retained": 2,
    "date_approved": "04/15/2020",
    "lender": "First Bank",
    "cd": "AA-01",
}

STATE_FILE_HEADER = (
    "LoanAmount,City,State,Zip,NAICSCode,BusinessType,RaceEthnicity,Gender,Veteran,NonProfit,"
    "JobsRetained,DateApproved,Lender,CD"
)


def make_loan(amount=10_000, **changes) -> dict:
    """Build a synthetic loan that passes cleaning unless ``changes`` makes it invalid."""
    return {
        "loan_amount": None if amount is None else Decimal(str(amount)),
        **_LOAN_DEFAULTS,
        **changes,
    }


def make_large_loan(
    name="ACME", address="1 MAIN ST", band="e $150k to $350k", **changes
) -> dict:
    """Build a synthetic large loan, which has a loan range instead of an exact amount."""
    return {
        "loan_range": band,
        "business_name": name,
        "address": address,
        **_LOAN_DEFAULTS,
        **changes,
    }


def loan_line(amount="100", **changes) -> str:
    """Build a synthetic CSV line for a state file, without validating or quoting the fields."""
    fields = {"loan_amount": amount, **_LOAN_DEFAULTS, **changes}.values()
    return ",".join("" if field is None else str(field) for field in fields)


def make_line_rows(lines_by_file: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Return a (file name, line number, line) row for each line, numbered from 1 per file."""
    return [
        (file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def arrow_table(name: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using the schema of input table ``name``."""
    schema = to_arrow_schema(TABLES[name])
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write all input tables as Parquet. Lookups default to ``LOOKUP_ROWS``, the rest to empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        rows = tables.get(name, LOOKUP_ROWS.get(name, []))
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for query ``name`` in DuckDB."""
    return run_duckdb(data_dir, build_reference_sql(name))


def to_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a result to a list of tuples, preserving row order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(
    actual, expected, rel_tol: float = 1e-8, abs_tol: float = 1e-9
) -> None:
    """Assert that rows match in any order: doubles within a tolerance, other values exactly."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        matches = (
            (
                math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the reference SQL for query ``name``."""
    actual = result_df.toArrow()
    expected = run_reference_sql(name, data_dir)
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Inject and expect a failure at a job's n-th commit, after its data files are written."""
    commit_counter = count(1)
    create_text = Folder.create_text

    def commit_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(commit_counter) >= number:
            raise RuntimeError("stopped by the test")
        create_text(folder, name, text)

    with patch.object(Folder, "create_text", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def recorded_work(spark: SparkSession, folder: Path) -> Iterator[SimpleNamespace]:
    """Capture the Spark event log for the enclosed block.

    On exit, the yielded object holds the physical plans in ``plans`` and task metrics in ``tasks``.
    """
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    event_log = SimpleNamespace()
    try:
        yield event_log
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = [
        json.loads(line) for line in (folder / "events").read_bytes().splitlines()
    ]
    event_log.plans, event_log.tasks = (
        [event[field] for event in events if field in event]
        for field in ("physicalPlanDescription", "Task Metrics")
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    non_numeric = [
        str(value) for value in row if not isinstance(value, float | int | Decimal)
    ]
    exact_numeric = [value for value in row if isinstance(value, int | Decimal)]
    return (
        non_numeric,
        exact_numeric,
        [value for value in row if isinstance(value, float)],
    )
