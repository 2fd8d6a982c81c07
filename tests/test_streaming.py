"""Test that streaming results match batch results regardless of batching, order or failures."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendscope.schemas import LOOKUPS
from lendscope.sources import stored
from lendscope.streaming import intake, queries
from tests.awkward import AUGUST, JULY, build_edge_case_tables
from tests.support import (
    STATE_FILE_HEADER,
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_loan,
    loan_line,
    stop_at_commit,
    to_tuples,
    write_tables,
)

SOURCES = {
    queries.stream_file_intake: "loan_lines",
    queries.stream_clean_loans: "loans",
    queries.stream_state_report: "loans",
    queries.stream_weekly_approvals: "loans",
    queries.stream_latest_release_totals: "loan_reissues",
}


class StreamingSource:
    """An input directory with the edge-case lookup tables and one table streamed file by file."""

    def __init__(self, data_dir: Path, table: str) -> None:
        self.data_dir = str(data_dir)
        self._table = table
        self._files = data_dir / f"{table}.parquet"
        self._files.mkdir(parents=True)
        tables = build_edge_case_tables()
        for name in LOOKUPS:
            pq.write_table(
                arrow_table(name, tables[name]), data_dir / f"{name}.parquet"
            )
        rows = random.Random(0).sample(tables[table], len(tables[table]))
        self.thirds = [rows[start::3] for start in range(3)]

    def deliver(self, rows: list) -> None:
        file_index = len(list(self._files.iterdir()))
        pq.write_table(
            arrow_table(self._table, rows), self._files / f"{file_index}.parquet"
        )


def remove_batch_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash just before Spark commits it."""
    commit_files = list(output_dir.glob(f"*/checkpoint/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize(("query", "table"), SOURCES.items())
def test_shuffled_batches_match_sql_after_replay(
    spark, awkward_dir, tmp_path, query, table
):
    source = StreamingSource(tmp_path / "in", table)
    output_dir = tmp_path / "out"
    for batch_id, rows in enumerate(source.thirds):
        source.deliver(rows)
        result_df = query(spark, source.data_dir, str(output_dir))
        if batch_id == 1:
            remove_batch_commit(output_dir, batch_id)
    assert_matches_sql(result_df, query.__name__, awkward_dir)


def test_intake_recovers_from_crash_between_commits(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for cache_method in ("cache", "persist"):
        monkeypatch.setattr(type(spark.range(1)), cache_method, None)
    source = StreamingSource(tmp_path / "in", "loan_lines")
    output_dir = str(tmp_path / "out")
    source.deliver(source.thirds[0])
    queries.stream_file_intake(spark, source.data_dir, output_dir)
    source.deliver(source.thirds[1] + source.thirds[2])
    with stop_at_commit(2):
        queries.stream_file_intake(spark, source.data_dir, output_dir)
    stats_df = queries.stream_file_intake(spark, source.data_dir, output_dir)

    delivery = intake.get_intake_delivery(spark, f"{output_dir}/stream_file_intake")
    assert_matches_sql(stats_df, "stream_file_intake", awkward_dir)
    assert_matches_sql(delivery.records(), "merge_state_files", awkward_dir)
    assert delivery.quarantine().count() == sum(
        row.bad_lines for row in stats_df.collect()
    )


def test_intake_compacts_small_batches_despite_replay(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake, "BATCHES_PER_COMPACTION", 3)
    source = StreamingSource(tmp_path / "in", "loan_lines")
    output_dir = tmp_path / "out"
    for rows in source.thirds:
        source.deliver(rows)
        queries.stream_file_intake(spark, source.data_dir, str(output_dir))
    remove_batch_commit(output_dir, 2)
    stats_df = queries.stream_file_intake(spark, source.data_dir, str(output_dir))

    delivery = intake.get_intake_delivery(spark, f"{output_dir}/stream_file_intake")
    assert len(delivery.table.read().inputFiles()) == len(delivery.table.folders()) == 3
    assert_matches_sql(stats_df, "stream_file_intake", awkward_dir)
    assert_matches_sql(delivery.records(), "merge_state_files", awkward_dir)
    assert delivery.quarantine().count() == sum(
        row.bad_lines for row in stats_df.collect()
    )


def test_compaction_skips_large_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_BYTES", 20_000)
    table = stored.StoredTable(spark, str(tmp_path))
    for start, end in ((0, 20_000), (20_000, 20_001), (20_001, 20_003)):
        table.append(spark.range(start, end), notes={"end": end})
    large_folder = table.folders()[0]
    table.compact()
    assert len(table.folders()) == 2 and large_folder in table.folders()
    assert table.notes == {"end": 20_003}
    assert sorted(row.id for row in table.read().collect()) == list(range(20_003))


def test_intake_ingests_backdated_csv_files(spark, tmp_path):
    csv_dir = tmp_path / "files"
    output_dir = str(tmp_path / "out")
    (csv_dir / "small").mkdir(parents=True)
    # The truncated line is synthetic test data.
    for name, mtime in (("AA.csv", 1_600_000_000), ("BB.csv", 1_500_000_000)):
        (csv_dir / "small" / name).write_text(
            "\n".join([STATE_FILE_HEADER, loan_line(), "cut,off"])
        )
        os.utime(csv_dir / "small" / name, (mtime, mtime))
        stats_df = queries.stream_file_intake(
            spark, str(tmp_path), output_dir, csv_dir=str(csv_dir)
        )

    file_names = ["small/AA.csv", "small/BB.csv"]
    quarantine_df = intake.get_intake_delivery(
        spark, f"{output_dir}/stream_file_intake"
    ).quarantine()
    assert_same_rows(stats_df, [(name, 0, 1, 1, 1, 100) for name in file_names])
    assert_same_rows(quarantine_df, [(name, 3, "cut,off") for name in file_names])


@pytest.mark.parametrize(
    "query", [query for query, table in SOURCES.items() if table == "loans"]
)
def test_loan_streams_require_source_table_and_accept_csv(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path / "parquet", loans=[make_loan(100), make_loan(300, state="BB")]
    )
    csv_dir = tmp_path / "csv"
    shutil.copytree(data_dir, csv_dir, ignore=shutil.ignore_patterns("loans.parquet"))
    with pytest.raises(FileNotFoundError, match="no table loans"):
        query(spark, str(csv_dir))
    lines = [
        STATE_FILE_HEADER,
        loan_line("100"),
        STATE_FILE_HEADER,
        loan_line("300", state="BB"),
    ]
    (csv_dir / "loans.csv").write_text("\n".join(lines))
    assert_matches_sql(query(spark, str(csv_dir)), query.__name__, data_dir)


def test_newer_release_replaces_totals_and_older_counts_as_superseded(spark, tmp_path):
    source = StreamingSource(tmp_path / "in", "loan_reissues")
    steps = [
        (JULY, 1, ("AA", JULY, 1, 1, 2, 0)),
        (AUGUST, 20, ("AA", AUGUST, 1, 20, 2, 1)),
        (JULY, 300, ("AA", AUGUST, 1, 20, 2, 2)),
        (AUGUST, 4000, ("AA", AUGUST, 2, 4020, 4, 2)),
    ]
    for released_on, amount, expected in steps:
        source.deliver([{"released_on": released_on, **make_loan(amount)}])
        totals_df = queries.stream_latest_release_totals(
            spark, source.data_dir, str(tmp_path / "out")
        )
        assert to_tuples(totals_df) == [expected]
