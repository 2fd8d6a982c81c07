"""Tests for CSV I/O, stored tables and the shared working directory."""

from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendscope.schemas import LARGE_LOANS, LOANS, LOOKUPS, SchemaMismatch
from lendscope.sources import csv_files
from lendscope.sources.by_state import read_state, state_key
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import LoanTables
from lendscope.workspace import get_shared_folder, with_settings
from tests.awkward import BOM
from tests.support import (
    STATE_FILE_HEADER,
    assert_same_rows,
    loan_line,
    make_line_rows,
    to_tuples,
)


def test_scan_lookup_handles_quotes_and_crlf(spark, tmp_path):
    path = tmp_path / "sector_codes.csv"
    path.write_bytes(b'Code,Name\r\n07,"Nets, Herds"\r\n72,"The ""Inns"""')
    lookup_df = csv_files.scan_lookup(spark, str(path), LOOKUPS["sector_codes"])
    assert to_tuples(lookup_df) == [("07", "Nets, Herds"), ("72", 'The "Inns"')]
    assert csv_files.scan_lookup(spark, str(path)).dtypes == [
        ("Code", "int"),
        ("Name", "string"),
    ]


@pytest.mark.parametrize(
    ("name", "scan", "schema"),
    [
        ("loans", csv_files.scan_loans, LOANS),
        ("large_loans", csv_files.scan_large_loans, LARGE_LOANS),
    ],
)
def test_csv_round_trip_preserves_loans(spark, tiny_dir, tmp_path, name, scan, schema):
    loans = LoanTables(spark, tiny_dir).read(name)
    path = str(tmp_path / "csv")
    assert_same_rows(csv_files.export_csv(loans, path), loans)
    assert scan(spark, path).schema == schema
    assert_same_rows(scan(spark, path), loans.replace("", None))


def test_csv_round_trip_preserves_special_characters(frame, tmp_path):
    alphabet = ["a", ",", '"', " ", "\n", "\r", "\\", "#", "\t", "é", BOM]
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    df = frame(
        [(text, 1, text) for text in [*texts, None, "007"]], "a string, n int, b string"
    )
    assert_same_rows(csv_files.export_csv(df, str(tmp_path / "csv")), df)


def test_scan_shards_drops_repeated_headers_and_keeps_all_loans(spark, tmp_path):
    lines = [STATE_FILE_HEADER, loan_line()] * 2 + [BOM + STATE_FILE_HEADER]
    (tmp_path / "joined.csv").write_text("\n".join(lines))
    (tmp_path / "single.csv").write_text("\n".join([STATE_FILE_HEADER, loan_line("")]))
    shards = csv_files.scan_shards(spark, [str(path) for path in tmp_path.iterdir()])
    assert shards.schema == LOANS
    assert_same_rows(
        shards.select("loan_amount", "zip"),
        [(Decimal(100), "00101")] * 2 + [(None, "00101")],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "small/A+B 1%.csv": [f"line {i}\r" if i % 7 else "" for i in range(1, 900)],
        "large/all.csv": ["a\rb", "c"],
    }
    input_dir = tmp_path / "new [1] files"
    for name, lines in files.items():
        (input_dir / name).parent.mkdir(parents=True)
        (input_dir / name).write_bytes("\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert_same_rows(
        csv_files.read_lines(session, str(input_dir), "*/*"), make_line_rows(files)
    )


@pytest.mark.parametrize("file_count", [1, 12])
def test_line_numbers_are_stable_when_parallelism_increases(
    spark, tmp_path, file_count
):
    lines = [f"line {i}" for i in range(6_000 // file_count)]
    files = {f"{i}.csv": lines for i in range(file_count)}
    for name in files:
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    session.conf.set("spark.sql.files.openCostInBytes", "100")
    session.conf.set(parallelism_key, "3")
    result = csv_files.read_lines(session, str(tmp_path), "*.csv")
    session.conf.set(parallelism_key, "7")
    assert_same_rows(result, make_line_rows(files))


def test_large_loans_reader_drops_repeated_headers(spark, tmp_path):
    header = STATE_FILE_HEADER.replace("LoanAmount", "LoanRange,BusinessName,Address")
    (tmp_path / "large_loans.csv").write_text(
        "\n".join([header, loan_line("e,ACME,1 ST"), header])
    )
    assert to_tuples(
        LoanTables(spark, str(tmp_path)).read("large_loans")[["loan_range"]]
    ) == [("e",)]


def test_verify_raises_on_schema_mismatch(spark, frame, tmp_path):
    frame([(31,)], "sector_code int").write.parquet(
        str(tmp_path / "sector_codes.parquet")
    )
    with pytest.raises(
        SchemaMismatch, match="sector_code should be string, but is int.*missing"
    ):
        LoanTables(spark, str(tmp_path)).verify(["sector_codes"])


class TestStoredTable:
    @pytest.fixture
    def reopen(self, spark, tmp_path):
        return lambda: StoredTable(spark, str(tmp_path / "a [stored] table"))

    @pytest.fixture
    def rows(self, frame):
        return lambda *values: frame(values, "k string, n int")

    def test_replace_overwrites_rows_and_retains_old_files(
        self, reopen, rows, tmp_path
    ):
        reopen().replace(rows(("a", 1)))
        files_before = set(tmp_path.rglob("*"))
        reopen().replace(rows(("b", 2), ("b", 2)), notes={"why": "test"}, counted=True)
        assert to_tuples(reopen().read()) == [("b", 2)] * 2
        assert reopen().notes == {"why": "test", "row_count": 2}
        assert files_before < set(tmp_path.rglob("*"))

    def test_failed_write_leaves_table_unchanged(self, reopen, rows):
        reopen().replace(rows(("a", 1)))
        with pytest.raises(Exception, match="stopped"):
            reopen().replace(
                rows(("b", 2)).withColumn("n", F.raise_error("stopped").cast("int"))
            )
        assert to_tuples(reopen().read()) == [("a", 1)]

    def test_concurrent_writer_cannot_overwrite_commit(self, reopen, rows):
        first_writer, second_writer = reopen(), reopen()
        first_writer.replace(rows(("a", 1)))
        with pytest.raises(FileExistsError):
            second_writer.replace(rows(("b", 2)))
        assert to_tuples(reopen().read()) == [("a", 1)]

    def test_append_and_upsert(self, reopen, rows):
        reopen().append(rows(("a", 1), (None, 1)))
        reopen().append(rows(("b", 1)))
        reopen().upsert(rows((None, 2), ("c", 2)), ["k"])
        assert_same_rows(reopen().read(), [("a", 1), ("b", 1), (None, 2), ("c", 2)])

    def test_missing_table_raises_and_empty_table_keeps_schema(self, reopen, rows):
        with pytest.raises(FileNotFoundError):
            reopen().read()
        reopen().replace(rows(), {"part": F.col("k")})
        assert reopen().read().dtypes == [("k", "string"), ("n", "int")]
        assert reopen().read().isEmpty()

    def test_each_state_is_written_to_separate_partition(self, reopen, frame):
        states = ["AA", "aa", "AA\n", "", None, "no-state", "a/b=%", "É" * 300]
        reopen().replace(frame(zip(states), "state string"), {"state_key": state_key()})
        for state in states:
            assert to_tuples(read_state(reopen(), state)) == [(state,)]
        assert read_state(reopen(), "ZZ").isEmpty()


class TestSharedFolder:
    @staticmethod
    def session(master, conf):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master=master,
            setCheckpointDir=checkpoint_dirs.append,
            getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    def test_uses_configured_checkpoint_dir(self):
        session = self.session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        assert get_shared_folder(session) == "hdfs:///scratch"

    def test_rejects_local_warehouse_dir_on_cluster(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(
                self.session("yarn", {"spark.sql.warehouse.dir": "file:/work"})
            )

    @pytest.mark.parametrize(
        ("master", "warehouse"), [("local", "file:/w"), ("yarn", "hdfs:/w")]
    )
    def test_falls_back_to_warehouse_dir(self, master, warehouse):
        session = self.session(master, {"spark.sql.warehouse.dir": warehouse})
        assert get_shared_folder(session) == f"{warehouse}/lendscope-work"


def test_with_settings_applies_overrides_to_cloned_session(spark):
    timezone_key = "spark.sql.session.timeZone"
    partitions_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    session.conf.set(timezone_key, "Asia/Tokyo")
    session.conf.set(partitions_key, "3")
    with with_settings(session.range(2), {partitions_key: "7"}) as df:
        assert df.sparkSession.conf.get(timezone_key) == "Asia/Tokyo"
        assert df.sparkSession.conf.get(partitions_key) == "7"
        assert session.conf.get(partitions_key) == "3"
        assert to_tuples(df) == [(0,), (1,)]
    assert session.catalog.listTables("global_temp") == []
