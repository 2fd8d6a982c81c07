"""Read the source tables used by the queries."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lendscope.operators.hierarchy import ClassificationLookups
from lendscope.operators.sizing import repartition_if_small
from lendscope.schemas import COUNT_TABLES, FIRST_HEADERS, LOOKUPS, TABLES, check_schema
from lendscope.sources import csv_files
from lendscope.sources.folders import Folder, escape_glob

# Readers for the tables that support CSV input.
CSV_READERS = {
    "loans": csv_files.scan_shards,
    "large_loans": csv_files.scan_large_loans,
    **dict.fromkeys(LOOKUPS, csv_files.scan_lookup),
}


class LoanTables:
    """Reads ``<folder>/<table>.parquet``, falling back to ``<table>.csv`` (file or folder)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        if name in self._csv_tables:
            return CSV_READERS[name](self.spark, self._path(name), TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(self._path(name))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema. CSV has none, so it uses the declared schema."""
        if name in self._csv_tables:
            return self.read(name)
        return self.spark.read.parquet(self._path(name))

    def verify(self, names: Iterable[str]) -> None:
        """Raise ``SchemaMismatch`` if any of the tables does not match its declared schema."""
        for name in names:
            check_schema(self.read_as_stored(name), TABLES[name], name)

    def fingerprint(self, names: Iterable[str]) -> int:
        """Hash the tables' file metadata to detect changes. File contents are not read."""
        return self._fingerprint([self._path(name) for name in names])

    def lines_fingerprint(self, name: str, csv_dir: str | None, pattern: str) -> int:
        """Return the ``fingerprint`` of the files that ``file_lines`` reads."""
        path = f"{escape_glob(csv_dir)}/{pattern}" if csv_dir else self._path(name)
        return self._fingerprint([path])

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Read a table as a file stream. Its folder may be empty, but must exist."""
        file_name = self._path(name).rpartition("/")[2]
        if not Folder(self.spark, self.folder).find(file_name):
            raise FileNotFoundError(f"There is no table {name} in {self.folder}.")
        # A streaming source rejects a single file path, but a glob matches a file or a folder.
        pattern = f"{escape_glob(self.folder)}/{{{file_name}}}"
        if name in self._csv_tables:
            return csv_files.open_shards(
                reader, pattern, TABLES[name], FIRST_HEADERS[name]
            )
        return reader.schema(TABLES[name]).parquet(pattern)

    def file_lines(self, name: str, csv_dir: str | None, pattern: str) -> DataFrame:
        """Read raw lines from matching files in ``csv_dir`` if given, else from the named table."""
        if csv_dir:
            return csv_files.read_lines(self.spark, csv_dir, pattern)
        return repartition_if_small(self.read(name), "file_name")

    def classification(self) -> ClassificationLookups:
        """Read the three lookup tables of the industry hierarchy."""
        return ClassificationLookups(
            *(self.read(name) for name in ClassificationLookups._fields)
        )

    def business_counts(self, level: str) -> DataFrame:
        """Read business counts by state, sector, industry_group or industry."""
        return self.read(COUNT_TABLES[level])

    def all_business_counts(self) -> dict[str, DataFrame]:
        """Return the four business count tables, keyed by grouping column."""
        return {level: self.business_counts(level) for level in COUNT_TABLES}

    def _fingerprint(self, paths: list[str]) -> int:
        files = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        return files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def _path(self, name: str) -> str:
        return (
            f"{self.folder}/{name}.{'csv' if name in self._csv_tables else 'parquet'}"
        )

    @cached_property
    def _csv_tables(self) -> set[str]:
        folder = Folder(self.spark, self.folder)
        names = {name.removesuffix(".csv") for name in folder.find("*.csv")}
        return {
            name
            for name in names & set(CSV_READERS)
            if not folder.find(f"{name}.parquet")
        }
