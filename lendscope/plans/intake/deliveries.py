"""Storage for ingested loan files: typed records and quarantined lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.schemas import FILE_LINES
from lendscope.sources.by_state import read_state, state_key
from lendscope.sources.records import BAD, GOOD, bad_lines, good_records
from lendscope.sources.stored import Notes, StoredTable

RECORDS = "records"
QUARANTINE = "quarantine"
SKIPPED = "skipped"


class Delivery:
    """Valid records and malformed lines from parsed files, stored as partitions of one table.

    Both partitions come from a single write, so each line is parsed once, nothing is cached, and
    the two stay consistent. Records are also partitioned by state unless ``by_state`` is false.
    This needs no shuffle because the source files already group rows by state.
    """

    def __init__(self, table: StoredTable, by_state: bool = True) -> None:
        self.table = table
        self._by_state = by_state

    def replace(self, parsed: DataFrame, notes: Notes | None = None) -> None:
        """Overwrite the table with the valid and malformed lines."""
        lines = _project_for_storage(parsed.filter(F.col("kind").isin(GOOD, BAD)))
        self.table.replace(lines, self._partitions(), notes)

    def append(self, parsed: DataFrame, batch_id: int, notes: Notes) -> None:
        """Append a batch, writing blank and header lines to a third partition for counting."""
        partitions = {"batch": F.lit(batch_id), **self._partitions()}
        self.table.append(_project_for_storage(parsed), partitions, notes)

    def compact(self) -> None:
        """Compact the small appended batches within each partition."""
        self.table.compact(self._partitions())

    def lines_of(self, batch_id: int) -> DataFrame:
        """Read all lines, with their ``kind``, of a batch appended since the last ``compact``."""
        return self.table.read(batch=str(batch_id))

    def records(self) -> DataFrame:
        """Read the valid lines as typed records."""
        return good_records(self.table.read(section=RECORDS))

    def records_of(self, state: str | None) -> DataFrame:
        """Read one state's records without scanning other states' partitions."""
        if not self._by_state:
            raise ValueError("This delivery is not laid out by state.")
        return good_records(read_state(self.table, state, section=RECORDS))

    def quarantine(self) -> DataFrame:
        """Read the malformed lines with their file names and line numbers."""
        return bad_lines(self.table.read(section=QUARANTINE))

    def _partitions(self) -> dict[str, Column]:
        kind = F.col("kind")
        section = (
            F.when(kind == GOOD, RECORDS)
            .when(kind == BAD, QUARANTINE)
            .otherwise(SKIPPED)
        )
        return {"section": section} | (
            {"state_key": state_key()} if self._by_state else {}
        )


def _project_for_storage(parsed: DataFrame) -> DataFrame:
    """Keep values for valid lines and text for malformed ones; nulls take no space in Parquet."""
    is_valid = F.col("kind") == GOOD
    is_malformed = F.col("kind") == BAD
    fields = parsed.drop("kind", *FILE_LINES.names).columns
    values = {name: F.when(is_valid, F.col(name)) for name in fields}
    raw_text = {"line": F.when(is_malformed, F.col("line"))}
    return parsed.withColumns(values | raw_text)
