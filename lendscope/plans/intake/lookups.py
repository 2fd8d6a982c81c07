"""Load an edition of the lookup files and upsert it into the stored lookup tables.

The seven lookups are processed as one table of entries: a ``lookup_key`` with either a ``name``
(code tables) or a ``business_count`` (count tables).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions import csv_text
from lendscope.operators.rows import select_as, union_with_label
from lendscope.schemas import FILE_LINES, LOOKUPS, TEXT, build_schema
from lendscope.sources.records import BAD, GOOD, bad_lines, parse_lines
from lendscope.sources.stored import StoredTable
from lendscope.workspace import materialize, run_concurrently

VALUE_TYPES = {"name": "string", "business_count": "bigint"}
ENTRY_COLUMNS = ("lookup_key", *VALUE_TYPES)
LOOKUP_BY_FILE_NAME = {f"{name}.csv": name for name in LOOKUPS}
QUARANTINE = "lookup_quarantine"


def parse_lookup_files(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``kind`` and an entry. Keys are required; counts must be digits."""
    parsed = parse_lines(
        lines, build_schema(lookup_key=TEXT, value=TEXT), F.col("line_no") == 1
    )
    value, kind = F.col("value"), F.col("kind")
    is_count_file = F.col("file_name").endswith("_counts.csv")
    is_invalid = F.isnull("lookup_key") | (
        is_count_file & ~csv_text.full_match(value, csv_text.COUNT)
    )
    return parsed.select(
        *FILE_LINES.names,
        F.when((kind == GOOD) & is_invalid, BAD).otherwise(kind).alias("kind"),
        "lookup_key",
        F.when(~is_count_file, value).alias("name"),
        F.when(is_count_file, value.try_cast("bigint")).alias("business_count"),
    )


def select_valid_entries(parsed: DataFrame) -> DataFrame:
    """Return the valid entries with their file names and line numbers."""
    return parsed.filter(F.col("kind") == GOOD).select(
        "file_name", "line_no", *ENTRY_COLUMNS
    )


def load_lookup_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write one typed table per file, quarantine malformed lines and return all valid entries.

    A file may contain duplicate keys, so rows retain their source file and line number. Files
    outside the seven lookups are stored in a single write, partitioned by a hash of the file name.
    """
    parsed = materialize(parse_lookup_files(lines))
    entries = select_valid_entries(parsed)
    is_lookup = F.col("file_name").isin(list(LOOKUP_BY_FILE_NAME))
    outputs = {QUARANTINE: bad_lines(parsed)}
    for (file_name,) in (
        parsed.select(F.when(is_lookup, F.col("file_name"))).distinct().collect()
    ):
        if lookup_name := LOOKUP_BY_FILE_NAME.get(file_name):
            file_entries = entries.filter(F.col("file_name") == file_name)
            columns = {
                **_declared_columns(lookup_name),
                "file_name": "file_name",
                "line_no": "line_no",
            }
            outputs[f"lookup_files/{lookup_name}"] = select_as(file_entries, columns)
        else:
            fallback_table = StoredTable(
                lines.sparkSession, f"{folder}/lookup_files/other_files"
            )
            fallback_table.replace(
                entries.filter(~is_lookup), {"file": F.sha2("file_name", 224)}
            )
    _write_tables(outputs, folder)
    return entries


def merge_lookup_entries(
    lookups: Mapping[str, DataFrame], entries: DataFrame
) -> DataFrame:
    """Upsert an edition's entries into the lookups, tagging each key with its ``action``.

    Null values are ignored, duplicate keys resolve to their last line, and no keys are deleted.
    """
    value = F.struct(*VALUE_TYPES)
    existing = union_with_label(
        {name: _to_entries(df) for name, df in lookups.items()}, "lookup"
    )
    updates = (
        entries.filter(F.col("file_name").isin([f"{name}.csv" for name in lookups]))
        .dropna(how="all", subset=list(VALUE_TYPES))
        .groupBy(F.substring_index("file_name", ".", 1).alias("lookup"), "lookup_key")
        .agg(F.max_by(value, "line_no").alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    return (
        existing.select("lookup", "lookup_key", value.alias("old"))
        .join(updates, ["lookup", "lookup_key"], "full")
        .withColumn("merged", F.coalesce(new, old))
        .select("lookup", "lookup_key", "merged.*", action.alias("action"))
    )


def upsert_lookups(
    initial: Mapping[str, DataFrame], lines: DataFrame, folder: str
) -> DataFrame:
    """Upsert lookup files into the tables in ``folder``, seeding missing ones from ``initial``."""
    tables = {
        name: StoredTable(lines.sparkSession, f"{folder}/{name}") for name in initial
    }
    lookups = {
        name: table.read() if table.exists else initial[name]
        for name, table in tables.items()
    }
    merged = materialize(
        merge_lookup_entries(lookups, select_valid_entries(parse_lookup_files(lines)))
    )
    outputs = {
        name: select_as(merged.filter(F.col("lookup") == name), _declared_columns(name))
        for name in initial
    }
    _write_tables(outputs, folder)
    return merged


def _declared_columns(lookup_name: str) -> dict[str, str]:
    """Map a lookup's declared column names to the corresponding entry columns."""
    key, value = LOOKUPS[lookup_name].names
    return {key: "lookup_key", value: _entry_column(value)}


def _entry_column(value_column: str) -> str:
    return value_column if value_column == "business_count" else "name"


def _to_entries(df: DataFrame) -> DataFrame:
    key, value = df.columns
    typed_nulls = {
        name: F.lit(None).cast(data_type) for name, data_type in VALUE_TYPES.items()
    }
    return select_as(
        df, {"lookup_key": key, **typed_nulls, _entry_column(value): value}
    )


def _write_tables(outputs: Mapping[str, DataFrame], folder: str) -> None:
    spark = next(iter(outputs.values())).sparkSession
    run_concurrently(
        spark,
        lambda name: StoredTable(spark, f"{folder}/{name}").replace(outputs[name]),
        outputs,
    )
