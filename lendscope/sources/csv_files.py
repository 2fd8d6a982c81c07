"""CSV readers and writers.

The ``scan_`` functions use Spark's permissive CSV reader and are meant for trusted files.
``read_lines`` feeds the strict ingestion jobs, which quarantine bad lines with their line numbers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lendscope.functions.csv_text import BYTE_ORDER_MARK
from lendscope.operators.rows import exclude_groups
from lendscope.operators.running import running_totals
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.schemas import FIRST_HEADERS, LARGE_LOANS, LOANS, to_string_schema
from lendscope.sources.folders import Folder, escape_glob
from lendscope.workspace import materialize

# RFC 4180 escapes a quote by doubling it, whereas Spark defaults to a backslash.
_CSV_OPTIONS = {"header": True, "escape": '"'}

# Spark reads "" as null unless nullValue is set to a sentinel that never appears in the data.
_UNUSED_NULL_MARKER = "\0null\0"


def scan_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header row. Without a schema, types are inferred in an extra pass."""
    paths = paths if isinstance(paths, str) else list(paths)
    return spark.read.csv(
        paths, schema=schema, inferSchema=schema is None, **_CSV_OPTIONS
    )


def scan_loans(
    spark: SparkSession, path: str, schema: StructType | None = LOANS
) -> DataFrame:
    """Read loans with exact amounts."""
    return scan_csv(spark, path, schema)


def scan_large_loans(
    spark: SparkSession, path: str, schema: StructType | None = LARGE_LOANS
) -> DataFrame:
    """Read loans with banded amounts. If a schema is given, repeated header rows are dropped."""
    if schema is None:
        return scan_csv(spark, path)
    return scan_shards(spark, path, schema, FIRST_HEADERS["large_loans"])


def scan_lookup(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a code or count lookup table. See ``schemas.LOOKUPS`` for all seven schemas."""
    return scan_csv(spark, path, schema)


def scan_shards(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = LOANS,
    first_header: str = FIRST_HEADERS["loans"],
) -> DataFrame:
    """Read state files as one table, dropping any header rows left by file concatenation."""
    return open_shards(spark.read, paths, schema, first_header)


def open_shards(
    reader: DataFrameReader | DataStreamReader,
    paths: str | Sequence[str],
    schema: StructType,
    first_header: str,
) -> DataFrame:
    """Read CSV files as a batch or stream, drop repeated headers and cast to ``schema``."""
    paths = paths if isinstance(paths, str) else list(paths)
    raw_df = reader.csv(paths, schema=to_string_schema(schema), **_CSV_OPTIONS)
    rows = exclude_groups(
        raw_df, schema.names[0], [first_header, BYTE_ORDER_MARK + first_header]
    )
    return rows.select(
        *(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema)
    )


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read text files as ``file_name`` (relative to ``folder``), ``line_no`` and ``line``."""
    return number_lines(open_text(spark.read, folder, pattern), folder)


def open_text(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Read each ``line`` of matching files with its file ``path`` and split ``start`` offset."""
    return reader.text(f"{escape_glob(folder)}/{pattern}", lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )


def number_lines(text_df: DataFrame, folder: str) -> DataFrame:
    """Add file names and line numbers to the output of ``open_text``, or to one micro-batch of it.

    Large files stay split across tasks. The first pass counts the lines in each split, so the
    second can number them without shuffling any text. Split sizes depend on the cores available
    at scan time, so the files are scanned only once and both passes read a checkpoint of that scan.
    """
    root = Folder(text_df.sparkSession, folder).path
    depth = len([segment for segment in root.split("/") if segment])
    split_keys = ["path", "start"]
    relative_path = F.regexp_replace("path", f"^(?:[^/]+/+){{{depth}}}", "")
    lines = materialize(
        text_df.withColumns(
            {"path": relative_path, "serial": F.monotonically_increasing_id()}
        )
    )
    split_sizes = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("serial").alias("first")
    )
    split_offsets = running_totals(
        split_sizes, ["lines"], ["start"], by=["path"]
    ).select(
        *split_keys,
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.col("lines_before") + 1 - F.col("first")).alias("shift"),
    )
    line_no = F.col("serial") + F.col("shift")
    return lines.join(
        materialize_and_broadcast_if_small(split_offsets), split_keys
    ).select("file_name", line_no.alias("line_no"), "line")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder of CSV files with headers, and return the data read back.

    Whitespace is preserved. Null is written as an empty field and the empty string as ``""``.
    """
    df.write.csv(
        path,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    return df.sparkSession.read.csv(
        escape_glob(path),
        schema=df.schema,
        lineSep="\n",
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        **_CSV_OPTIONS,
    )
