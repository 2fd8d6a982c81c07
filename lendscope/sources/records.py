"""Parse raw CSV lines into typed records, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from lendscope.functions import csv_text
from lendscope.functions.columns import all_of, prevent_inlining, alias_columns
from lendscope.schemas import FILE_LINES, LARGE_LOANS, LOANS, MONEY

BLANK, HEADER, GOOD, BAD = LINE_KINDS = ("blank", "header", "good", "bad")

# The regex that a field of each numeric type must match.
NUMBER_FORMATS = {
    MONEY: csv_text.AMOUNT_PATTERN,
    IntegerType(): csv_text.INTEGER_PATTERN,
    LongType(): csv_text.COUNT,
}


def parse_lines(lines: DataFrame, schema: StructType, is_header: Column) -> DataFrame:
    """Add each line's ``kind`` and the ``schema`` columns, which are valid only for good lines.

    A line is good if it is strictly quoted, has the declared number of fields, and its numeric
    fields are empty or match ``NUMBER_FORMATS`` and are in range. Empty fields become null; other
    text is unchanged. ``is_header`` may reference the ``content`` column.
    """
    columns = {}
    checks = [F.size("fields") == len(schema)]
    for index, field in enumerate(schema):
        raw_value = F.get("fields", index)
        columns[field.name] = value = raw_value.try_cast(field.dataType)
        if field.dataType in NUMBER_FORMATS:
            matches_format = csv_text.full_match(
                raw_value, NUMBER_FORMATS[field.dataType]
            )
            checks.append(raw_value.isNull() | (matches_format & value.isNotNull()))
    kind = (
        F.when(F.col("content") == "", BLANK)
        .when(is_header, HEADER)
        .when(all_of(checks), GOOD)
        .otherwise(BAD)
    )
    return (
        lines.withColumn("content", prevent_inlining(csv_text.clean_line("line")))
        .withColumn("fields", prevent_inlining(csv_text.parse_fields("content")))
        .withColumn("kind", prevent_inlining(kind))
        .select(*FILE_LINES.names, "kind", *alias_columns(columns))
    )


def parse_state_files(lines: DataFrame) -> DataFrame:
    """Parse the files under ``small/``. Headers are detected at any position in a file."""
    state_lines = lines.filter(F.col("file_name").startswith("small/"))
    return parse_lines(state_lines, LOANS, F.col("content").startswith("LoanAmount,"))


def parse_large_loan_files(lines: DataFrame) -> DataFrame:
    """Parse the files under ``large/``. Headers are detected at any position in a file."""
    large_loan_lines = lines.filter(F.col("file_name").startswith("large/"))
    return parse_lines(
        large_loan_lines, LARGE_LOANS, F.col("content").startswith("LoanRange,")
    )


def good_records(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the valid lines."""
    return parsed.filter(F.col("kind") == GOOD).drop("kind", *FILE_LINES.names)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their file names and line numbers."""
    return parsed.filter(F.col("kind") == BAD).select(*FILE_LINES.names)
