"""Strict RFC 4180 validation and parsing of individual CSV lines.

Spark's CSV reader repairs stray quotes and parses ``1,250`` as a number. Ingestion must quarantine
such lines instead, so they are validated against the exact grammar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r'[^,"]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_TEXT_AFTER_COMMA_PATTERN = (
    f',"?+((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})'
)

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
COUNT = r"[0-9]{1,18}"


def full_match(col: ColumnLike, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return as_column(col).rlike(rf"\A(?:{pattern})\z")


def clean_line(line: ColumnLike) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return from a line."""
    line = as_column(line)
    line = F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: ColumnLike) -> Column:
    """Split a line into fields and strip enclosing quotes; null if the quoting is malformed."""
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_TEXT_AFTER_COMMA_PATTERN)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), quoted_fields
    )


def parse_fields(line: ColumnLike) -> Column:
    """Parse a line into unescaped fields. Empty fields and badly quoted lines become null."""
    # Unescaping the whole array instead of each column keeps the generated code for a wide
    # record small enough for the JVM to compile. Otherwise parsing is three times slower.
    return F.transform(split_fields(line), _unescape_field)


def _unescape_field(field: Column) -> Column:
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
