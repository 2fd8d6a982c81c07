"""String expressions for codes, labels and names."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, as_column


def code_prefix(col: ColumnLike, length: int) -> Column:
    """Return the first ``length`` characters of a code, or the whole code if it is shorter."""
    return F.substring(as_column(col).cast("string"), 1, length)


def strip_prefix(col: ColumnLike, n: int = 2) -> Column:
    """Remove the first ``n`` characters, such as the sort letter and space of a band label."""
    return F.substr(col, F.lit(n + 1))


def replace_values(col: ColumnLike, mapping: Mapping[str, str]) -> Column:
    """Replace the values listed in ``mapping``, leaving all others unchanged."""
    col = as_column(col)
    if not mapping:
        return col
    lookup = F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))
    return F.coalesce(F.try_element_at(lookup, col), col)


def normalize_name(col: ColumnLike) -> Column:
    """Uppercase and trim a name, and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.upper(col)), " {2,}", " ")


def words(col: ColumnLike) -> Column:
    """Return the distinct alphanumeric tokens in a string."""
    return F.array_distinct(F.regexp_extract_all(col, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def build_composite_key(cols: Iterable[ColumnLike]) -> Column:
    """Concatenate columns as strings into a null-safe, collision-free composite key.

    Parts are pipe-delimited, and any pipes or percent signs within them are percent-encoded.
    This allows a bare percent sign to serve as the null sentinel.
    """
    parts = (as_column(col).cast("string") for col in cols)
    escaped_parts = (_replace(_replace(part, "%", "%25"), "|", "%7C") for part in parts)
    return F.concat_ws("|", *(F.coalesce(part, F.lit("%")) for part in escaped_parts))


def get_key_part(key: ColumnLike, n: int) -> Column:
    """Return the original string for the n-th part (1-based) of a ``build_composite_key`` key."""
    # ``split`` would alter bytes that are not valid UTF-8.
    part = F.substring_index(F.substring_index(key, "|", n), "|", -1)
    return _replace(_replace(F.nullif(part, F.lit("%")), "%7C", "|"), "%25", "%")


def _replace(col: ColumnLike, old: str, new: str) -> Column:
    return F.replace(col, F.lit(old), F.lit(new))
