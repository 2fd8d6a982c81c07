"""Column expressions and row filters shared by the text operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnLike) -> Column:
    """Cast to string and replace null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def extract_words(text: ColumnLike, pattern: str = WORD_PATTERN) -> Column:
    """Return the words of a text in order, or an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def lower_ascii(text: ColumnLike) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``, avoiding re-evaluation per array element."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid conflicts with other columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def get_columns_except(df: DataFrame, names: Iterable[str]) -> dict[str, Column]:
    """Return the columns of ``df`` except ``names``, matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return {
        name: F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    }


def text_hash() -> Column:
    """Hash ``text``. Used with ``doc_id`` to distinguish rows with null or duplicate ids."""
    return F.xxhash64(null_to_empty("text"))


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected_df`` on ``doc_id`` (null-safe) and ``text_hash``."""
    rejected_keys_df = rejected_df.select("doc_id", "text_hash").alias("rejected")
    id_matches = F.col("docs.doc_id").eqNullSafe(F.col("rejected.doc_id"))
    hash_matches = text_hash() == F.col("rejected.text_hash")
    return docs.alias("docs").join(
        rejected_keys_df, id_matches & hash_matches, "left_anti"
    )
