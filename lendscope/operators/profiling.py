"""Data profiling helpers. Each scans the table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, alias_columns, named_struct
from lendscope.functions.numbers import null_to_zero, safe_divide


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``column_count``."""
    return df.agg(*alias_columns(_build_shape_aggregates(df)))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, data type and non-null count, plus the table's shape."""
    profiles = [
        named_struct(
            column_name=F.lit(name),
            position=F.lit(position),
            data_type=F.lit(data_type),
            non_null_count=F.count(name),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    shape_aggs = _build_shape_aggregates(df)
    summary = df.agg(F.array(*profiles).alias("profiles"), *alias_columns(shape_aggs))
    return summary.select(F.inline("profiles"), *shape_aggs)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(col).distinct()


def category_counts(
    df: DataFrame, *cols: ColumnLike, name: str = "loan_count"
) -> DataFrame:
    """Count rows per distinct value or combination of values, including null."""
    return df.groupBy(*cols).agg(F.count("*").alias(name))


def get_group_size_stats(df: DataFrame, by: Sequence[str]) -> Row:
    """Eagerly compute the ``total`` row count and the size of the ``largest`` group."""
    size_aggs = {
        "total": null_to_zero(F.sum("count")),
        "largest": null_to_zero(F.max("count")),
    }
    return df.groupBy(*by).count().agg(*alias_columns(size_aggs)).first()


def unpivot_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot ``cols`` into ``column_name`` and ``value`` rows, casting the values to string."""
    string_df = df.select(*(F.col(name).cast("string") for name in cols))
    return string_df.unpivot([], list(cols), "column_name", "value")


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values per column."""
    values = unpivot_columns(df, cols).filter(F.isnotnull("value")).distinct()
    counts = {name: F.count_if(F.col("column_name") == name) for name in cols}
    return values.agg(*alias_columns(counts)).unpivot(
        [], list(cols), "column_name", "distinct_count"
    )


def compute_sentinel_rates(
    df: DataFrame, cols: Sequence[str], sentinel: str
) -> DataFrame:
    """Return the count and fraction of rows exactly equal to ``sentinel``, per column."""
    counts = {name: F.count_if(F.col(name) == sentinel) for name in cols}
    return (
        df.agg(F.count("*").alias("loan_count"), *alias_columns(counts))
        .unpivot("loan_count", list(cols), "column_name", "unanswered_count")
        .select(
            "column_name",
            "loan_count",
            "unanswered_count",
            safe_divide("unanswered_count", "loan_count").alias("unanswered_rate"),
        )
    )


def _build_shape_aggregates(df: DataFrame) -> Mapping[str, Column]:
    return {"row_count": F.count("*"), "column_count": F.lit(len(df.columns))}
