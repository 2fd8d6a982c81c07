"""Row filtering, null handling and union helpers. None of these trigger a shuffle."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, all_of, alias_columns


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, str | float | bool]
) -> DataFrame:
    """Fill nulls only in the columns listed in ``defaults``."""
    return df.fillna(dict(defaults))


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no null or NaN in ``subset``. Empty strings are allowed."""
    dtypes = dict(df.dtypes)
    columns = df.columns if subset is None else subset
    not_null_checks = [F.isnotnull(name) for name in columns]
    not_nan_checks = [
        ~F.isnan(name) for name in columns if dtypes[name] in ("float", "double")
    ]
    return all_of(not_null_checks + not_nan_checks)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(is_complete(df, subset))


def select_as(df: DataFrame, mapping: Mapping[str, ColumnLike]) -> DataFrame:
    """Select and alias columns; ``mapping`` maps each alias to its source column."""
    return df.select(*alias_columns(mapping))


def filter_by_values(
    df: DataFrame, key: str, values: Collection[object] | None
) -> DataFrame:
    """Keep rows whose key is in ``values``. Null keys never match; ``None`` disables the filter."""
    return df if values is None else df.filter(F.col(key).isin(list(values)))


def exclude_groups(df: DataFrame, key: str, values: Collection[object]) -> DataFrame:
    """Drop rows whose key is in ``values``. Rows with a null key are always kept."""
    return df.filter(F.col(key).isNull() | ~F.col(key).isin(list(values)))


def union_shards(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return union_shards(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def run_sql_on_view(df: DataFrame, view_name: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run a SQL query."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(query)
