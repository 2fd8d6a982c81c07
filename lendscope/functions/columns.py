"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(col: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(columns: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each expression with its key."""
    return [as_column(col).alias(name) for name, col in columns.items()]


def named_struct(**fields: ColumnLike) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def prevent_inlining(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into each downstream filter on it."""
    return F.explode(F.array(expr))


def weighted_mode(value: ColumnLike, count: ColumnLike) -> Column:
    """Aggregate to the non-null value with the highest count; ties go to the smaller value."""
    value = as_column(value)
    return F.min(
        F.when(value.isNotNull(), named_struct(rarity=-as_column(count), value=value))
    )["value"]
