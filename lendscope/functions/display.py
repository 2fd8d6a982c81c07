"""Number formatting for report tables. Doubles are rounded half to even on their exact value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, as_column


def format_count(col: ColumnLike) -> Column:
    """Format an integer with thousands separators: ``1,234``."""
    return F.format_number(col, 0)


def format_amount(col: ColumnLike, prefix: str = "", suffix: str = "") -> Column:
    """Format an amount with two decimal places and a unit: ``$1,234.50`` or ``1,234.50k``."""
    return F.concat(F.lit(prefix), F.format_number(col, 2), F.lit(suffix))


def format_percent(col: ColumnLike) -> Column:
    """Format a fraction as a percentage: ``12.34%``."""
    return format_amount(as_column(col) * 100, suffix="%")
