"""Expressions for approval dates, which arrive as strings in the source data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, as_column

_MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2}\z"


def parse_approval_date(col: ColumnLike) -> Column:
    """Strictly parse a valid ``MM/dd/yyyy`` date from 1900 to 2099; return null otherwise.

    Casting from ISO format avoids any dependence on the time zone or time parser policy.
    """
    raw_date = as_column(col)
    iso_date = F.concat_ws(
        "-", raw_date.substr(7, 4), raw_date.substr(1, 2), raw_date.substr(4, 2)
    )
    return F.when(raw_date.rlike(_MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))


def week_start(date_col: ColumnLike) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(F.next_day(date_col, "Mon"), 7)
