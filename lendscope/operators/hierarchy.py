"""Industry hierarchy lookups: a code's 2-character prefix is its sector, 4-character its group.

Codes are compared as strings, so a malformed code simply fails to match. Lookup rows with a null
name are treated as missing.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.text import code_prefix
from lendscope.operators.sizing import broadcast_if_small
from lendscope.schemas import HIERARCHY_COLUMNS

PREFIX_WIDTHS = {"sector_code": 2, "group_code": 4}

# Maps each level's name column to its code column, ordered from coarsest to finest.
LEVEL_CODES = {
    "sector": "sector_code",
    "industry_group": "group_code",
    "industry": "naics_code",
}


class ClassificationLookups(NamedTuple):
    """The sector, group and industry lookup tables, each unique by code."""

    sector_codes: DataFrame
    group_codes: DataFrame
    industry_codes: DataFrame

    def by_level(self) -> dict[str, DataFrame]:
        """Return the lookup tables keyed by their name column."""
        return dict(zip(LEVEL_CODES, self, strict=True))


def add_code_levels(
    df: DataFrame,
    code_col: str = "naics_code",
    widths: Mapping[str, int] = PREFIX_WIDTHS,
) -> DataFrame:
    """Add the parent-level code columns, derived from prefixes of ``code_col``."""
    return df.withColumns(
        {name: code_prefix(code_col, width) for name, width in widths.items()}
    )


def join_sector(
    df: DataFrame, sector_codes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the sector name; an inner join drops rows with unknown sectors."""
    return _join_level(df, sector_codes, "sector", how)


def join_industry_group(
    df: DataFrame, group_codes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the group name; an inner join drops rows with unknown groups."""
    return _join_level(df, group_codes, "industry_group", how)


def join_industry(
    df: DataFrame, industry_codes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the industry name; an inner join drops rows with unknown industries."""
    return _join_level(df, industry_codes, "industry", how)


def _join_level(df: DataFrame, lookup_df: DataFrame, level: str, how: str) -> DataFrame:
    valid_codes = lookup_df.filter(F.isnotnull(level))
    return df.join(broadcast_if_small(valid_codes), LEVEL_CODES[level], how)


def flatten_hierarchy(lookups: ClassificationLookups) -> DataFrame:
    """Denormalize the lookups to one row per industry code that has a name at all three levels."""
    industries = add_code_levels(lookups.industry_codes.filter(F.isnotnull("industry")))
    flat = join_industry_group(
        join_sector(industries, lookups.sector_codes), lookups.group_codes
    )
    return broadcast_if_small(flat, built_from=lookups)


def attach_hierarchy(df: DataFrame, lookups: ClassificationLookups) -> DataFrame:
    """Add the codes and names of all levels, dropping rows that are unmatched at any level.

    The lookups are joined to each other first, so each loan needs one join probe instead of three.
    """
    return df.join(flatten_hierarchy(lookups), "naics_code").select(
        *df.columns, *HIERARCHY_COLUMNS
    )


def mark_missing_level(df: DataFrame, lookups: ClassificationLookups) -> DataFrame:
    """Add ``missing_level``: the coarsest level with no lookup match, or null if all match."""
    joined = add_code_levels(df)
    joined = join_sector(joined, lookups.sector_codes, "left")
    joined = join_industry_group(joined, lookups.group_codes, "left")
    joined = join_industry(joined, lookups.industry_codes, "left")
    missing_level = F.coalesce(
        *(F.when(F.isnull(level), level) for level in LEVEL_CODES)
    )
    return joined.select(*df.columns, missing_level.alias("missing_level"))


def find_unused_codes(dim_df: DataFrame, fact_df: DataFrame, key: str) -> DataFrame:
    """Return the dimension rows whose key is not referenced by any fact row."""
    return dim_df.join(fact_df.select(key).distinct(), key, "left_anti")
