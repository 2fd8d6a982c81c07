"""Cleaning rules shared by all reports."""

from pyspark.sql import DataFrame

from lendscope.operators.hierarchy import ClassificationLookups, attach_hierarchy
from lendscope.operators.rows import drop_incomplete, fill_defaults
from lendscope.operators.sizing import repartition_if_small
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import LoanTables

# Lenders flag non-profits with 'Y' and leave the field empty for everyone else.
DEFAULTS = {"non_profit": "N"}

INPUTS = ("loans", *ClassificationLookups._fields)


def required_columns(loans: DataFrame) -> list[str]:
    """Return the columns that have no default and must therefore be non-null."""
    return [name for name in loans.columns if name not in DEFAULTS]


def clean_loans(loans: DataFrame, lookups: ClassificationLookups) -> DataFrame:
    """Filter to complete loans in known industries, fill defaults and add the hierarchy columns.

    Rows are not deduplicated, since no key distinguishes a duplicate from a separate loan.
    The rules apply to small and large loans, and to batch and streaming DataFrames.
    """
    complete_loans = drop_incomplete(loans, required_columns(loans))
    return attach_hierarchy(fill_defaults(complete_loans, DEFAULTS), lookups)


def store_clean_loans(tables: LoanTables, folder: str) -> StoredTable:
    """Validate the inputs and write cleaned loans, recording ``rows_before`` and ``row_count``."""
    tables.verify(INPUTS)
    metadata = {"inputs": tables.fingerprint(INPUTS)}
    loans = tables.read("loans")
    clean_table = StoredTable(tables.spark, f"{folder}/clean_loans")
    clean_table.replace(
        clean_loans(repartition_if_small(loans, "state"), tables.classification()),
        notes={**metadata, "rows_before": loans.count()},
        counted=True,
    )
    return clean_table


def read_clean_loans(tables: LoanTables) -> DataFrame:
    """Return the cleaned small loans for a data folder.

    Cleaning scans every column, while a report needs only three. A cleaned table stored in the
    same folder is therefore reused as long as its input fingerprint still matches.
    """
    clean_table = StoredTable(tables.spark, f"{tables.folder}/clean_loans")
    if clean_table.exists and clean_table.notes.get("inputs") == tables.fingerprint(
        INPUTS
    ):
        return clean_table.read()
    return clean_loans(tables.read("loans"), tables.classification())
