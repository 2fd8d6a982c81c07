"""Groups of named borrowers that are connected through shared addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import prevent_inlining
from lendscope.functions.text import normalize_name
from lendscope.operators.components import connected_components
from lendscope.operators.profiling import category_counts
from lendscope.operators.rows import drop_incomplete
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.operators.totals import attach_aggregates
from lendscope.workspace import materialize

PLACEHOLDERS = ("", "N/A")


def borrower_groups(large_loans: DataFrame) -> DataFrame:
    """Return one row per state and borrower, with its group's name, size and loan count."""
    named_loans = drop_incomplete(large_loans, ["state", "business_name"]).select(
        "state",
        "zip",
        normalize_name("address").alias("address"),
        prevent_inlining(normalize_name("business_name")).alias("borrower"),
    )
    borrower_addresses = materialize(
        category_counts(
            named_loans.filter(_is_not_placeholder("borrower")), *named_loans.columns
        )
    )
    components = connected_components(
        _build_address_edges(borrower_addresses), ["state"]
    )
    borrowers = materialize(
        borrower_addresses.groupBy("borrower", "state")
        .agg(F.sum("loan_count").alias("loan_count"))
        .join(
            components.withColumnRenamed("node", "borrower"),
            ["borrower", "state"],
            "left",
        )
    )

    linked_borrowers = borrowers.filter(F.isnotnull("component"))
    group_aggregates = {
        "group_name": F.min("borrower"),
        "group_size": F.count("*"),
        "group_loans": F.sum("loan_count"),
    }
    singleton_columns = {
        "group_name": F.col("borrower"),
        "group_size": F.lit(1),
        "group_loans": F.col("loan_count"),
    }
    singletons = borrowers.filter(F.isnull("component")).withColumns(singleton_columns)
    return (
        attach_aggregates(linked_borrowers, group_aggregates, ["state", "component"])
        .unionByName(singletons)
        .select(
            "state", "borrower", "group_name", "group_size", "loan_count", "group_loans"
        )
    )


def _build_address_edges(borrower_addresses: DataFrame) -> DataFrame:
    """Build an edge from each borrower at a shared address to the alphabetically first one there.

    This gives the same connected components as linking all pairs, but needs only one edge per
    borrower, even at an agent's address shared by thousands.
    """
    address_keys = ["address", "zip", "state"]
    valid_addresses = borrower_addresses.filter(
        _is_not_placeholder("address") & F.isnotnull("zip")
    )
    shared_addresses = (
        valid_addresses.groupBy(*address_keys)
        .agg(F.min("borrower").alias("target"), F.max("borrower").alias("last"))
        .filter(F.col("target") != F.col("last"))
        .drop("last")
    )
    return valid_addresses.withColumnRenamed("borrower", "source").join(
        materialize_and_broadcast_if_small(shared_addresses), address_keys
    )


def _is_not_placeholder(col: str) -> Column:
    return ~F.col(col).isin(*PLACEHOLDERS)
