"""Reclassify stored loans against a new edition of the industry classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.text import replace_values
from lendscope.operators.hierarchy import (
    LEVEL_CODES,
    ClassificationLookups,
    flatten_hierarchy,
    mark_missing_level,
)
from lendscope.operators.rows import fill_defaults, is_complete
from lendscope.plans.cleaning.clean import DEFAULTS, required_columns
from lendscope.plans.cleaning.losses import STAGE_REASONS
from lendscope.schemas import CLEAN_LOANS, HIERARCHY_COLUMNS, LOANS
from lendscope.sources.stored import Notes, StoredTable

CLEAN = "clean"
OLD_NAMES = {f"old_{level}": level for level in LEVEL_CODES}


class ClassifiedLoans:
    """Cleaned and quarantined loans, stored as partitions of a single table.

    Both are updated in one atomic commit, so each loan is always in exactly one of them.
    """

    def __init__(self, table: StoredTable) -> None:
        self.table = table

    def store(
        self, loans: DataFrame, lookups: ClassificationLookups, notes: Notes
    ) -> None:
        """Write loans classified by the initial edition, copying its names to ``old_*`` columns."""
        old_names = {
            old_column: F.col(level) for old_column, level in OLD_NAMES.items()
        }
        self._replace(_classify_loans(loans, lookups).withColumns(old_names), notes)

    def reclassify(self, lookups: ClassificationLookups, notes: Notes) -> None:
        """Reclassify the stored loans against another edition."""
        stored_loans = self.table.read().select(*LOANS.names, *OLD_NAMES)
        self._replace(_classify_loans(stored_loans, lookups), notes)

    def cleaned(self) -> DataFrame:
        """Return the cleaned loans for the current edition, with any original hierarchy names."""
        clean_df = self.table.read(section=CLEAN).select(*CLEAN_LOANS.names, *OLD_NAMES)
        return fill_defaults(clean_df, DEFAULTS)

    def quarantined(self, reason: str) -> DataFrame:
        """Return the raw loans rejected for ``reason`` under the current edition."""
        return self.table.read(section=reason).select(*LOANS.names)

    def changes(self) -> DataFrame:
        """Return the cleaned loans ``recovered`` or ``relabelled`` since the initial edition."""
        change_type = F.when(F.isnull("old_industry"), "recovered").when(
            F.array(*OLD_NAMES) != F.array(*OLD_NAMES.values()), "relabelled"
        )
        flagged = self.cleaned().select(
            *CLEAN_LOANS.names, change_type.alias("change"), *OLD_NAMES
        )
        return flagged.filter(F.isnotnull("change"))

    def _replace(self, loans: DataFrame, notes: Notes) -> None:
        self.table.replace(
            loans, {"section": F.coalesce("reason", F.lit(CLEAN))}, notes
        )


def _classify_loans(loans: DataFrame, lookups: ClassificationLookups) -> DataFrame:
    """Populate the hierarchy columns for valid loans and a rejection ``reason`` for the rest."""
    complete = is_complete(loans, required_columns(loans.select(*LOANS.names)))
    reason = replace_values(
        F.when(complete, F.col("missing_level")).otherwise("complete"), STAGE_REASONS
    )
    hierarchy = (
        F.when(F.isnull("reason"), F.col(name)).alias(name)
        for name in HIERARCHY_COLUMNS
    )
    return (
        mark_missing_level(loans, lookups)
        .withColumn("reason", reason)
        .join(flatten_hierarchy(lookups), "naics_code", "left")
        .select(*loans.columns, *hierarchy, "reason")
    )
