"""Entry points for cleaning loans and auditing the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.hierarchy import ClassificationLookups
from lendscope.operators.sizing import repartition_if_small
from lendscope.plans.cleaning import losses
from lendscope.plans.cleaning.clean import INPUTS, read_clean_loans, store_clean_loans
from lendscope.plans.cleaning.editions import ClassifiedLoans
from lendscope.plans.intake.lookups import upsert_lookups
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import LoanTables
from lendscope.workspace import resolve_output_folder


def clean_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the inputs, then write the cleaned loans with their input and output row counts.

    Pass the data folder as ``output_dir`` so that other queries reuse the stored table.
    """
    return store_clean_loans(
        LoanTables(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).read()


def rejected_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rejected loans to a quarantine table partitioned by rejection reason."""
    tables = LoanTables(spark, data_dir)
    rejected = losses.rejected_loans(tables.read("loans"), tables.classification())
    quarantine = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/rejected_loans"
    )
    quarantine.replace(rejected, partitions={"rejected_as": F.col("reason")})
    return quarantine.read()


def reclassify_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Apply a new classification edition to the stored loans and return the changed rows.

    Cleaned loans are relabelled, and quarantined loans whose codes now match are recovered.
    """
    tables = LoanTables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/reclassified"
    loans = ClassifiedLoans(StoredTable(spark, f"{folder}/loans"))
    initial_lookups = tables.classification()
    inputs = {"tables": tables.fingerprint(INPUTS)}
    if not loans.table.is_made_from(inputs):
        raw_loans = repartition_if_small(tables.read("loans"), "state")
        loans.store(raw_loans, initial_lookups, {"inputs": inputs})

    source = ("lookup_lines", csv_dir, "*.csv")
    metadata = {"inputs": inputs, "edition": tables.lines_fingerprint(*source)}
    if loans.table.notes != metadata:
        lookup_dir = f"{folder}/lookups/from_{abs(inputs['tables'])}"
        upsert_lookups(
            initial_lookups._asdict(), tables.file_lines(*source), lookup_dir
        )
        merged = (
            StoredTable(spark, f"{lookup_dir}/{name}").read()
            for name in initial_lookups._fields
        )
        loans.reclassify(ClassificationLookups(*merged), metadata)
    return loans.changes()


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans remaining after each cleaning stage."""
    tables = LoanTables(spark, data_dir)
    return losses.cleaning_funnel(tables.read("loans"), tables.classification())


def cleaning_loss_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data cleaning drops per state and the effect on the average loan."""
    tables = LoanTables(spark, data_dir)
    return losses.cleaning_loss_by_state(tables.read("loans"), tables.classification())


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched industry codes on loans, to prioritize which to add or fix."""
    tables = LoanTables(spark, data_dir)
    return losses.unmatched_codes(tables.read("loans"), tables.classification())


def unused_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sectors, industry groups and industries with no cleaned loans."""
    tables = LoanTables(spark, data_dir)
    return losses.find_unused_lookup_entries(
        read_clean_loans(tables), tables.classification()
    )
