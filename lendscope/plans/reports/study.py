"""Restartable end-to-end study job that ingests loans and writes cleaned loans and reports.

Each output is a stored table that records its ``inputs`` as metadata and is rebuilt only when they
change. Rerunning the job therefore resumes an interrupted study and never returns stale results.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import metrics
from lendscope.operators.rows import union_with_label, union_shards
from lendscope.operators.totals import TOTALS, totals_by_each_key
from lendscope.plans.intake.deliveries import Delivery
from lendscope.plans.reports.builders import REPORT_NAMES, present_totals
from lendscope.plans.states import rates
from lendscope.schemas import COUNT_TABLES
from lendscope.sources.records import parse_state_files
from lendscope.sources.stored import Notes, StoredTable
from lendscope.workspace import run_concurrently


def ingest_loans(
    spark: SparkSession, read_lines: Callable[[], DataFrame], folder: str, inputs: Notes
) -> DataFrame:
    """Parse the state files once into ``folder``, quarantine bad lines and return the loans."""
    delivery = Delivery(StoredTable(spark, f"{folder}/state_files"), by_state=False)
    if not delivery.table.is_made_from(inputs):
        delivery.replace(parse_state_files(read_lines()), {"inputs": inputs})
    return delivery.records()


def run_study(
    clean: DataFrame, counts: Mapping[str, DataFrame], folder: str, inputs: Notes
) -> DataFrame:
    """Write the cleaned loans, the nine reports and the state outlier and density tables.

    The loans are aggregated once. Every report is built from the stored totals, and the outlier and
    density tables from the stored state report. Returns the reports' underlying totals, one row per
    ``report`` and ``group_key``.
    """
    spark = clean.sparkSession

    def get_or_build(
        name: str, build: Callable[[], DataFrame], counted: bool = False
    ) -> DataFrame:
        table = StoredTable(spark, f"{folder}/{name}")
        if not table.is_made_from(inputs):
            table.replace(build(), notes={"inputs": inputs}, counted=counted)
        return table.read()

    stored_loans = get_or_build("clean_loans", lambda: clean, counted=True)
    totals = get_or_build("report_totals", partial(_report_totals, stored_loans))

    def write_report(key: str) -> DataFrame:
        key_totals = totals.filter(F.col("report") == key).select(
            F.col("group_key").alias(key), *TOTALS
        )
        return get_or_build(
            REPORT_NAMES[key], partial(present_totals, key_totals, key, counts.get(key))
        )

    reports = dict(
        zip(
            REPORT_NAMES,
            run_concurrently(spark, write_report, REPORT_NAMES),
            strict=True,
        )
    )
    state_report = reports["state"]
    builders = {
        f"{rate}_outliers": partial(rates.outliers, state_report, rate)
        for rate in rates.RATES
    }
    builders["state_density_curves"] = partial(rates.density_curves, state_report)
    run_concurrently(spark, lambda name: get_or_build(name, builders[name]), builders)
    return _build_overview(totals, counts)


def _report_totals(clean: DataFrame) -> DataFrame:
    """Aggregate in two narrow, low-cardinality scans: state and industry keys, then the rest."""
    key_sets = (
        list(COUNT_TABLES),
        [key for key in REPORT_NAMES if key not in COUNT_TABLES],
    )
    return union_shards(
        totals_by_each_key(clean, keys, "report", "group_key") for keys in key_sets
    )


def _build_overview(totals: DataFrame, counts: Mapping[str, DataFrame]) -> DataFrame:
    keyed_counts = {
        key: table.withColumnRenamed(key, "group_key") for key, table in counts.items()
    }
    all_counts = union_with_label(keyed_counts, "report").withColumn(
        "is_listed", F.lit(True)
    )
    return (
        totals.join(all_counts, ["report", "group_key"], "left")
        .filter(F.col("is_listed") | ~F.col("report").isin(list(counts)))
        .transform(metrics.funded_rate)
        .transform(metrics.overall_avg, by=["report"], bounded=True)
        .transform(metrics.group_avg)
        .transform(metrics.avg_index)
        .select(
            "report", "group_key", *TOTALS, "business_count", "funded_rate", "avg_index"
        )
    )
