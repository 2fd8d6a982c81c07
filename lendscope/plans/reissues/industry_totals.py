"""Industry totals and their history, updated incrementally as files are reissued."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators.hierarchy import ClassificationLookups
from lendscope.operators.joins import join_null_safe
from lendscope.operators.profiling import distinct_values
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.operators.totals import group_totals_raw, rollup_aggregates
from lendscope.plans.cleaning.clean import clean_loans
from lendscope.sources.stored import StoredTable

RELEASE_KEYS = ["state", "released_on"]


class IndustryTotals:
    """National totals as of every release date, rolled up from stored partial aggregates.

    A partial aggregate covers one release: one state's file for one date. Each release is
    aggregated once on arrival, and the history is then rebuilt from the partial aggregates alone.
    A refresh therefore reads no other loans, and a late release corrects every affected date.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, lookups: ClassificationLookups
    ) -> None:
        self._parts = StoredTable(spark, f"{output_dir}/industry_totals_by_release")
        self._history = StoredTable(spark, f"{output_dir}/industry_totals")
        self._lookups = lookups

    def start(self, loans: DataFrame) -> None:
        """Write the undated initial delivery's partial aggregates if the table does not exist."""
        if not self._parts.exists:
            partial_totals = group_totals_raw(
                clean_loans(loans, self._lookups), "state", "industry"
            )
            initial_totals = partial_totals.withColumn(
                "released_on", F.lit(None).cast("date")
            )
            self._parts.replace(initial_totals, notes={"refreshes": 0})

    def refresh(self, reissues: DataFrame) -> None:
        """Merge unprocessed releases, in any arrival order, and rebuild the history if stale."""
        processed_releases = self._parts.read().select(*RELEASE_KEYS).distinct()
        releases = reissues.select(*RELEASE_KEYS).distinct()
        new_releases = materialize_and_broadcast_if_small(
            join_null_safe(releases, processed_releases, RELEASE_KEYS, "left_anti")
        )
        if not new_releases.isEmpty():
            cleaned_loans = clean_loans(
                join_null_safe(reissues, new_releases, RELEASE_KEYS, "left_semi"),
                self._lookups,
            )
            # A marker row with a null industry records each release, even one with no valid loans.
            partial_totals = group_totals_raw(
                cleaned_loans, *RELEASE_KEYS, "industry"
            ).unionByName(new_releases, True)
            self._parts.append(
                partial_totals, notes={"refreshes": self._parts.notes["refreshes"] + 1}
            )
        if self._history.notes != self._parts.notes:
            self._history.replace(
                _totals_by_date(self._parts.read()), notes=self._parts.notes
            )

    def history(self) -> DataFrame:
        """Return the national totals per industry ``as_of`` every release date."""
        return self._history.read()


def _totals_by_date(partial_totals: DataFrame) -> DataFrame:
    """Roll up the releases in effect on each release date into totals per industry.

    A release is effective until its state's next release. The collected list of dates stays small,
    as it has at most one entry per calendar day.
    """
    release_dates = (
        distinct_values(partial_totals, "released_on")
        .agg(F.collect_list("released_on"))
        .scalar()
    )
    next_release_date = F.lead("released_on").over(
        Window.partitionBy("state").orderBy("released_on")
    )
    effective_releases = (
        partial_totals.select(*RELEASE_KEYS)
        .distinct()
        .withColumns({"next_on": next_release_date, "dates": release_dates})
        .withColumn("as_of", F.explode("dates"))
        .filter("(as_of < released_on OR as_of >= next_on) IS NOT TRUE")
        .select(*RELEASE_KEYS, "as_of")
    )
    as_of_totals = join_null_safe(
        partial_totals.filter(F.isnotnull("industry")), effective_releases, RELEASE_KEYS
    )
    return as_of_totals.groupBy("as_of", "industry").agg(*rollup_aggregates())
