"""Change detection between each reissued state file and its previous version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.functions.numbers import money_sum
from lendscope.functions.text import get_key_part, build_composite_key
from lendscope.operators.joins import join_null_safe
from lendscope.operators.pairing import match_changes
from lendscope.operators.sizing import materialize_and_broadcast_if_small
from lendscope.schemas import LOANS

RELEASE_COLUMNS = ("state", "released_on", "previous_on")

# Release dates of three consecutive versions of a state's file. The initial delivery has no date.
VERSION_COLUMNS = ("previous_on", "released_on", "next_on")

# Lenders may correct these measures; the other fields identify a loan. An unchanged amount is
# stronger evidence of a match than an unchanged job count, so it is listed first.
MEASURE_COLUMNS = ("loan_amount", "jobs_retained")
IDENTITY_COLUMNS = tuple(
    name for name in LOANS.names if name not in (*MEASURE_COLUMNS, "state")
)

# These fields are shuffled as one composite string key to avoid per-field slot and padding
# overhead in each row. The amount stays numeric so that it can be summed without parsing the key.
KEY_FIELDS = (*IDENTITY_COLUMNS, "jobs_retained")

# Maximum number of states in the filter pushed down to the scan.
MAX_PUSHDOWN_STATES = 1_000


def compare_versions(loans: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the row count of each distinct loan ``before`` and ``after`` each release.

    Loans have no primary key, so rows are compared on all columns, in a single shuffle. A state's
    releases are processed in pairs, so the version shared by both comparisons is shuffled only
    once. States without a reissue are not read.
    """
    previous_count, current_count, next_count = (
        F.col("copies")[i] for i in range(len(VERSION_COLUMNS))
    )
    current_diff = named_struct(
        released_on="released_on",
        previous_on="previous_on",
        before=previous_count,
        after=current_count,
    )
    next_diff = named_struct(
        released_on="next_on",
        previous_on="released_on",
        before=current_count,
        after=next_count,
    )
    diffs = F.array(current_diff, F.when(F.isnotnull("next_on"), next_diff))
    parsed_fields = {
        name: get_key_part("key", position).cast(LOANS[name].dataType)
        for position, name in enumerate(KEY_FIELDS, start=1)
    }
    return (
        _count_copies(loans, reissues)
        .select("state", "loan_amount", "key", F.inline(diffs))
        .filter(F.col("before") + F.col("after") > 0)
        .withColumns(parsed_fields)
        .select(
            *RELEASE_COLUMNS, *IDENTITY_COLUMNS, *MEASURE_COLUMNS, "before", "after"
        )
    )


def reissue_changes(loans: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return kept, added and removed row counts and the net amount change per state and release."""
    before, after = F.col("before"), F.col("after")
    unchanged_count = F.least(before, after)
    return (
        compare_versions(loans, reissues)
        .groupBy(*RELEASE_COLUMNS)
        .agg(
            F.sum(unchanged_count).alias("kept_count"),
            F.sum(after - unchanged_count).alias("added_count"),
            F.sum(before - unchanged_count).alias("removed_count"),
            money_sum(F.col("loan_amount") * (after - before)).alias("amount_change"),
        )
    )


def match_corrected_loans(loans: DataFrame, reissues: DataFrame) -> DataFrame:
    """Classify every row that a release removed or added as one of three ``change`` types.

    A removed and an added row that differ only in amount or jobs form one ``corrected`` loan, with
    both its old and new values. Unmatched removed rows are ``withdrawn``, and unmatched added rows
    are ``late`` reports. Each occurrence is used once; ``copies`` counts identical changes.
    """
    count_delta = F.col("after") - F.col("before")
    match_keys = (*RELEASE_COLUMNS, *IDENTITY_COLUMNS)
    changed_rows = (
        compare_versions(loans, reissues)
        .filter(count_delta != 0)
        .select(
            *match_keys,
            *MEASURE_COLUMNS,
            F.greatest(-count_delta, F.lit(0)).alias("removed"),
            F.greatest(count_delta, F.lit(0)).alias("added"),
        )
    )
    matched_pairs, unmatched_rows = match_changes(
        changed_rows, match_keys, MEASURE_COLUMNS, preferred=MEASURE_COLUMNS
    )
    measures = F.struct(*MEASURE_COLUMNS)
    corrections = matched_pairs.select("block.*", "removed", "added", "copies")
    unmatched_changes = unmatched_rows.select(
        *match_keys,
        F.when(F.col("removed") > 0, measures).alias("removed"),
        F.when(F.col("added") > 0, measures).alias("added"),
        F.greatest("removed", "added").alias("copies"),
    )
    change_type = (
        F.when(F.isnull("added"), "withdrawn")
        .when(F.isnull("removed"), "late")
        .otherwise("corrected")
    )
    return corrections.unionByName(unmatched_changes).select(
        *RELEASE_COLUMNS,
        change_type.alias("change"),
        "copies",
        *(F.col("removed")[name].alias(f"previous_{name}") for name in MEASURE_COLUMNS),
        *(F.col("added")[name].alias(name) for name in MEASURE_COLUMNS),
        *IDENTITY_COLUMNS,
    )


def _count_copies(loans: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count each loan's ``copies`` in windows of three versions, given by ``VERSION_COLUMNS``.

    Windows are centered on every other release of a state. With the initial delivery as version 0,
    they cover versions 0 to 2, then 2 to 4, and so on. Each row therefore holds three counts,
    regardless of how many releases its state has.
    """
    release_window = Window.partitionBy("state").orderBy("released_on")
    version_idx = F.col("place")
    file_versions = materialize_and_broadcast_if_small(
        reissues.select("state", "released_on")
        .distinct()
        .withColumn("previous_on", F.lag("released_on").over(release_window))
        .withColumn("next_on", F.lead("released_on").over(release_window))
        .withColumn("earlier_releases", F.count("previous_on").over(release_window))
        .filter(F.col("earlier_releases") % 2 == 0)
        .select(
            "state",
            *VERSION_COLUMNS,
            F.posexplode(F.array(*VERSION_COLUMNS)).alias("place", "file_on"),
        )
        .filter((version_idx == 0) | F.isnotnull("file_on"))
    )
    initial_loans = _push_down_state_filter(
        loans, file_versions.filter(F.isnull("file_on"))
    ).withColumn("is_first", F.lit(True))
    reissued_loans = reissues.withColumnRenamed("released_on", "file_on")
    loan_versions = initial_loans.unionByName(reissued_loans, allowMissingColumns=True)
    return (
        join_null_safe(loan_versions, file_versions, ["state", "file_on"])
        # Reissued rows without a date count only towards the version before the first dated one.
        .filter(F.col("is_first") | F.isnotnull("released_on"))
        .groupBy(
            "state",
            *VERSION_COLUMNS,
            "loan_amount",
            build_composite_key(KEY_FIELDS).alias("key"),
        )
        .agg(
            F.array(
                *(F.count_if(version_idx == i) for i in range(len(VERSION_COLUMNS)))
            ).alias("copies")
        )
    )


def _push_down_state_filter(loans: DataFrame, releases: DataFrame) -> DataFrame:
    """Filter by state so the scan can prune files and row groups that the join would drop."""
    states = [
        state for (state,) in releases.select("state").take(MAX_PUSHDOWN_STATES + 1)
    ]
    if len(states) > MAX_PUSHDOWN_STATES:
        return loans
    state_filter = F.col("state").isin([state for state in states if state is not None])
    return loans.filter(
        state_filter | F.isnull("state") if None in states else state_filter
    )
