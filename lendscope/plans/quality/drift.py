"""Distribution drift between a new delivery and the existing loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import alias_columns
from lendscope.functions.numbers import null_to_zero, safe_divide
from lendscope.operators.rows import union_with_label
from lendscope.operators.running import running_totals
from lendscope.operators.totals import attach_aggregates
from lendscope.schemas import LOANS, MONEY, TEXT
from lendscope.workspace import materialize

SIDES = ("old", "new")
GROUP_KEYS = ["state", "column_name"]
NUMERIC_COLUMNS = [field.name for field in LOANS if field.dataType != TEXT]


def delivery_drift(old_loans: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Return row counts, null rates, unseen counts and drift distance per state and column.

    The distance is the Kolmogorov-Smirnov statistic for numeric columns and the total variation
    distance for string columns. Both are exact and ignore nulls; the distance is null if either
    side has no non-null values. ``unseen_count`` counts new rows whose value does not occur in the
    state's old rows. Each input is scanned once and aggregated to value counts.
    """
    value_counts = materialize(_value_counts(old_loans, new_loans))
    has_value = F.isnotnull("value")
    is_numeric = F.col("column_name").isin(NUMERIC_COLUMNS)

    totals = {f"{side}_total": F.sum(F.when(has_value, F.col(side))) for side in SIDES}
    string_and_null_counts = attach_aggregates(
        value_counts.filter(~(is_numeric & has_value)), totals, GROUP_KEYS
    )
    numeric_counts = running_totals(
        value_counts.filter(is_numeric & has_value),
        SIDES,
        [F.col("value").try_cast(MONEY)],
        GROUP_KEYS,
    )
    old_share, new_share = (
        safe_divide(null_to_zero(f"{side}_before") + F.col(side), f"{side}_total")
        for side in SIDES
    )
    abs_diff = F.when(has_value, F.abs(old_share - new_share))
    null_counts = {
        side: null_to_zero(F.sum(F.when(~has_value, F.col(side)))) for side in SIDES
    }
    metrics = {
        **{f"{side}_rows": F.sum(side) for side in SIDES},
        **{
            f"{side}_null_rate": safe_divide(null_counts[side], F.sum(side))
            for side in SIDES
        },
        "unseen_count": null_to_zero(
            F.sum(F.when(has_value & (F.col("old") == 0), F.col("new")))
        ),
        "distance": F.when(is_numeric, F.max(abs_diff)).otherwise(F.sum(abs_diff) / 2),
    }
    distributions = string_and_null_counts.unionByName(
        numeric_counts, allowMissingColumns=True
    )
    return distributions.groupBy(*GROUP_KEYS).agg(*alias_columns(metrics))


def _value_counts(old_loans: DataFrame, new_loans: DataFrame) -> DataFrame:
    return (
        union_with_label({"old": old_loans, "new": new_loans}, "side")
        .filter(F.isnotnull("state"))
        .withColumns({name: F.col(name).cast("string") for name in NUMERIC_COLUMNS})
        .unpivot(["side", "state"], None, "column_name", "value")
        .groupBy(*GROUP_KEYS, "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in SIDES))
    )
