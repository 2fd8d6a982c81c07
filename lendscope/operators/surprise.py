"""Anomaly scoring based on the surprisal of a column's value, conditional on other columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.operators.joins import join_size_aware
from lendscope.operators.sizing import MeasuredTable, materialize_and_measure
from lendscope.operators.totals import attach_aggregates
from lendscope.workspace import materialize

# Smoothing pseudocount: each context gets this many extra rows following the overall outcome
# distribution, so estimates for sparse contexts shrink toward that distribution.
PRIOR_ROWS = 10


class Expectation(NamedTuple):
    """A low-cardinality ``outcome`` column and the context columns it is conditioned on."""

    outcome: str
    given: Sequence[str]

    def hashed(self) -> dict[str, Column]:
        """Hash the context and outcome so that all expectations share one schema."""
        return {
            "_context": F.xxhash64(*self.given),
            "_outcome": F.xxhash64(self.outcome),
        }


def surprise_scores(
    df: DataFrame, expectations: Mapping[str, Expectation]
) -> DataFrame:
    """Add one score per expectation: the outcome's surprisal minus the mean surprisal, in bits.

    An outcome's probability is its smoothed leave-one-out frequency within its context, so a row
    is not evidence for itself. One pass computes counts for all expectations; a second scores rows.
    """
    cells = (
        named_struct(_name=F.lit(name), **expectation.hashed())
        for name, expectation in expectations.items()
    )
    counts = (
        df.select(F.inline(F.array(*cells)))
        .groupBy("_name", "_context", "_outcome")
        .count()
    )
    scores, is_small = materialize_and_measure(_cell_scores(materialize(counts)))
    scored = df
    for name, expectation in expectations.items():
        join_keys = expectation.hashed()
        score_lookup = scores.filter(F.col("_name") == name).select(
            *join_keys, F.col("_score").alias(name)
        )
        keyed = scored.withColumns(join_keys)
        scored = join_size_aware(
            keyed, MeasuredTable(score_lookup, is_small), list(join_keys)
        ).drop(*join_keys)
    return scored


def _cell_scores(counts: DataFrame) -> DataFrame:
    """Score each context-outcome pair. Both windows span only one expectation's few outcomes."""
    row_count = F.sum("count")
    overall_share = row_count / F.sum(row_count).over(Window.partitionBy("_name"))
    priors = counts.groupBy("_name", "_outcome").agg(
        overall_share.alias("overall_share")
    )
    smoothed_count = F.col("count") - 1 + PRIOR_ROWS * F.col("overall_share")
    smoothed_total = (
        row_count.over(Window.partitionBy("_context", "_name")) - 1 + PRIOR_ROWS
    )
    cells = counts.join(priors, ["_name", "_outcome"]).withColumn(
        "bits", -F.log2(smoothed_count / smoothed_total)
    )
    mean_surprisal = {"usual": F.sum(F.col("bits") * F.col("count")) / row_count}
    return attach_aggregates(materialize(cells), mean_surprisal, ["_name"]).select(
        "_name",
        "_context",
        "_outcome",
        (F.col("bits") - F.col("usual")).alias("_score"),
    )
