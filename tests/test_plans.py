"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from lendscope.catalog import discover_queries
from lendscope.operators import sizing
from lendscope.operators.joins import join_null_safe, join_salted
from lendscope.operators.ranking import top_k
from lendscope.operators.totals import attach_aggregates
from lendscope.plans.cleaning.clean import read_clean_loans
from lendscope.plans.reports.builders import REPORT_NAMES
from lendscope.sources.records import good_records, parse_state_files
from lendscope.sources.tables import LoanTables
from tests.support import assert_matches_sql, assert_same_rows

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def unaided(spark):
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_cleaning_avoids_shuffle_and_pushes_down_filters(unaided, tiny_dir, plan_of):
    plan = plan_of(read_clean_loans(LoanTables(unaided, tiny_dir)))
    assert not re.search(r"\bExchange|Python", plan)
    assert re.search(
        r"PushedFilters: \[IsNotNull\(loan_amount\), IsNotNull\(city\)", plan
    )


def test_parsing_splits_each_line_once_without_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(
        good_records(parse_state_files(LoanTables(spark, tiny_dir).read("loan_lines")))
    )
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "state_report",
        "funded_rate_outliers",
        "state_density_curves",
        "state_linear_fits",
        "cleaning_funnel",
        "distinct_counts",
        "denominator_gaps",
        "industry_rollup",
        "mix_adjusted_state_index",
    ],
)
def test_loans_are_scanned_once(spark, tiny_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert plan.count("/loans.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_top_k_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("g", F.col("id") % 2)
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(top_k(df, "id", "id", 3, ["g"]))
    )


def test_only_reissued_states_are_scanned(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["reissue_changes"](spark, awkward_dir))
    assert re.search(
        r"/loans.parquet\]\s+PushedFilters: \[Or\(In\(state.*IsNull\(state\)", plan
    )


def test_large_sample_partitions_by_bucket_to_avoid_full_state_sort(
    spark, tiny_dir, plan_of
):
    plan = plan_of(QUERIES["scatter_sample"](spark, tiny_dir, size=2000))
    shuffles = re.findall(r"hashpartitioning\(.*", plan)
    assert shuffles and all("_bucket" in keys for keys in shuffles)
    assert "LeftSemi" in plan


@pytest.mark.parametrize("name", REPORT_NAMES.values())
def test_reports_avoid_checkpoint_and_push_down_state_filter(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, tiny_dir, states=["AA"]))
    assert "ExistingRDD" not in plan and plan.count("/loans.parquet") == 1
    assert "EqualTo(state,AA)" in plan


def test_skewed_join_keys_are_salted_without_broadcast(unaided, plan_of):
    id_col = F.col("id")
    skewed_df = unaided.range(900).withColumn(
        "k", F.when(id_col % 3 == 0, 1).when(id_col % 3 == 1, id_col)
    )
    lookup_df = unaided.range(500).select(
        F.when(id_col > 0, id_col).alias("k"), id_col.alias("v")
    )
    salted_df = join_salted(skewed_df, lookup_df, ["k"], "left", task_rows=50)
    assert re.search(r"hashpartitioning\(.*_salt", plan_of(salted_df))
    assert_same_rows(salted_df, join_null_safe(skewed_df, lookup_df, ["k"], "left"))


def test_lookup_is_broadcast_only_when_small(unaided, plan_of):
    def get_join_plan(row_count):
        lookup_df = unaided.range(row_count).withColumn(
            "text", F.repeat(F.lit("x"), 2**20)
        )
        return plan_of(
            unaided.range(10).join(
                sizing.materialize_and_broadcast_if_small(lookup_df), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(2)
    assert "BroadcastHashJoin" not in get_join_plan(40)


def test_skewed_partition_is_split_when_aggregates_cannot_be_broadcast(
    unaided, monkeypatch, plan_of
):
    monkeypatch.setattr(sizing, "BROADCAST_ROW_BYTES", -1)
    unaided.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    unaided.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    unaided.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    unaided.conf.set("spark.sql.shuffle.partitions", "50")
    id_col = F.col("id")
    skewed_df = unaided.range(90_000).withColumn(
        "g", F.when(id_col % 3 == 0, -1).otherwise(id_col)
    )
    result_df = attach_aggregates(skewed_df, {"total": F.sum(id_col)}, ["g"])
    assert len(result_df.toArrow()) == 90_000
    assert "skew=true" in plan_of(result_df)


def test_input_is_repartitioned_only_when_small(
    spark, sample_dir, monkeypatch, plan_of
):
    loans_df = LoanTables(spark, sample_dir).read("loans")
    monkeypatch.setattr(sizing, "SMALLEST_PIECE_BYTES", 1000)
    assert "Exchange" in plan_of(sizing.repartition_if_small(loans_df, "state"))
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 10_000)
    assert "Exchange" not in plan_of(sizing.repartition_if_small(loans_df, "state"))


@pytest.mark.parametrize(
    "name", ["state_report", "amount_histograms", "reissue_changes"]
)
def test_results_match_reference_sql_without_broadcast(
    unaided, awkward_dir, monkeypatch, plan_of, name
):
    monkeypatch.setattr(sizing, "BROADCAST_FILE_BYTES", -1)
    monkeypatch.setattr(sizing, "BROADCAST_ROW_BYTES", -1)
    result_df = QUERIES[name](unaided, awkward_dir)
    assert "Broadcast" not in plan_of(result_df)
    assert_matches_sql(result_df, name, awkward_dir)
