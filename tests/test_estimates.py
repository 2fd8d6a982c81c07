"""Test queries with no SQL equivalent against brute force, error bounds or holdout rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendscope.catalog import discover_queries
from lendscope.operators.normal_model import EXTREME_Z
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_duckdb,
    run_reference_sql,
    make_large_loan,
    make_loan,
    to_tuples,
    write_tables,
)

QUERIES = discover_queries()


def clean_values_by_key(data_dir, key_col, selector) -> dict[str, list]:
    """Group cleaned loan values by ``key_col``. ``selector`` is a column name or a row function."""
    groups = defaultdict(list)
    for row in run_reference_sql("clean_loans", data_dir).to_pylist():
        groups[row[key_col]].append(
            selector(row) if callable(selector) else row[selector]
        )
    return groups


def test_clipped_normal_fit(spark, data_dir):
    def jobs_per_thousand_dollars(row):
        amount = row["loan_amount"]
        return float(row["jobs_retained"] * 1000 / amount) if amount > 0 else None

    expected = [
        (
            industry,
            *brute_force.sigma_clip([r for r in rates if r is not None], EXTREME_Z),
        )
        for industry, rates in clean_values_by_key(
            data_dir, "industry", jobs_per_thousand_dollars
        ).items()
    ]
    assert_same_rows(QUERIES["clipped_normal_fit"](spark, data_dir), expected)


def test_rake_business_counts(spark, data_dir):
    state_totals, sector_totals = (
        dict(to_tuples(run_duckdb(data_dir, f"FROM {table} WHERE business_count > 0")))
        for table in ("state_counts", "sector_counts")
    )
    pairs = to_tuples(
        run_reference_sql("clean_loans", data_dir).select(["state", "sector"])
    )
    loan_counts = Counter(
        pair for pair in pairs if pair[0] in state_totals and pair[1] in sector_totals
    )
    raked = brute_force.rake(loan_counts, state_totals, sector_totals)
    expected = [
        (*pair, loan_counts[pair], raked[pair], loan_counts[pair] / raked[pair])
        for pair in loan_counts
    ]
    assert_same_rows(QUERIES["rake_business_counts"](spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_state_industry_effects(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loans = to_tuples(
        run_reference_sql("clean_loans", data_dir).select(
            ["state", "industry", "loan_amount"]
        )
    )
    effects = brute_force.effects([(s, i, math.log(a)) for s, i, a in loans if a > 0])
    expected = [(*level, math.exp(effect)) for *level, effect in effects]
    assert_same_rows(QUERIES["state_industry_effects"](spark, data_dir), expected)


def test_approx_distinct_counts(spark, data_dir):
    source_values = {}
    for column in ("city", "zip", "lender"):
        values_by_state = clean_values_by_key(data_dir, "state", column)
        values_by_state[None] = [
            value for values in values_by_state.values() for value in values
        ]
        source_values.update(
            {(column, state): values for state, values in values_by_state.items()}
        )

    rows = to_tuples(QUERIES["approx_distinct_counts"](spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(list(source_values))
    for column, state, loan_count, estimate in rows:
        assert loan_count == len(source_values[column, state])
        assert estimate == pytest.approx(
            len(set(source_values[column, state])), rel=0.05, abs=2
        )


def test_approx_amount_quantiles(spark, data_dir):
    amounts = clean_values_by_key(data_dir, "industry", "loan_amount")
    rows = sorted(to_tuples(QUERIES["approx_amount_quantiles"](spark, data_dir)))
    assert [r[:2] for r in rows] == [
        (i, p) for i in sorted(amounts) for p in (25, 50, 75, 90, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for industry, percentile, loan_count, amount in rows:
        min_rank = 1 + sum(other < amount for other in amounts[industry])
        max_rank = sum(other <= amount for other in amounts[industry])
        tolerance = 0.005 * loan_count + 1
        assert loan_count == len(amounts[industry])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= loan_count * percentile / 100
            <= max_rank + tolerance
        )


def test_approx_leading_lenders(spark, data_dir):
    lender_counts = {
        k: Counter(v)
        for k, v in clean_values_by_key(data_dir, "sector", "lender").items()
    }
    rows = to_tuples(QUERIES["approx_leading_lenders"](spark, data_dir))
    for sector, lender, loan_count, estimate in rows:
        assert loan_count == lender_counts[sector].total()
        assert lender_counts[sector][lender] >= 0.005 * loan_count
        assert abs(estimate - lender_counts[sector][lender]) <= 0.0025 * loan_count
    assert {row[:2] for row in rows} >= {
        (sector, lender)
        for sector, counts in lender_counts.items()
        for lender, loan_count in counts.items()
        if loan_count >= 0.01 * counts.total()
    }


def test_scatter_sample(spark, data_dir):
    population = defaultdict(list)
    sampled_rows = defaultdict(list)
    loans = run_duckdb(data_dir, "SELECT state, loan_amount, jobs_retained FROM loans")
    for state, *point in to_tuples(loans):
        if None not in (state, *point):
            population[state].append(tuple(point))
    for row in QUERIES["scatter_sample"](spark, data_dir).collect():
        sampled_rows[row.state].append(row)

    assert sampled_rows.keys() == population.keys()
    for state, rows in sampled_rows.items():
        sample_size = min(500, len(population[state]))
        sample = [(row.loan_amount, row.jobs_retained) for row in rows]
        assert sorted(row.draw for row in rows) == list(range(1, sample_size + 1))
        assert {row.weight for row in rows} == {len(population[state]) / sample_size}
        assert Counter(sample) <= Counter(population[state])
        all_amounts, sample_amounts = (
            np.sort([float(p[0]) for p in points])
            for points in (population[state], sample)
        )
        ecdfs = [
            np.searchsorted(arr, all_amounts, "right") / len(arr)
            for arr in (all_amounts, sample_amounts)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.13


def test_bootstrap_state_intervals(spark, data_dir):
    amounts = clean_values_by_key(
        data_dir, "state", lambda row: float(row["loan_amount"])
    )
    rows = to_tuples(QUERIES["bootstrap_state_intervals"](spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(amounts)
    for state, loan_count, mean, ci_lower, ci_upper in rows:
        values = np.array(amounts[state])
        assert (loan_count, mean) == (
            len(values),
            pytest.approx(values.mean(), rel=1e-12),
        )
        assert values.min() <= ci_lower <= ci_upper <= values.max()
        if loan_count >= 200:
            standard_error = values.std(ddof=1) / math.sqrt(loan_count)
            assert 1.5 < (mean - ci_lower) / standard_error < 2.4
            assert 1.5 < (ci_upper - mean) / standard_error < 2.4


def test_lender_segments(spark, data_dir):
    def extract_features(row):
        return (
            float(row["loan_amount"]),
            row["jobs_retained"] == 0,
            row["gender"] == "Unanswered",
        )

    result = QUERIES["lender_segments"](spark, data_dir).toArrow()
    features_by_lender = clean_values_by_key(data_dir, "lender", extract_features)
    assert_same_rows(
        result.drop_columns("segment"),
        [
            (lender, len(rows), *np.mean(rows, axis=0))
            for lender, rows in features_by_lender.items()
        ],
    )
    points, labels = np.column_stack(result.columns[2:5]), result["segment"].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {1, 2, 3, 4}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == labels).mean() >= 0.98
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_amount_mixture_fit(spark, data_dir):
    amounts = np.array(
        run_reference_sql("clean_loans", data_dir)["loan_amount"].to_pylist(), float
    )
    x = np.log(amounts[amounts > 0])
    fit = np.array(to_tuples(QUERIES["amount_mixture_fit"](spark, data_dir)))
    component, loan_count, weight, mean, sd, reported_log_likelihood = fit.T
    densities = (
        weight
        * np.exp(-(((x[:, None] - mean) / sd) ** 2) / 2)
        / (sd * math.sqrt(math.tau))
    )
    log_likelihood = np.log(densities.sum(axis=1)).mean()

    assert list(component) == [1, 2, 3] and set(loan_count) == {len(x)}
    assert list(mean) == sorted(mean) and weight.min() > 0 and sd.min() >= 0.05
    assert (weight.sum(), weight @ mean) == pytest.approx((1, x.mean()))
    assert reported_log_likelihood == pytest.approx(log_likelihood, abs=1e-5)
    assert log_likelihood > -math.log(x.std() * math.sqrt(math.tau)) - 0.5 + 0.005


def test_imputation_covers_missing_and_holdout_rows(spark, data_dir):
    result = QUERIES["impute_jobs_retained"](spark, data_dir).toArrow()
    reference_sql = """
        SELECT if(jobs_retained >= 0, 'holdout', 'missing') AS role, state, zip, naics_code,
               business_type, lender, loan_amount, jobs_retained
        FROM loans WHERE loan_amount > 0 AND (role = 'missing' OR zip[-1] IN ('0', '5'))
    """
    assert_same_rows(
        result.drop_columns("predicted_jobs"), run_duckdb(data_dir, reference_sql)
    )
    assert all(0 <= jobs < math.inf for jobs in result["predicted_jobs"].to_pylist())


def test_imputation_beats_median_baseline_on_holdout(spark, sample_dir):
    holdout_df = QUERIES["impute_jobs_retained"](spark, sample_dir).filter(
        "role = 'holdout'"
    )
    actual, predicted = np.array(
        to_tuples(holdout_df.select("jobs_retained", "predicted_jobs"))
    ).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.6 * np.abs(actual - np.median(actual)).mean()
    )


def test_sector_prediction_covers_missing_and_holdout_rows(spark, data_dir):
    result = QUERIES["predict_missing_sector"](spark, data_dir).toArrow()
    reference_sql = """
        SELECT if(sector IS NULL, 'missing', 'holdout') AS role, business_name, state, zip,
               naics_code, sector
        FROM large_loans LEFT JOIN sector_codes ON sector_code = naics_code[:2]
        WHERE business_name IS NOT NULL AND (role = 'missing' OR zip[-1] IN ('0', '5'))
    """
    assert_same_rows(
        result.drop_columns("predicted_sector"), run_duckdb(data_dir, reference_sql)
    )
    assert result["predicted_sector"].null_count == 0


def test_sector_prediction_beats_majority_class_baseline(spark, sample_dir):
    rows = (
        QUERIES["predict_missing_sector"](spark, sample_dir)
        .filter("role = 'holdout'")
        .collect()
    )
    correct_count = sum(row.sector == row.predicted_sector for row in rows)
    majority_class_count = max(Counter(row.sector for row in rows).values())
    assert correct_count >= majority_class_count + 0.3 * len(rows)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        loans=[make_loan(50_000, jobs_retained=5)] * 9
        + [make_loan(50_000, jobs_retained=400, zip="5")] * 99,
        large_loans=[make_large_loan("ACE DINER")] * 9
        + [make_large_loan("ACE FORGE", naics_code="332111")] * 12
        + [make_large_loan("ace diner", naics_code="332111", zip="10")] * 99,
    )
    jobs_df = QUERIES["impute_jobs_retained"](spark, data_dir).select("predicted_jobs")
    sectors_df = QUERIES["predict_missing_sector"](spark, data_dir).select(
        "predicted_sector"
    )
    assert set(to_tuples(jobs_df)) == {(5.0,)}
    assert set(to_tuples(sectors_df)) == {("Food",)}


def test_predictions_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, loans=[make_loan(zip="0")], large_loans=[make_large_loan(zip="0")]
    )
    assert QUERIES["impute_jobs_retained"](spark, data_dir).first().predicted_jobs >= 0
    assert (
        QUERIES["predict_missing_sector"](spark, data_dir).first().predicted_sector
        is None
    )


def test_every_cleaned_loan_gets_a_finite_score(spark, data_dir):
    scores = QUERIES["unusual_loan_scores"](spark, data_dir).toArrow()
    clean_loans = run_reference_sql("clean_loans", data_dir)
    common_columns = [
        name for name in scores.column_names if name in clean_loans.column_names
    ]
    assert_same_rows(scores.select(common_columns), clean_loans.select(common_columns))
    assert scores["score"].to_numpy().mean() == pytest.approx(0, abs=1e-6)


def test_rare_combinations_of_common_values_score_highest(spark, tmp_path):
    diner = {
        "naics_code": "722511",
        "business_type": "Sole",
        "lender": "Cafe",
        "jobs_retained": 1,
    }
    forge = {
        "naics_code": "332111",
        "business_type": "Firm",
        "lender": "Iron",
        "jobs_retained": 25,
    }
    anomalies = [
        make_loan(5_000, **{**diner, "jobs_retained": 25}, zip="jobs"),
        make_loan(5_000, **{**diner, "business_type": "Firm"}, zip="business_type"),
        make_loan(5_000, **{**diner, "lender": "Iron"}, zip="lender"),
        make_loan(120_000, **diner, zip="amount"),
    ]
    inliers = [make_loan(5_000, **diner), make_loan(120_000, **forge)] * 300
    scores_df = QUERIES["unusual_loan_scores"](
        spark, write_tables(tmp_path, loans=inliers + anomalies)
    )
    top_rows = scores_df.orderBy("score", ascending=False).take(len(anomalies))
    assert sorted((row.zip, row.main_reason) for row in top_rows) == sorted(
        (row["zip"], row["zip"]) for row in anomalies
    )
