"""Tests for histograms, model fitting and sampling against NumPy and the standard library."""

import random
from collections import Counter
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.operators import clustering, effects, mixture, normal_model, sketches
from lendscope.operators.clipping import sigma_clip
from lendscope.operators.clustering import k_means
from lendscope.operators.convergence import ConvergenceWarning
from lendscope.operators.effects import fit_two_way_effects
from lendscope.operators.histograms import histogram, joint_histogram
from lendscope.operators.mixture import fit_lognormal_mixture
from lendscope.operators.regression import fit_linear_regression
from lendscope.operators.sampling import bootstrap_mean, sample_per_group
from lendscope.operators.word_classifier import classify_by_words
from tests import brute_force
from tests.support import assert_same_rows, to_tuples

VALUES = [0.18, 0.2, 0.21, 0.19, 0.22, 0.2, 0.17, 0.21, 0.34]
FITTED_NORMAL = NormalDist.from_samples(VALUES)


def to_decimals(values):
    return [Decimal(f"{value:.2f}") for value in values]


@pytest.mark.parametrize("bins", [10, 7])
@pytest.mark.parametrize(
    "values", [[0.0, 10.0], [5.0] * 3, list(np.random.default_rng(0).normal(size=300))]
)
def test_histogram_matches_numpy(frame, values, bins):
    counts, edges = np.histogram(values, bins)
    df = frame([(value,) for value in [*values, None, np.nan]], "x double")
    expected = zip(
        range(1, bins + 1), edges[:-1], edges[1:], counts.tolist(), strict=True
    )
    assert_same_rows(histogram(df, "x", bins), expected)


def test_joint_histogram_matches_numpy(frame):
    points = np.random.default_rng(0).integers(0, 41, size=(500, 2))
    counts, x_edges, y_edges = np.histogram2d(*points.T, bins=5)
    expected = [
        (i + 1, j + 1, x_edges[i], y_edges[j], int(n))
        for (i, j), n in np.ndenumerate(counts)
        if n
    ]
    assert_same_rows(
        joint_histogram(frame(points.tolist(), "x int, y int"), "x", "y", 5), expected
    )


def test_normal_scores_match_standard_library(frame):
    df = frame([(value,) for value in VALUES], "x double")
    assert_same_rows(
        normal_model.normal_bounds(df, "x", level=0.9, digits=None),
        [
            (
                len(VALUES),
                FITTED_NORMAL.mean,
                FITTED_NORMAL.stdev,
                FITTED_NORMAL.inv_cdf(0.05),
                FITTED_NORMAL.inv_cdf(0.95),
            )
        ],
    )
    assert_same_rows(
        normal_model.density_score(df, "x").select("x", "z", "density"),
        [
            (value, FITTED_NORMAL.zscore(value), FITTED_NORMAL.pdf(value))
            for value in VALUES
        ],
    )
    assert_same_rows(
        normal_model.tail_probability(df, "x").select("x", "upper_tail_pct"),
        [(value, 100 * (1 - FITTED_NORMAL.cdf(value))) for value in VALUES],
    )
    outliers = normal_model.normal_outliers(df, "x").filter("is_outlier")
    assert [row.x for row in outliers.collect()] == [0.34]


def test_density_curve_spans_extreme_quantiles(frame):
    curve = normal_model.density_curve(
        frame([(v,) for v in VALUES], "x double"), "x", points=11
    )
    grid = np.linspace(FITTED_NORMAL.inv_cdf(0.001), FITTED_NORMAL.inv_cdf(0.999), 11)
    assert_same_rows(
        curve.select("x", "density"), [(x, FITTED_NORMAL.pdf(x)) for x in grid]
    )


def test_constant_and_single_row_groups_have_no_outliers_or_density_curve(frame):
    rows = [("equal", 0.1)] * 1001 + [("single", 0.123)]
    df = frame(rows, "g string, x double").repartition(7)
    scored_df = normal_model.normal_outliers(df, "x", by=["g"])
    assert_same_rows(
        scored_df.select(
            "g", "sd", "z", "density", "upper_tail_pct", "is_outlier"
        ).distinct(),
        [
            ("equal", 0.0, None, None, None, False),
            ("single", None, None, None, None, False),
        ],
    )
    assert normal_model.density_curve(df, "x", by=["g"]).isEmpty()


def test_linear_regression_handles_degenerate_inputs(frame):
    points = [("line", x, 3.0 - 2 * x) for x in (0.0, 1.0, 4.0)] + [("line", 9.0, None)]
    points += [("flat", x / 10, 0.1) for x in range(50)] + [
        ("upright", 0.1, y) for y in range(50)
    ]
    df = frame(points, "g string, x double, y double").repartition(7)
    assert_same_rows(
        fit_linear_regression(df, "x", "y", ["g"]),
        [
            ("line", 3, -2.0, 3.0, -1.0, 1.0),
            ("flat", 50, 0.0, 0.1, None, None),
            ("upright", 50, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("resolution", [2**14, 4, 0])
def test_sigma_clip_is_exact_at_any_resolution(frame, resolution):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tails": rng.standard_t(3, 400).round(2).tolist(),
        "equal but one": [0.1] * 40 + [1e9],
        "equal": [0.1] * 7,
        None: [2.0],
    }
    df = frame(
        [(g, x) for g, values in groups.items() for x in values], "g string, x double"
    )
    expected = [
        (name, *brute_force.sigma_clip(values, 3)) for name, values in groups.items()
    ]
    assert expected[0][3] > 2
    assert_same_rows(sigma_clip(df, "x", "g", 3, resolution=resolution), expected)


@pytest.mark.parametrize(("states", "industries"), [(3, 8), (8, 3)])
def test_two_way_effects_handle_disconnected_and_chained_levels(
    frame, states, industries
):
    rng = random.Random(5)
    data = [
        (
            f"{component}{rng.randrange(states)}",
            f"{component}{rng.randrange(industries)}",
            y,
        )
        for component, mean in (("east", 1), ("west", 5))
        for y in (rng.gauss(mean, 1) for _ in range(60))
    ]
    data += [
        (f"chain{n // 2}", f"chain{(n + 1) // 2}", rng.random()) for n in range(40)
    ]
    data.append(("alone", "alone", 9.0))
    df = frame(data, "state string, industry string, y double")
    assert_same_rows(
        fit_two_way_effects(df, "y", "state", "industry"), brute_force.effects(data)
    )


def test_two_way_effects_handle_high_cardinality_factors(spark):
    a = F.col("id") % 5_000
    b = F.col("id") % 2_500 + F.floor(F.col("id") / 5_000) * 2_500
    y = F.when(a < 2_500, a).otherwise(2_500 - a) + (b - 2_499.5)
    df = (
        spark.range(10_000)
        .select(a.cast("string"), b.cast("string"), y)
        .toDF("a", "b", "y")
    )
    expected = [
        ("a", str(n), 2, float(n if n < 2_500 else 2_500 - n)) for n in range(5_000)
    ]
    expected += [("b", str(n), 2, n - 2_499.5) for n in range(5_000)]
    assert_same_rows(fit_two_way_effects(df, "y", "a", "b"), expected)


def test_fitting_warns_when_iteration_limit_is_reached(frame, monkeypatch):
    rows = [(f"a{n // 2}", f"b{(n + 1) // 2}", 1.5**n) for n in range(20)]
    df = frame(rows, "a string, b string, y double")
    for module, limit_name, fit in (
        (effects, "MAX_STEPS", lambda: fit_two_way_effects(df, "y", "a", "b")),
        (clustering, "MAX_PASSES", lambda: k_means(df, ["y"], 3)),
        (mixture, "MAX_STEPS", lambda: fit_lognormal_mixture(df, "y", 3)),
    ):
        monkeypatch.setattr(module, limit_name, 1)
        with pytest.warns(ConvergenceWarning):
            fit()


def test_classifier_uses_words_that_occur_only_once(frame):
    training_df = frame([("RARE", "a"), ("OTHER", "b")], "name string, label string")
    predictions = classify_by_words(
        training_df.select("name"), training_df, "name", "label"
    )
    assert_same_rows(predictions, training_df)


def test_k_means_separates_outliers_on_coarsest_grid(frame, monkeypatch):
    monkeypatch.setattr(clustering, "GRID_CELLS", 4)
    points = [(n / 100,) for n in range(100)] * 5 + [(-500.0,), (500.0,)]
    clustered = k_means(frame(points, "x double"), ["x"], 3).collect()
    assert Counter(row.cluster for row in clustered) == {1: 1, 2: 500, 3: 1}


def test_k_means_leaves_no_empty_clusters_for_nearly_equal_points(frame):
    points = [(0.0, 7.0), (1e-6, 7.0), (2e-6, 7.0), (100.0, 7.0)]
    clustered = k_means(
        frame(points * 2, "x double, constant double"), ["x", "constant"], 4
    )
    assert_same_rows(
        clustered, [(*point, n) for n, point in enumerate(points, start=1)] * 2
    )


@pytest.mark.parametrize(
    ("values", "clusters"), [([1.0] * 5, {1}), ([1.0, 1.0, 2.0], {1, 2})]
)
def test_k_means_handles_fewer_distinct_points_than_clusters(frame, values, clusters):
    clustered = k_means(frame([(value,) for value in values], "x double"), ["x"], 4)
    assert {row.cluster for row in clustered.collect()} == clusters


def test_mixture_recovers_known_components(frame):
    rng = np.random.default_rng(2)
    true_params = [(0.2, 6.0, 0.3), (0.5, 9.0, 0.5), (0.3, 11.5, 0.2)]
    log_amounts = np.concatenate(
        [rng.normal(m, sd, int(w * 10_000)) for w, m, sd in true_params]
    )
    df = frame(zip(to_decimals(np.exp(log_amounts))), "amount decimal(18,2)")
    fitted_params = fit_lognormal_mixture(df, "amount", 3).select(
        "weight", "mean", "sd"
    )
    assert np.array(to_tuples(fitted_params)) == pytest.approx(
        np.array(true_params), abs=0.02
    )


@pytest.mark.parametrize(
    ("amounts", "components"),
    [([5, 5, 9, 0, -1], 0), ([90000.01, 90000.02, 90000.03], 3)],
)
def test_mixture_requires_one_distinct_positive_amount_per_component(
    frame, amounts, components
):
    df = frame(zip(to_decimals(amounts)), "amount decimal(18,2)")
    assert fit_lognormal_mixture(df, "amount", 3).count() == components


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    row_index = F.col("id") % 30
    df = spark.range(60_000).select(
        F.floor(F.col("id") / 30).alias("g"),
        F.when(row_index < 10, -1).otherwise(row_index).alias("x"),
    )
    sampled_rows = to_tuples(sample_per_group(df, 6, ["g"]).select("g", "x"))
    duplicates_per_group = np.bincount(
        [g for g, x in sampled_rows if x == -1], minlength=2000
    )
    unique_value_counts = Counter(x for _, x in sampled_rows if x != -1)
    assert len(sampled_rows) == 12_000
    assert duplicates_per_group.mean() == pytest.approx(2, abs=0.1)
    assert duplicates_per_group.var() == pytest.approx(
        6 * (1 / 3) * (2 / 3) * (24 / 29), abs=0.12
    )
    assert all(330 < count < 470 for count in unique_value_counts.values())


def test_sampling_depends_on_seed_but_not_partitioning(frame):
    amounts = to_decimals(np.random.default_rng(4).lognormal(9, 1, 900))
    input_df = frame(
        zip("abc" * 300, amounts, strict=True), "g string, amount decimal(18,2)"
    )
    for sample_fn in (
        lambda df, seed: sample_per_group(df, 20, ["g"], seed=seed),
        lambda df, seed: bootstrap_mean(df, "amount", ["g"], seed=seed),
    ):
        baseline = sorted(to_tuples(sample_fn(input_df, 1)))
        assert baseline == sorted(to_tuples(sample_fn(input_df.repartition(5), 1)))
        assert baseline != sorted(to_tuples(sample_fn(input_df, 2)))


def test_bootstrap_matches_row_level_resampling(frame):
    rng = np.random.default_rng(6)
    values = np.concatenate(
        [rng.lognormal(9, 1.3, 200).round(2), np.full(100, 21_500.0)]
    )
    expected = np.percentile(
        rng.choice(values, (20_000, 300)).mean(axis=1), [2.5, 97.5]
    )
    df = frame(
        [("g", amount) for amount in to_decimals(values)],
        "g string, amount decimal(18,2)",
    )
    row = bootstrap_mean(
        df, "amount", ["g"], resamples=20_000, block_amounts=30
    ).first()
    assert [row.ci_low, row.ci_high] == pytest.approx(
        expected, abs=0.1 * values.std() / 300**0.5
    )


def test_bootstrap_resamples_only_observed_amounts(frame):
    rows = [(None, amount) for amount in to_decimals([100_000] * 3 + [101_000])]
    intervals = bootstrap_mean(
        frame(rows, "g string, amount decimal(18,2)"), "amount", ["g"]
    )
    assert to_tuples(intervals) == [(None, 4, 100_250, 100_000, 100_750)]


def test_quantile_error_is_bounded_for_groups_far_larger_than_sketch(spark):
    amount = (F.floor(F.col("id") / 2) * 7919 % 300_000).cast("decimal(18,2)")
    df = (
        spark.range(600_000, numPartitions=5)
        .select(F.col("id") % 2, amount)
        .toDF("g", "x")
    )
    quantiles = sketches.money_quantiles(df, "x", [25, 50, 99], ["g"]).collect()
    assert len(quantiles) == 6
    assert all(
        abs(row.quantile - 3_000 * row.percent) < 0.005 * row.rows for row in quantiles
    )


def test_distinct_count_sketches_merge_across_batches(frame):
    first = frame([("A", ""), ("A", "x"), ("B", "x")], "k string, v string")
    second = frame([("A", "x"), ("A", "y"), ("B", None)], "k string, v string")
    old, new = (
        sketches.distinct_sketches(batch, ["v"], "k") for batch in (first, second)
    )
    assert_same_rows(
        sketches.estimate_distinct_counts(old.unionByName(new), "k"),
        [("v", "A", 4, 3), ("v", "B", 2, 1), ("v", None, 6, 3)],
    )


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id < 2000, "early")
        .when(row_id < 2999, "scarce")
        .when(row_id >= 198_000, "late")
    )
    df = spark.range(200_000, numPartitions=5).select(
        F.lit("g").alias("g"), value.otherwise(row_id.cast("string")).alias("v")
    )
    counts = dict(
        to_tuples(sketches.frequent_values(df, "v", 0.01, ["g"])["v", "estimate"])
    )
    assert counts == {
        "early": pytest.approx(2000, abs=500),
        "late": pytest.approx(2000, abs=500),
    }
