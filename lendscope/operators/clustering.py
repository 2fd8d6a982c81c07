"""K-means clustering on a small number of standardized features."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.operators.convergence import warn_unconverged
from lendscope.operators.sampling import DEFAULT_SEED
from lendscope.workspace import materialize

# Target size of the initialization grid, which covers all rows. Determines the bins per axis.
GRID_CELLS = 64_000
NUM_RESTARTS = 10
MAX_PASSES = 100

# The fit has converged once a centroid update would reassign at most this fraction of rows.
CONVERGENCE_FRACTION = 0.005


def k_means(
    df: DataFrame, features: Sequence[str], k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``cluster`` label from 1 to ``k``, in ascending order of the first non-constant feature.

    Features are scaled to unit variance, and constant features are ignored. Random restarts run on
    a grid summary, since each would otherwise need many passes over the data. The best result is
    then refined on all rows with Lloyd's algorithm, which needs only a few passes from that start.
    """
    points = materialize(df)
    scaled_cols = _standardize_features(points, features)
    if not scaled_cols:
        return points.withColumn("cluster", F.lit(1))
    centroids = _refine_centroids(
        points, scaled_cols, _init_centroids(points, scaled_cols, k, seed), k
    )
    return points.withColumn(
        "cluster", _nearest(scaled_cols, sorted(centroids))["index"] + 1
    )


def _standardize_features(points: DataFrame, features: Sequence[str]) -> list[Column]:
    feature_stats = points.agg(
        *(
            named_struct(
                mean=F.avg(name),
                sd=F.stddev_pop(name),
                varies=F.min(name) < F.max(name),
            )
            for name in features
        )
    ).first()
    return [
        (F.col(name) - stats.mean) / stats.sd
        for name, stats in zip(features, feature_stats, strict=True)
        if stats.varies
    ]


def _nearest(
    scaled_cols: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``index``."""
    candidates = (
        named_struct(
            distance=sum(
                F.pow(col - coord, 2)
                for col, coord in zip(scaled_cols, centroid, strict=True)
            ),
            index=F.lit(index),
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _init_centroids(
    points: DataFrame, scaled_cols: Sequence[Column], k: int, seed: int
) -> list[list[float]]:
    num_bins = max(round(GRID_CELLS ** (1 / len(scaled_cols))), 2)
    grid = [
        F.floor((F.atan(col / 2) / math.pi + 0.5) * num_bins).alias(f"cell_{i}")
        for i, col in enumerate(scaled_cols)
    ]
    summary = points.groupBy(*grid).agg(
        F.count("*").alias("rows"), F.array(*map(F.avg, scaled_cols)).alias("mean")
    )
    cells = sorted(summary.collect())
    means = np.array([cell.mean for cell in cells])
    row_counts = np.array([cell.rows for cell in cells])
    rng = np.random.default_rng(seed)
    return min(_cluster_cells(means, row_counts, k, rng) for _ in range(NUM_RESTARTS))[
        1
    ]


def _cluster_cells(
    means: np.ndarray, rows: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means++ on the grid summary and return the cost and the centroids."""

    def compute_sq_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((means[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, sampling_weights = [], rows
    while len(centroids) < k and sampling_weights.any():
        centroids.append(rng.choice(means, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = rows * compute_sq_distances(centroids).min(axis=1)
    labels = None
    for _ in range(MAX_PASSES):
        prev_labels, labels = labels, compute_sq_distances(centroids).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        centroids = [
            np.average(means, 0, rows * (labels == index))
            for index in np.unique(labels)
        ]
    return (
        float(rows @ compute_sq_distances(centroids).min(axis=1)),
        np.array(centroids).tolist(),
    )


def _refine_centroids(
    points: DataFrame,
    scaled_cols: Sequence[Column],
    centroids: list[list[float]],
    k: int,
) -> list[list[float]]:
    prev_centroids = None
    for _ in range(MAX_PASSES):
        nearest = F.col("_nearest")
        is_reassigned = nearest["index"] != (
            _nearest(scaled_cols, prev_centroids)["index"] if prev_centroids else -1
        )
        position = F.array(*scaled_cols)
        clusters = sorted(
            points.withColumn("_nearest", _nearest(scaled_cols, centroids))
            .groupBy(nearest["index"])
            .agg(
                F.count("*").alias("rows"),
                F.count_if(is_reassigned).alias("moved"),
                F.array(*map(F.avg, scaled_cols)).alias("mean"),
                (F.min(position) != F.max(position)).alias("varies"),
                F.max(
                    named_struct(distance=nearest["distance"], position=position)
                ).alias("farthest"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        reseed_candidates = [cluster.farthest for cluster in clusters if cluster.varies]
        if len(clusters) < k and reseed_candidates:
            prev_centroids = None
            centroids = [*means, max(reseed_candidates).position]
        elif sum(c.moved for c in clusters) <= CONVERGENCE_FRACTION * sum(
            c.rows for c in clusters
        ):
            return prev_centroids
        else:
            prev_centroids, centroids = centroids, means
    warn_unconverged("K-means", MAX_PASSES)
    return centroids
