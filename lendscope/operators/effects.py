"""Additive effects of categorical columns on a numeric target."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numbers import null_to_zero, safe_divide
from lendscope.operators.convergence import warn_unconverged
from lendscope.operators.joins import join_size_aware
from lendscope.operators.rows import union_with_label
from lendscope.operators.sizing import MeasuredTable, materialize_and_measure
from lendscope.workspace import materialize

MAX_STEPS = 1_000

# Convergence tolerance for the per-level mean residuals, relative to the cell means.
TOLERANCE = 1e-12


def fit_two_way_effects(
    df: DataFrame, target_col: str, centred: str, other: str
) -> DataFrame:
    """Fit ``target_col`` by least squares as its mean plus the fixed effects of two string columns.

    Returns ``factor``, ``level``, ``rows`` and ``effect``. The effects of ``centred`` have a
    row-weighted mean of zero within each connected component of levels linked by ``other``.

    Rows are aggregated per pair of levels. The ``other`` factor is then absorbed
    (Frisch-Waugh-Lovell) and the reduced system is solved by conjugate gradient on that sparse
    table. Both factors stay distributed, so they can have any cardinality.
    """
    cells = materialize(
        df.dropna(subset=[target_col, centred, other])
        .groupBy(F.col(centred).alias("level"), F.col(other).alias("other"))
        .agg(F.count("*").alias("count"), F.avg(target_col).alias("mean"))
    )
    count, mean = F.col("count"), F.col("mean")
    grand_mean, sum_squares = cells.agg(
        null_to_zero(safe_divide(F.sum(count * mean), F.sum(count))),
        null_to_zero(F.sum(count * mean * mean)),
    ).first()
    centred_effects = _solve_conjugate_gradient(cells, TOLERANCE**2 * sum_squares)
    mean_residual = F.sum(count * (mean - grand_mean - F.col("effect"))) / F.sum(count)
    other_effects = (
        cells.join(centred_effects, "level")
        .groupBy("other")
        .agg(F.sum(count).alias("rows"), mean_residual.alias("effect"))
        .withColumnRenamed("other", "level")
    )
    return union_with_label({centred: centred_effects, other: other_effects}, "factor")


def _solve_conjugate_gradient(cells: DataFrame, tolerance: float) -> DataFrame:
    """Solve the reduced system and return each ``level`` with its ``rows`` and ``effect``.

    Starting from zero and preconditioning by row count keeps every step's weighted mean at zero
    within each connected component, so the components never need to be computed.
    """
    count, rows, effect, residual, direction, matvec = map(
        F.col, ("count", "rows", "effect", "residual", "direction", "image")
    )

    def demean_and_weight(name: str) -> Column:
        window = Window.partitionBy("other")
        value = F.col(name)
        return count * (
            value - F.sum(count * value).over(window) / F.sum(count).over(window)
        )

    levels, is_small = materialize_and_measure(
        cells.withColumn("part", demean_and_weight("mean"))
        .groupBy("level")
        .agg(F.sum(count).alias("rows"), F.sum("part").alias("residual"))
        .withColumns({"effect": F.lit(0.0), "direction": residual / rows})
    )
    for _ in range(MAX_STEPS):
        with_matvec = materialize(
            cells.join(F.broadcast(levels) if is_small else levels, "level")
            .withColumn("part", demean_and_weight("direction"))
            .groupBy(*levels.columns)
            .agg(F.sum("part").alias("image"))
        )
        products = (
            residual * residual,
            residual * matvec,
            matvec * matvec,
            rows * direction * matvec,
        )
        inner_products = with_matvec.agg(
            *(null_to_zero(F.sum(product / rows)) for product in products)
        )
        error, cross_term, matvec_sq_norm, curvature = inner_products.first()
        if error <= tolerance:
            break
        step_size = error / curvature
        next_error = (
            error - 2 * step_size * cross_term + step_size * step_size * matvec_sq_norm
        )
        levels = (
            with_matvec.withColumn("effect", effect + step_size * direction)
            .withColumn("residual", residual - step_size * matvec)
            .withColumn(
                "direction", residual / rows + max(next_error, 0) / error * direction
            )
            .drop("image")
        )
    else:
        warn_unconverged("The fit of two-way effects", MAX_STEPS)
    return levels.select("level", "rows", "effect")


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts a target as its global mean plus one regularized effect per factor.

    A factor consists of one or more columns. Levels unseen in training have zero effect.
    """

    mean: float
    effects: Sequence[tuple[Sequence[str], MeasuredTable]] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        weight: str,
        factors: Sequence[Sequence[str]],
        prior_weight: float,
    ) -> "AdditiveModel":
        """Fit each factor sequentially to the residuals of the preceding factors.

        Each level is shrunk toward zero as if it had ``prior_weight`` extra rows with zero effect.
        """
        factor_cols = dict.fromkeys(name for factor in factors for name in factor)
        cells = materialize(
            df.groupBy(*factor_cols).agg(
                F.sum(weight).alias("_weight"),
                F.sum(F.col(target_col) * F.col(weight)).alias("_total"),
            )
        )
        model = cls(
            cells.agg(
                null_to_zero(safe_divide(F.sum("_total"), F.sum("_weight")))
            ).first()[0]
        )
        residual_sum = F.sum(F.col("_total") - F.col("_weight") * F.col("prediction"))
        effect = safe_divide(residual_sum, F.sum("_weight") + prior_weight).alias(
            "_effect"
        )
        for factor in factors:
            levels = materialize_and_measure(
                model.predict(cells).groupBy(*factor).agg(effect)
            )
            model = cls(model.mean, (*model.effects, (factor, levels)))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``prediction`` column."""
        df = df.withColumn("prediction", F.lit(self.mean))
        for factor, levels in self.effects:
            df = (
                join_size_aware(df, levels, factor, "left")
                .withColumn("prediction", F.col("prediction") + null_to_zero("_effect"))
                .drop("_effect")
            )
        return df
