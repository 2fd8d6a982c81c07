"""Iterative proportional fitting (Deming and Stephan, 1940) of a two-way table of totals."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def rake(
    cells: DataFrame, seed_col: str, rows: str, columns: str, n_iter: int = 50
) -> DataFrame:
    """Add an ``estimate`` by scaling the positive ``seed_col`` values to both target marginals.

    Each cell holds its row and column targets in ``<rows>_target`` and ``<columns>_target``. Each
    iteration scales the columns to their targets and then the rows, so row targets are matched
    exactly, and column targets only need to be in the right proportions.

    All iterations run in a single task, so ``cells`` must be an aggregate whose two dimensions are
    both bounded by lookup tables.
    """

    def fit_marginals(pdf: pd.DataFrame) -> pd.DataFrame:
        marginals = [
            (pd.factorize(pdf[dim])[0], pdf[f"{dim}_target"].to_numpy(float))
            for dim in (columns, rows)
        ]
        estimate = pdf[seed_col].to_numpy(float)
        for _ in range(n_iter):
            for codes, target in marginals:
                estimate = (
                    estimate * target / np.bincount(codes, weights=estimate)[codes]
                )
        return pdf.assign(estimate=estimate)

    return cells.groupBy().applyInPandas(
        fit_marginals, f"{cells.schema.toDDL()}, estimate double"
    )
