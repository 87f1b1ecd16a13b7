"""Regularisation strength of linear models by cross-validation, from moments.

One scan gives the moments of every fold.  The moments of the rows outside a
fold are those of the other folds merged, and both the fit and the error on the
fold follow from moments, so further folds or strengths cost no further scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.modeling import LINEAR_FEATURES, next_close_steps
from candela.runtime import ship_package

STRENGTHS = (0.001, 0.01, 0.1, 1.0, 10.0)


def fold_moments(rows: DataFrame, columns: Sequence[str], folds: int, min_rows: int) -> DataFrame:
    """Per symbol and fold, consecutive by time, the count, means, population co-moments and extremes of ``columns``."""
    order, whole = Window.partitionBy("symbol").orderBy("bar_date"), Window.partitionBy("symbol")
    numbered = rows.withColumns({"i": F.row_number().over(order) - 1, "n": F.count(F.lit(1)).over(whole)}).filter(F.col("n") >= min_rows)
    return numbered.groupBy("symbol", F.floor(folds * F.col("i") / F.col("n")).cast("int").alias("fold")).agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(a, b) for i, a in enumerate(columns) for b in columns[i:]]).alias("cov"),
        F.array(*[F.min(c) for c in columns]).alias("least"), F.array(*[F.max(c) for c in columns]).alias("most"),
    )


def merged(rows: np.ndarray, means: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population co-moments of several groups together."""
    share = rows / rows.sum()
    mean = share @ means
    away = means - mean
    return mean, np.einsum("f,fij->ij", share, cov) + np.einsum("f,fi,fj->ij", share, away, away)


def fold_errors(of: pd.DataFrame, strengths: Sequence[float]) -> Iterator[tuple[float, int, int, float]]:
    """Strength, fold, its rows and the mean squared error of a model fitted to the other folds, for one symbol."""
    rows, means, least, most = (np.array(of[c].tolist(), float) for c in ("rows", "means", "least", "most"))
    k = means.shape[1]
    cov = np.zeros((len(rows), k, k))
    cov[:, *np.triu_indices(k)] = np.array(of["cov"].tolist(), float)
    cov += np.triu(cov, 1).transpose(0, 2, 1)
    for i, fold in enumerate(of["fold"]):
        others = np.arange(len(rows)) != i
        mean, c = merged(rows[others], means[others], cov[others])
        varied = np.flatnonzero(least[others].min(0)[:-1] < most[others].max(0)[:-1])
        scale = np.sqrt(c[varied, varied])
        fitted = c[np.ix_(varied, varied)] / np.outer(scale, scale)
        for strength in strengths:
            beta = np.zeros(k)
            beta[-1] = 1.0  # the error is the target less the prediction
            beta[varied] = -np.linalg.solve(fitted + strength * np.eye(len(varied)), c[varied, -1] / scale) / scale
            yield strength, fold, int(rows[i]), beta @ cov[i] @ beta + (beta @ (means[i] - mean)) ** 2


def cross_validate(
    rows: DataFrame, features: Sequence[str] = LINEAR_FEATURES, strengths: Sequence[float] = STRENGTHS, folds: int = 5, min_rows: int = 60
) -> DataFrame:
    """Error of ridge models of the next close per symbol, strength and held-out stretch of its history.

    Features are standardised over the fitted rows, and those constant there
    left out.  ``chosen`` marks the strength of least total squared error, of
    equal ones the largest.  Symbols with fewer than ``min_rows`` rows are left out.
    """
    ship_package(rows.sparkSession)
    steps = next_close_steps(rows, features)
    moments = fold_moments(steps, [*features, "actual"], folds, min_rows)

    def solve(of: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(fold_errors(of.sort_values("fold"), strengths), columns=["strength", "fold", "n_test", "mse"])
        total = (found["mse"] * found["n_test"]).groupby(found["strength"]).sum()
        found["chosen"] = found["strength"] == max(total.index[total == total.min()])
        return found.assign(symbol=of["symbol"].iloc[0], rmse=np.sqrt(found["mse"].clip(lower=0)))[["symbol", "strength", "fold", "n_test", "rmse", "chosen"]]

    return moments.groupBy("symbol").applyInPandas(solve, "symbol string, strength double, fold int, n_test long, rmse double, chosen boolean")
