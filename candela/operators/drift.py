"""Whether a session's live features still resemble those of earlier sessions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.columns import safe_div
from candela.operators.indicators import LIVE_FEATURES
from candela.runtime import ship_package

#: Below the first the distribution is stable, below the second it drifts moderately.
MODERATE, STRONG = 0.1, 0.25
LEAST_SHARE = 0.0001


def stability_index(baseline: np.ndarray, values: np.ndarray) -> float:
    """Population stability index of ``values`` against the tenths of the sorted ``baseline``."""
    n = len(baseline)
    cuts = np.unique(baseline[(np.arange(1, 10) * n + 9) // 10 - 1])
    shares = []
    for of in (baseline, values):
        counts = np.bincount(np.searchsorted(cuts, of), minlength=len(cuts) + 1)
        shares.append(np.maximum(counts / len(of), LEAST_SHARE))
    p, q = shares
    return float(((q - p) * np.log(q / p)).sum())


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Two sorted arrays as one."""
    return np.insert(a, np.searchsorted(a, b), b)


def _drift(key: tuple[str, str], rows: pd.DataFrame) -> pd.DataFrame:
    baseline, found = np.array([]), []
    for day, of in rows.groupby("session_date", sort=True):
        values = np.sort(of["value"].to_numpy())
        if len(baseline):
            found.append((key[0], day, key[1], len(baseline), len(values), stability_index(baseline, values)))
        baseline = _merged(baseline, values)
    return pd.DataFrame(found, columns=["symbol", "session_date", "feature", "n_baseline", "n_session", "psi"])


def feature_drift(rows: DataFrame) -> DataFrame:
    """Drift of every live feature by session, against all of the symbol's earlier sessions.

    Moving averages count relative to the close.  A task holds one feature of
    one symbol: a value per minute bar, so its size follows the calendar.
    """
    ship_package(rows.sparkSession)
    relative = {c: F.coalesce(safe_div(c, "close"), F.lit(0.0)) if c.startswith(("sma_", "ema_")) else F.col(c) for c in LIVE_FEATURES}
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(v, 8).alias("value")) for c, v in relative.items()])
    schema = "symbol string, session_date date, feature string, n_baseline long, n_session long, psi double"
    out = rows.select("symbol", "session_date", F.inline(values)).groupBy("symbol", "feature").applyInPandas(_drift, schema)
    label = F.when(F.col("psi") < MODERATE, "stable").when(F.col("psi") < STRONG, "moderate").otherwise("strong")
    return out.withColumn("drift", label)
