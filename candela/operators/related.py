"""Series that move together: each one's most correlated others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.backtest import LEAST_RETURN, MOST_RETURN
from candela.runtime import ship_package

PAIRS = "symbol string, peer string, correlation double, n_dates long"


def _table(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by series and day, 0 where there is none, and where there is one."""
    values, known = np.zeros((len(series), len(days))), np.zeros((len(series), len(days)))
    for i, (day, change) in enumerate(zip(series["days"], series["changes"])):
        at = np.searchsorted(days, day)
        values[i, at], known[i, at] = change, 1.0
    return values, known


def correlations(left: pd.DataFrame, right: pd.DataFrame, least_dates: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each series on the left with each on the right over their common days, and how many these are.

    NaN where a pair has fewer than ``least_dates`` or one side is constant.
    """
    days = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, in_x), (y, in_y) = _table(left, days), _table(right, days)
    n = in_x @ in_y.T
    sum_x, sum_y, squares_x, squares_y = x @ in_y.T, in_x @ y.T, (x * x) @ in_y.T, in_x @ (y * y).T
    count = np.maximum(n, 1)
    spread_x, spread_y = squares_x - sum_x**2 / count, squares_y - sum_y**2 / count
    with np.errstate(invalid="ignore", divide="ignore"):
        r = (x @ y.T - sum_x * sum_y / count) / np.sqrt(spread_x * spread_y)
    r[n < least_dates] = np.nan
    # Sums lose the spread of nearly constant returns, so these pairs are computed from the deviations.
    for i, j in np.argwhere((n >= least_dates) & ((spread_x < 1e-6 * squares_x) | (spread_y < 1e-6 * squares_y) | ~np.isfinite(r))):
        both = (in_x[i] * in_y[j]) > 0
        a, b = x[i, both], y[j, both]
        r[i, j] = np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return np.clip(r, -1.0, 1.0), n.astype(int)


def _nearest(names: np.ndarray, peers: np.ndarray, r: np.ndarray, n: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """For each row of ``r`` its ``k`` largest values, ties by peer."""
    by_name = np.argsort(peers)
    for i, name in enumerate(names):
        order = by_name[np.argsort(-np.round(r[i, by_name], 12), kind="stable")]
        best = order[~np.isnan(r[i, order]) & (peers[order] != name)][:k]
        yield pd.DataFrame({"symbol": name, "peer": peers[best], "correlation": r[i, best], "n_dates": n[i, best]})


def related_series(returns: DataFrame, k: int = 10, least_dates: int = 30, block: int = 500) -> DataFrame:
    """Each symbol's ``k`` most correlated others by their ``returns`` on common dates.

    Series are dealt into blocks of about ``block``, and one task compares two
    blocks by matrix products, keeping the ``k`` best of each series.  So every
    pair is considered, and a task holds two blocks however many symbols exist.
    Returns that are missing or misprints don't count.
    """
    ship_package(returns.sparkSession)
    usable = returns.filter(F.col("returns").between(LEAST_RETURN, MOST_RETURN))
    points = F.sort_array(F.collect_list(F.struct(F.unix_date("bar_date").alias("day"), "returns")))
    series = usable.groupBy("symbol").agg(points.alias("p")).select("symbol", F.col("p.day").alias("days"), F.col("p.returns").alias("changes"))
    blocks = -(-returns.select("symbol").distinct().count() // block) or 1
    series = series.withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(blocks)))
    met = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    met = met.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        low, high = (rows[rows["own"] == b].reset_index(drop=True) for b in key)
        if low.empty or high.empty:
            return pd.DataFrame({"symbol": [], "peer": [], "correlation": [], "n_dates": []})
        r, n = correlations(low, high, least_dates)
        names, peers = low["symbol"].to_numpy(), high["symbol"].to_numpy()
        if key[0] == key[1]:
            r = np.where(np.tri(len(r), dtype=bool), r, r.T)  # the same both ways
            return pd.concat(_nearest(names, peers, r, n, k))
        return pd.concat([*_nearest(names, peers, r, n, k), *_nearest(peers, names, r.T, n.T, k)])

    best = met.groupBy("low", "high").applyInPandas(compare, PAIRS)
    order = Window.partitionBy("symbol").orderBy(F.round("correlation", 12).desc(), "peer")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("symbol", "peer", "rank", "correlation", "n_dates")
