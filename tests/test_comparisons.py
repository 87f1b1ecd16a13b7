"""Alerts across batches, feature drift, related series over blocks and exact checks of made-up prices."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from candela.operators.adjustments import ACTIONS, misadjusted_closes
from candela.operators.profiling import iqr_outliers
from candela.operators.quantiles import exact_quantiles
from candela.operators.related import related_series
from candela.plans import intraday
from candela.plans.common import live_rows
from candela.sources.tables import SCHEMAS
from candela.streaming.signal_alerts import read_alerts, session_alerts, start_signal_alerts


def _polls(spark, closes, fetched, first=0):
    """Made-up polls: one bar a minute from 10:00 New York time, None for a halted one."""
    start = dt.datetime(2026, 3, 10, 10, 0)
    rows = [("AAA", start + dt.timedelta(minutes=first + i), c, c, c, c, 5, 0.0, 0.0, fetched) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, SCHEMAS["minute_bars"])


def test_alerts_follow_late_and_revised_bars(spark, tmp_path):
    closes = [100.0 + 3 * math.sin(i / 4) for i in range(60)]
    source, out, checkpoint = (str(tmp_path / n) for n in ("polls", "alerts", "checkpoint"))
    at = lambda minute: dt.datetime(2026, 3, 10, 15) + dt.timedelta(minutes=minute)
    current = {}

    def batch(values, minute, first=0):
        _polls(spark, values, at(minute), first).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # a restart without new polls changes nothing
            start_signal_alerts(spark, source, out, checkpoint).awaitTermination()
        for i, c in enumerate(values):
            if minute >= current.get(first + i, (-1,))[0]:
                current[first + i] = (minute, np.nan if c is None else c)
        got = read_alerts(spark, out).collect()
        start = dt.datetime(2026, 3, 10, 14)
        found = {(int((r.bar_ts - start).total_seconds() // 60), r.indicator): (r.previous_signal, r.new_signal, r.close) for r in got}
        assert len(got) == len(found) and found == session_alerts(current)
        return found

    first = batch(closes[:40], 1)
    assert {name for _, name in first} == {"ema", "rsi"}
    assert len(batch(closes[45:], 2, 45)) > len(first)
    batch(closes[40:45], 3, 40)  # late bars
    before = batch([150.0, None], 5, 22)  # a revised and a halted bar
    assert batch([90.0], 4, 22) == before  # an older fetch that arrives after a newer one
    changes = spark.read.parquet(out).collect()
    assert any(r.withdrawn for r in changes)
    assert max(Counter((r.batch, r.bar_ts, r.indicator) for r in changes).values()) == 1


def test_finished_sessions_leave_the_state(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("polls", "alerts", "checkpoint"))
    _polls(spark, [10.0] * 5, dt.datetime(2026, 3, 10, 15)).write.parquet(source)
    start_signal_alerts(spark, source, out, checkpoint).awaitTermination()
    newer = _polls(spark, [10.0] * 5, dt.datetime(2026, 3, 30, 15)).withColumn("bar_time", F.col("bar_time") + F.expr("interval 20 days"))
    newer.write.mode("append").parquet(source)
    query = start_signal_alerts(spark, source, out, checkpoint)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert read_alerts(spark, out).isEmpty()  # too few bars for a signal


def test_drift_equals_a_direct_calculation(spark, sf0001):
    rows = live_rows(spark, sf0001).toPandas()
    got = {(r.symbol, r.session_date, r.feature): r for r in intraday.feature_drift_report(spark, sf0001).collect()}
    checked = 0
    for symbol, of in rows.groupby("symbol"):
        days = sorted(set(of["session_date"]))
        assert (symbol, days[0], "rsi") not in got
        for day in days[1:]:
            for feature in ("returns", "sma_5", "ema_20", "rsi"):
                value = of[feature] / of["close"] if "ma_" in feature else of[feature]
                value = value.round(8)
                old, new = sorted(value[of["session_date"] < day]), list(value[of["session_date"] == day])
                cuts = sorted({old[-(-j * len(old) // 10) - 1] for j in range(1, 10)})
                bins = [Counter(sum(c < v for c in cuts) for v in side) for side in (old, new)]
                p, q = ([max(b[k] / len(side), 0.0001) for k in range(len(cuts) + 1)] for b, side in zip(bins, (old, new)))
                psi = sum((b - a) * np.log(b / a) for a, b in zip(p, q))
                r = got[symbol, day, feature]
                assert (r.n_baseline, r.n_session) == (len(old), len(new)) and np.isclose(r.psi, psi, atol=1e-9)
                assert r.drift == ("stable" if psi < 0.1 else "moderate" if psi < 0.25 else "strong")
                checked += 1
    assert checked and len(got) * 4 == checked * 9


def test_related_series_do_not_depend_on_blocks(spark):
    # Made-up returns: gaps, a short series, a constant one, two copies and a misprint.
    rng = np.random.default_rng(5)
    days = pd.date_range("2025-01-01", periods=80)
    common = rng.normal(size=80) / 50
    table = pd.DataFrame({f"S{i:02}": 0.3 * i / 20 * common + rng.normal(size=80) / 90 for i in range(20)}, index=days)
    table["S03"] = table["S07"]
    table.loc[days[25:], "S04"] = np.nan
    table["S05"] = 0.01
    table.loc[days[3], "S06"] = 9.0
    table = table.mask(rng.random(table.shape) < 0.05)
    rows = table.rename_axis("bar_date").reset_index().melt("bar_date", var_name="symbol", value_name="returns").dropna()
    returns = spark.createDataFrame(rows.assign(bar_date=rows["bar_date"].dt.date))
    usable = table.where(table.le(4) & table.ge(-0.8)).drop(columns="S05")
    r, n = usable.corr(min_periods=30), usable.notna().astype(int).T @ usable.notna().astype(int)
    for block in (3, 500):
        got = related_series(returns, k=4, block=block).toPandas()
        assert set(got["symbol"]) == set(table) - {"S04", "S05"}
        for symbol, of in got.groupby("symbol"):
            want = r[symbol].drop(symbol).dropna().sort_values(ascending=False)[:4]
            of = of.sort_values("rank")
            assert list(of["peer"]) == list(want.index) and np.allclose(of["correlation"], want)
            assert list(of["n_dates"]) == [n.loc[symbol, p] for p in want.index]


def test_audit_knows_splits_corrections_and_dividends_after_the_last_bar(spark):
    # Made-up prices of 100 with a dividend of 4 before a 2:1 split, later corrected to 2, and one after the last bar.
    load, day = dt.datetime(2026, 2, 1), lambda d: dt.date(2026, 1, d)
    actions = spark.createDataFrame(
        [
            (1, "A", "dividend", day(5), 8.0, None, "announced", dt.datetime(2025, 12, 1)),
            (1, "A", "dividend", day(5), 4.0, None, "confirmed", dt.datetime(2025, 12, 2)),
            (2, "A", "split", day(7), None, 2.0, "confirmed", dt.datetime(2025, 12, 2)),
            (3, "A", "dividend", day(20), 10.0, None, "confirmed", dt.datetime(2025, 12, 2)),
            (4, "A", "dividend", day(6), 50.0, None, "cancelled", dt.datetime(2025, 12, 2)),
            (5, "A", "dividend", day(1), 5.0, None, "confirmed", dt.datetime(2025, 12, 2)),
        ],
        ACTIONS,
    )
    adjusted = {3: 88.2, 4: 90.0, 5: 90.0, 6: 88.2, 8: 90.05}
    lines = [("A", str(day(d)), 100.0, 100.0, 100.0, 100.0, a, 5, "f", load) for d, a in adjusted.items()]
    got = misadjusted_closes(spark.createDataFrame(lines, SCHEMAS["daily_bars"]), actions.union(actions)).orderBy("bar_date").collect()
    assert [r.bar_date.day for r in got] == [4, 6]
    assert np.allclose([r.expected_adj_close for r in got], [88.2, 90.0])


def test_values_of_a_large_group_stay_apart(spark):
    # one group has nearly all values
    rows = spark.range(20_000).select(F.when(F.col("id") < 19_990, "hot").otherwise("cold").alias("g"), F.col("id").cast("double").alias("x"))
    found = iqr_outliers(rows.repartition(8), ["g"], ["x"], large_groups=True)
    for frame in (found, exact_quantiles(rows.withColumnRenamed("x", "value"), ["g"], [0.5])):
        joins = [line for line in frame._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
        assert joins and all("strategy=broadcast" in line for line in joins)
    assert {r.g: (r.q1, r.q3, r.n_outliers) for r in found.collect()} == {"hot": (4997.25, 14991.75, 0), "cold": (19992.25, 19996.75, 0)}


def test_quantiles_are_exact_whatever_the_bracket(spark):
    # Made-up groups: smooth, mostly one value, few values, one value, none; narrow and wide brackets.
    rng = np.random.default_rng(6)
    groups = {
        "smooth": rng.normal(size=5000), "ties": np.where(rng.random(4000) < 0.7, 3.0, rng.normal(size=4000)),
        "few": rng.integers(0, 4, 3001).astype(float), "pair": np.array([1.0, 4.0]), "one": np.array([7.0]), "none": np.array([]),
    }
    rows = [(k, float(v)) for k, of in groups.items() for v in of] + [(k, None) for k in groups for _ in range(3)]
    values, wanted = spark.createDataFrame(rows, "g string, value double").repartition(7), [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    for accuracy in (100, 1000, 10_000):
        got = {r.g: r for r in exact_quantiles(values, ["g"], wanted, accuracy).collect()}
        assert set(got) == set(groups) and got["none"].q is None
        for k, of in groups.items():
            assert (got[k].n_lines, got[k].n_values) == (len(of) + 3, len(of))
            assert not len(of) or np.allclose(got[k].q, np.quantile(of, wanted), rtol=1e-14, atol=1e-14)
