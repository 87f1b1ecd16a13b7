"""Replayed scoring, cross-validation, error intervals, price fences and incremental features against plain calculations."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from candela.operators.cleaning import clean_daily_bars
from candela.operators.cross_validation import STRENGTHS
from candela.operators.indicators import MODEL_INPUTS, offline_features
from candela.operators.modeling import LINEAR_FEATURES, next_close_steps
from candela.operators.price_fences import dated, price_fences, price_summaries
from candela.operators.bars import usable_trades
from candela.operators.replay import replay_scores
from candela.plans import forecasts, models, refresh, trades
from candela.plans.common import FEATURE_TABLE_COLUMNS, live_rows, model_rows
from candela.sources.served_models import RELEASES, model_problem
from candela.sources.tables import SCHEMAS, read_table


def _in_service(releases, symbol, at):
    own = [
        r for r in releases
        if r["released_at"] <= at and (r["withdrawn_at"] is None or r["withdrawn_at"] > at) and r["symbol"] in (None, symbol)
    ]
    return max(own, key=lambda r: (r["released_at"], r["release_id"]), default=None)


def test_replay_equals_a_search_for_every_bar(spark, sf001):
    releases = spark.read.schema(RELEASES).parquet(f"{sf001}/model_releases.parquet")
    valid = [r.asDict() for r in releases.filter(model_problem().isNull()).collect()]
    assert 0 < len(valid) < releases.count()
    rows = {(r.symbol, r.bar_ts): r for r in live_rows(spark, sf001).collect()}
    got = models.scoring_replay(spark, sf001).collect()
    assert len(got) == len(rows) and len({r.release_id for r in got}) > 2
    for r in got:
        bar, model = rows[r.symbol, r.bar_ts], _in_service(valid, r.symbol, r.bar_ts)
        assert r.release_id == (model and model["release_id"])
        if model is None:
            assert r.predicted_price is None and r.prediction_error is None
        else:
            want = model["intercept"] + sum(c * bar[f] for f, c in zip(model["features"], model["coefficients"]))
            assert np.isclose(r.predicted_price, want) and np.isclose(r.prediction_error, abs(want - r.close))


def test_replay_returns_to_earlier_releases(spark):
    # Made-up releases: simultaneous ones, withdrawals, one for every symbol, one never in service.
    day = dt.datetime(2026, 3, 2)
    times = [(1, "A", 1, None), (2, None, 3, 9), (3, "A", 3, 5), (4, "A", 6, 6), (5, "B", 8, 10), (6, None, 7, None)]
    hour = lambda h: None if h is None else day + dt.timedelta(hours=h)
    releases = spark.createDataFrame([(i, s, ["open"], [1.0], 0.0, day, hour(a), hour(b)) for i, s, a, b in times], RELEASES)
    bars = [(s, day + dt.timedelta(minutes=30 * k), *[float(k)] * (len(MODEL_INPUTS) + 1)) for s in "ABC" for k in range(24)]
    rows = spark.createDataFrame(bars, "symbol string, bar_ts timestamp, close double, " + ", ".join(f"{c} double" for c in MODEL_INPUTS))
    known = [r.asDict() for r in releases.collect()]
    got = {(r.symbol, r.bar_ts): r.release_id for r in replay_scores(rows, releases).collect()}
    for (symbol, at), number in got.items():
        model = _in_service(known, symbol, at)
        assert number == (model and model["release_id"]), (symbol, at)
    assert len(got) == 72 and replay_scores(rows, releases.limit(0)).filter("release_id is null").count() == 72


def test_cross_validation_equals_separate_fits(spark, sf0001):
    rows = next_close_steps(model_rows(spark, sf0001)).toPandas()
    got = models.next_close_cross_validation(spark, sf0001).toPandas().set_index(["symbol", "strength", "fold"])
    symbols = 0
    for symbol, of in rows.sort_values("bar_date").groupby("symbol"):
        if len(of) < 60:
            continue
        symbols += 1
        x, y = of[list(LINEAR_FEATURES)].to_numpy(float), of["actual"].to_numpy(float)
        fold, total = 5 * np.arange(len(of)) // len(of), {}
        for strength in STRENGTHS:
            for f in range(5):
                fit = fold != f
                varied = x[fit].min(0) < x[fit].max(0)
                mean, scale = x[fit][:, varied].mean(0), x[fit][:, varied].std(0)
                z = np.vstack([(x[fit][:, varied] - mean) / scale, np.sqrt(strength * fit.sum()) * np.eye(varied.sum())])
                beta = np.linalg.lstsq(z, np.append(y[fit] - y[fit].mean(), np.zeros(varied.sum())), rcond=None)[0]
                error = y[~fit] - y[fit].mean() - (x[~fit][:, varied] - mean) / scale @ beta
                row = got.loc[(symbol, strength, f)]
                assert row["n_test"] == len(error) and np.isclose(row["rmse"], np.sqrt((error**2).mean()), rtol=1e-6)
                total[strength] = total.get(strength, 0) + (error**2).sum()
        assert set(got.loc[symbol].query("chosen").reset_index()["strength"]) == {min(total, key=total.get)}
    assert symbols and len(got) == 25 * symbols


def test_error_intervals_equal_a_resampling_loop(spark, sf0001):
    of_run = defaultdict(lambda: defaultdict(lambda: np.zeros(3)))
    for r in forecasts.pairs(spark, sf0001).collect():
        week = r.target_date - dt.timedelta(days=r.target_date.weekday())
        e = abs(r.actual - r.predicted)
        of_run[r.run_id, r.model_name][week] += (1, e, e * e)
    got = forecasts.forecast_error_intervals(spark, sf0001).collect()
    assert len(got) == len(of_run) > 0
    for r in got:
        weeks = np.array([w for _, w in sorted(of_run[r.run_id, r.model_name].items())])
        m, drawn = len(weeks), []
        for b in range(1000):
            u = [int(hashlib.md5(f"42|{b}|{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in range(m)]
            n, absolute, squared = weeks[[int(m * x) for x in u]].sum(0)
            drawn.append((absolute / n, np.sqrt(squared / n)))
        n, absolute, squared = weeks.sum(0)
        limits = np.quantile(drawn, [0.025, 0.975], axis=0)
        want = [n, m, absolute / n, *limits[:, 0], np.sqrt(squared / n), *limits[:, 1]]
        assert np.allclose([r[c] for c in ("n_pairs", "n_weeks", "mae", "mae_lower", "mae_upper", "rmse", "rmse_lower", "rmse_upper")], want)


def test_price_fences_follow_the_days_before(spark, sf001):
    prices = dated(usable_trades(read_table(spark, sf001, "ticks"))).toPandas()
    days = {k: np.sort(of["price"].to_numpy()) for k, of in prices.groupby(["symbol", "session_date"])}
    got = {(r.symbol, r.session_date): r for r in trades.trade_price_fences(spark, sf001).collect()}
    flagged = 0
    for (symbol, day), own in days.items():
        earlier = sorted(d for s, d in days if s == symbol and d < day)[-5:]
        if not earlier:
            assert (symbol, day) not in got
            continue
        r, reference = got[symbol, day], np.sort(np.concatenate([days[symbol, d] for d in earlier]))
        n = len(reference)
        for value, q in ((r.q1, 0.25), (r.q3, 0.75)):
            low, high = np.searchsorted(reference, value) + 1, np.searchsorted(reference, value, side="right")
            assert low <= high and low <= q * n + 0.01 * n + 1 and high >= q * n - 0.01 * n - 1
        reach = 1.5 * (r.q3 - r.q1)
        assert np.isclose(r.lower, r.q1 - reach) and np.isclose(r.upper, r.q3 + reach) and r.n_reference == n
        assert r.n_trades == len(own) and r.n_outliers == ((own < r.lower) | (own > r.upper)).sum()
        flagged += r.n_outliers
    assert flagged and len(got) < len(days)


def test_later_days_leave_earlier_fences(spark, sf001):
    summaries = price_summaries(dated(usable_trades(read_table(spark, sf001, "ticks")))).checkpoint()
    days = sorted(r.session_date for r in summaries.select("session_date").distinct().collect())
    early = summaries.filter(F.col("session_date") <= F.lit(days[6]))
    rows = lambda of: sorted(map(tuple, price_fences(of).filter(F.col("session_date") <= F.lit(days[6])).collect()))
    assert rows(summaries) == rows(early) != []


def test_refreshed_features_equal_a_full_build(spark, tmp_path):
    # Made-up loads: a first history, new bars with a gap, a restated bar, a repeat without news, a changed adjusted close.
    rng = np.random.default_rng(4)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    price = {(s, d): float(p) for s in "AB" for d, p in zip(days, 50 + rng.normal(size=60).cumsum())}

    def line(s, d, load, change=0.0, adj=0.0, close=True):
        p = price[s, d] + change
        return (s, str(d), p, p + 1, p - 1, p if close else None, p + adj, 100 + d.day, "f", dt.datetime(2026, 3, load, 5))

    loads = {
        1: [line("A", d, 1, close=d.day != 1) for d in days[:45]] + [line("B", d, 1) for d in days[:3]],
        2: [line("A", d, 2, close=i != 1) for i, d in enumerate(days[45:50])],
        3: [line("A", days[40], 3, change=2.0), line("B", days[1], 3)],
        4: [line("A", d, 4, adj=1.0, change=2.0 * (d == days[40]), close=d.day != 1 and d != days[46]) for d in days[30:50]],
        5: [line("B", d, 5) for d in days[3:]],
    }
    rebuilt, lines = {}, []
    for load, rows in loads.items():
        day = dt.date(2026, 3, load)
        raw = spark.createDataFrame(rows, SCHEMAS["daily_bars"])
        assert refresh.refresh_features(spark, raw, str(tmp_path), day) and not refresh.refresh_features(spark, raw, str(tmp_path), day)
        lines += rows
        full = offline_features(clean_daily_bars(spark.createDataFrame(lines, SCHEMAS["daily_bars"])), ["symbol"], "bar_date")
        want = full.select(*FEATURE_TABLE_COLUMNS).orderBy("symbol", "bar_date").toPandas()
        got = refresh.read_features(spark, str(tmp_path)).orderBy("symbol", "bar_date").toPandas()
        pd.testing.assert_frame_equal(got[want.columns], want, rtol=1e-9, atol=1e-9)
        rebuilt[load] = {(s, str(min(of["bar_date"]))) for s, of in got[got["refreshed_on"] == day].groupby("symbol")}
    assert rebuilt == {
        1: {("A", "2026-01-01"), ("B", "2026-01-01")}, 2: {("A", str(days[45]))}, 3: {("A", str(days[40]))}, 4: set(), 5: {("B", str(days[3]))},
    }
