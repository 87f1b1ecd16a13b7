"""Operators on small inputs built here, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators import evaluation as ev
from candela.operators import indicators as ind
from candela.operators import modeling as mdl
from candela.operators import profiling as prof
from candela.operators import sessions as ses
from candela.operators.bars import tick_bars
from candela.operators.cleaning import clean_daily_bars, coerce_dates, dropped_line_counts, forward_fill, interpolate, localize_bars
from candela.sources.served_models import ModelError, select_model, validate_models

BAR_SCHEMA = "symbol string, bar_date date, open double, high double, low double, close double, volume double"
D0 = dt.date(2024, 1, 1)


def rising(spark, symbol="R", n=30):
    rows = [(symbol, D0 + dt.timedelta(days=i), c - 0.5, c + 1.0, c - 1.0, float(c), 100.0) for i, c in enumerate(range(10, 10 + n))]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def flat(spark, symbol="F", n=30):
    rows = [(symbol, D0 + dt.timedelta(days=i), 50.0, 50.0, 50.0, 50.0, 0.0) for i in range(n)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_row(df, ts="bar_date"):
    return df.orderBy(ts).toPandas()


def test_rising_indicators(spark):
    out = by_row(ind.offline_features(rising(spark), ["symbol"], "bar_date", fill=False))
    assert out.returns[1] == pytest.approx(0.1)
    assert out.sma_5[4] == pytest.approx(12.0)
    assert out.ema_5[4] == pytest.approx(12.395062, abs=1e-6)
    assert out.rsi[13] == pytest.approx(100.0)
    assert math.isnan(out.rsi[12])
    assert out.k_line[13] == pytest.approx(93.333333, abs=1e-6)
    assert out.atr[13] == pytest.approx(2.0)
    assert (out.bb_lower[19], out.bb_middle[19], out.bb_upper[19]) == pytest.approx((7.667840, 19.5, 31.332160), abs=1e-6)
    assert math.isnan(out.d_line[14]) and not math.isnan(out.d_line[15])
    assert math.isnan(out.daily_volatility[19]) and not math.isnan(out.daily_volatility[20])


def test_rising_partial_dialect(spark):
    bars = rising(spark).withColumnRenamed("bar_date", "bar_ts")
    out = by_row(ind.live_features_partial(bars, ["symbol"], "bar_ts"), "bar_ts")
    assert out.ema_5[4] == pytest.approx(11.241706, abs=1e-6)
    assert out.rsi[13] == 0.0
    assert out.returns[0] == 0.0 and out.log_returns[0] == 0.0


def test_flat_prices(spark):
    out = by_row(ind.offline_features(flat(spark), ["symbol"], "bar_date", fill=False))
    assert out.rsi.isna().all()
    assert out.k_line.isna().all()
    assert out.volume_ratio.isna().all()
    assert (out.bb_middle[19], out.bb_upper[19], out.bb_lower[19]) == (50.0, 50.0, 50.0)
    assert (out.macd.fillna(0) == 0).all() and (out.macd_signal.fillna(0) == 0).all()
    filled = by_row(ind.offline_features(flat(spark), ["symbol"], "bar_date"))
    assert (filled.rsi == 0).all() and (filled.volume_ratio == 0).all()


def test_ema_span_one_and_long_series(spark):
    rng = np.random.default_rng(7)
    xs = list(100 + rng.normal(0, 5, 4000))
    df = spark.createDataFrame([("A", i, float(x)) for i, x in enumerate(xs)], "s string, t long, x double")
    from candela.functions.ema import with_recursive_ema

    got = with_recursive_ema(df, ["s"], "t", {"e1": ("x", 1), "e3": ("x", 3), "e50": ("x", 50)}).orderBy("t").toPandas()
    assert np.allclose(got.e1, xs)
    for col, span in (("e3", 3), ("e50", 50)):
        a, e, ref = 2 / (span + 1), xs[0], []
        for x in xs:
            e = a * x + (1 - a) * e
            ref.append(e)
        assert np.allclose(got[col], ref, rtol=1e-11, atol=1e-9)


def test_gaps_fill(spark):
    vals = [None, 1.0, None, None, 7.0, None]
    df = spark.createDataFrame([("G", i, v) for i, v in enumerate(vals)], "symbol string, t long, x double")
    ff = forward_fill(df, ["symbol"], "t", ["x"]).orderBy("t").toPandas().x.tolist()
    li = interpolate(df, ["symbol"], "t", ["x"]).orderBy("t").toPandas().x.tolist()
    assert math.isnan(ff[0]) and ff[1:] == [1, 1, 1, 7, 7]
    assert math.isnan(li[0]) and li[1:] == pytest.approx([1, 3, 5, 7, 7])


def test_outlier_fences(spark):
    df = spark.createDataFrame([("O", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "symbol string, v double")
    exact = prof.iqr_outliers(df, ["symbol"], ["v"], exact=True).toPandas().iloc[0]
    assert (exact.q1, exact.q3, exact.lower, exact.upper) == pytest.approx((2.75, 6.25, -2.5, 11.5))
    assert exact.n_outliers == 1 and exact.pct_outliers == pytest.approx(12.5)
    approx = prof.iqr_outliers(df, ["symbol"], ["v"], exact=False).toPandas().iloc[0]
    assert (approx.q1, approx.q3, approx.lower, approx.upper) == pytest.approx((2, 6, -4, 12))
    assert approx.n_outliers == 1


def test_correlation_pairs(spark):
    rows = [("P", 1.0, 1.0, 5.0), ("P", 2.0, 2.0, 5.0), ("P", 3.0, 3.0, 5.0), ("P", 4.0, None, 5.0)]
    df = spark.createDataFrame(rows, "symbol string, a double, b double, c double")
    out = {(r.col_x, r.col_y): r for r in prof.correlation_matrix(df, ["symbol"], ["a", "b", "c"]).collect()}
    assert out[("a", "b")].corr == pytest.approx(1.0) and out[("a", "b")].n_pairs == 3
    assert out[("b", "a")].corr == out[("a", "b")].corr
    assert out[("a", "c")].corr is None and out[("c", "c")].corr is None
    assert out[("a", "a")].corr == 1.0
    assert len(out) == 9


def test_repeats(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("A", 1), ("B", 2)], "k string, v int")
    assert prof.duplicate_count(df).collect()[0].n_duplicates == 2
    rows = prof.duplicate_rows(df).collect()
    assert [(r.k, r.extra_copies) for r in rows] == [("A", 2)]


def _pairs(spark, actual, predicted):
    rows = [("run", "m", "S", D0 + dt.timedelta(days=i), float(a), float(p), float(a - p)) for i, (a, p) in enumerate(zip(actual, predicted))]
    return spark.createDataFrame(rows, "run_id string, model_name string, symbol string, target_date date, actual double, predicted double, residual double")


def test_error_metrics(spark):
    p = _pairs(spark, [10, 12, 11, 11], [11, 11, 12, 12])
    r = ev.evaluation_report(p).collect()[0]
    assert (r.mae, r.rmse, r.mape, r.r2) == pytest.approx((1.0, 1.0, 9.128788, -1.0), abs=1e-6)
    assert r.directional_accuracy == pytest.approx(33.333333, abs=1e-6)
    assert (r.residual_mean, r.residual_median, r.residual_std) == pytest.approx((-0.5, -1.0, 0.866025), abs=1e-6)


def test_thresholds(spark):
    df = spark.createDataFrame([(30.0,), (40.0,), (60.0,), (70.0,)], "r double")
    got = df.select(ses.rsi_status_columns(F.col("r"))["rsi_status"].alias("s"), ses.rsi_signal_label(F.col("r")).alias("g")).collect()
    assert [x.s for x in got] == ["Neutral-Low", "Neutral", "Neutral", "Neutral-High"]
    assert {x.g for x in got} == {"Hold"}
    m = spark.createDataFrame([(2.0,), (5.0,), (10.0,)], "mae double")
    assert [r.mae_grade for r in ev.with_grades(m.withColumns({"rmse": F.lit(None).cast("double"), "mape": F.lit(None).cast("double")})).collect()] == ["Good", "Fair", "Poor"]
    e = spark.createDataFrame([(1.0, 1.0)], "a double, b double")
    assert e.select(ses.ema_signal_label(F.col("a"), F.col("b")).alias("s")).collect()[0].s == "Sell"


def test_zones(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 8, 9, 30),), (dt.datetime(2024, 3, 11, 9, 30),)], "bar_time timestamp_ntz")
    got = [r.bar_ts for r in localize_bars(df).orderBy("bar_time").collect()]
    assert [t.strftime("%H:%M") for t in got] == ["14:30", "13:30"]


def test_short_sequences(spark):
    rows = []
    for sym, n in (("S60", 60), ("S65", 65)):
        for i in range(n):
            rows.append((sym, D0 + dt.timedelta(days=i), *([float(i)] * 18), float(i), "train"))
    cols = ", ".join(f"{c} double" for c in mdl.SEQUENCE_FEATURES)
    df = spark.createDataFrame(rows, f"symbol string, bar_date date, {cols}, close double, split string")
    out = mdl.sequence_windows(df).toPandas()
    assert (out.symbol == "S60").sum() == 0
    s65 = out[out.symbol == "S65"].sort_values("seq_index")
    assert len(s65) == 5 and list(s65.split) == ["train"] * 4 + ["validation"]
    assert len(s65.window.iloc[0]) == 60 and len(s65.window.iloc[0][0]) == 18


def test_profiles_aggregate_their_values_once(spark):
    bars = spark.createDataFrame([("A", float(i), float(i * i)) for i in range(9)], "symbol string, x double, y double")
    matrix = prof.correlation_matrix(bars, ["symbol"], ["x", "y"])
    assert matrix._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    assert sorted((r.col_x, r.col_y) for r in matrix.collect()) == [("x", "x"), ("x", "y"), ("y", "x"), ("y", "y")]
    for exact in (True, False):
        assert "percentile" not in prof.iqr_outliers(bars, ["symbol"], ["x"], exact=exact)._jdf.queryExecution().optimizedPlan().toString()


def test_dropped_lines_are_counted_by_reason(spark):
    # made-up vendor lines: two loads of a date, a copy, and four kinds of lines without a valid date
    early, late = dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4)
    dates = [("2024-01-02", early), (" 2024-01-02", late), ("2024-01-02", late), (None, early), ("Date ", early), ("01/02/2024", early), ("2024-02-30", late)]
    lines = spark.createDataFrame([("A", d, t) for d, t in dates], "symbol string, trade_date string, loaded_at timestamp")
    assert {r.reason: r.n_lines for r in dropped_line_counts(lines).collect()} == {
        "superseded_load": 1, "repeated_line": 1, "missing_date": 1, "header_text": 1, "other_layout": 1, "not_a_date": 1,
    }


def test_written_windows_keep_each_value_once(spark, tmp_path):
    # 120 made-up series of 100 rows: 4,800 windows of 1,080 values, all different within a series
    values = [(F.rand(i) * 100).alias(c) for i, c in enumerate(mdl.SEQUENCE_FEATURES)]
    names = [F.concat(F.lit("S"), (F.col("id") % 120).cast("string")).alias("symbol"), F.date_add(F.lit(D0), (F.col("id") / 120).cast("int")).alias("bar_date")]
    rows = spark.range(12_000).select(*names, *values, F.rand(99).alias("close"), F.lit("train").alias("split"))
    mdl.sequence_windows(rows).write.parquet(f"{tmp_path}/windows")
    assert spark.read.parquet(f"{tmp_path}/windows").count() == 4800
    assert sum(f.stat().st_size for f in (tmp_path / "windows").glob("*.parquet")) < 4800 * 1080 * 8 / 3


def test_two_series_independent(spark):
    both = rising(spark).unionByName(flat(spark)).repartition(7)
    alone = by_row(ind.offline_features(rising(spark), ["symbol"], "bar_date"))
    mixed = by_row(ind.offline_features(both, ["symbol"], "bar_date").filter("symbol = 'R'"))
    assert np.allclose(alone[list(ind.OFFLINE_FEATURES)].to_numpy(), mixed[list(ind.OFFLINE_FEATURES)].to_numpy())


def test_appending_bars_keeps_earlier_rows(spark):
    short = by_row(ind.offline_features(rising(spark, n=25), ["symbol"], "bar_date"))
    long = by_row(ind.offline_features(rising(spark, n=30), ["symbol"], "bar_date")).iloc[:25]
    assert np.allclose(short[list(ind.OFFLINE_FEATURES)].to_numpy(), long[list(ind.OFFLINE_FEATURES)].to_numpy())


def test_daily_cleaning_rules(spark):
    t0, t1 = dt.datetime(2024, 2, 1, 8), dt.datetime(2024, 2, 2, 8)
    # Made-up vendor lines: a header line, a US-format date, a padded ISO date,
    # an impossible date, a restated line and a line with a missing close.
    rows = [
        ("X", "Date", None, None, None, None, None, None, "f1", t0),
        ("X", "01/03/2024", 1.0, 1.0, 1.0, 1.0, 1.0, 1, "f1", t0),
        ("X", " 2024-01-02 ", 2.0, 2.0, 2.0, 2.0, 2.0, 2, "f1", t0),
        ("X", "2024-02-30", 3.0, 3.0, 3.0, 3.0, 3.0, 3, "f1", t0),
        ("X", "2024-01-03", 4.0, 4.0, 4.0, 4.0, 4.0, 4, "f1", t0),
        ("X", "2024-01-03", 5.0, 5.0, 5.0, 5.0, 5.0, 5, "f2", t1),
        ("X", "2024-01-04", 6.0, 6.0, 6.0, None, 6.0, 6, "f1", t0),
    ]
    schema = "symbol string, trade_date string, open double, high double, low double, close double, adj_close double, volume bigint, source_file string, loaded_at timestamp"
    out = clean_daily_bars(spark.createDataFrame(rows, schema)).orderBy("bar_date").toPandas()
    assert [d.isoformat() for d in out.bar_date] == ["2024-01-02", "2024-01-03", "2024-01-04"]
    assert list(out.close) == [2.0, 5.0, 5.0]
    assert list(out.volume) == [2.0, 5.0, 6.0]
    layouts = {r.trade_date: r.layout for r in coerce_dates(spark.createDataFrame(rows, schema), "trade_date").collect()}
    assert layouts["01/03/2024"] == "us_slash" and layouts["Date"] is None and layouts["2024-02-30"] is None


def test_tick_bars_replays_and_bad_prints(spark):
    t = dt.datetime(2024, 1, 2, 15, 0, 10)
    # Made-up trades: a replayed trade, a zero price and a null size.
    rows = [
        (1, "Q", t, 10.0, 100, "X", [], t),
        (1, "Q", t, 10.0, 100, "X", [], t),
        (2, "Q", t + dt.timedelta(seconds=5), 12.0, None, "X", ["Z"], t),
        (3, "Q", t + dt.timedelta(seconds=7), 0.0, 50, "X", [], t),
        (4, "Q", t + dt.timedelta(seconds=1), 9.0, 10, "X", [], t),
    ]
    schema = "tick_id long, symbol string, trade_ts timestamp, price double, size long, venue string, conditions array<string>, received_at timestamp"
    b = tick_bars(spark.createDataFrame(rows, schema)).collect()
    assert len(b) == 1
    r = b[0]
    assert (r.open, r.high, r.low, r.close, r.volume, r.trades) == (10.0, 12.0, 9.0, 12.0, 110.0, 3)


def test_linear_fit_matches_lstsq(spark):
    rng = np.random.default_rng(3)
    rows = []
    for sym in ("A", "B"):
        for i in range(120):
            x = rng.normal(size=13)
            x[6] = x[1] - x[2]
            y = 3 + x @ np.arange(1, 14) * 0.1 + rng.normal(0, 0.1)
            rows.append((sym, D0 + dt.timedelta(days=i), *map(float, x), float(y), "train" if i < 90 else "test"))
    cols = ", ".join(f"{c} double" for c in mdl.LINEAR_FEATURES)
    df = spark.createDataFrame(rows, f"symbol string, bar_date date, {cols}, close double, split string")
    models, metrics = mdl.fit_linear(df)
    got = {r.symbol: r for r in metrics.collect()}
    for sym in ("A", "B"):
        data = np.array([r[2:15] for r in rows if r[0] == sym])
        y = np.array([r[15] for r in rows if r[0] == sym])
        tr = np.array([r[16] == "train" for r in rows if r[0] == sym])
        X = np.column_stack([np.ones(len(y)), data])
        beta, *_ = np.linalg.lstsq(X[tr], y[tr], rcond=None)
        rmse = np.sqrt(np.mean((y[~tr] - X[~tr] @ beta) ** 2))
        r2 = 1 - np.sum((y[tr] - X[tr] @ beta) ** 2) / np.sum((y[tr] - y[tr].mean()) ** 2)
        assert got[sym].test_rmse == pytest.approx(rmse, rel=1e-6)
        assert got[sym].train_r2 == pytest.approx(r2, rel=1e-9)
        assert got[sym].n_train == 90 and got[sym].n_test == 30


def test_served_model_checks(spark):
    rows = [
        (1, "m", None, "live", ["ema_5", "open"], [0.5, 0.5], 1.0, dt.datetime(2024, 1, 1), "active"),
        (2, "m", None, "live", ["ema_5", "open"], [0.4, 0.6], 1.0, dt.datetime(2024, 2, 1), "active"),
        (3, "bad", None, "live", ["ema_5", "vwap"], [0.5, 0.5], 1.0, dt.datetime(2024, 1, 1), "active"),
        (4, "rep", None, "live", ["open", "open"], [0.5], 1.0, dt.datetime(2024, 1, 1), "active"),
        (5, "nan", None, "live", ["open"], [float("nan")], 1.0, dt.datetime(2024, 1, 1), "active"),
    ]
    df = spark.createDataFrame(rows, "model_id long, model_name string, symbol string, dialect string, features array<string>, coefficients array<double>, intercept double, trained_at timestamp, status string")
    v = {r.model_id: r for r in validate_models(df).collect()}
    assert v[2].usable and not v[1].usable
    assert v[3].problem == "unknown_feature" and v[4].problem == "length_mismatch" and v[5].problem == "not_finite"
    with pytest.raises(ModelError):
        select_model(df, "m", ind.MODEL_INPUTS)
    with pytest.raises(ModelError):
        select_model(df, "bad", ind.MODEL_INPUTS)
    with pytest.raises(ModelError):
        select_model(df, "missing", ind.MODEL_INPUTS)


def test_feature_build_rejects_repeated_keys(spark):
    import tempfile

    from candela.plans.daily import DUPLICATE_KEY, run_feature_build

    bars = rising(spark, n=5).unionByName(rising(spark, n=1))
    with pytest.raises(Exception, match=DUPLICATE_KEY):
        run_feature_build(spark, bars, tempfile.mkdtemp() + "/f")


def test_trades_at_one_instant_break_ties_by_id(spark):
    t = dt.datetime(2024, 1, 2, 15, 0, 30)
    # Made-up trades: three prints at the same instant.
    rows = [(7, "Q", t, 11.0, 1, "X", [], t), (5, "Q", t, 10.0, 1, "X", [], t), (9, "Q", t, 12.0, 1, "X", [], t)]
    schema = "tick_id long, symbol string, trade_ts timestamp, price double, size long, venue string, conditions array<string>, received_at timestamp"
    r = tick_bars(spark.createDataFrame(rows, schema)).collect()[0]
    assert (r.open, r.close, r.trades) == (10.0, 12.0, 3)


def test_restated_null_close_wins_then_fills(spark):
    t0, t1 = dt.datetime(2024, 2, 1, 8), dt.datetime(2024, 2, 2, 8)
    # Made-up lines: day 2 is restated later with a missing close.
    rows = [
        ("X", "2024-01-01", 1.0, 1.0, 1.0, 1.0, 1.0, 1, "f1", t0),
        ("X", "2024-01-02", 2.0, 2.0, 2.0, 2.0, 2.0, 2, "f1", t0),
        ("X", "2024-01-02", 2.5, 2.5, 2.5, None, 2.5, 3, "f2", t1),
    ]
    schema = "symbol string, trade_date string, open double, high double, low double, close double, adj_close double, volume bigint, source_file string, loaded_at timestamp"
    out = clean_daily_bars(spark.createDataFrame(rows, schema)).orderBy("bar_date").collect()
    assert [(r.open, r.close, r.volume) for r in out] == [(1.0, 1.0, 1.0), (2.5, 1.0, 3.0)]
