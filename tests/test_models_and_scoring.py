"""Queries without oracle SQL, checked against brute-force versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candela.operators import modeling as mdl
from candela.plans import daily, intraday, models, streams
from candela.operators.indicators import MODEL_INPUTS
from candela.plans.common import live_rows, model_rows
from candela.sources.served_models import ModelError, load_models
from candela.sources.tables import read_table
from compare import assert_same


def test_sketched_quartiles_within_rank_error(spark, sf001):
    got = daily.iqr_outliers_approx(spark, sf001).toPandas()
    raw = read_table(spark, sf001, "daily_bars").toPandas()
    for _, r in got.iterrows():
        vals = np.sort(raw.loc[raw.symbol == r.symbol, r.column_name].dropna().astype(float).to_numpy())
        n = len(vals)
        assert r.n_values == n
        if n == 0:
            continue
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = np.nonzero(vals == q)[0] + 1
            assert len(ranks) > 0, "sketched quartile must be an observed value"
            assert np.min(np.abs(ranks - p * n)) <= n / 10000 + 1
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))
        outside = ((vals < r.lower) | (vals > r.upper)).sum()
        assert r.n_outliers == outside


def test_live_scoring_matches_pandas(spark, sf001):
    got = intraday.live_scoring(spark, sf001).toPandas().set_index(["symbol", "bar_ts"]).sort_index()
    feats = intraday.live_features(spark, sf001).toPandas().set_index(["symbol", "bar_ts"]).sort_index()
    m = read_table(spark, sf001, "served_models").filter("model_name = 'linear_live_pooled' AND status = 'active'").toPandas().iloc[0]
    want = m.intercept + sum(c * feats[f] for f, c in zip(m.features, m.coefficients))
    assert len(got) == len(feats)
    assert np.allclose(got.predicted_price, want.loc[got.index], rtol=1e-12)
    assert np.allclose(got.prediction_error, (want - feats.close).abs().loc[got.index], rtol=1e-9)
    assert got.prediction_time.notna().all()


def test_partial_scoring_matches_pandas(spark, sf0001):
    got = intraday.live_scoring_partial(spark, sf0001).toPandas().set_index(["symbol", "bar_ts"]).sort_index()
    feats = intraday.live_features_partial(spark, sf0001).toPandas().set_index(["symbol", "bar_ts"]).sort_index()
    served = read_table(spark, sf0001, "served_models").filter("model_name = 'linear_live_partial_pooled' AND status = 'active'")
    m = served.toPandas().iloc[0]
    want = m.intercept + sum(c * feats[f] for f, c in zip(m.features, m.coefficients))
    assert len(got) == len(feats) > 0 and np.allclose(got.actual_price, feats.close)
    assert np.allclose(got.predicted_price, want, rtol=1e-9)
    assert np.allclose(got.prediction_error, (want - feats.close).abs(), atol=1e-9)
    assert np.allclose(got.prediction_error_pct, 100 * (want - feats.close).abs() / feats.close, atol=1e-9)


def test_streamed_predictions_equal_the_batch(spark, sf0001):
    rows = [query(spark, sf0001).drop("prediction_time").toPandas() for query in (streams.stream_predictions, intraday.live_scoring)]
    assert len(rows[0]) > 0
    assert_same(*rows)


def test_partial_scoring_checks_dialect(spark, sf001):
    out = intraday.live_scoring_partial(spark, sf001)
    assert out.columns == ["symbol", "bar_ts", "predicted_price", "actual_price", "prediction_error", "prediction_error_pct"]
    with pytest.raises(ModelError):
        intraday.live_scoring_partial(spark, sf001, model_name="linear_live_pooled")
    with pytest.raises(ModelError):
        intraday.live_scoring(spark, sf001, model_name="linear_live_vwap")


@pytest.mark.parametrize(
    "query, split", [(models.linear_price_model, mdl.with_random_split), (models.linear_price_model_time_split, mdl.with_time_split)]
)
def test_linear_model_matches_lstsq(spark, sf001, query, split):
    got = {r.symbol: r for r in query(spark, sf001).collect()}
    rows = split(model_rows(spark, sf001)).toPandas()
    feats = list(mdl.LINEAR_FEATURES)
    checked = 0
    for sym, g in rows.groupby("symbol"):
        g = g.dropna(subset=feats + ["close"])
        kept = [f for f in feats if g[f].sum() != 0]
        tr, te = g[g.split == "train"], g[g.split == "test"]
        if len(tr) < 30 or len(te) == 0:
            assert sym not in got
            continue
        X = np.column_stack([np.ones(len(tr)), tr[kept].to_numpy(float)])
        beta, *_ = np.linalg.lstsq(X, tr.close.to_numpy(float), rcond=None)
        Xt = np.column_stack([np.ones(len(te)), te[kept].to_numpy(float)])
        rmse = np.sqrt(np.mean((te.close.to_numpy(float) - Xt @ beta) ** 2))
        assert got[sym].features == kept
        assert got[sym].test_rmse == pytest.approx(rmse, rel=1e-4)
        checked += 1
    assert checked > 0


def test_sequence_windows_hold_scaled_rows(spark, sf0001):
    seq = models.sequence_windows(spark, sf0001).toPandas()
    scalers = models.standardize_features(spark, sf0001).toPandas().set_index(["symbol", "column_name"])
    rows = mdl.with_time_split(model_rows(spark, sf0001)).toPandas().sort_values(["symbol", "bar_date"])
    sym = seq.symbol.iloc[0]
    r = rows[rows.symbol == sym].reset_index(drop=True)
    s = seq[seq.symbol == sym].sort_values("seq_index").iloc[0]
    assert s.seq_index == 1 and len(s.window) == 60
    z = lambda c, v: (v - scalers.loc[(sym, c), "mean"]) / scalers.loc[(sym, c), "scale"]
    assert s.window[0][0] == pytest.approx(z("returns", r.returns[0]))
    assert s.window[59][17] == pytest.approx(z("atr", r.atr[59]))
    assert s.target == pytest.approx(z("close", r.close[60]))
    n = len(r)
    assert (seq[seq.symbol == sym].split == "train").sum() == int(np.floor(0.8 * (n - 60)))


def test_score_linear_is_null_when_a_feature_is(spark, sf001):
    out = models.score_linear(spark, sf001)
    nulls = out.filter(F.col("predicted_price").isNull()).count()
    feats = daily.daily_features_build(spark, sf001)
    missing = feats.filter(F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("volume").isNull()).count()
    assert nulls == missing


def test_walk_forward_equals_least_squares_on_earlier_targets(spark, sf0001):
    got = models.walk_forward_forecast(spark, sf0001).toPandas()
    symbol = got["symbol"].min()
    rows = model_rows(spark, sf0001).filter(F.col("symbol") == symbol).orderBy("bar_date").toPandas()
    x = rows[list(mdl.LINEAR_FEATURES)].to_numpy(float)[:-1]
    y, date = rows["close"].to_numpy()[1:], pd.to_datetime(rows["bar_date"])[1:]
    month = (date.dt.year * 12 + date.dt.month).to_numpy()
    whole = ~np.isnan(x).any(axis=1)
    x, y, month, date = x[whole], y[whole], month[whole], date[whole]
    own = got[got["symbol"] == symbol].sort_values("target_date")
    expected, trained = [], []
    for m in np.unique(month):
        before, now = month < m, month == m
        if before.sum() >= 60:
            mean, scale = x[before].mean(0), x[before].std(0)
            use = scale > 0
            z = (x[:, use] - mean[use]) / scale[use]
            fit = np.linalg.lstsq(z[before], y[before] - y[before].mean(), rcond=1e-7)[0]
            expected += list(z[now] @ fit + y[before].mean())
            trained += [before.sum()] * now.sum()
    assert own["n_train"].tolist() == trained
    np.testing.assert_allclose(own["predicted"], expected, rtol=1e-6)


def test_live_refresh_publishes_and_scores_with_the_published_models(spark, sf0001, tmp_path):
    rows = live_rows(spark, sf0001)
    first = models.run_live_refresh(spark, rows, read_table(spark, sf0001, "served_models"), f"file://{tmp_path}/1")
    again = models.run_live_refresh(spark, rows, load_models(spark, first["served_models"]), f"file://{tmp_path}/2")
    active = load_models(spark, again["served_models"]).filter("status = 'active'")
    assert active.groupBy("model_name").count().filter("count > 1").isEmpty()

    got = spark.read.parquet(again["predictions"]).toPandas()
    symbol = got["symbol"].min()
    own = rows.filter(F.col("symbol") == symbol).orderBy("bar_ts").toPandas()
    new = (own["session_date"] == rows.agg(F.max("session_date")).first()[0]).to_numpy()
    x, y = own[list(MODEL_INPUTS)].to_numpy(float), own["close"].to_numpy()
    x = x[:, x[~new].std(0) > 0]
    z = (x - x[~new].mean(0)) / x[~new].std(0)
    fit = np.linalg.lstsq(z[~new], y[~new] - y[~new].mean(), rcond=1e-7)[0]
    mine = got[got["symbol"] == symbol].sort_values("bar_ts")
    assert set(mine["n_train"]) == {(~new).sum()} and len(mine) == new.sum()
    np.testing.assert_allclose(mine["predicted_price"], z[new] @ fit + y[~new].mean(), rtol=1e-6)
