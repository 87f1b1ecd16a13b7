"""Every query with oracle SQL equals DuckDB's answer on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from candela.plans import daily, forecasts, intraday, models, oracles, streams, tables, trades
from compare import assert_same, duck

# Query function and oracle of each checked query.
CASES = {
    "daily_bars_clean": (daily.daily_bars_clean, oracles.DAILY_BARS_CLEAN),
    "daily_bars_clean_exact": (daily.daily_bars_clean_exact, oracles.DAILY_BARS_CLEAN_EXACT),
    "daily_features_build": (daily.daily_features_build, oracles.DAILY_FEATURES_BUILD),
    "coerce_dates": (daily.coerce_dates, oracles.COERCE_DATES),
    "drop_incomplete": (daily.drop_incomplete, oracles.DROP_INCOMPLETE),
    "first_rows": (daily.first_rows, oracles.FIRST_ROWS),
    "missing_values": (daily.missing_values, oracles.MISSING_VALUES),
    "duplicate_rows": (daily.duplicate_rows, oracles.DUPLICATE_ROWS),
    "summary_stats": (daily.summary_stats, oracles.SUMMARY_STATS),
    "describe_columns": (daily.describe_columns, oracles.DESCRIBE_COLUMNS),
    "iqr_outliers": (daily.iqr_outliers, oracles.IQR_OUTLIERS),
    "outlier_rows": (daily.outlier_rows, oracles.OUTLIER_ROWS),
    "correlation_matrix": (daily.correlation_matrix, oracles.CORRELATION_MATRIX),
    "histogram": (daily.histogram, oracles.HISTOGRAM),
    "density_estimate": (daily.density_estimate, oracles.DENSITY_ESTIMATE),
    "box_stats": (daily.box_stats, oracles.BOX_STATS),
    "bar_returns": (daily.bar_returns, oracles.BAR_RETURNS),
    "sma": (daily.sma, oracles.SMA),
    "ema": (daily.ema, oracles.EMA),
    "rsi": (daily.rsi, oracles.RSI),
    "bollinger_bands": (daily.bollinger_bands, oracles.BOLLINGER_BANDS),
    "stochastic_oscillator": (daily.stochastic_oscillator, oracles.STOCHASTIC_OSCILLATOR),
    "volume_features": (daily.volume_features, oracles.VOLUME_FEATURES),
    "macd": (daily.macd, oracles.MACD),
    "volatility": (daily.volatility, oracles.VOLATILITY),
    "atr": (daily.atr, oracles.ATR),
    "price_range": (daily.price_range, oracles.PRICE_RANGE),
    "minute_bars_ingest": (intraday.minute_bars_ingest, oracles.MINUTE_BARS_INGEST),
    "localize_time": (intraday.localize_time, oracles.LOCALIZE_TIME),
    "forward_fill": (intraday.forward_fill, oracles.FORWARD_FILL),
    "interpolate_gaps": (intraday.interpolate_gaps, oracles.INTERPOLATE_GAPS),
    "live_features": (intraday.live_features, oracles.LIVE_FEATURES),
    "live_features_partial": (intraday.live_features_partial, oracles.LIVE_FEATURES_PARTIAL),
    "windowed_ema": (intraday.windowed_ema, oracles.WINDOWED_EMA),
    "rsi_partial": (intraday.rsi_partial, oracles.RSI_PARTIAL),
    "served_model_load": (intraday.served_model_load, oracles.SERVED_MODEL_LOAD),
    "latest_bar": (intraday.latest_bar, oracles.LATEST_BAR),
    "session_anchors": (intraday.session_anchors, oracles.SESSION_ANCHORS),
    "volume_above_average": (intraday.volume_above_average, oracles.VOLUME_ABOVE_AVERAGE),
    "price_trend": (intraday.price_trend, oracles.PRICE_TREND),
    "prediction_gap": (intraday.prediction_gap, oracles.PREDICTION_GAP),
    "rsi_status": (intraday.rsi_status, oracles.RSI_STATUS),
    "volume_change": (intraday.volume_change, oracles.VOLUME_CHANGE),
    "momentum": (intraday.momentum, oracles.MOMENTUM),
    "volume_trend": (intraday.volume_trend, oracles.VOLUME_TREND),
    "sentiment": (intraday.sentiment, oracles.SENTIMENT),
    "ema_signal": (intraday.ema_signal, oracles.EMA_SIGNAL),
    "rsi_signal": (intraday.rsi_signal, oracles.RSI_SIGNAL),
    "market_snapshot": (intraday.market_snapshot, oracles.MARKET_SNAPSHOT),
    "tick_bars": (trades.tick_bars, oracles.TICK_BARS),
    "hourly_features_from_ticks": (trades.hourly_features_from_ticks, oracles.HOURLY_FEATURES_FROM_TICKS),
    "overbought_screen": (trades.overbought_screen, oracles.OVERBOUGHT_SCREEN),
    "tick_quality_report": (trades.tick_quality_report, oracles.TICK_QUALITY_REPORT),
    "align_predictions": (forecasts.align_predictions, oracles.ALIGN_PREDICTIONS),
    "error_metrics": (forecasts.error_metrics, oracles.ERROR_METRICS),
    "r_squared": (forecasts.r_squared, oracles.R_SQUARED),
    "directional_accuracy": (forecasts.directional_accuracy, oracles.DIRECTIONAL_ACCURACY),
    "residual_stats": (forecasts.residual_stats, oracles.RESIDUAL_STATS),
    "prediction_band": (forecasts.prediction_band, oracles.PREDICTION_BAND),
    "grade_metrics": (forecasts.grade_metrics, oracles.GRADE_METRICS),
    "forecast_evaluation_report": (forecasts.forecast_evaluation_report, oracles.FORECAST_EVALUATION_REPORT),
    "model_leaderboard": (forecasts.model_leaderboard, oracles.MODEL_LEADERBOARD),
    "table_shape": (tables.table_shape, oracles.TABLE_SHAPE),
    "duplicate_count": (tables.duplicate_count, oracles.DUPLICATE_COUNT),
    "random_split": (models.random_split, oracles.RANDOM_SPLIT),
    "time_split": (models.time_split, oracles.TIME_SPLIT),
    "nonzero_features": (models.nonzero_features, oracles.NONZERO_FEATURES),
    "split_summary": (models.split_summary, oracles.SPLIT_SUMMARY),
    "score_linear": (models.score_linear, oracles.SCORE_LINEAR),
    "standardize_features": (models.standardize_features, oracles.STANDARDIZE_FEATURES),
    "tick_bars_stream": (streams.tick_bars_stream, oracles.TICK_BARS_STREAM),
    "stream_live_features": (streams.stream_live_features, oracles.STREAM_LIVE_FEATURES),
    "stream_snapshot": (streams.stream_snapshot, oracles.STREAM_SNAPSHOT),
    "tick_stream_snapshot": (streams.tick_stream_snapshot, oracles.TICK_STREAM_SNAPSHOT),
    "restatement_report": (daily.restatement_report, oracles.RESTATEMENT_REPORT),
    "signal_backtest": (daily.signal_backtest, oracles.SIGNAL_BACKTEST),
    "forecast_horizon_report": (forecasts.forecast_horizon_report, oracles.FORECAST_HORIZON_REPORT),
    "session_vwap": (trades.session_vwap, oracles.SESSION_VWAP),
    "adj_close_audit": (daily.adj_close_audit, oracles.ADJ_CLOSE_AUDIT),
    "related_symbols": (daily.related_symbols, oracles.RELATED_SYMBOLS),
    "forecast_portfolio_backtest": (forecasts.forecast_portfolio_backtest, oracles.FORECAST_PORTFOLIO_BACKTEST),
    "feed_reconciliation": (trades.feed_reconciliation, oracles.FEED_RECONCILIATION),
    "trade_outlier_report": (trades.trade_outlier_report, oracles.TRADE_OUTLIER_REPORT),
    "signal_alerts": (streams.signal_alerts, oracles.SIGNAL_ALERTS),
}


_CONS: dict[str, object] = {}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_oracle(spark, data_dir, data_set, name):
    """sf0.01, and the small copy with nulls, repeated rows and repeated keys when present."""
    root = os.path.join(data_dir, data_set)
    if not os.path.isdir(root):
        pytest.skip(f"no {data_set} tables")
    con = _CONS.setdefault(root, duck(root))
    query, sql = CASES[name]
    assert_same(query(spark, root).toPandas(), con.execute(sql).df())
