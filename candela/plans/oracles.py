"""DuckDB oracle SQL of the queries whose result SQL can state exactly.

Views are named like the market tables.  Each constant is what the query of
the same name returns; approximate, model-fitting and streaming queries
have none here.
"""

from __future__ import annotations

from candela.plans import oracle_parts as P
from candela.plans.oracle_parts import MEASURES

W_SYM = "symbol ORDER BY bar_date"
W_SES = "symbol, session_date ORDER BY bar_ts"


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(c.strip("\n") for c in ctes) + "\n"


def _unpivot_values(src: str, keys: str, cols=MEASURES, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {keys}, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value{extra} FROM {src}" for c in cols
    )


# ------------------------------------------------------------------ daily

DAILY_BARS_CLEAN = _with(P.CLEAN_DAILY) + "SELECT * FROM clean"

DAILY_BARS_CLEAN_EXACT = _with(P.CLEAN_LINEAR) + "SELECT * FROM clean"

DAILY_FEATURES_BUILD = _with(P.CLEAN_DAILY, P.offline_features("clean", ["symbol"], "bar_date", "feat")) + "SELECT * FROM feat"

COERCE_DATES = """
WITH v AS (SELECT DISTINCT trade_date, regexp_replace(trade_date, '^\\s+|\\s+$', '', 'g') AS t FROM daily_bars),
p AS (
  SELECT trade_date,
    CASE WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS iso,
    CASE WHEN regexp_full_match(t, '\\d{2}/\\d{2}/\\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE) END AS us,
    CASE WHEN regexp_full_match(t, '\\d{8}') THEN CAST(try_strptime(t, '%Y%m%d') AS DATE) END AS compact
  FROM v
)
SELECT trade_date, coalesce(iso, us, compact) AS parsed_date,
  CASE WHEN iso IS NOT NULL THEN 'iso' WHEN us IS NOT NULL THEN 'us_slash' WHEN compact IS NOT NULL THEN 'compact' END AS layout
FROM p
"""

DROP_INCOMPLETE = _with(P.CLEAN_DAILY) + "SELECT * FROM clean WHERE " + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)

FIRST_ROWS = _with(P.CLEAN_DAILY) + f"""
SELECT symbol, bar_date, rn, open, high, low, close, volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {W_SYM}) AS INTEGER) AS rn FROM clean) WHERE rn <= 5
"""

_RAW_COLS = ("trade_date", "open", "high", "low", "close", "adj_close", "volume", "source_file", "loaded_at")
MISSING_VALUES = "SELECT symbol, column_name, n_rows, n_missing, 100.0 * n_missing / n_rows AS pct_missing FROM (" + " UNION ALL ".join(
    f"SELECT symbol, '{c}' AS column_name, count(*) AS n_rows, "
    + (f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if c in ("open", "high", "low", "close", "adj_close") else f"count(*) FILTER (WHERE {c} IS NULL)")
    + " AS n_missing FROM daily_bars GROUP BY symbol"
    for c in _RAW_COLS
) + ")"

DUPLICATE_ROWS = """
SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source_file, loaded_at, count(*) - 1 AS extra_copies
FROM daily_bars GROUP BY ALL HAVING count(*) > 1
"""

SUMMARY_STATS = _with(P.CLEAN_DAILY) + f"""
SELECT symbol, column_name, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max
FROM ({_unpivot_values('clean', 'symbol')}) GROUP BY symbol, column_name
"""

DESCRIBE_COLUMNS = _with(P.CLEAN_LINEAR) + f"""
SELECT symbol, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({_unpivot_values('clean', 'symbol')}) GROUP BY symbol, column_name
"""

_RAW_VALUES = f"""raw_vals AS ({_unpivot_values('daily_bars', 'symbol, trade_date, loaded_at')})"""
_FENCES = """fences AS (
  SELECT symbol, column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, n_lines, n_values
  FROM (SELECT symbol, column_name, count(*) AS n_lines, count(value) AS n_values,
          quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM raw_vals GROUP BY symbol, column_name)
)"""

IQR_OUTLIERS = _with(_RAW_VALUES, _FENCES) + """
SELECT f.symbol, f.column_name, q1, q3, iqr, lower, upper,
  CASE WHEN n_values > 0 THEN count(v.value) FILTER (WHERE v.value < lower OR v.value > upper) END AS n_outliers,
  CASE WHEN n_values > 0 THEN 100.0 * count(v.value) FILTER (WHERE v.value < lower OR v.value > upper) / n_lines END AS pct_outliers
FROM fences f JOIN raw_vals v ON v.symbol = f.symbol AND v.column_name = f.column_name
GROUP BY f.symbol, f.column_name, q1, q3, iqr, lower, upper, n_values, n_lines
"""

OUTLIER_ROWS = _with(_RAW_VALUES, _FENCES) + f"""
SELECT DISTINCT v.symbol, v.trade_date, v.loaded_at, v.column_name, v.value, f.lower, f.upper
FROM ({_unpivot_values('(SELECT DISTINCT * FROM daily_bars)', 'symbol, trade_date, loaded_at')}) v
JOIN fences f ON v.symbol = f.symbol AND v.column_name = f.column_name
WHERE v.value < f.lower OR v.value > f.upper
"""

_PAIRS = [(a, b) for a in MEASURES for b in MEASURES]
CORRELATION_MATRIX = _with(P.CLEAN_DAILY) + " UNION ALL ".join(
    f"SELECT symbol, '{a}' AS col_x, '{b}' AS col_y, regr_count({b}, {a}) AS n_pairs, "
    + (
        f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 THEN 1.0 END"
        if a == b
        else f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END"
    )
    + " AS corr FROM clean GROUP BY symbol"
    for a, b in _PAIRS
)

_CLEAN_VALUES = f"vals AS (SELECT * FROM ({_unpivot_values('clean', 'symbol')}) WHERE value IS NOT NULL)"

HISTOGRAM = _with(P.CLEAN_DAILY, _CLEAN_VALUES) + """,
st AS (
  SELECT symbol, column_name, count(*) AS n, min(value) AS vmin, max(value) AS vmax,
    quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM vals GROUP BY 1, 2
),
sb AS (
  SELECT *, CASE WHEN vmax = vmin THEN 1 ELSE greatest(1, CAST(ceil((vmax - vmin) / least(
      CASE WHEN iqr > 0 THEN 2 * iqr * pow(n, -1.0 / 3) END, (vmax - vmin) / (log2(n) + 1))) AS INTEGER)) END AS bins
  FROM st
),
binned AS (
  SELECT v.symbol, v.column_name, CAST(CASE WHEN vmax = vmin THEN 1 ELSE least(bins, floor((value - vmin) / (vmax - vmin) * bins) + 1) END AS INTEGER) AS bin, count(*) AS cnt
  FROM vals v JOIN sb USING (symbol, column_name) GROUP BY 1, 2, 3
),
grid AS (SELECT sb.*, CAST(unnest(range(1, bins + 1)) AS INTEGER) AS bin FROM sb)
SELECT g.symbol, g.column_name, g.bin, g.bins,
  CASE WHEN vmax = vmin THEN vmin - 0.5 ELSE vmin + (g.bin - 1) * (vmax - vmin) / g.bins END AS lower,
  CASE WHEN vmax = vmin THEN vmin + 0.5 ELSE vmin + g.bin * (vmax - vmin) / g.bins END AS upper,
  coalesce(b.cnt, 0) AS count
FROM grid g LEFT JOIN binned b ON b.symbol = g.symbol AND b.column_name = g.column_name AND b.bin = g.bin
"""

DENSITY_ESTIMATE = _with(P.CLEAN_DAILY, _CLEAN_VALUES) + """,
st AS (
  SELECT symbol, column_name, count(*) AS n, stddev_samp(value) AS s, min(value) AS vmin, max(value) AS vmax
  FROM vals GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
sh AS (SELECT *, s * pow(n, -0.2) AS h FROM st),
grid AS (SELECT sh.*, i, vmin - 3 * h + i * (vmax - vmin + 6 * h) / 199 AS x FROM sh, range(0, 200) r(i))
SELECT g.symbol, g.column_name, CAST(g.i + 1 AS INTEGER) AS point, g.x,
  avg(exp(-0.5 * pow((g.x - v.value) / g.h, 2))) / (g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN vals v USING (symbol, column_name) GROUP BY g.symbol, g.column_name, g.i, g.x, g.h
"""

BOX_STATS = _with(_RAW_VALUES) + """,
v AS (SELECT * FROM raw_vals WHERE value IS NOT NULL),
q AS (
  SELECT symbol, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY 1, 2
),
w AS (
  SELECT q.*, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q JOIN v USING (symbol, column_name) GROUP BY ALL
)
SELECT w.symbol, w.column_name, q1, median, q3, whisker_low, whisker_high,
  count(*) FILTER (WHERE value < whisker_low OR value > whisker_high) AS n_fliers
FROM w JOIN v USING (symbol, column_name) GROUP BY ALL
"""

_FEAT_NOFILL = _with(P.CLEAN_DAILY, P.offline_features("clean", ["symbol"], "bar_date", "feat", fill=False))

BAR_RETURNS = _FEAT_NOFILL + "SELECT symbol, bar_date, close, returns, log_returns FROM feat"
SMA = _FEAT_NOFILL + "SELECT symbol, bar_date, close, sma_5, sma_20 FROM feat"
EMA = _FEAT_NOFILL + "SELECT symbol, bar_date, close, ema_5, ema_20 FROM feat"
RSI = _FEAT_NOFILL + "SELECT symbol, bar_date, close, rsi FROM feat"
BOLLINGER_BANDS = _FEAT_NOFILL + "SELECT symbol, bar_date, close, bb_middle, bb_upper, bb_lower FROM feat"
STOCHASTIC_OSCILLATOR = _FEAT_NOFILL + "SELECT symbol, bar_date, close, k_line, d_line FROM feat"
VOLUME_FEATURES = _FEAT_NOFILL + "SELECT symbol, bar_date, volume, volume_sma_5, volume_sma_20, volume_ratio FROM feat"
MACD = _FEAT_NOFILL + "SELECT symbol, bar_date, close, ema_12, macd, macd_signal FROM feat"
VOLATILITY = _FEAT_NOFILL + "SELECT symbol, bar_date, daily_volatility FROM feat"
PRICE_RANGE = _FEAT_NOFILL + "SELECT symbol, bar_date, price_range, price_range_pct FROM feat"
ATR = _with(P.CLEAN_DAILY) + f"""
, tr AS (
  SELECT symbol, bar_date,
    CASE WHEN lag(close) OVER (PARTITION BY {W_SYM}) IS NULL THEN high - low
      ELSE greatest(high - low, abs(high - lag(close) OVER (PARTITION BY {W_SYM})), abs(low - lag(close) OVER (PARTITION BY {W_SYM}))) END AS true_range
  FROM clean
)
SELECT symbol, bar_date, true_range, {P.full('avg', 'true_range', 14, W_SYM)} AS atr FROM tr
"""

# ------------------------------------------------------------------ intraday

MINUTE_BARS_INGEST = _with(P.ACCEPTED_MINUTE) + "SELECT * FROM accepted"

LOCALIZE_TIME = """
SELECT bar_time, timezone('America/New_York', bar_time) AS bar_ts,
  CAST(date_diff('hour', timezone('UTC', bar_time), timezone('America/New_York', bar_time)) * -1 AS INTEGER) AS utc_offset_hours
FROM (SELECT DISTINCT bar_time FROM minute_bars)
"""

FORWARD_FILL = _with(P.POLLED_MINUTE) + f"""
SELECT symbol, bar_ts, session_date,
  {', '.join(f"last_value({c} IGNORE NULLS) OVER (PARTITION BY {W_SES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in ('open', 'high', 'low', 'close'))},
  volume
FROM polled
"""

INTERPOLATE_GAPS = _with(
    P.POLLED_MINUTE, P.interpolated("polled", ["symbol", "session_date"], "bar_ts", ("open", "high", "low", "close"), "filled", keep=("volume",))
) + "SELECT symbol, bar_ts, session_date, open, high, low, close, volume FROM filled"

LIVE_FEATURES = _with(P.ACCEPTED_MINUTE, P.live_features("accepted", "live")) + "SELECT * FROM live"

_PARTIAL = _with(P.ACCEPTED_MINUTE) + f""",
pr AS (
  SELECT *, lag(close) OVER (PARTITION BY {W_SES}) AS prev,
    greatest(coalesce(close - lag(close) OVER (PARTITION BY {W_SES}), 0), 0) AS gain,
    greatest(-coalesce(close - lag(close) OVER (PARTITION BY {W_SES}), 0), 0) AS loss,
    {P.window_list('close', 5, W_SES)} AS l5,
    {P.window_list('close', 20, W_SES)} AS l20
  FROM accepted
),
partial AS (
  SELECT symbol, bar_ts, session_date, open, high, low, close, volume,
    CASE WHEN prev IS NULL THEN 0 ELSE close / NULLIF(prev, 0) - 1 END AS returns,
    CASE WHEN prev IS NULL THEN 0 WHEN close / NULLIF(prev, 0) > 0 THEN ln(close / NULLIF(prev, 0)) END AS log_returns,
    high - low AS price_range, (high - low) / NULLIF(open, 0) AS price_range_pct,
    avg(close) OVER (PARTITION BY {W_SES} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma_5,
    avg(close) OVER (PARTITION BY {W_SES} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
    {P.windowed_ema_of_list('l5')} AS ema_5,
    {P.windowed_ema_of_list('l20')} AS ema_20,
    {P.partial_rsi_expr(W_SES)} AS rsi
  FROM pr
)
"""

LIVE_FEATURES_PARTIAL = _PARTIAL + "SELECT * FROM partial"
WINDOWED_EMA = _PARTIAL + "SELECT symbol, bar_ts, session_date, close, ema_5 AS wema_5, ema_20 AS wema_20 FROM partial"
RSI_PARTIAL = _PARTIAL + "SELECT symbol, bar_ts, session_date, close, rsi FROM partial"

LATEST_BAR = _with(P.ACCEPTED_MINUTE) + """
SELECT symbol, session_date, bar_ts, open, high, low, close, volume, n_bars FROM (
  SELECT *, count(*) OVER (PARTITION BY symbol, session_date) AS n_bars,
    row_number() OVER (PARTITION BY symbol, session_date ORDER BY bar_ts DESC) AS k FROM accepted) WHERE k = 1
"""

SESSION_ANCHORS = _with(P.ACCEPTED_MINUTE) + f"""
SELECT symbol, session_date, arg_min(bar_ts, bar_ts) AS first_bar_ts, arg_min(close, bar_ts) AS first_close,
  arg_min(volume, bar_ts) AS first_volume, max(bar_ts) AS latest_bar_ts, arg_max(back4, bar_ts) AS back4_close
FROM (SELECT *, lag(close, 4) OVER (PARTITION BY {W_SES}) AS back4 FROM accepted) GROUP BY 1, 2
"""

VOLUME_ABOVE_AVERAGE = _with(P.ACCEPTED_MINUTE) + """
SELECT symbol, bar_ts, session_date, volume, m AS session_mean_volume, volume > m AS above_average
FROM (SELECT *, avg(volume) OVER (PARTITION BY symbol, session_date) AS m FROM accepted)
"""

_LIVE_MODEL_INPUTS = ("open", "high", "low", "volume", "returns", "log_returns", "price_range", "price_range_pct", "sma_5", "sma_20", "ema_5", "ema_20", "rsi")

_SESSION = _with(
    P.ACCEPTED_MINUTE, P.live_features("accepted", "live"),
    P.served_prediction("live", "linear_live_pooled", "scored", _LIVE_MODEL_INPUTS),
) + f""",
summ AS (
  SELECT symbol, session_date, count(*) AS n_bars, avg(volume) AS mean_volume,
    arg_min(close, bar_ts) AS first_close, arg_min(volume, bar_ts) AS first_volume,
    max(bar_ts) AS bar_ts, arg_max(close, bar_ts) AS close, arg_max(volume, bar_ts) AS latest_volume,
    arg_max(rsi, bar_ts) AS rsi, arg_max(ema_5, bar_ts) AS ema_5, arg_max(ema_20, bar_ts) AS ema_20,
    arg_max(back4, bar_ts) AS back4,
    arg_max(predicted_price, bar_ts) AS predicted_price,
    arg_max(abs(predicted_price - close), bar_ts) AS prediction_error,
    avg(abs(close - predicted_price)) AS mae, sqrt(avg(pow(close - predicted_price, 2))) AS rmse,
    100 * avg(abs((close - predicted_price) / NULLIF(close, 0))) AS mape
  FROM (SELECT *, lag(close, 4) OVER (PARTITION BY {W_SES}) AS back4 FROM scored) GROUP BY 1, 2
),
sig AS (
  SELECT *,
    100 * (close - first_close) / NULLIF(first_close, 0) AS price_change_pct,
    CASE WHEN n_bars > 5 THEN 100 * (close - back4) / NULLIF(back4, 0) ELSE 0 END AS momentum,
    100 * (latest_volume - mean_volume) / NULLIF(mean_volume, 0) AS volume_trend,
    CASE WHEN first_volume > 0 THEN 100 * (latest_volume - first_volume) / first_volume ELSE 0 END AS volume_change_pct,
    100 * (predicted_price - close) / NULLIF(close, 0) AS prediction_gap
  FROM summ
),
signals AS (
  SELECT *,
    CASE WHEN price_change_pct IS NULL THEN NULL WHEN price_change_pct > 0.5 THEN 'up' WHEN price_change_pct < -0.5 THEN 'down' ELSE 'flat' END AS price_trend,
    CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold' WHEN rsi > 60 THEN 'Neutral-High' WHEN rsi < 40 THEN 'Neutral-Low' ELSE 'Neutral' END AS rsi_status,
    CASE WHEN rsi > 70 THEN 'Strong sell signal' WHEN rsi < 30 THEN 'Strong buy signal' WHEN rsi > 60 THEN 'Moderate sell signal' WHEN rsi < 40 THEN 'Moderate buy signal' ELSE 'Hold signal' END AS rsi_action,
    n_bars >= 14 AS rsi_warmed_up, n_bars >= 20 AS warmed_up,
    CASE WHEN volume_change_pct > 20 THEN 'surge' WHEN volume_change_pct > 0 THEN 'up' ELSE 'down' END AS volume_tier,
    (0.4 * momentum + 0.3 * (100 - rsi) + 0.3 * volume_trend) / 100 AS sentiment_score,
    CASE WHEN ema_5 > ema_20 THEN 'Buy' ELSE 'Sell' END AS ema_signal,
    CASE WHEN rsi < 30 THEN 'Buy' WHEN rsi > 70 THEN 'Sell' ELSE 'Hold' END AS rsi_signal,
    CASE WHEN abs(prediction_gap) < 2 THEN 'on_target' WHEN abs(prediction_gap) < 5 THEN 'warning' ELSE 'miss' END AS gap_tier,
    CASE WHEN prediction_gap > 0 THEN 'Upward' ELSE 'Downward' END AS gap_direction,
    100 - abs(prediction_gap) AS confidence,
    CASE WHEN mae < 2 THEN 'Excellent' WHEN mae < 5 THEN 'Good' WHEN mae < 10 THEN 'Fair' WHEN mae IS NOT NULL THEN 'Poor' END AS mae_grade,
    CASE WHEN rmse < 3 THEN 'Excellent' WHEN rmse < 7 THEN 'Good' WHEN rmse < 15 THEN 'Fair' WHEN rmse IS NOT NULL THEN 'Poor' END AS rmse_grade,
    CASE WHEN mape < 1.5 THEN 'Excellent' WHEN mape < 3 THEN 'Good' WHEN mape < 5 THEN 'Fair' WHEN mape IS NOT NULL THEN 'Poor' END AS mape_grade
  FROM sig
),
final AS (
  SELECT *, CASE WHEN sentiment_score IS NULL THEN NULL WHEN sentiment_score > 0.2 THEN 'Bullish' WHEN sentiment_score < -0.2 THEN 'Bearish' ELSE 'Neutral' END AS sentiment
  FROM signals
)
"""

PRICE_TREND = _SESSION + "SELECT symbol, session_date, price_change_pct, price_trend FROM final"
PREDICTION_GAP = _SESSION + "SELECT symbol, session_date, prediction_gap, gap_tier, gap_direction, confidence FROM final"
RSI_STATUS = _SESSION + "SELECT symbol, session_date, rsi, rsi_status, rsi_action, rsi_warmed_up FROM final"
VOLUME_CHANGE = _SESSION + "SELECT symbol, session_date, volume_change_pct, volume_tier FROM final"
MOMENTUM = _SESSION + "SELECT symbol, session_date, n_bars, momentum FROM final"
VOLUME_TREND = _SESSION + "SELECT symbol, session_date, volume_trend FROM final"
SENTIMENT = _SESSION + "SELECT symbol, session_date, sentiment_score, sentiment FROM final"
EMA_SIGNAL = _SESSION + "SELECT symbol, session_date, ema_5, ema_20, ema_signal FROM final"
RSI_SIGNAL = _SESSION + "SELECT symbol, session_date, rsi, rsi_signal FROM final"
MARKET_SNAPSHOT = _SESSION + """
SELECT symbol, session_date, bar_ts, close, predicted_price, prediction_error, warmed_up, price_change_pct, price_trend,
  prediction_gap, gap_tier, gap_direction, confidence, rsi, rsi_status, rsi_action, volume_change_pct, volume_tier,
  momentum, volume_trend, sentiment_score, sentiment, ema_signal, rsi_signal, mae, rmse, mape, mae_grade, rmse_grade, mape_grade
FROM final
"""

SERVED_MODEL_LOAD = """
WITH allowed AS (SELECT ['open','high','low','volume','returns','log_returns','price_range','price_range_pct','sma_5','sma_20','ema_5','ema_20','rsi'] AS a),
chk AS (
  SELECT m.*, CAST(len(features) AS INTEGER) AS n_features,
    CASE WHEN features IS NULL OR len(features) = 0 THEN 'empty'
      WHEN coefficients IS NULL OR len(coefficients) <> len(features) THEN 'length_mismatch'
      WHEN len(list_distinct(features)) <> len(features) THEN 'repeated_feature'
      WHEN len(list_filter(features, lambda f: NOT list_contains(a, f))) > 0 THEN 'unknown_feature'
      WHEN intercept IS NULL OR isnan(intercept) OR isinf(intercept)
        OR len(list_filter(coefficients, lambda c: c IS NULL OR isnan(c) OR isinf(c))) > 0 THEN 'not_finite'
    END AS problem
  FROM served_models m, allowed
),
v AS (SELECT *, problem IS NULL AS valid FROM chk)
SELECT model_id, model_name, symbol, dialect, n_features, valid, problem,
  valid AND status = 'active' AND NOT EXISTS (
    SELECT 1 FROM v o WHERE o.model_name = v.model_name AND o.valid AND o.status = 'active'
      AND (o.trained_at > v.trained_at OR (o.trained_at = v.trained_at AND o.model_id > v.model_id))) AS usable
FROM v
"""

# ------------------------------------------------------------------ trades

TICK_BARS = _with(P.trade_bars(60_000_000)) + "SELECT * FROM tbars"

HOURLY_FEATURES_FROM_TICKS = _with(
    P.trade_bars(3_600_000_000), P.offline_features("tbars", ["symbol"], "bar_ts", "feat")
) + "SELECT * FROM feat"

OVERBOUGHT_SCREEN = _with(P.trade_bars(3_600_000_000)) + f""",
g AS (SELECT *, greatest(coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts), 0), 0) AS gain,
         greatest(-coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts), 0), 0) AS loss FROM tbars),
ind AS (
  SELECT symbol, bar_ts, close, {P.full('avg', 'close', 20, 'symbol ORDER BY bar_ts')} AS sma_20,
    100 * {P.full('avg', 'gain', 14, 'symbol ORDER BY bar_ts')} / NULLIF({P.full('avg', 'gain', 14, 'symbol ORDER BY bar_ts')} + {P.full('avg', 'loss', 14, 'symbol ORDER BY bar_ts')}, 0) AS rsi,
    row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC) AS k
  FROM g
)
SELECT symbol, bar_ts, close, sma_20, rsi,
  CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold' WHEN rsi > 60 THEN 'Neutral-High' WHEN rsi < 40 THEN 'Neutral-Low' WHEN rsi IS NOT NULL THEN 'Neutral' END AS rsi_status,
  CASE WHEN rsi < 30 THEN 'Buy' WHEN rsi > 70 THEN 'Sell' WHEN rsi IS NOT NULL THEN 'Hold' END AS rsi_signal,
  coalesce(rsi > 70, false) AS overbought
FROM ind WHERE k = 1
"""

TICK_QUALITY_REPORT = """
WITH one AS (
  SELECT *, count(*) OVER (PARTITION BY tick_id) - 1 AS replays FROM ticks
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at) = 1
),
f AS (
  SELECT symbol, replays, price IS NULL OR isnan(price) AS null_price, price <= 0 AS nonpositive_price, size IS NULL AS null_size,
    received_at > trade_ts + INTERVAL 10 MINUTE AS late,
    (hour(timezone('America/New_York', trade_ts)) * 60 + minute(timezone('America/New_York', trade_ts))) NOT BETWEEN 570 AND 959 AS outside_hours,
    list_contains(conditions, 'Z') AS out_of_sequence
  FROM one
),
w AS (
  SELECT symbol, count(*) AS n_ticks, sum(replays) AS replay, count(*) FILTER (WHERE null_price) AS null_price,
    count(*) FILTER (WHERE nonpositive_price) AS nonpositive_price, count(*) FILTER (WHERE null_size) AS null_size,
    count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE outside_hours) AS outside_hours,
    count(*) FILTER (WHERE out_of_sequence) AS out_of_sequence
  FROM f GROUP BY symbol
),
u AS (UNPIVOT w ON replay, null_price, nonpositive_price, null_size, late, outside_hours, out_of_sequence INTO NAME issue VALUE n)
SELECT symbol, issue, CAST(n AS BIGINT) AS n, n / n_ticks AS share FROM u WHERE n > 0
"""

# ------------------------------------------------------------------ forecasts

_PAIRS_CTE = P.CLEAN_DAILY + """,
best AS (
  SELECT * FROM forecast_log WHERE predicted IS NOT NULL AND NOT isnan(predicted)
  QUALIFY row_number() OVER (PARTITION BY run_id, model_name, symbol, target_date ORDER BY made_at DESC, forecast_id DESC) = 1
),
pairs AS (
  SELECT b.run_id, b.model_name, b.symbol, b.target_date, b.horizon, c.close AS actual, b.predicted,
    CASE WHEN isnan(b.lower) THEN NULL ELSE b.lower END AS lower, CASE WHEN isnan(b.upper) THEN NULL ELSE b.upper END AS upper,
    c.close - b.predicted AS residual
  FROM best b JOIN clean c ON c.symbol = b.symbol AND c.bar_date = b.target_date WHERE c.close IS NOT NULL
)"""

ALIGN_PREDICTIONS = _with(_PAIRS_CTE) + "SELECT * FROM pairs"

_ERR = """count(*) AS n, avg(abs(residual)) AS mae, avg(residual * residual) AS mse, sqrt(avg(residual * residual)) AS rmse,
  100 * avg(abs(residual / NULLIF(actual, 0))) AS mape"""

ERROR_METRICS = _with(_PAIRS_CTE) + f"SELECT run_id, model_name, symbol, {_ERR} FROM pairs GROUP BY 1, 2, 3"

R_SQUARED = _with(_PAIRS_CTE) + """
SELECT run_id, model_name, symbol, 1 - sum(residual * residual) / NULLIF(var_pop(actual) * count(*), 0) AS r2
FROM pairs GROUP BY 1, 2, 3
"""

_DIR = """d AS (
  SELECT *, CAST(sign(actual - lag(actual) OVER w) = sign(predicted - lag(predicted) OVER w) AS INTEGER) AS m
  FROM pairs WINDOW w AS (PARTITION BY run_id, model_name, symbol ORDER BY target_date)
)"""

DIRECTIONAL_ACCURACY = _with(_PAIRS_CTE, _DIR) + """
SELECT run_id, model_name, symbol, count(*) - 1 AS n_steps,
  CASE WHEN count(*) >= 2 THEN 100.0 * sum(m) / (count(*) - 1) END AS directional_accuracy
FROM d GROUP BY 1, 2, 3
"""

_RES = """count(*) AS n, min(actual) AS actual_min, max(actual) AS actual_max, min(predicted) AS predicted_min,
  max(predicted) AS predicted_max, avg(residual) AS residual_mean, median(residual) AS residual_median,
  stddev_pop(residual) AS residual_std"""

RESIDUAL_STATS = _with(_PAIRS_CTE) + f"SELECT run_id, model_name, symbol, {_RES} FROM pairs GROUP BY 1, 2, 3"

PREDICTION_BAND = _with(_PAIRS_CTE) + """
SELECT run_id, model_name, symbol, target_date, predicted, predicted - 2 * s AS band_lower, predicted + 2 * s AS band_upper,
  actual >= predicted - 2 * s AND actual <= predicted + 2 * s AS inside
FROM (SELECT *, stddev_pop(residual) OVER (PARTITION BY run_id, model_name, symbol) AS s FROM pairs)
"""

_GRADES = """
  CASE WHEN mae < 2 THEN 'Excellent' WHEN mae < 5 THEN 'Good' WHEN mae < 10 THEN 'Fair' WHEN mae IS NOT NULL THEN 'Poor' END AS mae_grade,
  CASE WHEN rmse < 3 THEN 'Excellent' WHEN rmse < 7 THEN 'Good' WHEN rmse < 15 THEN 'Fair' WHEN rmse IS NOT NULL THEN 'Poor' END AS rmse_grade,
  CASE WHEN mape < 1.5 THEN 'Excellent' WHEN mape < 3 THEN 'Good' WHEN mape < 5 THEN 'Fair' WHEN mape IS NOT NULL THEN 'Poor' END AS mape_grade"""

GRADE_METRICS = _with(_PAIRS_CTE) + f"""
SELECT run_id, model_name, symbol, {_GRADES} FROM (SELECT run_id, model_name, symbol, {_ERR} FROM pairs GROUP BY 1, 2, 3)
"""

FORECAST_EVALUATION_REPORT = _with(_PAIRS_CTE, _DIR) + f"""
SELECT run_id, model_name, symbol, count(*) AS n_predictions, sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
  100 * avg(abs(residual / NULLIF(actual, 0))) AS mape,
  1 - sum(residual * residual) / NULLIF(var_pop(actual) * count(*), 0) AS r2,
  CASE WHEN count(*) >= 2 THEN 100.0 * sum(m) / (count(*) - 1) END AS directional_accuracy,
  min(actual) AS actual_min, max(actual) AS actual_max, min(predicted) AS predicted_min, max(predicted) AS predicted_max,
  avg(residual) AS residual_mean, median(residual) AS residual_median, stddev_pop(residual) AS residual_std
FROM d GROUP BY 1, 2, 3
"""

MODEL_LEADERBOARD = _with(_PAIRS_CTE) + f"""
SELECT run_id, model_name, n_symbols, n AS n_predictions, mae, rmse, mape, {_GRADES},
  CAST(row_number() OVER (ORDER BY rmse, run_id, model_name) AS INTEGER) AS rank
FROM (SELECT run_id, model_name, count(DISTINCT symbol) AS n_symbols, {_ERR} FROM pairs GROUP BY 1, 2)
"""

# ------------------------------------------------------------------ tables

_TABLES = ("instruments", "daily_bars", "minute_bars", "ticks", "served_models", "forecast_log")

DUPLICATE_COUNT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_duplicates"
    for t in _TABLES
)

TABLE_SHAPE = "SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position, r.n_rows, CAST(max(c.ordinal_position) OVER (PARTITION BY c.table_name) AS INTEGER) AS n_columns, " + """
  CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
    WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN 'VARCHAR[]' THEN 'array<string>' WHEN 'DOUBLE[]' THEN 'array<double>' ELSE lower(c.data_type) END AS spark_type
FROM information_schema.columns c JOIN (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in _TABLES
) + f""") r ON r.table_name = c.table_name
WHERE c.table_name IN ({', '.join(repr(t) for t in _TABLES)})
"""

# ------------------------------------------------------------------ models

RANDOM_SPLIT = _with(P.CLEAN_DAILY) + """
SELECT symbol, bar_date,
  CASE WHEN CAST(('0x' || substr(md5('42|' || symbol || '|' || strftime(bar_date, '%Y-%m-%d')), 1, 8)) AS UBIGINT) < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM clean
"""

_MODEL_ROWS = _with(P.CLEAN_DAILY, P.offline_features("clean", ["symbol"], "bar_date", "feat")) + """,
mrows AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS rn, count(*) OVER (PARTITION BY symbol) AS n
  FROM feat WHERE close IS NOT NULL
),
split_rows AS (SELECT *, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM mrows)
"""

TIME_SPLIT = _MODEL_ROWS + "SELECT symbol, bar_date, rn, split FROM split_rows"

NONZERO_FEATURES = _MODEL_ROWS + " UNION ALL ".join(
    f"SELECT symbol, '{f}' AS feature, CAST(sum({f}) AS DOUBLE) AS total, coalesce(sum({f}) <> 0, false) AS kept FROM split_rows GROUP BY symbol"
    for f in _LIVE_MODEL_INPUTS
)

SPLIT_SUMMARY = _with(P.CLEAN_DAILY) + """
SELECT symbol, split, count(*) AS n_rows, min(bar_date) AS first_date, max(bar_date) AS last_date FROM (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY bar_date) <= floor(0.8 * count(*) OVER (PARTITION BY symbol)) THEN 'train' ELSE 'test' END AS split
  FROM clean WHERE close > 0) GROUP BY 1, 2
"""

_SEQ = ("returns", "log_returns", "price_range_pct", "sma_5", "sma_20", "ema_5", "ema_20", "rsi", "bb_upper", "bb_lower",
        "k_line", "d_line", "volume_sma_5", "volume_ratio", "macd", "macd_signal", "daily_volatility", "atr")

STANDARDIZE_FEATURES = _MODEL_ROWS + " UNION ALL ".join(
    f"SELECT symbol, '{c}' AS column_name, avg({c}) AS mean, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale "
    f"FROM split_rows WHERE split = 'train' GROUP BY symbol"
    for c in ("close",) + _SEQ
)

_FEATURE_TABLE_COLS = ("open", "high", "low", "close", "volume") + P.OFFLINE_FEATURES
SCORE_LINEAR = _with(
    P.CLEAN_DAILY, P.offline_features("clean", ["symbol"], "bar_date", "feat"),
    P.served_prediction("feat", "linear_offline_pooled", "scored", _FEATURE_TABLE_COLS),
) + "SELECT symbol, bar_date, close, predicted_price FROM scored"

# ------------------------------------------------------------------ streams

TICK_BARS_STREAM = _with(P.trade_bars(60_000_000, late_minutes=10)) + "SELECT * FROM tbars"

STREAM_LIVE_FEATURES = _with(P.ACCEPTED_MINUTE, P.live_features("accepted", "live")) + """
SELECT symbol, bar_ts, session_date, close, returns, log_returns, price_range, price_range_pct, sma_5, sma_20, ema_5, ema_20, rsi FROM live
"""

_STREAM_SNAPSHOT_SELECT = """
SELECT symbol, session_date, bar_ts, close, predicted_price, price_trend, prediction_gap, rsi_status, sentiment,
  ema_signal, rsi_signal, mae_grade FROM final
"""

STREAM_SNAPSHOT = _SESSION + _STREAM_SNAPSHOT_SELECT

TICK_STREAM_SNAPSHOT = _SESSION.replace(
    _with(P.ACCEPTED_MINUTE, P.live_features("accepted", "live"),
          P.served_prediction("live", "linear_live_pooled", "scored", _LIVE_MODEL_INPUTS)),
    _with(
        P.trade_bars(60_000_000, late_minutes=10),
        """accepted AS (
  SELECT symbol, bar_ts, CAST(timezone('America/New_York', bar_ts) AS DATE) AS session_date, open, high, low, close, volume
  FROM tbars
  WHERE hour(timezone('America/New_York', bar_ts)) * 60 + minute(timezone('America/New_York', bar_ts)) BETWEEN 570 AND 959
)""",
        P.live_features("accepted", "live"),
        P.served_prediction("live", "linear_live_pooled", "scored", _LIVE_MODEL_INPUTS),
    ),
) + _STREAM_SNAPSHOT_SELECT

SESSION_VWAP = """
WITH one AS (
  SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at) = 1
),
u AS (
  SELECT *, timezone('America/New_York', trade_ts) AS wall, CAST(coalesce(size, 0) AS DOUBLE) AS sz
  FROM one WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
)
SELECT symbol, CAST(wall AS DATE) AS session_date, sum(price * sz) / NULLIF(sum(sz), 0) AS vwap, sum(sz) AS volume,
  count(*) AS trades, min(trade_ts) AS first_trade_ts, max(trade_ts) AS last_trade_ts
FROM u WHERE hour(wall) * 60 + minute(wall) BETWEEN 570 AND 959
GROUP BY 1, 2
"""

# ------------------------------------------------------------------ history reports

RESTATEMENT_REPORT = _with(P.CLEAN_DAILY) + f""",
loads AS (
  SELECT * FROM d_valid WHERE bar_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_date, loaded_at ORDER BY trade_date DESC) = 1
),
vals AS ({_unpivot_values('loads', 'symbol, bar_date, loaded_at')}),
compared AS (
  SELECT symbol, bar_date, loaded_at, column_name AS measure, lag(loaded_at) OVER w AS previous_loaded_at,
    lag(value) OVER w AS old_value, value AS new_value
  FROM vals WINDOW w AS (PARTITION BY symbol, bar_date, column_name ORDER BY loaded_at)
)
SELECT *, 100 * (new_value - old_value) / NULLIF(old_value, 0) AS change_pct, min(bar_date) OVER (PARTITION BY symbol) AS rebuild_from
FROM compared WHERE previous_loaded_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

SIGNAL_BACKTEST = _FEAT_NOFILL + """,
held AS (
  SELECT symbol, bar_date, CASE WHEN returns > 4 + 1e-9 OR returns < -0.8 - 1e-9 THEN 0 ELSE coalesce(returns, 0) END AS r,
    coalesce(ema_5 > ema_20 + 1e-9, FALSE) AS ema,
    coalesce(last_value(CASE WHEN rsi < 30 - 1e-9 THEN TRUE WHEN rsi > 70 + 1e-9 THEN FALSE END IGNORE NULLS)
      OVER (PARTITION BY symbol ORDER BY bar_date ROWS UNBOUNDED PRECEDING), FALSE) AS rsi
  FROM feat
),
positions AS (
  SELECT symbol, bar_date, r, 'ema' AS strategy, ema AS held FROM held
  UNION ALL SELECT symbol, bar_date, r, 'rsi', rsi FROM held
  UNION ALL SELECT symbol, bar_date, r, 'buy_hold', TRUE FROM held
),
steps AS (
  SELECT *, coalesce(lag(held) OVER (PARTITION BY symbol, strategy ORDER BY bar_date), FALSE) AS was FROM positions
),
wealth AS (
  SELECT *, exp(sum(CASE WHEN was THEN ln(1 + r) ELSE 0 END) OVER (PARTITION BY symbol, strategy ORDER BY bar_date ROWS UNBOUNDED PRECEDING)) AS w
  FROM steps
),
peaks AS (
  SELECT *, greatest(1, max(w) OVER (PARTITION BY symbol, strategy ORDER BY bar_date ROWS UNBOUNDED PRECEDING)) AS peak FROM wealth
)
SELECT symbol, strategy, count(*) AS n_bars, count_if(held AND NOT was) AS entries, arg_max(w, bar_date) - 1 AS total_return,
  max(1 - w / peak) AS max_drawdown
FROM peaks GROUP BY 1, 2
"""

FORECAST_HORIZON_REPORT = _with(_PAIRS_CTE) + """,
closes AS (SELECT symbol, list(close ORDER BY bar_date) AS series, list(bar_date ORDER BY bar_date) AS dates FROM clean GROUP BY 1),
known AS (
  SELECT p.*, CASE WHEN list_position(dates, target_date) > horizon THEN series[list_position(dates, target_date) - horizon] END AS naive
  FROM pairs p JOIN closes USING (symbol)
)
SELECT run_id, model_name, horizon, count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
  100 * avg(abs(residual / NULLIF(actual, 0))) AS mape, avg(residual) AS bias,
  avg(CASE WHEN lower IS NOT NULL AND upper IS NOT NULL THEN CAST(actual BETWEEN lower AND upper AS INTEGER) END) AS interval_coverage,
  1 - sqrt(avg(residual * residual) FILTER (naive IS NOT NULL)) / NULLIF(sqrt(avg((actual - naive) * (actual - naive))), 0) AS skill
FROM known GROUP BY 1, 2, 3
"""

# ------------------------------------------------------------------ comparisons across tables and symbols

ADJ_CLOSE_AUDIT = _with(P.CLEAN_DAILY) + """,
acts AS (
  SELECT * FROM (SELECT DISTINCT * FROM corporate_actions QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY updated_at DESC) = 1)
  WHERE status = 'confirmed' AND CASE action_type WHEN 'dividend' THEN amount > 0 WHEN 'split' THEN ratio > 0 END
),
divs AS (
  SELECT d.action_id, d.symbol, d.ex_date,
    any_value(d.amount) / coalesce(product(s.ratio), 1) AS amount,
    (SELECT arg_max(b.close, b.bar_date) FROM d_latest b WHERE b.symbol = d.symbol AND b.bar_date < d.ex_date AND b.close IS NOT NULL) AS p
  FROM acts d LEFT JOIN acts s ON s.symbol = d.symbol AND s.action_type = 'split' AND s.ex_date > d.ex_date
  WHERE d.action_type = 'dividend' GROUP BY 1, 2, 3
),
expected AS (
  SELECT b.symbol, b.bar_date, b.loaded_at, b.close, b.adj_close, b.close * coalesce(product(1 - d.amount / d.p), 1) AS expected_adj_close
  FROM d_latest b LEFT JOIN divs d ON d.symbol = b.symbol AND d.ex_date > b.bar_date AND d.amount < d.p
  WHERE b.close IS NOT NULL AND b.adj_close IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT *, 100 * (adj_close - expected_adj_close) / NULLIF(expected_adj_close, 0) AS difference_pct
FROM expected WHERE abs(adj_close - expected_adj_close) > 0.001 * abs(expected_adj_close)
"""

RELATED_SYMBOLS = _with(P.CLEAN_DAILY) + """,
r AS (SELECT symbol, bar_date, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY bar_date), 0) - 1 AS r FROM clean),
usable AS (SELECT * FROM r WHERE r BETWEEN -0.8 AND 4),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS n_dates
  FROM usable a JOIN usable b ON a.bar_date = b.bar_date AND a.symbol <> b.symbol
  GROUP BY 1, 2 HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, peer, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer) AS INTEGER) AS rank, correlation, n_dates
FROM pairs QUALIFY rank <= 10
"""

FORECAST_PORTFOLIO_BACKTEST = _with(_PAIRS_CTE) + """,
based AS (SELECT symbol, bar_date AS target_date, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS base FROM clean),
ranked AS (
  SELECT run_id, model_name, target_date, actual / base - 1 AS realised,
    row_number() OVER (PARTITION BY run_id, model_name, target_date ORDER BY predicted / base - 1 DESC, symbol) AS k,
    CAST(ceil(count(*) OVER (PARTITION BY run_id, model_name, target_date) / 10) AS BIGINT) AS n_held
  FROM pairs JOIN based USING (symbol, target_date) WHERE horizon >= 1 AND base > 0 AND actual / base - 1 BETWEEN -0.8 AND 4
),
days AS (
  SELECT run_id, model_name, target_date, count(*) AS n_symbols, any_value(n_held) AS n_held,
    avg(realised) FILTER (k <= n_held) AS portfolio_return, avg(realised) AS market_return
  FROM ranked GROUP BY 1, 2, 3
)
SELECT *, product(1 + portfolio_return) OVER w AS wealth, product(1 + market_return) OVER w AS market_wealth
FROM days WINDOW w AS (PARTITION BY run_id, model_name ORDER BY target_date)
"""

FEED_RECONCILIATION = _with(P.ACCEPTED_MINUTE, P.trade_bars(60_000_000)) + """,
v AS (SELECT symbol, bar_ts, close, volume FROM accepted WHERE volume > 0),
minutes AS (
  SELECT symbol, CAST(timezone('America/New_York', bar_ts) AS DATE) AS session_date, timezone('America/New_York', bar_ts) AS wall,
    v.close AS vc, t.close AS tc, v.volume AS vv, t.volume AS tv
  FROM v FULL JOIN tbars t USING (symbol, bar_ts)
)
SELECT symbol, session_date, count(*) FILTER (vc IS NOT NULL AND tc IS NOT NULL) AS n_both, count(*) FILTER (tc IS NULL) AS n_vendor_only,
  count(*) FILTER (vc IS NULL) AS n_trades_only, coalesce(sum(vv), 0) AS vendor_volume, coalesce(sum(tv), 0) AS trade_volume,
  avg(100 * abs(vc - tc) / tc) AS mean_close_diff_pct, max(100 * abs(vc - tc) / tc) AS max_close_diff_pct
FROM minutes WHERE CAST(wall AS TIME) >= TIME '09:30:00' AND CAST(wall AS TIME) < TIME '16:00:00' GROUP BY 1, 2
"""

SIGNAL_ALERTS = _with(P.ACCEPTED_MINUTE, P.live_features("accepted", "live")) + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY {W_SES}) AS n FROM live),
signals AS (
  SELECT symbol, bar_ts, session_date, close, 'ema' AS indicator, CASE WHEN ema_5 - ema_20 > 1e-9 THEN 'Buy' ELSE 'Sell' END AS signal
  FROM numbered WHERE n > 19
  UNION ALL SELECT symbol, bar_ts, session_date, close, 'rsi',
    CASE WHEN 30 - rsi > 1e-9 THEN 'Buy' WHEN rsi - 70 > 1e-9 THEN 'Sell' ELSE 'Hold' END
  FROM numbered WHERE n > 13
)
SELECT symbol, bar_ts, session_date, indicator, lag(signal) OVER w AS previous_signal, signal AS new_signal, close
FROM signals WINDOW w AS (PARTITION BY symbol, session_date, indicator ORDER BY bar_ts) QUALIFY previous_signal <> new_signal
"""

TRADE_OUTLIER_REPORT = _with(P.trade_bars(60_000_000)) + """,
vals AS (
  SELECT symbol, 'price' AS column_name, price AS value FROM t_usable UNION ALL SELECT symbol, 'size', CAST(size AS DOUBLE) FROM t_usable
),
q AS (SELECT symbol, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM vals GROUP BY 1, 2),
fences AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT symbol, column_name, q1, q3, iqr, lower, upper, count(*) FILTER (value < lower OR value > upper) AS n_outliers,
  100.0 * n_outliers / count(*) AS pct_outliers
FROM vals JOIN fences USING (symbol, column_name) GROUP BY ALL
"""
