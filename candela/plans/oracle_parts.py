"""Shared SQL fragments of the DuckDB oracles (views named like the tables).

Each oracle states what a query returns in plain SQL, independently of the
Spark plan, and is compared with the query by the test suite.  Fragments are
common table expressions; the builders below assemble them.
"""

from __future__ import annotations

from collections.abc import Sequence

MEASURES = ("open", "high", "low", "close", "adj_close", "volume")


def nn(c: str) -> str:
    """A double column with NaN read as NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# The clean daily bars: strict ISO dates, latest load per (symbol, date),
# then each measure carried forward per symbol.
CLEAN_DAILY = f"""
d_lines AS (
  SELECT symbol, trade_date, loaded_at,
         {nn('open')} AS open, {nn('high')} AS high, {nn('low')} AS low, {nn('close')} AS close,
         {nn('adj_close')} AS adj_close, CAST(volume AS DOUBLE) AS volume,
         regexp_replace(trade_date, '^\\s+|\\s+$', '', 'g') AS t
  FROM daily_bars
),
d_valid AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS bar_date
  FROM d_lines
),
d_latest AS (
  SELECT * FROM d_valid WHERE bar_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY loaded_at DESC, trade_date DESC) = 1
),
clean AS (
  SELECT symbol, bar_date,
    {', '.join(f"last_value({m} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {m}" for m in MEASURES)}
  FROM d_latest
)"""


def interpolated(src: str, keys: Sequence[str], ts: str, cols: Sequence[str], name: str, keep: Sequence[str] = ()) -> str:
    """CTE ``name``: ``cols`` of ``src`` filled by straight lines between
    non-null neighbours by row position; trailing gaps take the last value."""
    part = ", ".join(keys)
    w_prev = f"(PARTITION BY {part} ORDER BY {ts} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    w_next = f"(PARTITION BY {part} ORDER BY {ts} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    inner = []
    for c in cols:
        inner += [
            f"last_value(CASE WHEN {c} IS NOT NULL THEN rn END IGNORE NULLS) OVER {w_prev} AS {c}_pp",
            f"last_value({c} IGNORE NULLS) OVER {w_prev} AS {c}_pv",
            f"first_value(CASE WHEN {c} IS NOT NULL THEN rn END IGNORE NULLS) OVER {w_next} AS {c}_np",
            f"first_value({c} IGNORE NULLS) OVER {w_next} AS {c}_nv",
        ]
    outer = [
        f"CASE WHEN {c} IS NOT NULL THEN {c} "
        f"WHEN {c}_pv IS NOT NULL AND {c}_nv IS NOT NULL THEN {c}_pv + ({c}_nv - {c}_pv) * (rn - {c}_pp) / ({c}_np - {c}_pp) "
        f"WHEN {c}_pv IS NOT NULL THEN {c}_pv END AS {c}"
        for c in cols
    ]
    keep_cols = ", ".join([*keys, ts, *keep])
    return f"""
{name}_rn AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {ts}) AS rn FROM {src}),
{name}_nb AS (SELECT *, {', '.join(inner)} FROM {name}_rn),
{name} AS (SELECT {keep_cols}, {', '.join(outer)} FROM {name}_nb)"""


CLEAN_LINEAR = CLEAN_DAILY.replace(
    "clean AS (", "clean_ffill AS ("
) + "," + interpolated("d_latest", ["symbol"], "bar_date", MEASURES, "clean")


def ema_recursion(src: str, keys: Sequence[str], ts: str, name: str, spans: dict[str, tuple[str, int]], signal: tuple[str, str, int] | None = None) -> str:
    """CTE ``name`` with recursive EMAs of ``src`` rows (non-null source only).

    ``spans`` maps an output to (source column, span).  ``signal`` is
    (output, expression over the new outputs, span): an EMA of a derived
    value, seeded with its first value.
    """
    part = ", ".join(keys)
    srcs = sorted({s for s, _ in spans.values()})
    cond = " AND ".join(f"{s} IS NOT NULL" for s in srcs)
    on = " AND ".join(f"b.{k} = r.{k}" for k in keys)
    first = [f"{s} AS {o}" for o, (s, _) in spans.items()]
    step = [f"{2.0/(n+1)!r} * b.{s} + {1 - 2.0/(n+1)!r} * r.{o} AS {o}" for o, (s, n) in spans.items()]
    if signal:
        out, expr, n = signal
        first.append(f"{expr} AS {out}")
        new_expr = expr
        for o, (s, m) in spans.items():
            new_expr = new_expr.replace(o, f"({2.0/(m+1)!r} * b.{s} + {1 - 2.0/(m+1)!r} * r.{o})")
        step.append(f"{2.0/(n+1)!r} * ({new_expr}) + {1 - 2.0/(n+1)!r} * r.{out} AS {out}")
    return f"""
{name}_base AS (
  SELECT {part}, {ts}, {', '.join(srcs)}, row_number() OVER (PARTITION BY {part} ORDER BY {ts}) AS ern
  FROM {src} WHERE {cond}
),
{name}_rec AS (
  SELECT {part}, {ts}, ern, {', '.join(first)} FROM {name}_base WHERE ern = 1
  UNION ALL
  SELECT {', '.join('b.' + k for k in keys)}, b.{ts}, b.ern, {', '.join(step)}
  FROM {name}_rec r JOIN {name}_base b ON {on} AND b.ern = r.ern + 1
),
{name} AS (SELECT * FROM {name}_rec)"""


def full(agg: str, col: str, n: int, w: str) -> str:
    """A Full-n window aggregate: NULL unless the frame holds n values."""
    frame = f"(PARTITION BY {w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({col}) OVER {frame} = {n} THEN {agg}({col}) OVER {frame} END"


OFFLINE_FEATURES = (
    "returns", "log_returns", "price_range", "price_range_pct", "sma_5", "sma_20", "ema_5",
    "ema_20", "rsi", "bb_middle", "bb_upper", "bb_lower", "k_line", "d_line", "volume_sma_5",
    "volume_sma_20", "volume_ratio", "macd", "ema_12", "macd_signal", "daily_volatility", "atr",
)


def offline_features(src: str, keys: Sequence[str], ts: str, name: str, fill: bool = True) -> str:
    """CTE ``name``: the 22 offline features over ``src`` bars (open, high, low, close, volume)."""
    part = ", ".join(keys)
    w = f"{part} ORDER BY {ts}"
    on = " AND ".join(f"e.{k} = s.{k}" for k in keys)
    ema = ema_recursion(
        src, keys, ts, f"{name}_ema",
        {"ema_5": ("close", 5), "ema_20": ("close", 20), "ema_12": ("close", 12), "ema_26": ("close", 26)},
        signal=("macd_signal", "ema_12 - ema_26", 9),
    )
    step1 = f"""
{name}_s0 AS (
  SELECT s.*, e.ema_5, e.ema_20, e.ema_12, e.ema_12 - e.ema_26 AS macd, e.macd_signal
  FROM {src} s LEFT JOIN {name}_ema e ON {on} AND e.{ts} = s.{ts}
),
{name}_s1 AS (SELECT *, lag(close) OVER (PARTITION BY {w}) AS prev FROM {name}_s0),
{name}_s2 AS (
  SELECT *,
    close / NULLIF(prev, 0) - 1 AS returns,
    CASE WHEN close > 0 AND prev > 0 THEN ln(close) - ln(prev) END AS log_returns,
    high - low AS price_range,
    (high - low) / NULLIF(close, 0) AS price_range_pct,
    greatest(coalesce(close - prev, 0), 0) AS gain,
    greatest(-coalesce(close - prev, 0), 0) AS loss,
    CASE WHEN prev IS NULL THEN high - low ELSE greatest(high - low, abs(high - prev), abs(low - prev)) END AS true_range,
    {full('min', 'low', 14, w)} AS lo14,
    {full('max', 'high', 14, w)} AS hi14
  FROM {name}_s1
),
{name}_s3 AS (
  SELECT *,
    {full('avg', 'close', 5, w)} AS sma_5,
    {full('avg', 'close', 20, w)} AS sma_20,
    100 * {full('avg', 'gain', 14, w)} / NULLIF({full('avg', 'gain', 14, w)} + {full('avg', 'loss', 14, w)}, 0) AS rsi,
    {full('avg', 'close', 20, w)} AS bb_middle,
    {full('stddev_samp', 'close', 20, w)} AS sd20,
    100 * (close - lo14) / NULLIF(hi14 - lo14, 0) AS k_line,
    {full('avg', 'volume', 5, w)} AS volume_sma_5,
    {full('avg', 'volume', 20, w)} AS volume_sma_20,
    {full('stddev_samp', 'returns', 20, w)} AS daily_volatility,
    {full('avg', 'true_range', 14, w)} AS atr
  FROM {name}_s2
),
{name}_s4 AS (
  SELECT *, bb_middle + 2 * sd20 AS bb_upper, bb_middle - 2 * sd20 AS bb_lower,
    {full('avg', 'k_line', 3, w)} AS d_line,
    volume / NULLIF(volume_sma_5, 0) AS volume_ratio
  FROM {name}_s3
),
{name} AS (
  SELECT {part}, {ts}, open, high, low, close, volume,
    {', '.join((f'coalesce({c}, 0) AS {c}' if fill else c) for c in OFFLINE_FEATURES)}
  FROM {name}_s4
)"""
    return ema + "," + step1


# Accepted minute bars: latest fetch per bar, New York wall time to UTC,
# halted rows (a NULL price) removed.
POLLED_MINUTE = f"""
m_latest AS (
  SELECT * FROM minute_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
),
polled AS (
  SELECT symbol, timezone('America/New_York', bar_time) AS bar_ts, CAST(bar_time AS DATE) AS session_date,
    {nn('open')} AS open, {nn('high')} AS high, {nn('low')} AS low, {nn('close')} AS close,
    CAST(volume AS DOUBLE) AS volume, fetched_at
  FROM m_latest
)"""

ACCEPTED_MINUTE = POLLED_MINUTE + """,
accepted AS (
  SELECT * FROM polled WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
)"""


def live_features(src: str, name: str) -> str:
    """CTE ``name``: the nine live columns per session, zero filled."""
    keys = ["symbol", "session_date"]
    w = "symbol, session_date ORDER BY bar_ts"
    ema = ema_recursion(src, keys, "bar_ts", f"{name}_ema", {"ema_5": ("close", 5), "ema_20": ("close", 20)})
    return ema + f""",
{name}_s0 AS (
  SELECT s.*, e.ema_5, e.ema_20
  FROM {src} s LEFT JOIN {name}_ema e ON e.symbol = s.symbol AND e.session_date = s.session_date AND e.bar_ts = s.bar_ts
),
{name}_s1 AS (SELECT *, lag(close) OVER (PARTITION BY {w}) AS prev FROM {name}_s0),
{name}_s2 AS (
  SELECT *, greatest(coalesce(close - prev, 0), 0) AS gain, greatest(-coalesce(close - prev, 0), 0) AS loss FROM {name}_s1
),
{name} AS (
  SELECT symbol, bar_ts, session_date, open, high, low, close, volume,
    coalesce(close / NULLIF(prev, 0) - 1, 0) AS returns,
    coalesce(CASE WHEN close / NULLIF(prev, 0) > 0 THEN ln(close / NULLIF(prev, 0)) END, 0) AS log_returns,
    coalesce(high - low, 0) AS price_range,
    coalesce((high - low) / NULLIF(open, 0), 0) AS price_range_pct,
    coalesce({full('avg', 'close', 5, w)}, 0) AS sma_5,
    coalesce({full('avg', 'close', 20, w)}, 0) AS sma_20,
    coalesce(ema_5, 0) AS ema_5,
    coalesce(ema_20, 0) AS ema_20,
    coalesce(100 * {full('avg', 'gain', 14, w)} / NULLIF({full('avg', 'gain', 14, w)} + {full('avg', 'loss', 14, w)}, 0), 0) AS rsi
  FROM {name}_s2
)"""


def window_list(col: str, n: int, w: str) -> str:
    """The non-null values among the last ``n`` rows, oldest first."""
    return f"list_filter(list({col}) OVER (PARTITION BY {w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL)"


def windowed_ema_of_list(l: str) -> str:
    """Finite-window EMA of a list, oldest weighted most: weights ((m-1)/(m+1))^(j-1)."""
    d = f"((len({l}) - 1.0) / (len({l}) + 1.0))"
    return (
        f"CASE WHEN len({l}) > 0 THEN "
        f"list_sum(list_transform({l}, lambda x, i: x * pow({d}, i - 1))) / "
        f"list_sum(list_transform({l}, lambda x, i: pow({d}, i - 1))) END"
    )


def partial_rsi_expr(w: str) -> str:
    frame = f"(PARTITION BY {w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"
    g, l = f"avg(gain) OVER {frame}", f"avg(loss) OVER {frame}"
    rs = f"(CASE WHEN {l} <> 0 THEN {g} / {l} ELSE 0 END)"
    return f"CASE WHEN {rs} <> 0 THEN 100 - 100 / (1 + {rs}) ELSE 0 END"


# Bars from trades: one row per tick_id, usable prices, per-interval OHLCV.
def trade_bars(step_micros: int, name: str = "tbars", late_minutes: int | None = None) -> str:
    late = f"WHERE received_at <= trade_ts + INTERVAL {late_minutes} MINUTE" if late_minutes is not None else ""
    return f"""
t_one AS (
  SELECT * FROM ticks {late}
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at) = 1
),
t_usable AS (SELECT * FROM t_one WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0),
{name} AS (
  SELECT symbol, to_timestamp(CAST(floor(epoch_us(trade_ts) / {step_micros}) AS BIGINT) * {step_micros // 1_000_000}) AS bar_ts,
    arg_min(price, (trade_ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (trade_ts, tick_id)) AS close,
    CAST(sum(coalesce(size, 0)) AS DOUBLE) AS volume, count(*) AS trades
  FROM t_usable GROUP BY 1, 2
)"""


def served_prediction(rows: str, model_name: str, name: str, feature_cols: Sequence[str], actual: str = "close") -> str:
    """CTE ``name``: ``rows`` with the prediction of the active model ``model_name``."""
    cases = " ".join(f"WHEN '{f}' THEN r.{f}" for f in feature_cols)
    return f"""
{name}_model AS (SELECT * FROM served_models WHERE model_name = '{model_name}' AND status = 'active'),
{name}_terms AS (
  SELECT m.model_id, u.i, m.features[u.i] AS feature, m.coefficients[u.i] AS coef
  FROM {name}_model m, (SELECT unnest(range(1, 100)) AS i) u WHERE u.i <= len(m.features)
),
{name} AS (
  SELECT r.*,
    CASE WHEN bool_or((CASE t.feature {cases} END) IS NULL) THEN NULL
         ELSE any_value(m.intercept) + sum(t.coef * (CASE t.feature {cases} END)) END AS predicted_price
  FROM {rows} r CROSS JOIN {name}_model m JOIN {name}_terms t ON t.model_id = m.model_id
  WHERE m.symbol IS NULL OR m.symbol = r.symbol
  GROUP BY ALL
)"""
