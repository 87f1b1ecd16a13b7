"""Technical indicators over ordered series.

Every operator takes the series ``keys`` and the time column ``ts``; windows
never cross series.  Frames are trailing row frames.  "Full n" means NULL
unless the current row and the ``n - 1`` before it all hold values.  All
divisions give NULL on a zero denominator.

Three dialects exist:

* offline (daily bars and trade-built bars): full windows, recursive EMAs,
  RSI 100 with gains only;
* live (minute bars, per session): the same formulas restarted each session,
  then NULLs replaced by 0;
* live partial: partial-frame means, finite-window EMAs and an RSI that is 0
  when there are no losses.

Windows share one partitioning, so a whole feature table costs a single
shuffle on ``keys``; series lengths are bounded by the calendar (one bar per
interval), not by the volume of trades behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import (
    full_max,
    full_mean,
    full_min,
    full_stddev,
    safe_div,
    series_window,
)
from candela.functions.ema import ema_stage, windowed_ema, with_recursive_ema

# The 22 offline feature columns, in table order.
OFFLINE_FEATURES = (
    "returns", "log_returns", "price_range", "price_range_pct", "sma_5", "sma_20", "ema_5",
    "ema_20", "rsi", "bb_middle", "bb_upper", "bb_lower", "k_line", "d_line", "volume_sma_5",
    "volume_sma_20", "volume_ratio", "macd", "ema_12", "macd_signal", "daily_volatility", "atr",
)

# The 9 live feature columns, in table order.
LIVE_FEATURES = (
    "returns", "log_returns", "price_range", "price_range_pct", "sma_5", "sma_20", "ema_5",
    "ema_20", "rsi",
)

# Inputs a served linear model may name: raw bar columns plus the live features.
MODEL_INPUTS = ("open", "high", "low", "volume") + LIVE_FEATURES


def with_returns(df: DataFrame, keys: Sequence[str], ts: str, price: str = "close", log_of_ratio: bool = False) -> DataFrame:
    """Simple return ``price/prev - 1`` and log return.

    The log return is ``ln(price) - ln(prev)`` (NULL unless both are positive)
    or, with ``log_of_ratio``, ``ln(price/prev)``.  Both are NULL on the first row.
    """
    w = series_window(keys, ts)
    p, prev = F.col(price), F.lag(price).over(w)
    if log_of_ratio:
        log_ret = F.ln(safe_div(p, prev))
    else:
        log_ret = F.when((p > 0) & (prev > 0), F.ln(p) - F.ln(prev))
    return df.withColumns({"returns": safe_div(p, prev) - 1, "log_returns": log_ret})


def with_price_range(df: DataFrame, base: str = "close") -> DataFrame:
    """``high - low`` and that as a fraction of ``base``."""
    rng = F.col("high") - F.col("low")
    return df.withColumns({"price_range": rng, "price_range_pct": safe_div(rng, F.col(base))})


def with_sma(df: DataFrame, keys: Sequence[str], ts: str, periods: Sequence[int] = (5, 20), price: str = "close") -> DataFrame:
    w = series_window(keys, ts)
    return df.withColumns({f"sma_{n}": full_mean(price, w, n) for n in periods})


def with_ema(df: DataFrame, keys: Sequence[str], ts: str, spans: Sequence[int] = (5, 20), price: str = "close") -> DataFrame:
    return with_recursive_ema(df, keys, ts, {f"ema_{s}": (price, s) for s in spans})


def with_rsi(df: DataFrame, keys: Sequence[str], ts: str, n: int = 14, price: str = "close") -> DataFrame:
    """RSI from simple Full-n means of gains and losses: ``100 g/(g + l)``.

    The first change counts as 0; NULL before row n and when prices are flat.
    """
    w = series_window(keys, ts)
    delta = F.coalesce(F.col(price) - F.lag(price).over(w), F.lit(0.0))
    df = df.withColumns({"__gain": F.greatest(delta, F.lit(0.0)), "__loss": F.greatest(-delta, F.lit(0.0))})
    g, l = full_mean("__gain", w, n), full_mean("__loss", w, n)
    return df.withColumn("rsi", F.lit(100.0) * safe_div(g, g + l)).drop("__gain", "__loss")


def with_bollinger(df: DataFrame, keys: Sequence[str], ts: str, n: int = 20, k: float = 2.0, price: str = "close") -> DataFrame:
    w = series_window(keys, ts)
    df = df.withColumns({"bb_middle": full_mean(price, w, n), "__sd": full_stddev(price, w, n)})
    return df.withColumns(
        {
            "bb_upper": F.col("bb_middle") + F.lit(k) * F.col("__sd"),
            "bb_lower": F.col("bb_middle") - F.lit(k) * F.col("__sd"),
        }
    ).drop("__sd")


def with_stochastic(df: DataFrame, keys: Sequence[str], ts: str, n: int = 14, d: int = 3) -> DataFrame:
    """%K = 100 (close - lowest low)/(highest high - lowest low); %D its Full-d mean."""
    w = series_window(keys, ts)
    lo, hi = full_min("low", w, n), full_max("high", w, n)
    df = df.withColumn("k_line", F.lit(100.0) * safe_div(F.col("close") - lo, hi - lo))
    return df.withColumn("d_line", full_mean("k_line", w, d))


def with_volume_features(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    w = series_window(keys, ts)
    df = df.withColumns({"volume_sma_5": full_mean("volume", w, 5), "volume_sma_20": full_mean("volume", w, 20)})
    return df.withColumn("volume_ratio", safe_div("volume", "volume_sma_5"))


def with_macd(df: DataFrame, keys: Sequence[str], ts: str, fast: int = 12, slow: int = 26, signal: int = 9, price: str = "close") -> DataFrame:
    """MACD line (fast minus slow EMA), its signal EMA, and the true fast EMA as ``ema_12``."""
    df = with_recursive_ema(df, keys, ts, {"ema_12": (price, fast), "__ema_slow": (price, slow)})
    df = df.withColumn("macd", F.col("ema_12") - F.col("__ema_slow")).drop("__ema_slow")
    return with_recursive_ema(df, keys, ts, {"macd_signal": ("macd", signal)})


def with_volatility(df: DataFrame, keys: Sequence[str], ts: str, n: int = 20) -> DataFrame:
    """Full-n sample deviation of ``returns`` (which must be present), not annualised."""
    w = series_window(keys, ts)
    return df.withColumn("daily_volatility", full_stddev("returns", w, n))


def with_atr(df: DataFrame, keys: Sequence[str], ts: str, n: int = 14) -> DataFrame:
    """True range (largest non-null of the three spans) and its Full-n mean."""
    w = series_window(keys, ts)
    prev = F.lag("close").over(w)
    tr = F.greatest(
        F.col("high") - F.col("low"), F.abs(F.col("high") - prev), F.abs(F.col("low") - prev)
    )
    df = df.withColumn("true_range", tr)
    return df.withColumn("atr", full_mean("true_range", w, n))


def zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs in ``cols`` by 0."""
    return df.na.fill(0.0, subset=list(cols))


def offline_features(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    fill: bool = True,
) -> DataFrame:
    """The 22 offline indicator columns over close, then (optionally) zero fill.

    The same columns as the single-indicator operators, computed in as few
    window passes as their dependencies allow: one pass for every frame over
    the bar columns, one for frames over derived values (returns, gains, true
    range, %K), one blocked EMA stage for spans 5, 12, 20 and 26, and one for
    the MACD signal.  Bar columns are kept as they are; only feature columns
    are filled.

    """
    w = series_window(keys, ts)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = F.col("close")
    out = df.withColumns(
        {
            "__prev": F.lag("close").over(w),
            "__j": F.count(close).over(upto),
            "__x1": F.first(close, ignorenulls=True).over(upto),
            "sma_5": full_mean("close", w, 5),
            "sma_20": full_mean("close", w, 20),
            "bb_middle": full_mean("close", w, 20),
            "__sd20": full_stddev("close", w, 20),
            "__lo14": full_min("low", w, 14),
            "__hi14": full_max("high", w, 14),
            "volume_sma_5": full_mean("volume", w, 5),
            "volume_sma_20": full_mean("volume", w, 20),
        }
    )
    prev = F.col("__prev")
    delta = F.coalesce(close - prev, F.lit(0.0))
    rng = F.col("high") - F.col("low")
    out = out.withColumns(
        {
            "returns": safe_div(close, prev) - 1,
            "log_returns": F.when((close > 0) & (prev > 0), F.ln(close) - F.ln(prev)),
            "price_range": rng,
            "price_range_pct": safe_div(rng, close),
            "__gain": F.greatest(delta, F.lit(0.0)),
            "__loss": F.greatest(-delta, F.lit(0.0)),
            "__tr": F.greatest(rng, F.abs(F.col("high") - prev), F.abs(F.col("low") - prev)),
            "k_line": F.lit(100.0) * safe_div(close - F.col("__lo14"), F.col("__hi14") - F.col("__lo14")),
            "bb_upper": F.col("bb_middle") + F.lit(2.0) * F.col("__sd20"),
            "bb_lower": F.col("bb_middle") - F.lit(2.0) * F.col("__sd20"),
            "volume_ratio": safe_div("volume", "volume_sma_5"),
        }
    )
    g, l = full_mean("__gain", w, 14), full_mean("__loss", w, 14)
    out = out.withColumns(
        {
            "rsi": F.lit(100.0) * safe_div(g, g + l),
            "d_line": full_mean("k_line", w, 3),
            "daily_volatility": full_stddev("returns", w, 20),
            "atr": full_mean("__tr", w, 14),
        }
    )
    out = ema_stage(
        out, keys, ts, "__j", "__x1",
        {"ema_5": ("close", 5), "ema_12": ("close", 12), "ema_20": ("close", 20), "__ema_26": ("close", 26)},
    )
    out = out.withColumn("macd", F.col("ema_12") - F.col("__ema_26"))
    # The MACD line is non-null exactly where close is and starts at 0.
    out = ema_stage(out, keys, ts, "__j", F.lit(0.0), {"macd_signal": ("macd", 9)})
    out = out.drop("__prev", "__j", "__x1", "__sd20", "__lo14", "__hi14", "__gain", "__loss", "__tr", "__ema_26")
    if fill:
        out = zero_fill(out, OFFLINE_FEATURES)
    return out


SESSION_KEYS = ("symbol", "session_date")


def live_features(bars: DataFrame, keys: Sequence[str] = SESSION_KEYS, ts: str = "bar_ts") -> DataFrame:
    """The 9 live columns, restarting each session, then NULLs replaced by 0."""
    out = with_returns(bars, keys, ts, log_of_ratio=True)
    out = with_price_range(out, "open")
    out = with_sma(out, keys, ts)
    out = with_recursive_ema(out, keys, ts, {"ema_5": ("close", 5), "ema_20": ("close", 20)})
    out = with_rsi(out, keys, ts)
    return zero_fill(out, LIVE_FEATURES)


def with_rsi_partial(df: DataFrame, keys: Sequence[str], ts: str, n: int = 14, price: str = "close") -> DataFrame:
    """RSI over partial frames: ``rs = g/l`` (0 when l is 0) and 0 when rs is 0."""
    w = series_window(keys, ts)
    frame = w.rowsBetween(-(n - 1), Window.currentRow)
    delta = F.coalesce(F.col(price) - F.lag(price).over(w), F.lit(0.0))
    df = df.withColumns({"__gain": F.greatest(delta, F.lit(0.0)), "__loss": F.greatest(-delta, F.lit(0.0))})
    g, l = F.avg("__gain").over(frame), F.avg("__loss").over(frame)
    rs = F.when(l != 0, g / l).otherwise(F.lit(0.0))
    df = df.withColumn("__rs", rs)
    rsi = F.when(F.col("__rs") != 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("__rs"))).otherwise(F.lit(0.0))
    return df.withColumn("rsi", rsi).drop("__gain", "__loss", "__rs")


def with_windowed_ema(df: DataFrame, keys: Sequence[str], ts: str, periods: Sequence[int] = (5, 20), price: str = "close", prefix: str = "wema_") -> DataFrame:
    w = series_window(keys, ts)
    return df.withColumns({f"{prefix}{n}": windowed_ema(price, w, n) for n in periods})


def live_features_partial(bars: DataFrame, keys: Sequence[str] = SESSION_KEYS, ts: str = "bar_ts") -> DataFrame:
    """The 9 live columns in the partial-frame dialect; no zero fill."""
    w = series_window(keys, ts)
    prev = F.lag("close").over(w)
    ratio = safe_div(F.col("close"), prev)
    out = bars.withColumns(
        {
            "returns": F.when(prev.isNull(), F.lit(0.0)).otherwise(ratio - 1),
            "log_returns": F.when(prev.isNull(), F.lit(0.0)).otherwise(F.ln(ratio)),
        }
    )
    out = with_price_range(out, "open")
    out = out.withColumns(
        {
            "sma_5": F.avg("close").over(w.rowsBetween(-4, Window.currentRow)),
            "sma_20": F.avg("close").over(w.rowsBetween(-19, Window.currentRow)),
        }
    )
    out = with_windowed_ema(out, keys, ts, (5, 20), prefix="ema_")
    return with_rsi_partial(out, keys, ts)
