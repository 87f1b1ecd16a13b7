"""OHLCV bars from individual trades.

Replays collapse to one trade per ``tick_id`` and trades without a usable
price are excluded.  The plan is two aggregations: one keyed by ``tick_id``
(uniform, so a hot symbol is spread over every task) and one keyed by
``(symbol, bar_ts)`` whose partial, map-side stage shrinks each task's trades
to one row per bar before the second shuffle.  No task ever holds all trades
of a symbol or of a bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Supported bar intervals and their length in microseconds.
INTERVALS = {"1 minute": 60_000_000, "1 hour": 3_600_000_000}

BAR_COLUMNS = ("symbol", "bar_ts", "open", "high", "low", "close", "volume", "trades")


def truncate_ts(ts: str | Column, interval: str) -> Column:
    """Start of the interval holding ``ts``, in UTC, whatever the session time zone."""
    step = INTERVALS[interval]
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def usable_trades(ticks: DataFrame) -> DataFrame:
    """Trades with a positive price, one row per ``tick_id``.

    NaN prices are unusable too; the test is written on the stored column so
    the NULL and sign checks reach the parquet scan as pushed filters.
    """
    p = F.col("price")
    t = ticks.filter(p.isNotNull() & ~F.isnan(p) & (p > 0))
    one = F.min_by(F.struct("symbol", "trade_ts", "price", "size"), F.col("received_at"))
    return t.groupBy("tick_id").agg(one.alias("t")).select(
        "tick_id", "t.symbol", "t.trade_ts", "t.price", "t.size"
    )


def aggregate_bars(trades: DataFrame, interval: str = "1 minute", ts: str = "trade_ts") -> DataFrame:
    """Bars per (symbol, interval start) from one row per trade."""
    order = F.struct(F.col(ts), F.col("tick_id"))
    return (
        trades.withColumn("bar_ts", truncate_ts(ts, interval))
        .groupBy("symbol", "bar_ts")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("double").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select(*BAR_COLUMNS)
    )


def tick_bars(ticks: DataFrame, interval: str = "1 minute") -> DataFrame:
    """OHLCV bars per symbol and fixed interval from raw trades."""
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {sorted(INTERVALS)}")
    return aggregate_bars(usable_trades(ticks), interval)


def session_vwap(ticks: DataFrame) -> DataFrame:
    """Volume-weighted average price per symbol and New York regular session.

    Usable trades only (replays collapsed, positive price), executed from
    09:30 to before 16:00 New York time; ``vwap`` is ``sum(price * size) /
    sum(size)`` with a NULL size counting 0, NULL when no shares traded.
    One aggregation after the per-trade one, combined map-side.
    """
    from candela.functions.columns import instant_to_wall, safe_div

    trades = usable_trades(ticks)
    wall = instant_to_wall("trade_ts")
    minutes = F.hour(wall) * 60 + F.minute(wall)
    size = F.coalesce(F.col("size"), F.lit(0)).cast("double")
    return (
        trades.withColumn("session_date", wall.cast("date"))
        .filter((minutes >= 570) & (minutes < 960))
        .groupBy("symbol", "session_date")
        .agg(
            F.sum(F.col("price") * size).alias("__pv"),
            F.sum(size).alias("volume"),
            F.count(F.lit(1)).alias("trades"),
            F.min("trade_ts").alias("first_trade_ts"),
            F.max("trade_ts").alias("last_trade_ts"),
        )
        .select(
            "symbol", "session_date", safe_div("__pv", "volume").alias("vwap"), "volume", "trades",
            "first_trade_ts", "last_trade_ts",
        )
    )
