"""Per-session anchors and trading signals of minute bars.

A session is ``(symbol, session_date)``.  Everything a signal needs from a
session (its first bar, its latest bar, the close four bars before the
latest, its mean volume, its error sums) comes out of one ``groupBy`` over
rows that the feature windows have already partitioned by session, so the
snapshot adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import (
    MAE_THRESHOLDS,
    MAPE_THRESHOLDS,
    RMSE_THRESHOLDS,
    grade,
    percent_change,
    safe_div,
)

SESSION = ("symbol", "session_date")
BAR_COLUMNS = ("open", "high", "low", "close", "volume")


def session_window(ts: str = "bar_ts"):
    return Window.partitionBy(*SESSION).orderBy(ts)


def with_back4(df: DataFrame, ts: str = "bar_ts") -> DataFrame:
    """``back4_close``: the close four bars earlier in the session."""
    return df.withColumn("back4_close", F.lag("close", 4).over(session_window(ts)))


def latest_bar(bars: DataFrame, ts: str = "bar_ts") -> DataFrame:
    """The latest bar of every session with the session's bar count."""
    pick = F.max_by(F.struct(F.col(ts).alias("bar_ts"), *BAR_COLUMNS), F.col(ts))
    return bars.groupBy(*SESSION).agg(pick.alias("b"), F.count(F.lit(1)).alias("n_bars")).select(
        *SESSION, "b.bar_ts", *[f"b.{c}" for c in BAR_COLUMNS], "n_bars"
    )


def session_anchors(bars: DataFrame, ts: str = "bar_ts") -> DataFrame:
    """First bar's time, close and volume; latest bar time; close four bars before it."""
    rows = with_back4(bars, ts)
    first = F.min_by(F.struct(F.col(ts).alias("t"), "close", "volume"), F.col(ts))
    last = F.max_by(F.struct(F.col(ts).alias("t"), "back4_close"), F.col(ts))
    return rows.groupBy(*SESSION).agg(first.alias("f"), last.alias("l")).select(
        *SESSION,
        F.col("f.t").alias("first_bar_ts"),
        F.col("f.close").alias("first_close"),
        F.col("f.volume").alias("first_volume"),
        F.col("l.t").alias("latest_bar_ts"),
        F.col("l.back4_close").alias("back4_close"),
    )


def volume_above_average(bars: DataFrame) -> DataFrame:
    """Each bar flagged when its volume is strictly above its session's mean."""
    m = F.avg("volume").over(Window.partitionBy(*SESSION))
    return bars.withColumn("session_mean_volume", m).withColumn(
        "above_average", F.col("volume") > F.col("session_mean_volume")
    )


# ----------------------------------------------------------------- signal rules


def price_trend_label(change: Column) -> Column:
    """up above +0.5 percent, down below -0.5 percent, else flat; NULL stays NULL."""
    return (
        F.when(change.isNull(), F.lit(None).cast("string"))
        .when(change > 0.5, "up")
        .when(change < -0.5, "down")
        .otherwise("flat")
    )


def gap_columns(predicted: Column, close: Column) -> dict[str, Column]:
    gap = F.lit(100.0) * safe_div(predicted - close, close)
    return {
        "prediction_gap": gap,
        "gap_tier": F.when(F.abs(gap) < 2, "on_target").when(F.abs(gap) < 5, "warning").otherwise("miss"),
        "gap_direction": F.when(gap > 0, "Upward").otherwise("Downward"),
        "confidence": F.lit(100.0) - F.abs(gap),
    }


# RSI bands, tested in order: (lower-exclusive bound or upper-exclusive bound,
# status, action).
def rsi_status_columns(r: Column) -> dict[str, Column]:
    null = F.lit(None).cast("string")
    status = (
        F.when(r.isNull(), null)
        .when(r > 70, "Overbought")
        .when(r < 30, "Oversold")
        .when(r > 60, "Neutral-High")
        .when(r < 40, "Neutral-Low")
        .otherwise("Neutral")
    )
    action = (
        F.when(r.isNull(), null)
        .when(r > 70, "Strong sell signal")
        .when(r < 30, "Strong buy signal")
        .when(r > 60, "Moderate sell signal")
        .when(r < 40, "Moderate buy signal")
        .otherwise("Hold signal")
    )
    return {"rsi_status": status, "rsi_action": action}


def rsi_signal_label(r: Column) -> Column:
    """Buy below 30, Sell above 70, else Hold; NULL stays NULL."""
    return F.when(r.isNull(), F.lit(None).cast("string")).when(r < 30, "Buy").when(r > 70, "Sell").otherwise("Hold")


def ema_signal_label(fast: Column, slow: Column) -> Column:
    """Buy when the fast EMA is strictly above the slow one, else Sell (a level test)."""
    return F.when(fast > slow, "Buy").otherwise("Sell")


def volume_change_columns(latest: Column, first: Column) -> dict[str, Column]:
    pct = F.when(first > 0, F.lit(100.0) * (latest - first) / first).otherwise(F.lit(0.0))
    return {
        "volume_change_pct": pct,
        "volume_tier": F.when(pct > 20, "surge").when(pct > 0, "up").otherwise("down"),
    }


def momentum_value(n: Column, latest_close: Column, back4: Column) -> Column:
    """Percent change over four bars, 0 for sessions of five bars or fewer."""
    return F.when(n > 5, percent_change(latest_close, back4)).otherwise(F.lit(0.0))


def sentiment_columns(momentum: Column, rsi: Column, volume_trend: Column) -> dict[str, Column]:
    score = (F.lit(0.4) * momentum + F.lit(0.3) * (F.lit(100.0) - rsi) + F.lit(0.3) * volume_trend) / F.lit(100.0)
    label = (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score > 0.2, "Bullish")
        .when(score < -0.2, "Bearish")
        .otherwise("Neutral")
    )
    return {"sentiment_score": score, "sentiment": label}


# ------------------------------------------------------------- session summary


def session_summary(rows: DataFrame, ts: str = "bar_ts", scored: bool = False) -> DataFrame:
    """One row per session with the first and latest bar and session aggregates.

    ``rows`` are live feature rows (optionally scored with ``predicted_price``
    and ``prediction_error``).  Output columns are prefixed ``first_`` and
    ``latest_``; ``n_bars`` and ``mean_volume`` are added, and with ``scored``
    the session's error sums.
    """
    rows = with_back4(rows, ts)
    latest_fields = ["close", "volume", "rsi", "ema_5", "ema_20", "back4_close"]
    if scored:
        latest_fields += ["predicted_price", "prediction_error"]
    aggs = [
        F.min_by(F.struct("close", "volume"), F.col(ts)).alias("first"),
        F.max_by(F.struct(F.col(ts).alias("bar_ts"), *latest_fields), F.col(ts)).alias("latest"),
        F.count(F.lit(1)).alias("n_bars"),
        F.avg("volume").alias("mean_volume"),
    ]
    if scored:
        r = F.col("close") - F.col("predicted_price")
        aggs += [
            F.avg(F.abs(r)).alias("mae"),
            F.sqrt(F.avg(r * r)).alias("rmse"),
            (F.lit(100.0) * F.avg(F.when(F.col("close") != 0, F.abs(r / F.col("close"))))).alias("mape"),
        ]
    out = rows.groupBy(*SESSION).agg(*aggs)
    flat = [*SESSION, "n_bars", "mean_volume"]
    flat += [F.col(f"first.{c}").alias(f"first_{c}") for c in ("close", "volume")]
    flat += [F.col("latest.bar_ts").alias("bar_ts")]
    flat += [F.col(f"latest.{c}").alias(f"latest_{c}") for c in latest_fields]
    if scored:
        flat += ["mae", "rmse", "mape"]
    return out.select(*flat)


def with_signals(s: DataFrame) -> DataFrame:
    """All session signals from a ``session_summary``."""
    lc, fc = F.col("latest_close"), F.col("first_close")
    cols: dict[str, Column] = {
        "price_change_pct": percent_change(lc, fc),
        "momentum": momentum_value(F.col("n_bars"), lc, F.col("latest_back4_close")),
        "volume_trend": percent_change(F.col("latest_volume"), F.col("mean_volume")),
        "rsi": F.col("latest_rsi"),
        "ema_5": F.col("latest_ema_5"),
        "ema_20": F.col("latest_ema_20"),
        "rsi_warmed_up": F.col("n_bars") >= 14,
        "warmed_up": F.col("n_bars") >= 20,
    }
    cols.update(rsi_status_columns(F.col("latest_rsi")))
    cols.update(volume_change_columns(F.col("latest_volume"), F.col("first_volume")))
    cols["ema_signal"] = ema_signal_label(F.col("latest_ema_5"), F.col("latest_ema_20"))
    cols["rsi_signal"] = rsi_signal_label(F.col("latest_rsi"))
    s = s.withColumns(cols)
    s = s.withColumn("price_trend", price_trend_label(F.col("price_change_pct")))
    s = s.withColumns(sentiment_columns(F.col("momentum"), F.col("rsi"), F.col("volume_trend")))
    if "latest_predicted_price" in s.columns:
        s = s.withColumns(gap_columns(F.col("latest_predicted_price"), lc))
        s = s.withColumns(
            {
                "mae_grade": grade("mae", MAE_THRESHOLDS),
                "rmse_grade": grade("rmse", RMSE_THRESHOLDS),
                "mape_grade": grade("mape", MAPE_THRESHOLDS),
            }
        )
    return s


SNAPSHOT_COLUMNS = (
    "symbol", "session_date", "bar_ts", "close", "predicted_price", "prediction_error",
    "warmed_up", "price_change_pct", "price_trend", "prediction_gap", "gap_tier",
    "gap_direction", "confidence", "rsi", "rsi_status", "rsi_action", "volume_change_pct",
    "volume_tier", "momentum", "volume_trend", "sentiment_score", "sentiment", "ema_signal",
    "rsi_signal", "mae", "rmse", "mape", "mae_grade", "rmse_grade", "mape_grade",
)


def market_snapshot(scored_features: DataFrame, ts: str = "bar_ts") -> DataFrame:
    """One row per session at its latest scored bar: price, prediction and signals.

    ``scored_features`` are live feature rows with ``predicted_price`` and
    ``prediction_error``.  Empty input gives no rows.
    """
    s = with_signals(session_summary(scored_features, ts, scored=True))
    s = s.withColumns(
        {
            "close": F.col("latest_close"),
            "predicted_price": F.col("latest_predicted_price"),
            "prediction_error": F.col("latest_prediction_error"),
        }
    )
    return s.select(*SNAPSHOT_COLUMNS)
