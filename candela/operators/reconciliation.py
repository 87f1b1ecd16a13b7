"""Two feeds of the same bars compared session by session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.columns import instant_to_wall


def regular_hours(bars: DataFrame) -> DataFrame:
    """Bars from 09:30 to before 16:00 New York time, with that date as ``session_date``."""
    wall = instant_to_wall("bar_ts")
    minutes = F.hour(wall) * 60 + F.minute(wall)
    return bars.withColumn("session_date", wall.cast("date")).filter((minutes >= 570) & (minutes < 960))


def reconcile_feeds(vendor: DataFrame, trades: DataFrame) -> DataFrame:
    """Minutes, volume and close differences of vendor bars and trade-built bars, per symbol and session.

    Each minute is one row of an outer join, so a session that only one feed has still counts.
    """
    sides = [
        regular_hours(bars).select("symbol", "session_date", "bar_ts", F.struct("close", "volume").alias(name))
        for name, bars in (("v", vendor.filter("volume > 0")), ("t", trades))
    ]
    both = sides[0].join(sides[1], ["symbol", "session_date", "bar_ts"], "full")
    in_v, in_t = F.col("v").isNotNull(), F.col("t").isNotNull()
    difference = 100 * F.abs(F.col("v.close") - F.col("t.close")) / F.col("t.close")
    return both.groupBy("symbol", "session_date").agg(
        F.count_if(in_v & in_t).alias("n_both"),
        F.count_if(in_v & ~in_t).alias("n_vendor_only"),
        F.count_if(in_t & ~in_v).alias("n_trades_only"),
        F.coalesce(F.sum("v.volume"), F.lit(0.0)).alias("vendor_volume"),
        F.coalesce(F.sum("t.volume"), F.lit(0.0)).alias("trade_volume"),
        F.avg(difference).alias("mean_close_diff_pct"),
        F.max(difference).alias("max_close_diff_pct"),
    )
