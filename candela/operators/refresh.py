"""Offline features of new bars, resumed from the stored rows before them.

Windows need the last ``CONTEXT_ROWS`` bars.  Recursive averages need only
their last value, whatever the length of the series: the recurrence goes on
from there as if it had never stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.ema import ema_stage
from candela.operators.cleaning import forward_fill
from candela.operators.indicators import OFFLINE_FEATURES, offline_features, zero_fill

#: Earlier bars that the longest window reads: 20 returns reach 20 bars back.
CONTEXT_ROWS = 20
BAR_COLUMNS = ("open", "high", "low", "close", "volume")
KEY = ["symbol", "bar_date"]


def refilled_bars(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Forward-filled bars of ``lines``, where a series goes on from its last ``stored`` bar before them."""
    since = lines.groupBy("symbol").agg(F.min("bar_date").alias("since"))
    before = stored.join(since, "symbol").filter("bar_date < since")
    last = before.groupBy("symbol").agg(F.max_by(F.struct(*BAR_COLUMNS), "bar_date").alias("last"))
    filled = forward_fill(lines, ["symbol"], "bar_date", BAR_COLUMNS).join(last, "symbol", "left")
    return filled.select(*KEY, *[F.coalesce(c, f"last.{c}").alias(c) for c in BAR_COLUMNS])


def rebuild_dates(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """``symbol`` and ``rebuild_from``: its earliest bar that is new or differs from the stored one."""
    old = stored.select(*KEY, F.struct(*BAR_COLUMNS).alias("old"))
    changed = bars.join(old, KEY, "left").filter(F.col("old").isNull() | ~F.struct(*BAR_COLUMNS).eqNullSafe(F.col("old")))
    return changed.groupBy("symbol").agg(F.min("bar_date").alias("rebuild_from"))


def resumed_features(bars: DataFrame, stored: DataFrame, rebuild: DataFrame) -> DataFrame:
    """Bars from each symbol's ``rebuild_from`` on with their 22 features, equal to those of a full build.

    ``stored`` holds the feature rows so far; those before ``rebuild_from`` are right.
    """
    newest = Window.partitionBy("symbol").orderBy(F.desc("bar_date"))
    right = stored.join(rebuild, "symbol").filter("bar_date < rebuild_from")
    context = right.withColumn("n", F.row_number().over(newest)).filter(F.col("n") <= CONTEXT_ROWS)
    # after the first close every bar has one, and so every average a value
    ends = {"ema_5": "ema_5", "ema_12": "ema_12", "ema_20": "ema_20", "ema_26": "ema_12 - macd", "macd_signal": "macd_signal"}
    seeds = context.filter("n = 1 and close is not null").select("symbol", *[F.expr(e).alias(f"seed_{n}") for n, e in ends.items()])
    fresh = bars.join(rebuild, "symbol").filter("bar_date >= rebuild_from").select(*KEY, *BAR_COLUMNS, F.lit(True).alias("fresh"))
    rows = fresh.union(context.select(*KEY, *BAR_COLUMNS, F.lit(False)))
    out = offline_features(rows, ["symbol"], "bar_date", fill=False).filter("fresh").drop(*ends, "macd").join(seeds, "symbol", "left")

    upto = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumns({"place": F.count("close").over(upto), "first_close": F.first("close", ignorenulls=True).over(upto)})
    for span in (5, 12, 20, 26):
        out = ema_stage(out, ["symbol"], "bar_date", "place", F.coalesce(f"seed_ema_{span}", "first_close"), {f"ema_{span}": ("close", span)})
    out = out.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    out = ema_stage(out, ["symbol"], "bar_date", "place", F.coalesce("seed_macd_signal", F.lit(0.0)), {"macd_signal": ("macd", 9)})
    return zero_fill(out, OFFLINE_FEATURES).select(*KEY, *BAR_COLUMNS, *OFFLINE_FEATURES)
