"""What following a trading signal would have earned on past bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import series_window
from candela.operators.indicators import with_ema, with_returns, with_rsi

STRATEGIES = ("ema", "rsi", "buy_hold")
#: Values closer than this are equal, so that rounding gives no signal.
CLOSE = 1e-9
#: Returns outside these bounds are misprints and count as 0.
LEAST_RETURN, MOST_RETURN = -0.8, 4.0


def _above(a: Column, b: Column) -> Column:
    return a - b > CLOSE


def backtest_signals(bars: DataFrame, key: str = "symbol", ts: str = "bar_date") -> DataFrame:
    """One row per series and strategy: bars, entries, total return and deepest fall from a peak.

    ``ema`` holds while the fast average is above the slow one, ``rsi`` from an
    oversold to an overbought bar, ``buy_hold`` always.  A position taken after
    a bar earns from the next one on.
    """
    order = series_window([key], ts)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = with_returns(with_rsi(with_ema(bars, [key], ts), [key], ts), [key], ts)
    turn = F.when(_above(F.lit(30.0), F.col("rsi")), True).when(_above(F.col("rsi"), F.lit(70.0)), False)
    held = {
        "ema": F.coalesce(_above(F.col("ema_5"), F.col("ema_20")), F.lit(False)),
        "rsi": F.coalesce(F.last(turn, ignorenulls=True).over(so_far), F.lit(False)),
        "buy_hold": F.lit(True),
    }
    change = F.col("returns")
    misprint = change.isNull() | _above(change, F.lit(MOST_RETURN)) | _above(F.lit(LEAST_RETURN), change)
    rows = rows.select(key, ts, F.when(misprint, 0.0).otherwise(change).alias("change"), *[c.alias(f"{s}_in") for s, c in held.items()])
    rows = rows.withColumns({f"{s}_was": F.lag(f"{s}_in", 1, False).over(order) for s in STRATEGIES})
    growth = {s: F.when(F.col(f"{s}_was"), F.log1p("change")).otherwise(0.0) for s in STRATEGIES}
    rows = rows.withColumns({f"{s}_log": F.sum(g).over(so_far) for s, g in growth.items()})
    rows = rows.withColumns({f"{s}_peak": F.greatest(F.lit(0.0), F.max(f"{s}_log").over(so_far)) for s in STRATEGIES})
    results = [
        F.struct(
            F.lit(s).alias("strategy"),
            F.count(F.lit(1)).alias("n_bars"),
            F.count_if(F.col(f"{s}_in") & ~F.col(f"{s}_was")).alias("entries"),
            F.expm1(F.max_by(f"{s}_log", ts)).alias("total_return"),
            F.max(-F.expm1(F.col(f"{s}_log") - F.col(f"{s}_peak"))).alias("max_drawdown"),
        )
        for s in STRATEGIES
    ]
    return rows.groupBy(key).agg(F.array(*results).alias("results")).select(key, F.inline("results"))


def backtest_forecasts(pairs: DataFrame, bars: DataFrame, share: int = 10) -> DataFrame:
    """What holding the most promising ``1/share`` of each day's forecasts would have earned, per model run.

    Forecasts are for a later bar than the last known one; a day's return runs
    from the close before it.  ``wealth`` and ``market_wealth`` compound the
    held and all forecast symbols.  Trading costs are left out.
    """
    run, day = ["run_id", "model_name"], ["run_id", "model_name", "target_date"]
    base = bars.select("symbol", F.col("bar_date").alias("target_date"), F.lag("close").over(series_window(["symbol"], "bar_date")).alias("base"))
    rows = pairs.filter("horizon >= 1").join(base.filter("base > 0"), ["symbol", "target_date"]).withColumns(
        {"expected": F.col("predicted") / F.col("base") - 1, "realised": F.col("actual") / F.col("base") - 1}
    ).filter(F.col("realised").between(LEAST_RETURN, MOST_RETURN))
    every = Window.partitionBy(*day)
    place = F.row_number().over(every.orderBy(F.col("expected").desc(), "symbol"))
    rows = rows.withColumns({"place": place, "n_held": F.ceil(F.count(F.lit(1)).over(every) / share)})
    days = rows.groupBy(*day).agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.first("n_held").alias("n_held"),
        F.avg(F.when(F.col("place") <= F.col("n_held"), F.col("realised"))).alias("portfolio_return"),
        F.avg("realised").alias("market_return"),
    )
    so_far = series_window(run, "target_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumns({
        wealth: F.exp(F.sum(F.log1p(c)).over(so_far)) for wealth, c in (("wealth", "portfolio_return"), ("market_wealth", "market_return"))
    })
