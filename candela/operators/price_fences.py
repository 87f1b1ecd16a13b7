"""Suspicious trade prices, judged by the days before.

Each symbol and day leaves a summary of its prices: ``POINTS`` of them at even
ranks.  Merged by weight, the summaries of several days give quantiles of all
their trades, so old trades are never read again and earlier fences never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import instant_to_wall

#: Prices in a summary.  The rank of a merged quantile is off by one in so many trades, and the summary's own error.
POINTS = 400


def dated(trades: DataFrame) -> DataFrame:
    """Trades with ``session_date``, their New York date."""
    return trades.withColumn("session_date", instant_to_wall("trade_ts").cast("date"))


def price_summaries(trades: DataFrame) -> DataFrame:
    """One row per symbol and date: ``n_trades`` and ``prices``, the observed prices at even ranks."""
    ranks = [(i + 0.5) / POINTS for i in range(POINTS)]
    return trades.groupBy("symbol", "session_date").agg(F.count(F.lit(1)).alias("n_trades"), F.percentile_approx("price", ranks, 5000).alias("prices"))


def merged_quantile(summaries: str, n: str, q: float) -> Column:
    """The price at which the weights of all summaries' prices, in ascending order, reach the share ``q`` of ``n``."""
    points = F.flatten(F.transform(
        summaries, lambda day: F.transform(day["prices"], lambda price: F.struct(price.alias("price"), (day["n_trades"] / POINTS).alias("weight")))
    ))
    start = F.struct(F.lit(0.0).alias("reached"), F.lit(None).cast("double").alias("price"))

    def step(state: Column, point: Column) -> Column:
        reached = state["reached"] + point["weight"]
        here = F.when(reached >= F.lit(q) * F.col(n), point["price"])
        return F.struct(reached.alias("reached"), F.coalesce(state["price"], here).alias("price"))

    return F.aggregate(F.sort_array(points), start, step, lambda state: state["price"])


def price_fences(summaries: DataFrame, days: int = 5, width: float = 1.5) -> DataFrame:
    """Fences of every date from the ``days`` latest earlier dates on which the symbol traded; none for its first date."""
    before = Window.partitionBy("symbol").orderBy("session_date").rowsBetween(-days, -1)
    known = summaries.select(
        "symbol", "session_date", "n_trades", F.sum("n_trades").over(before).alias("n_reference"),
        F.collect_list(F.struct("n_trades", "prices")).over(before).alias("earlier"),
    ).filter("n_reference > 0")
    quartiles = known.withColumns({n: merged_quantile("earlier", "n_reference", q) for n, q in (("q1", 0.25), ("q3", 0.75))})
    reach = F.lit(width) * (F.col("q3") - F.col("q1"))
    return quartiles.select(
        "symbol", "session_date", "n_reference", "q1", "q3", (F.col("q1") - reach).alias("lower"), (F.col("q3") + reach).alias("upper"), "n_trades"
    )


def outside_fences(trades: DataFrame, fences: DataFrame) -> DataFrame:
    """Trades priced strictly outside the fences of their date."""
    return trades.join(fences.select("symbol", "session_date", "lower", "upper"), ["symbol", "session_date"]).filter("price < lower or price > upper")
