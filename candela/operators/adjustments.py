"""Checking adjusted closes against dividends and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import running, safe_div
from candela.operators.cleaning import valid_daily_lines

ACTIONS = (
    "action_id long, symbol string, action_type string, ex_date date, amount double, ratio double, status string, updated_at timestamp"
)


def current_actions(actions: DataFrame) -> DataFrame:
    """The current state of every confirmed dividend and split with a positive value.

    ``per_share`` is a dividend's amount in today's shares: what was paid,
    divided by the ratio of every later split.
    """
    rest = ("symbol", "action_type", "ex_date", "amount", "ratio", "status")
    latest = actions.groupBy("action_id").agg(F.max_by(F.struct(*rest), "updated_at").alias("a")).select("a.*")
    dividend, split = F.col("action_type") == "dividend", F.col("action_type") == "split"
    valid = latest.filter("status = 'confirmed' and ex_date is not null").filter((dividend & (F.col("amount") > 0)) | (split & (F.col("ratio") > 0)))
    later = Window.partitionBy("symbol").orderBy(-F.unix_date("ex_date")).rangeBetween(Window.unboundedPreceding, -1)
    growth = F.exp(F.coalesce(F.sum(F.when(split, F.ln("ratio"))).over(later), F.lit(0.0)))
    return valid.withColumn("per_share", F.when(dividend, F.col("amount") / growth))


def misadjusted_closes(raw: DataFrame, actions: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Daily bars whose adjusted close differs from what dividends explain by more than ``tolerance``.

    A close is scaled down by ``1 - dividend / close before it`` for every later
    dividend.  Bars and dividends share one timeline per symbol, on which a
    dividend precedes the bar of its ex-date, so both the close before a
    dividend and the factors after a bar are running values of one shuffle.
    """
    newest = F.struct("loaded_at", "trade_date")
    bars = valid_daily_lines(raw).groupBy("symbol", "bar_date").agg(
        F.max("loaded_at").alias("loaded_at"), *[F.max_by(c, newest).alias(c) for c in ("close", "adj_close")]
    ).withColumns({"at": 2 * F.unix_date("bar_date") + 1, "per_share": F.lit(None).cast("double")})
    dividends = current_actions(actions).filter("per_share is not null").select("symbol", (2 * F.unix_date("ex_date")).alias("at"), "per_share")
    line = bars.unionByName(dividends, allowMissingColumns=True)
    before = F.last("close", ignorenulls=True).over(running(Window.partitionBy("symbol").orderBy("at")))
    line = line.withColumn("factor_log", F.when(F.col("per_share") < before, F.log1p(-F.col("per_share") / before)))
    after = F.sum("factor_log").over(running(Window.partitionBy("symbol").orderBy(F.col("at").desc())))
    line = line.withColumn("expected_adj_close", F.col("close") * F.exp(F.coalesce(after, F.lit(0.0))))
    off = F.col("adj_close") - F.col("expected_adj_close")
    return line.filter(F.col("bar_date").isNotNull() & (F.abs(off) > tolerance * F.abs("expected_adj_close"))).select(
        "symbol", "bar_date", "loaded_at", "close", "adj_close", "expected_adj_close",
        safe_div(100 * off, "expected_adj_close").alias("difference_pct"),
    )
