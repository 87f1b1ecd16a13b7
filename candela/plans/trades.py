"""Trades: bars from the feed, hourly indicators, screens and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as tb
from candela.operators import indicators as ind
from candela.operators import price_fences as pf
from candela.operators.profiling import iqr_outliers, tick_quality_report as quality
from candela.operators.reconciliation import reconcile_feeds
from candela.operators.sessions import rsi_signal_label, rsi_status_columns
from candela.plans.common import accepted_bars
from candela.sources.sinks import checkpointed, run_folder, write_table
from candela.sources.tables import read_table

HOURLY_FEATURE_COLUMNS = ("symbol", "bar_ts", "open", "high", "low", "close", "volume") + ind.OFFLINE_FEATURES


def _trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades as stored: bar building tests prices itself, NaN included."""
    return read_table(spark, root, "ticks", nan_as_null=False)


def tick_bars(spark: SparkSession, root: str, interval: str = "1 minute") -> DataFrame:
    return tb.tick_bars(_trades(spark, root), interval)


def hourly_features_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The 22 offline features on hourly bars built from trades.

    A series has at most one bar per hour, whatever the number of trades.
    """
    hourly = tb.tick_bars(_trades(spark, root), "1 hour")
    return ind.offline_features(hourly, ["symbol"], "bar_ts").select(*HOURLY_FEATURE_COLUMNS)


def overbought_screen(spark: SparkSession, root: str) -> DataFrame:
    hourly = tb.tick_bars(_trades(spark, root), "1 hour")
    rows = ind.with_rsi(ind.with_sma(hourly, ["symbol"], "bar_ts", (20,)), ["symbol"], "bar_ts")
    latest = rows.groupBy("symbol").agg(F.max_by(F.struct("bar_ts", "close", "sma_20", "rsi"), F.col("bar_ts")).alias("l"))
    r = F.col("l.rsi")
    status = rsi_status_columns(r)["rsi_status"]
    return latest.select(
        "symbol", "l.bar_ts", "l.close", "l.sma_20", "l.rsi",
        status.alias("rsi_status"), rsi_signal_label(r).alias("rsi_signal"),
        F.coalesce(r > 70, F.lit(False)).alias("overbought"),
    )


def run_tick_quality(spark: SparkSession, ticks: DataFrame, quarantine_path: str) -> DataFrame:
    """Write trades without a usable price to quarantine; return the quality report."""
    bad = ticks.filter(F.col("price").isNull() | (F.col("price") <= 0)).withColumn(
        "reason", F.when(F.col("price").isNull(), "null_price").otherwise("nonpositive_price")
    )
    write_table(bad, quarantine_path)
    return quality(ticks)


def tick_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return run_tick_quality(spark, read_table(spark, root, "ticks"), run_folder(spark, "tick_quality") + "/quarantine")


def session_vwap(spark: SparkSession, root: str) -> DataFrame:
    """VWAP of every symbol's New York regular session, from the trade feed."""
    return tb.session_vwap(_trades(spark, root))


def run_price_fences(spark: SparkSession, ticks: DataFrame, out_dir: str) -> DataFrame:
    """Store a price summary per symbol and date and the flagged trades; return the fences with both counts."""
    trades = checkpointed(pf.dated(tb.usable_trades(ticks)))
    write_table(pf.price_summaries(trades), f"{out_dir}/summaries")
    fences = checkpointed(pf.price_fences(spark.read.parquet(f"{out_dir}/summaries")))
    write_table(pf.outside_fences(trades, fences), f"{out_dir}/flagged", partition_by=["session_date"])
    flagged = spark.read.schema("symbol string, session_date date").parquet(f"{out_dir}/flagged")
    counts = flagged.groupBy("symbol", "session_date").agg(F.count(F.lit(1)).alias("n"))
    return fences.join(counts, ["symbol", "session_date"], "left").select(*fences.columns, F.coalesce("n", F.lit(0)).alias("n_outliers"))


def trade_price_fences(spark: SparkSession, root: str) -> DataFrame:
    """Fences of each day's trade prices from the five trading days before, and how many trades lie outside."""
    return run_price_fences(spark, _trades(spark, root), run_folder(spark, "trade_price_fences"))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How far the vendor's minute bars and those built from trades disagree, per session."""
    return reconcile_feeds(accepted_bars(spark, root), tick_bars(spark, root))


def trade_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact outlier fences of each symbol's trade prices and sizes, and how many trades lie outside.

    A symbol's trades outgrow a task, unlike its bars.
    """
    return iqr_outliers(tb.usable_trades(_trades(spark, root)), ["symbol"], ["price", "size"], large_groups=True)
