"""Streaming queries run over the stored tables as finite feeds.

Each query starts its stream with an available-now trigger, so the stream
reads everything there is, stops, and can be restarted from its checkpoint;
the query then returns the table the stream published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.plans.intraday import PREDICTION_COLUMNS
from candela.sources.sinks import run_folder, write_table
from candela.sources.tables import read_table, stream_source
from candela.streaming import minute_feed as mf
from candela.streaming import trade_bars as tb
from candela.streaming.retention import Retention
from candela.streaming.session_features import read_session_features, start_session_features
from candela.streaming.signal_alerts import read_alerts, start_signal_alerts

LIVE_STREAM_COLUMNS = (
    "symbol", "bar_ts", "session_date", "close", "returns", "log_returns", "price_range",
    "price_range_pct", "sma_5", "sma_20", "ema_5", "ema_20", "rsi",
)
STREAM_SNAPSHOT_COLUMNS = (
    "symbol", "session_date", "bar_ts", "close", "predicted_price", "price_trend",
    "prediction_gap", "rsi_status", "sentiment", "ema_signal", "rsi_signal", "mae_grade",
)


def run_trade_bars(spark: SparkSession, root: str, out: str, allowed_lateness: str = "10 minutes") -> str:
    """Run the bar stream over the stored trades, then flush the open windows."""
    bars_path = f"{out}/bars"
    q = tb.start_trade_bars(spark, stream_source(spark, root, "ticks"), bars_path, f"{out}/checkpoint", allowed_lateness)
    late = tb.start_late_trades(spark, stream_source(spark, root, "ticks"), f"{out}/late", f"{out}/late_checkpoint", allowed_lateness)
    q.awaitTermination()
    late.awaitTermination()
    tb.flush_open_bars(spark, read_table(spark, root, "ticks"), bars_path, tb.final_watermark(q), allowed_lateness)
    feed = spark.createDataFrame(
        [(q.id, tb.late_trade_count(spark, f"{out}/late"), tb.final_watermark(q))], "query_id string, late_trades long, watermark string"
    )
    feed.write.mode("append").parquet(f"{out}/feed_metrics")
    return bars_path


def tick_bars_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "tick_bars_stream")
    return tb.read_trade_bars(spark, run_trade_bars(spark, root, out))


def _minute_feed(spark: SparkSession, root: str, name: str, stages) -> str:
    out = run_folder(spark, name)
    models = lambda: read_table(spark, root, "served_models")
    q = mf.start_minute_feed(spark, stream_source(spark, root, "minute_bars"), out, f"{out}/checkpoint", models, stages=stages)
    q.awaitTermination()
    return out


def stream_live_features(spark: SparkSession, root: str) -> DataFrame:
    """Live features of every session after all polls, each batch resumed from the sessions' state."""
    out = run_folder(spark, "stream_live_features")
    start_session_features(spark, stream_source(spark, root, "minute_bars"), f"{out}/features", f"{out}/checkpoint").awaitTermination()
    return read_session_features(spark, f"{out}/features").select(*LIVE_STREAM_COLUMNS)


def stream_predictions(spark: SparkSession, root: str) -> DataFrame:
    out = _minute_feed(spark, root, "stream_predictions", ("features", "predictions"))
    return mf.read_feed(spark, out, "predictions").select(*PREDICTION_COLUMNS)


def stream_snapshot(spark: SparkSession, root: str) -> DataFrame:
    out = _minute_feed(spark, root, "stream_snapshot", ("features", "predictions", "snapshots"))
    return mf.read_feed(spark, out, "snapshots").select(*STREAM_SNAPSHOT_COLUMNS)


def tick_stream_snapshot(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "tick_stream_snapshot")
    bars_path = run_trade_bars(spark, root, out)
    models = lambda: read_table(spark, root, "served_models")
    q = mf.start_bar_sessions(spark, bars_path, f"{out}/sessions", f"{out}/sessions_checkpoint", models)
    q.awaitTermination()
    return mf.read_feed(spark, f"{out}/sessions", "snapshots").select(*STREAM_SNAPSHOT_COLUMNS)


def bars_table_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Content of the bars table after hourly ingests and one clean-up, with the versions that it removed, by date."""
    out = run_folder(spark, "bars_table_cleanup")
    hour = F.floor(F.unix_seconds("fetched_at") / 3600)
    polls = read_table(spark, root, "minute_bars").withColumn("hour", hour).hint("rebalance", "hour")  # few files an hour
    write_table(polls, f"{out}/arrived", partition_by=["hour"])
    arrived, retention = spark.read.parquet(f"{out}/arrived"), Retention(spark, out)
    for r in arrived.select("hour").distinct().orderBy("hour").collect():
        polls = arrived.filter(F.col("hour") == r["hour"]).drop("hour")
        if mf.process_polls(spark, polls, out, None, "", (), r["hour"]):
            retention.own.add(r["hour"])
    removed = spark.createDataFrame(list(retention.clean().items()), "session_date date, n long")
    bars = mf.read_feed(spark, out, "bars").groupBy("session_date").agg(
        F.count(F.lit(1)).alias("n_bars"), F.count_distinct("symbol").alias("n_symbols"), F.sum("volume").alias("volume"),
        F.max("fetched_at").alias("latest_fetched_at"),
    )
    return bars.join(removed, "session_date", "left").select(*bars.columns, F.coalesce("n", F.lit(0)).alias("versions_removed"))


def signal_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the EMA and RSI signals within each session, after all polls."""
    out = run_folder(spark, "signal_alerts")
    start_signal_alerts(spark, stream_source(spark, root, "minute_bars"), f"{out}/alerts", f"{out}/checkpoint").awaitTermination()
    return read_alerts(spark, f"{out}/alerts")
