"""One-minute bars built continuously from the trade feed.

A trade whose receipt is more than ``allowed_lateness`` after its execution
is dropped by a per-row rule, so the result never depends on how the feed is
cut into micro-batches.  The watermark on ``trade_ts`` uses the same delay:
the feed arrives in receipt order, so every trade that passes the rule is
still ahead of the watermark when it arrives.  Replays are removed within
the watermark by ``tick_id``; bars are emitted in append mode once their
window closes, and each micro-batch is written to its own partition, so a
retried batch replaces its own output and never duplicates it.

At the end of a finite feed the last windows are still open.
``flush_open_bars`` closes them by computing exactly those windows in batch
from the same accepted trades; readers prefer streamed bars over flushed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.functions.columns import instant_to_wall
from candela.operators.bars import BAR_COLUMNS, aggregate_bars, usable_trades
from candela.sources.tables import SCHEMAS, read_stream

FLUSH_BATCH = -1


def _late(lateness: str):
    return F.col("received_at") > F.col("trade_ts") + F.expr(f"INTERVAL {lateness}")


def accepted_trades(ticks: DataFrame, allowed_lateness: str = "10 minutes") -> DataFrame:
    """Trades that are neither late nor unusable (batch form of the stream's rule)."""
    return ticks.filter(~_late(allowed_lateness))


def stream_bars(ticks: DataFrame, allowed_lateness: str = "10 minutes") -> DataFrame:
    """The streaming bar plan over a streaming trade frame."""
    usable = ticks.filter(F.col("price").isNotNull() & (F.col("price") > 0) & ~_late(allowed_lateness))
    deduped = usable.withWatermark("trade_ts", allowed_lateness).dropDuplicatesWithinWatermark(["tick_id"])
    order = F.struct("trade_ts", "tick_id")
    return (
        deduped.groupBy("symbol", F.window("trade_ts", "1 minute"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("double").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select("symbol", F.col("window.start").alias("bar_ts"), *BAR_COLUMNS[2:])
    )


def _write_batch(bars: DataFrame, path: str, batch: int) -> None:
    """Write bars by New York date, which does not depend on the session's time zone."""
    (
        bars.withColumns({"bar_date": instant_to_wall("bar_ts").cast("date"), "batch": F.lit(batch)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bar_date", "batch")
        .parquet(path)
    )


def start_trade_bars(
    spark: SparkSession,
    source: str,
    bars_path: str,
    checkpoint: str,
    allowed_lateness: str = "10 minutes",
    available_now: bool = True,
    processing_time: str = "60 seconds",
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the bar stream from trade files at ``source`` into ``bars_path``.

    ``available_now`` processes what is there and stops (restartable from
    ``checkpoint``); otherwise the query keeps running on a processing-time
    trigger.
    """
    bars = stream_bars(read_stream(spark, source, "ticks", max_files), allowed_lateness)
    writer = (
        bars.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_batch(df, bars_path, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_late_trades(
    spark: SparkSession, source: str, late_path: str, checkpoint: str, allowed_lateness: str = "10 minutes",
    available_now: bool = True, processing_time: str = "60 seconds", max_files: int | None = None,
) -> StreamingQuery:
    """Keep every trade that the bar stream drops as late in a table of its own.

    The checkpointed file sink writes each one once, over any number of
    batches and restarts.
    """
    late = read_stream(spark, source, "ticks", max_files).filter(_late(allowed_lateness))
    writer = late.writeStream.format("parquet").option("path", late_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def late_trade_count(spark: SparkSession, late_path: str) -> int:
    """Trades dropped as late so far, replays counted once."""
    return spark.read.schema(SCHEMAS["ticks"]).parquet(late_path).select("tick_id").distinct().count()


def final_watermark(query: StreamingQuery) -> str | None:
    p = query.lastProgress or {}
    return (p.get("eventTime") or {}).get("watermark")


def flush_open_bars(
    spark: SparkSession,
    ticks: DataFrame,
    bars_path: str,
    watermark: str | None,
    allowed_lateness: str = "10 minutes",
) -> None:
    """Close the windows still open at the end of a finite feed.

    Bars whose window ends after ``watermark`` are computed in batch from the
    accepted trades and written as the flush partition.
    """
    cutoff = F.lit(watermark).cast("timestamp")
    if watermark:  # before replays are removed, so only the last minutes are read; replays are equal in all columns
        ticks = ticks.filter(F.col("trade_ts") > cutoff - F.expr("INTERVAL 1 MINUTE"))
    bars = aggregate_bars(usable_trades(accepted_trades(ticks, allowed_lateness)), "1 minute")
    if watermark:
        bars = bars.filter(F.col("bar_ts") + F.expr("INTERVAL 1 MINUTE") > cutoff)
    _write_batch(bars, bars_path, FLUSH_BATCH)


def read_trade_bars(spark: SparkSession, bars_path: str, dates=None) -> DataFrame:
    """The bars table, one row per (symbol, bar_ts), streamed bars winning over flushed ones.

    ``dates`` restricts the read to those New York dates (partition pruning).
    """
    df = spark.read.parquet(bars_path)
    if dates is not None:
        df = df.filter(F.col("bar_date").isin(list(dates)))
    rest = list(BAR_COLUMNS[2:])
    pick = F.max_by(F.struct(*rest), F.col("batch"))
    return df.groupBy("symbol", "bar_ts").agg(pick.alias("b")).select(
        "symbol", "bar_ts", *[F.col(f"b.{c}").alias(c) for c in rest]
    )
