"""The polled minute feed as a stream: bars, live features, predictions, snapshots.

The current version of a session date holds the latest fetch of each of its
bars, accepted or halted.  A micro-batch merges its own polls into the versions
of the dates that it touches, and derives live features, predictions of the
served model (re-read every batch) and session snapshots from their bars.
These are added as the batch's version of the dates, and one last small write
makes the version current.  So a stopped or retried batch loses and repeats
nothing, a late fetch never undoes a later one, and a date without bars left
shows none.  ``Retention`` removes superseded versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.operators.cleaning import MINUTE_BAR_COLUMNS, halted
from candela.operators.indicators import MODEL_INPUTS, live_features
from candela.operators.scoring import score, with_prediction_errors
from candela.operators.sessions import market_snapshot
from candela.plans.intraday import PREDICTION_COLUMNS, polled_rows
from candela.sources.served_models import select_model
from candela.sources.sinks import checkpointed, read_version, table_exists, write_table, write_version
from candela.sources.tables import read_stream
from candela.streaming.feed_tables import SCHEMAS, current_versions, feed_paths, read_feed, read_versions
from candela.streaming.retention import Retention

LIVE_TABLE_COLUMNS = (
    "symbol", "bar_ts", "session_date", "open", "high", "low", "close", "volume", "returns",
    "log_returns", "price_range", "price_range_pct", "sma_5", "sma_20", "ema_5", "ema_20", "rsi",
)


def refresh_sessions(
    spark: SparkSession,
    bars: DataFrame,
    paths: dict[str, str],
    models: Callable[[], DataFrame] | None,
    model_name: str,
    stages: Sequence[str],
    batch_id: int,
) -> None:
    """Add the batch's version of the tables derived from ``bars``, computing the features once."""
    if not stages:
        return
    feats = checkpointed(live_features(bars).select(*LIVE_TABLE_COLUMNS))
    if "features" in stages:
        write_version(feats, paths["features"], "session_date", batch_id)
    if models is None or not ({"predictions", "snapshots"} & set(stages)):
        return
    model = select_model(models(), model_name, MODEL_INPUTS)
    scored = with_prediction_errors(score(feats, model), scored_at=F.current_timestamp())
    if "predictions" in stages:
        write_version(scored.select(*PREDICTION_COLUMNS), paths["predictions"], "session_date", batch_id)
    if "snapshots" in stages:
        write_version(market_snapshot(scored), paths["snapshots"], "session_date", batch_id)


def publish(spark: SparkSession, dates: list[dt.date], paths: dict[str, str], batch_id: int) -> None:
    """Make the batch's version of ``dates`` the current one."""
    days = F.explode(F.array(*[F.lit(day) for day in dates]).cast("array<date>")).alias("session_date")
    write_table(spark.range(0, 1, 1, 1).select(days, F.lit(batch_id).alias("batch")), paths["versions"], partition_by=["batch"])


def stored_fetches(spark: SparkSession, out_dir: str, dates: list[dt.date]) -> list[DataFrame]:
    """The latest fetch of every bar that the current versions of ``dates`` hold, halted ones included."""
    paths = feed_paths(out_dir)
    if not table_exists(spark, paths["versions"]):
        return []
    latest = current_versions(read_versions(spark, out_dir).filter(F.col("session_date").isin(dates)))
    tables = [read_version(spark, paths[name], latest, "session_date", SCHEMAS[name]) for name in ("bars", "quarantine") if latest]
    return [rows.select(*MINUTE_BAR_COLUMNS) for rows in tables]


def process_polls(
    spark: SparkSession,
    polls: DataFrame,
    out_dir: str,
    models: Callable[[], DataFrame] | None,
    model_name: str,
    stages: Sequence[str],
    batch_id: int = 0,
) -> bool:
    """One micro-batch: merge the polls into the current versions of their dates.

    Returns whether it published them; a batch that was published before is left as it is.
    """
    paths = feed_paths(out_dir)
    if table_exists(spark, f"{paths['versions']}/batch={batch_id}"):
        return False
    rows = polled_rows(polls)
    dates = [r["session_date"] for r in rows.select("session_date").distinct().collect()]
    known = reduce(DataFrame.union, stored_fetches(spark, out_dir, dates), rows)
    rest = [c for c in rows.columns if c not in ("symbol", "bar_ts")]
    latest = known.groupBy("symbol", "bar_ts").agg(F.max_by(F.struct(*rest), "fetched_at").alias("l"))
    latest = latest.select("symbol", "bar_ts", *[F.col(f"l.{c}").alias(c) for c in rest]).select(*rows.columns)
    latest = checkpointed(latest)  # as many parts, and files, as its size deserves
    bars = latest.filter(~halted(latest))
    write_version(bars, paths["bars"], "session_date", batch_id)
    set_aside = latest.filter(halted(latest)).withColumn("reason", F.lit("null_price"))
    write_version(set_aside, paths["quarantine"], "session_date", batch_id)
    refresh_sessions(spark, bars, paths, models, model_name, stages, batch_id)
    publish(spark, dates, paths, batch_id)
    return True


def start_minute_feed(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    models: Callable[[], DataFrame] | None = None,
    model_name: str = "linear_live_pooled",
    stages: Sequence[str] = ("features", "predictions", "snapshots"),
    available_now: bool = True,
    processing_time: str = "60 seconds",
    max_files: int | None = None,
    clean_every: int = 60,
) -> StreamingQuery:
    """Start the minute-feed stream from poll files at ``source``.

    ``models`` returns the served model table when called; it is called once
    per batch.  ``read_feed`` reads the outputs.  After every ``clean_every``
    batches the versions that this stream wrote and later ones superseded are removed.
    """
    retention = Retention(spark, out_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        if process_polls(spark, df, out_dir, models, model_name, stages, batch_id):
            retention.own.add(batch_id)
            if len(retention.own) % clean_every == 0:
                retention.clean()

    polls = read_stream(spark, source, "minute_bars", max_files)
    writer = polls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_bar_sessions(
    spark: SparkSession,
    bars_source: str,
    out_dir: str,
    checkpoint: str,
    models: Callable[[], DataFrame],
    model_name: str = "linear_live_pooled",
    available_now: bool = True,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Second stage over a table of closed trade-built bars.

    Bars inside New York regular hours (09:30 to before 16:00) take the place
    of accepted minute bars, with the New York date as session.  Each batch
    refreshes the snapshots of the session dates it touched.
    """
    from candela.functions.columns import instant_to_wall
    from candela.streaming.trade_bars import BAR_COLUMNS

    schema = "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume double, trades long, bar_date date, batch int"
    paths = feed_paths(out_dir)

    def regular(df: DataFrame) -> DataFrame:
        wall = instant_to_wall("bar_ts")
        minutes = F.hour(wall) * 60 + F.minute(wall)
        return df.withColumn("session_date", wall.cast("date")).filter((minutes >= 570) & (minutes < 960))

    def batch(df: DataFrame, batch_id: int) -> None:
        dates = [r.session_date for r in regular(df).select("session_date").distinct().collect()]
        if not dates:
            return
        from candela.streaming.trade_bars import read_trade_bars

        bars = regular(read_trade_bars(spark, bars_source, dates)).select(*BAR_COLUMNS[:7], "session_date")
        refresh_sessions(spark, bars, paths, models, model_name, ("snapshots",), batch_id)
        publish(spark, dates, paths, batch_id)

    stream = spark.readStream.schema(schema).parquet(bars_source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
