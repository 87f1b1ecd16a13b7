"""Minute bars: ingest, gap filling, live features, scoring and session signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.columns import ny_wall_to_instant
from candela.operators import sessions as ses
from candela.operators.cleaning import (
    MINUTE_BAR_COLUMNS,
    PRICE_COLUMNS,
    forward_fill as ffill,
    interpolate,
    localize_bars,
    polled_minute_bars,
)
from candela.operators.drift import feature_drift
from candela.operators.indicators import (
    MODEL_INPUTS,
    SESSION_KEYS,
    live_features_partial as partial_features,
    with_rsi_partial,
    with_windowed_ema,
)
from candela.operators.scoring import score, with_prediction_errors
from candela.plans.common import LIVE_COLUMNS, accepted_bars, live_rows
from candela.sources.served_models import select_model, validate_models
from candela.sources.sinks import run_folder, write_table
from candela.sources.tables import read_table
from candela.sources.vendor import normalize_bars

# Columns of a vendor poll that ingest keeps, in order.
POLL_COLUMNS = ("symbol", "bar_time", "open", "high", "low", "close", "volume", "fetched_at")


# ------------------------------------------------------------------ ingest


def polled_rows(raw: DataFrame) -> DataFrame:
    """Polled rows in vendor or own spelling, with extras dropped and times localised, every fetch kept."""
    bars = localize_bars(normalize_bars(raw, keep=POLL_COLUMNS)).withColumn("volume", F.col("volume").cast("double"))
    return bars.select(*MINUTE_BAR_COLUMNS)


def minute_bars_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the stored polls as a restartable stream (checkpointed, so a
    stopped run resumes without losing or repeating a poll) and return the
    accepted bars table it maintains."""
    from candela.sources.tables import stream_source
    from candela.streaming.minute_feed import read_feed, start_minute_feed

    out = run_folder(spark, "minute_bars_ingest")
    q = start_minute_feed(spark, stream_source(spark, root, "minute_bars"), out, f"{out}/checkpoint", stages=())
    q.awaitTermination()
    return read_feed(spark, out, "bars").select(*MINUTE_BAR_COLUMNS)


def localize_time(spark: SparkSession, root: str) -> DataFrame:
    times = read_table(spark, root, "minute_bars").select("bar_time").distinct()
    as_utc = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("bar_time")).cast("timestamp")
    bar_ts = ny_wall_to_instant("bar_time")
    return times.select(
        "bar_time",
        bar_ts.alias("bar_ts"),
        ((F.unix_seconds(as_utc) - F.unix_seconds(bar_ts)) / 3600).cast("int").alias("utc_offset_hours"),
    )


def _polled(spark: SparkSession, root: str) -> DataFrame:
    return polled_minute_bars(read_table(spark, root, "minute_bars"))


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    out = ffill(_polled(spark, root), SESSION_KEYS, "bar_ts", PRICE_COLUMNS)
    return out.select("symbol", "bar_ts", "session_date", "open", "high", "low", "close", "volume")


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    out = interpolate(_polled(spark, root), SESSION_KEYS, "bar_ts", PRICE_COLUMNS)
    return out.select("symbol", "bar_ts", "session_date", "open", "high", "low", "close", "volume")


# ---------------------------------------------------------------- features


def live_features(spark: SparkSession, root: str) -> DataFrame:
    return live_rows(spark, root)


def live_features_partial(spark: SparkSession, root: str) -> DataFrame:
    return partial_features(accepted_bars(spark, root)).select(*LIVE_COLUMNS)


def windowed_ema(spark: SparkSession, root: str) -> DataFrame:
    out = with_windowed_ema(accepted_bars(spark, root), SESSION_KEYS, "bar_ts")
    return out.select("symbol", "bar_ts", "session_date", "close", "wema_5", "wema_20")


def rsi_partial(spark: SparkSession, root: str) -> DataFrame:
    out = with_rsi_partial(accepted_bars(spark, root), SESSION_KEYS, "bar_ts")
    return out.select("symbol", "bar_ts", "session_date", "close", "rsi")


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each session's live features against the symbol's earlier sessions."""
    return feature_drift(live_rows(spark, root))


# ------------------------------------------------------------------ scoring

PREDICTION_COLUMNS = (
    "symbol", "bar_ts", "session_date", "close", "predicted_price", "prediction_error",
    "prediction_error_pct", "prediction_time",
)


def scored_live_rows(spark: SparkSession, root: str, model_name: str = "linear_live_pooled") -> DataFrame:
    """Live feature rows in the model's scope with prediction and errors."""
    model = select_model(read_table(spark, root, "served_models"), model_name, MODEL_INPUTS)
    return with_prediction_errors(score(live_rows(spark, root), model), scored_at=F.current_timestamp())


def live_scoring(spark: SparkSession, root: str, model_name: str = "linear_live_pooled") -> DataFrame:
    out = run_folder(spark, "live_scoring") + "/predictions"
    preds = scored_live_rows(spark, root, model_name).select(*PREDICTION_COLUMNS)
    write_table(preds, out, partition_by=["session_date"])
    return spark.read.parquet(out).select(*PREDICTION_COLUMNS)


PARTIAL_PREDICTION_COLUMNS = (
    "symbol", "bar_ts", "predicted_price", "actual_price", "prediction_error", "prediction_error_pct",
)


def live_scoring_partial(spark: SparkSession, root: str, model_name: str = "linear_live_partial_pooled") -> DataFrame:
    model = select_model(read_table(spark, root, "served_models"), model_name, MODEL_INPUTS, dialect="live_partial")
    feats = partial_features(accepted_bars(spark, root))
    preds = with_prediction_errors(
        score(feats, model).withColumn("actual_price", F.col("close")), actual="actual_price"
    ).select(*PARTIAL_PREDICTION_COLUMNS, "session_date")
    out = run_folder(spark, "live_scoring_partial") + "/predictions"
    write_table(preds, out, partition_by=["session_date"])
    return spark.read.parquet(out).select(*PARTIAL_PREDICTION_COLUMNS)


def served_model_load(spark: SparkSession, root: str) -> DataFrame:
    return validate_models(read_table(spark, root, "served_models", nan_as_null=False)).select(
        "model_id", "model_name", "symbol", "dialect", "n_features", "valid", "problem", "usable"
    )


# ------------------------------------------------------------------ sessions


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    return ses.latest_bar(accepted_bars(spark, root))


def session_anchors(spark: SparkSession, root: str) -> DataFrame:
    return ses.session_anchors(accepted_bars(spark, root))


def volume_above_average(spark: SparkSession, root: str) -> DataFrame:
    return ses.volume_above_average(accepted_bars(spark, root)).select(
        "symbol", "bar_ts", "session_date", "volume", "session_mean_volume", "above_average"
    )


def _signals(spark: SparkSession, root: str) -> DataFrame:
    return ses.with_signals(ses.session_summary(live_rows(spark, root)))


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    return _signals(spark, root).select("symbol", "session_date", "price_change_pct", "price_trend")


def rsi_status(spark: SparkSession, root: str) -> DataFrame:
    return _signals(spark, root).select("symbol", "session_date", "rsi", "rsi_status", "rsi_action", "rsi_warmed_up")


def volume_change(spark: SparkSession, root: str) -> DataFrame:
    return _signals(spark, root).select("symbol", "session_date", "volume_change_pct", "volume_tier")


def momentum(spark: SparkSession, root: str) -> DataFrame:
    return _signals(spark, root).select("symbol", "session_date", "n_bars", "momentum")


def volume_trend(spark: SparkSession, root: str) -> DataFrame:
    return _signals(spark, root).select("symbol", "session_date", "volume_trend")


def sentiment(spark: SparkSession, root: str) -> DataFrame:
    return _signals(spark, root).select("symbol", "session_date", "sentiment_score", "sentiment")


def ema_signal(spark: SparkSession, root: str) -> DataFrame:
    return _signals(spark, root).select("symbol", "session_date", "ema_5", "ema_20", "ema_signal")


def rsi_signal(spark: SparkSession, root: str) -> DataFrame:
    return _signals(spark, root).select("symbol", "session_date", "rsi", "rsi_signal")


def prediction_gap(spark: SparkSession, root: str, model_name: str = "linear_live_pooled") -> DataFrame:
    scored = scored_live_rows(spark, root, model_name)
    latest = scored.groupBy(*SESSION_KEYS).agg(F.max_by(F.struct("close", "predicted_price"), F.col("bar_ts")).alias("l"))
    out = latest.withColumns(ses.gap_columns(F.col("l.predicted_price"), F.col("l.close")))
    return out.select("symbol", "session_date", "prediction_gap", "gap_tier", "gap_direction", "confidence")


def market_snapshot(spark: SparkSession, root: str, model_name: str = "linear_live_pooled") -> DataFrame:
    return ses.market_snapshot(scored_live_rows(spark, root, model_name))
