"""Shared inputs of the query plans: clean bars, feature rows, accepted bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.cleaning import accepted_minute_bars, clean_daily_bars
from candela.operators.indicators import OFFLINE_FEATURES, live_features, offline_features
from candela.sources.tables import read_table

FEATURE_TABLE_COLUMNS = ("symbol", "bar_date", "open", "high", "low", "close", "volume") + OFFLINE_FEATURES


def clean_bars(spark: SparkSession, root: str, fill: str = "forward") -> DataFrame:
    """The clean daily bars (forward fill) or the interpolated ones (``fill='linear'``)."""
    return clean_daily_bars(read_table(spark, root, "daily_bars"), fill=fill)


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The offline feature table over the clean daily bars."""
    feats = offline_features(clean_bars(spark, root), ["symbol"], "bar_date")
    return feats.select(*FEATURE_TABLE_COLUMNS)


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with a close: the rows every price model reads."""
    return feature_rows(spark, root).filter(F.col("close").isNotNull())


def accepted_bars(spark: SparkSession, root: str) -> DataFrame:
    return accepted_minute_bars(read_table(spark, root, "minute_bars"))


LIVE_COLUMNS = (
    "symbol", "bar_ts", "session_date", "open", "high", "low", "close", "volume", "returns",
    "log_returns", "price_range", "price_range_pct", "sma_5", "sma_20", "ema_5", "ema_20", "rsi",
)


def live_rows(spark: SparkSession, root: str) -> DataFrame:
    return live_features(accepted_bars(spark, root)).select(*LIVE_COLUMNS)
