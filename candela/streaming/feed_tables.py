"""Where the minute feed keeps its tables, and how they are read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.sinks import read_version


#: Fetches of minute bars, accepted (``bars``) or halted (``quarantine``).
FETCHES = (
    "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume double, "
    "fetched_at timestamp, session_date date"
)
SCHEMAS = {"bars": FETCHES, "quarantine": f"{FETCHES}, reason string"}


def feed_paths(out_dir: str) -> dict[str, str]:
    names = ("bars", "quarantine", "features", "predictions", "snapshots", "versions")
    return {n: f"{out_dir}/{n}" for n in names}


def read_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """``session_date`` and ``batch`` of every published version."""
    return spark.read.schema("session_date date, batch long").parquet(feed_paths(out_dir)["versions"])


def current_versions(versions: DataFrame) -> dict[dt.date, int]:
    """The latest batch of every date; there are as many as trading days."""
    return {r["session_date"]: r["batch"] for r in versions.groupBy("session_date").agg(F.max("batch").alias("batch")).collect()}


def read_feed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current rows of one of the feed's tables: bars, quarantine, features, predictions or snapshots."""
    latest = current_versions(read_versions(spark, out_dir))
    return read_version(spark, feed_paths(out_dir)[name], latest, "session_date", SCHEMAS.get(name))
